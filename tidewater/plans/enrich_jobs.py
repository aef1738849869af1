"""Query entry points around the enrichment job: outputs, encodings, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.contracts import MERGED
from tidewater.functions.json_columns import encode_document
from tidewater.functions.time_columns import instant
from tidewater.operators.lookup import as_of_lookup, occupied_buckets
from tidewater.operators.validation import violation_count
from tidewater.plans.enrichment import (ENRICHED_COLUMNS, ENRICHED_SCHEMA, enriched_rows,
                                        joinable_versions, merge_order_product)
from tidewater.plans.inputs import decoded_products, product_fields, raw_orders, raw_products
from tidewater.plans.pipeline import (Topics, enrich_orders_job, enriched_document,
                                      route_orders, topic_path, write_topics)
from tidewater.plans.products import DEFAULT_COUNTRY
from tidewater.session import new_work_dir
from tidewater.sources.records import distinct_records, table_path

DEFAULT_CUT = "2026-02-15T00:00:00Z"


def enrich_orders(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                  out_root: str | None = None) -> DataFrame:
    """Validate, route, filter, re-key and enrich; write the five outputs."""
    root = out_root or new_work_dir(spark, "enrich_orders")
    return enrich_orders_job(spark, raw_orders(spark, base_dir), raw_products(spark, base_dir),
                             root, country)


def encode_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders as JSON documents of the merged contract, nulls left out."""
    rows = enriched_rows(spark, base_dir, DEFAULT_COUNTRY)
    return rows.select("order_partition", "order_offset",
                       F.col("catalog_number").alias("key"),
                       encode_document(enriched_document(rows)).alias("json"))


def validate_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders checked against the merged contract."""
    rows = enriched_rows(spark, base_dir, DEFAULT_COUNTRY)
    n = violation_count(MERGED, F.lit(True), enriched_document(rows), include_lengths=False)
    return rows.select("order_partition", "order_offset", (n == 0).alias("is_valid"),
                       n.alias("violations"))


def upsert_by_order(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of enriched rows into a table keyed by the source order.

    A batch row replaces the stored row of the same (order_partition,
    order_offset); new keys are inserted. Both sides are shuffled once on the
    key; the key is unique on each side, so no group is larger than two rows.
    """
    tagged = (stored.select(*ENRICHED_COLUMNS).withColumn("_rank", F.lit(1))
              .unionByName(batch.select(*ENRICHED_COLUMNS).withColumn("_rank", F.lit(0))))
    w = Window.partitionBy("order_partition", "order_offset").orderBy("_rank")
    return (tagged.withColumn("_n", F.row_number().over(w))
                  .filter(F.col("_n") == 1).drop("_n", "_rank"))


def upsert_enriched_orders(spark: SparkSession, base_dir: str, cut: str = DEFAULT_CUT,
                           table_dir: str | None = None) -> DataFrame:
    """Enrich the records before ``cut``, then all records, merging both into one table.

    Each table state is its own folder; the second merge is applied twice to
    show it changes nothing.
    """
    root = table_dir or new_work_dir(spark, "enriched_table")
    cut_ts = instant(cut)
    orders, products = raw_orders(spark, base_dir), raw_products(spark, base_dir)
    early = enrich_orders_job(spark, orders.filter(F.col("timestamp") < cut_ts),
                              products.filter(F.col("timestamp") < cut_ts),
                              f"{root}/run1", DEFAULT_COUNTRY)
    early.write.mode("overwrite").parquet(f"{root}/v1")
    full = enrich_orders_job(spark, orders, products, f"{root}/run2", DEFAULT_COUNTRY)
    upsert_by_order(spark.read.parquet(f"{root}/v1"), full).write.mode("overwrite").parquet(
        f"{root}/v2")
    upsert_by_order(spark.read.parquet(f"{root}/v2"), full).write.mode("overwrite").parquet(
        f"{root}/v3")
    return spark.read.parquet(f"{root}/v3").select(*ENRICHED_COLUMNS)


def enrich_orders_by_config(spark: SparkSession, base_dir: str,
                            out_root: str | None = None) -> DataFrame:
    """One enrichment per enabled service of ``country_configs``, in a single pass.

    Services differ only in their country and output topics, so the topics
    are read and parsed once: orders and products are matched to services by
    country through a broadcast of the (bounded) configuration table, and one
    as-of join keyed by (country, catalog number) serves every service. Each
    service's filtered and joined outputs go to the topics named in its row.
    A service starting from the latest position sees none of the stored
    records, and disabled services yield nothing.
    """
    root = out_root or new_work_dir(spark, "enrich_by_config")
    configs = spark.read.parquet(table_path(base_dir, "country_configs"))
    services = configs.filter(F.col("enabled") & (F.col("starting_offsets") == "earliest"))
    return enrich_services(spark, raw_orders(spark, base_dir), raw_products(spark, base_dir),
                           services, root)


def enrich_services(spark: SparkSession, orders_raw: DataFrame, products_raw: DataFrame,
                    services: DataFrame, root: str) -> DataFrame:
    """Enrich for every service row (app_id, country and topic names) in one pass."""

    svc = services.select(
        "app_id", "country", "source_topic", "error_topic", "filtered_source_topic",
        "filtered_lookup_topic", "join_topic")
    # The canonical and error topic names of the services (a handful of rows
    # of configuration) decide where the routed orders go.
    pairs = [(r["source_topic"], r["error_topic"])
             for r in svc.select("source_topic", "error_topic").distinct().collect()]
    if not pairs:
        return spark.createDataFrame([], "app_id string, " + ENRICHED_SCHEMA)
    first_topics = Topics(canonical=pairs[0][0], dead_letters=pairs[0][1])
    write_topics(route_orders(orders_raw, first_topics), root, list(pairs[0]))
    canonical = spark.read.parquet(topic_path(root, first_topics.canonical))
    for canon, errors in pairs[1:]:
        write_topics(route_orders(orders_raw, Topics(canonical=canon, dead_letters=errors)),
                     root, [canon, errors])

    filtered = (canonical.join(svc.select("app_id", F.col("country").alias("key_country"),
                                          "filtered_source_topic"), "key_country")
                .withColumn("key", F.col("catalog_number"))
                .withColumn("topic", F.col("filtered_source_topic"))
                .drop("filtered_source_topic"))
    topics = [r["filtered_source_topic"] for r in svc.select("filtered_source_topic").collect()]
    write_topics(filtered, root, topics)

    d = decoded_products(products_raw)
    countries = svc.select(F.col("country").alias("_c"), "app_id", "filtered_lookup_topic")
    matched = d.join(countries, F.col("doc.key.country") == F.col("_c"), "left")
    reason = (F.when(~F.col("decoded"), F.lit("decode"))
               .when(F.col("doc.key.country").isNull(), F.lit("no_country"))
               .when(F.col("_c").isNotNull() & F.col("doc.value").isNull(), F.lit("no_value")))
    message = F.concat(F.lit("unusable product ("), reason, F.lit(") at partition "),
                       F.col("partition").cast("string"), F.lit(" offset "),
                       F.col("offset").cast("string"))
    kept = matched.filter(F.when(reason.isNotNull(), F.raise_error(message))
                          .otherwise(F.col("_c").isNotNull()))
    prod_rows = distinct_records(kept.select(
        F.col("doc.value.catalog_number").alias("key"), "value",
        F.col("filtered_lookup_topic").alias("topic"), "partition", "offset", "timestamp",
        "app_id", *product_fields(), F.col("doc.audit").isNotNull().alias("has_audit")))
    lookups = [r["filtered_lookup_topic"] for r in svc.select("filtered_lookup_topic").collect()]
    write_topics(prod_rows, root, lookups)

    orders = spark.read.parquet(*[topic_path(root, t) for t in topics]).select(
        "app_id", F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"), "timestamp", "key_catalog_number",
        "key_country", "catalog_number", "order_number", "quantity", "sales_date",
        "value_country", "event_name", "source_system").withColumn(
        "_ck", F.struct("app_id", "catalog_number"))
    prods = spark.read.parquet(*[topic_path(root, t) for t in lookups])
    versions = joinable_versions(prods.drop("key", "value"), keep=["app_id"]).withColumn(
        "_ck", F.struct("app_id", "catalog_number")).drop("catalog_number", "app_id")
    joined = as_of_lookup(orders, versions, "_ck", occupied_buckets(orders))
    merged = merge_order_product(joined, keep=["app_id"])
    out = merged.join(svc.select("app_id", F.col("join_topic").alias("topic")), "app_id").select(
        F.col("catalog_number").alias("key"),
        encode_document(enriched_document(merged)).alias("value"), "topic", "app_id",
        *ENRICHED_COLUMNS)
    joins = [r["join_topic"] for r in svc.select("join_topic").collect()]
    write_topics(out, root, joins)
    return spark.read.parquet(*[topic_path(root, t) for t in joins]).select(
        "app_id", *ENRICHED_COLUMNS)

