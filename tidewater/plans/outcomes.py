"""What became of each record: order outcomes, and the records behind service failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import PRODUCT
from tidewater.functions.time_columns import utc_date
from tidewater.operators.validation import violation_count
from tidewater.plans.failures import failures
from tidewater.plans.inputs import checked_orders, decoded_products, raw_orders, raw_products
from tidewater.sources.records import distinct_records, table_path

ORDER_TOPIC = "sales.orders.raw"
PRODUCT_TOPIC = "catalog.products.canonical"


def order_outcomes(orders: DataFrame, products: DataFrame, services: DataFrame) -> DataFrame:
    """One row per raw order: partition, offset, timestamp, country and outcome.

    The outcome is the first that holds: 'dead_letter' (breaks the order contract),
    'no_service' (no enabled service keeps its country), 'enriched' (its product was
    registered in that country by the order's time), else 'unmatched'. Dead letters
    have the empty country.

    A product is current from its first registration on, so the join needs one row per
    country and catalog number, not the versions.
    """
    records = distinct_records(checked_orders(orders).select(
        "partition", "offset", "timestamp", "is_valid",
        F.when(F.col("is_valid"), F.col("doc.key.country")).alias("country"),
        F.when(F.col("is_valid"), F.col("doc.value.catalog_number")).alias("catalog_number")))
    served = services.where("enabled").select("country").distinct().withColumn(
        "served", F.lit(True))
    registered = decoded_products(products).select(
        F.col("doc.key.country").alias("country"),
        F.col("doc.value.catalog_number").alias("catalog_number"), "timestamp").groupBy(
        "country", "catalog_number").agg(F.min("timestamp").alias("registered_at"))
    outcome = (F.when(~F.col("is_valid"), "dead_letter").when(F.col("served").isNull(), "no_service")
               .when(F.col("registered_at") <= F.col("timestamp"), "enriched")
               .otherwise("unmatched"))
    return (records.join(served, "country", "left")
            .join(registered, ["country", "catalog_number"], "left")
            .select("partition", "offset", "timestamp",
                    F.coalesce("country", F.lit("")).alias("country"), outcome.alias("outcome")))


def order_outcomes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders counted by day, country and outcome; the counts add up to all records."""
    services = spark.read.parquet(table_path(base_dir, "country_configs"))
    rows = order_outcomes(raw_orders(spark, base_dir), raw_products(spark, base_dir), services)
    return rows.groupBy(utc_date("timestamp").alias("day"), "country", "outcome").agg(
        F.count(F.lit(1)).alias("records"))


def trace_failures(failed: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The records that services were processing when they failed, one row each.

    ``failed`` has one row per failure; those without a record's position are left out.
    Only records named by a failure are parsed.
    """
    place = ["topic", "partition", "offset"]
    named = failed.dropna(subset=place).groupBy(*place).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("app_id").alias("services"),
        F.min("failed_at").alias("first_failed_at"), F.max("failed_at").alias("last_failed_at"))

    def found(records: DataFrame, topic: str) -> DataFrame:
        wanted = named.where(F.col("topic") == topic).select("partition", "offset")
        return records.drop("topic").join(wanted, ["partition", "offset"], "left_semi")

    checked = checked_orders(found(orders, ORDER_TOPIC)).select(
        F.lit(ORDER_TOPIC).alias("topic"), "partition", "offset", "value", "is_valid")
    broken = violation_count(PRODUCT, F.col("decoded"), F.col("doc"), include_lengths=True)
    listed = decoded_products(found(products, PRODUCT_TOPIC)).select(
        F.lit(PRODUCT_TOPIC).alias("topic"), "partition", "offset", "value",
        (broken == 0).alias("is_valid"))
    status = (F.when(F.col("is_valid").isNull(), "missing").when(F.col("is_valid"), "valid")
              .otherwise("invalid"))
    return (named.join(distinct_records(checked.unionByName(listed)), place, "left")
            .select(*place, "failures", "services", "first_failed_at", "last_failed_at",
                    status.alias("record_status"), "value"))


def trace_failures_to_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records named by the failure log, with their failures and whether they are valid."""
    return trace_failures(failures(spark, base_dir), raw_orders(spark, base_dir),
                          raw_products(spark, base_dir))
