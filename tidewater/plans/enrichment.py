"""The order enrichment: validate, route, filter, re-key and join to products.

Orders are checked against the order contract; invalid ones become dead
letters with their payload unchanged. Valid orders of one country are joined
to the product version of the same catalog number that was current at the
order's time, and each pair is merged into one enriched record whose audit
fields record the lineage of both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import CATALOG_NUMBER_PATTERN
from tidewater.functions.quantities import fitting_long, whole_number
from tidewater.functions.time_columns import utc_date
from tidewater.operators.lookup import as_of_lookup, latest_lookup, occupied_buckets
from tidewater.operators.tables import latest_by_key
from tidewater.operators.validation import whole_match
from tidewater.plans.inputs import checked_orders, order_fields, raw_orders, raw_products
from tidewater.plans.products import DEFAULT_COUNTRY, product_versions
from tidewater.sources.records import distinct_records

ENRICHED_COLUMNS = [
    "order_partition", "order_offset", "timestamp", "catalog_number", "country",
    "order_number", "quantity", "sales_date", "value_country", "is_selling", "model",
    "product_id", "registration_id", "registration_number", "selling_status_date",
    "event_name", "source_system",
]

ENRICHED_SCHEMA = (
    "order_partition int, order_offset bigint, timestamp timestamp, catalog_number string, "
    "country string, order_number string, quantity string, sales_date string, "
    "value_country string, is_selling boolean, model string, product_id string, "
    "registration_id string, registration_number string, selling_status_date string, "
    "event_name string, source_system string")

# Product columns carried through the join, renamed so they cannot clash.
PRODUCT_PAYLOAD = ["is_selling", "model", "product_id", "registration_id",
                   "registration_number", "selling_status_date"]


def country_orders(checked: DataFrame, country: str) -> DataFrame:
    """Valid orders of one country, one row per record, with flat order fields."""
    kept = checked.filter(F.col("is_valid") & (F.col("doc.key.country") == F.lit(country)))
    flat = kept.select(F.col("partition").alias("order_partition"),
                       F.col("offset").alias("order_offset"), "timestamp", *order_fields())
    return flat.dropDuplicates(["order_partition", "order_offset"])


def joinable_versions(versions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Product versions that can match a valid order, with prefixed payload.

    Valid orders have five-digit catalog numbers, so other versions can never
    match and are dropped before the join.
    """
    v = versions.filter(whole_match(F.col("catalog_number"), CATALOG_NUMBER_PATTERN))
    return v.select(
        "catalog_number", "timestamp", "partition", "offset",
        *[F.col(c).alias("p_" + c) for c in PRODUCT_PAYLOAD],
        F.col("event_name").alias("p_event_name"),
        F.col("source_system").alias("p_source_system"),
        F.col("has_audit").alias("p_has_audit"), *(keep or []))


def lineage(order_field: str, product_field: str) -> F.Column:
    """Order text, '+', product text; a null product field is written 'null'.

    A matched version without an audit object stops the job.
    """
    merged = F.concat(F.col(order_field), F.lit("+"),
                      F.coalesce(F.col(product_field), F.lit("null")))
    message = F.concat(F.lit("product without audit at partition "),
                       F.col("version_partition").cast("string"), F.lit(" offset "),
                       F.col("version_offset").cast("string"))
    return F.when(~F.col("p_has_audit"), F.raise_error(message)).otherwise(merged)


def merge_order_product(pairs: DataFrame, keep: list | None = None) -> DataFrame:
    """The merged record of each (order, product version) pair, as flat columns.

    ``keep`` adds further columns of the pairs (such as the version's id).
    """
    return pairs.select(
        "order_partition", "order_offset", "timestamp", "catalog_number",
        F.col("key_country").alias("country"), "order_number", "quantity", "sales_date",
        "value_country", *[F.col("p_" + c).alias(c) for c in PRODUCT_PAYLOAD],
        lineage("event_name", "p_event_name").alias("event_name"),
        lineage("source_system", "p_source_system").alias("source_system"),
        *(keep or []))


def as_of_pairs(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                how: str = "inner") -> DataFrame:
    """Valid orders of a country with the product version current at their time."""
    raw = raw_orders(spark, base_dir)
    orders = country_orders(checked_orders(raw), country)
    versions = joinable_versions(product_versions(spark, base_dir, country))
    # From all records, so that finding the days parses no message.
    return as_of_lookup(orders, versions, "catalog_number", occupied_buckets(raw), how=how)


def latest_pairs(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                 how: str = "inner") -> DataFrame:
    """Valid orders of a country with the latest product version, whatever the time."""
    orders = country_orders(checked_orders(raw_orders(spark, base_dir)), country)
    versions = joinable_versions(product_versions(spark, base_dir, country)).drop("timestamp")
    latest = latest_by_key(versions, "catalog_number").withColumnRenamed(
        "partition", "version_partition").withColumnRenamed("offset", "version_offset")
    return latest_lookup(orders, latest, "catalog_number", how=how)


def _pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select("order_partition", "order_offset", "catalog_number",
                        F.col("version_partition").alias("product_partition"),
                        F.col("version_offset").alias("product_offset"))


def join_as_of(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each order with the product version current when it happened."""
    return _pair_ids(as_of_pairs(spark, base_dir, country))


def join_latest(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each order with the latest product version of its catalog number."""
    return _pair_ids(latest_pairs(spark, base_dir, country))


def enriched_rows(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The enriched orders, computed without writing any output."""
    return merge_order_product(as_of_pairs(spark, base_dir, country))


def merge_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged records of each order with the latest version of its product."""
    return merge_order_product(latest_pairs(spark, base_dir, DEFAULT_COUNTRY))


def unmatched_orders(spark: SparkSession, base_dir: str,
                     country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Orders the enrichment drops: no version yet, or none registered at all."""
    pairs = as_of_pairs(spark, base_dir, country, how="left")
    missing = pairs.filter(F.col("version_offset").isNull()).select(
        "order_partition", "order_offset", "catalog_number")
    registered = (joinable_versions(product_versions(spark, base_dir, country))
                  .select("catalog_number").distinct().withColumn("_known", F.lit(True)))
    out = latest_lookup(missing, registered, "catalog_number", how="left")
    return out.select("order_partition", "order_offset", "catalog_number",
                      F.when(F.col("_known"), F.lit("registered_later"))
                       .otherwise(F.lit("not_registered")).alias("reason"))


def order_product_coverage(spark: SparkSession, base_dir: str,
                           country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per catalog number: orders, how many found a current version, and their quantity."""
    pairs = as_of_pairs(spark, base_dir, country, how="left")
    matched = F.col("version_offset").isNotNull()
    qty = whole_number("quantity")
    return pairs.groupBy("catalog_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(matched, F.lit(1))).alias("matched"),
        F.count(F.when(~matched, F.lit(1))).alias("unmatched"),
        F.coalesce(fitting_long(F.sum(F.when(matched, qty))), F.lit(0)).alias("quantity_matched"))


def asof_latest_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders a backfill against the final product table would enrich differently."""
    country = DEFAULT_COUNTRY
    as_of = as_of_pairs(spark, base_dir, country, how="left").select(
        "order_partition", "order_offset", "catalog_number",
        F.col("version_partition").alias("asof_partition"),
        F.col("version_offset").alias("asof_offset"))
    versions = joinable_versions(product_versions(spark, base_dir, country)).drop("timestamp")
    latest = latest_by_key(versions.select("catalog_number", "partition", "offset"),
                           "catalog_number").select(
        "catalog_number", F.col("partition").alias("latest_partition"),
        F.col("offset").alias("latest_offset"))
    both = latest_lookup(as_of, latest, "catalog_number", how="left")
    same = (F.col("asof_partition").eqNullSafe(F.col("latest_partition"))
            & F.col("asof_offset").eqNullSafe(F.col("latest_offset")))
    return both.filter(~same).select(
        "order_partition", "order_offset", "catalog_number", "asof_partition", "asof_offset",
        "latest_partition", "latest_offset")


def orders_for_unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders whose matched version was marked as not selling."""
    pairs = as_of_pairs(spark, base_dir, DEFAULT_COUNTRY)
    return pairs.filter(F.col("p_is_selling") == F.lit(False)).select(
        "order_partition", "order_offset", "catalog_number",
        F.col("p_registration_id").alias("registration_id"), "quantity")


def quantity_by_model_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered quantity per product model and day over the enriched orders."""
    rows = enriched_rows(spark, base_dir, DEFAULT_COUNTRY)
    return rows.groupBy(utc_date("timestamp").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("orders"),
        fitting_long(F.sum(whole_number("quantity"))).alias("quantity"))


def audit_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined audit fields of each enriched order."""
    return enriched_rows(spark, base_dir, DEFAULT_COUNTRY).select(
        "order_partition", "order_offset", "event_name", "source_system")
