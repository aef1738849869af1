"""A stored table of enriched orders that late product registrations correct in place.

A late version changes only orders of its catalog number, and only those from its time up
to the next version's. These are found from the validity intervals and enriched again; the
days that no such interval touches are not read. The table below ``root`` consists of

* ``orders``: valid orders of the country by day, as the join needs them;
* ``versions``: the product versions that have been applied;
* ``enriched``: rows by run and day. Run 0 holds every enriched order, each later run the
  orders that one delivery of late versions changed. The latest run of an order counts.

Runs are only ever added, so a failed correction leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time_columns import utc_date
from tidewater.operators.lookup import as_of_lookup, interval_pieces
from tidewater.plans.enrichment import (ENRICHED_COLUMNS, ENRICHED_SCHEMA, country_orders,
                                        joinable_versions, merge_order_product)
from tidewater.plans.inputs import checked_orders
from tidewater.plans.products import DEFAULT_COUNTRY, product_versions
from tidewater.plans.reconciliation import ORDER_KEY

ORDERS = ("order_partition int, order_offset long, timestamp timestamp, key_catalog_number string, "
          "key_country string, catalog_number string, order_number string, quantity string, "
          "sales_date string, value_country string, event_name string, source_system string, "
          "day date")
CHANGE = "action string, old_registration_id string, run long, day date"


def _enriched(orders: DataFrame, versions: DataFrame, days: list[int]) -> DataFrame:
    return merge_order_product(as_of_lookup(orders.drop("day"), versions, "catalog_number", days),
                               keep=["version_partition", "version_offset"])


def _add_run(rows: DataFrame, root: str, run: int) -> None:
    (rows.select(*ENRICHED_COLUMNS, "action", "old_registration_id", F.lit(run).alias("run"),
                 utc_date("timestamp").alias("day"))
     .write.mode("append").partitionBy("run", "day").parquet(f"{root}/enriched"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{ENRICHED_SCHEMA}, {CHANGE}").parquet(f"{root}/enriched")


def _days(rows: DataFrame) -> list[int]:
    """Days since 1970 of the day folders that hold rows."""
    return sorted(r[0] for r in rows.select(F.unix_date("day")).distinct().collect())


def build_table(spark: SparkSession, orders: DataFrame, products: DataFrame, root: str,
                country: str = DEFAULT_COUNTRY) -> None:
    """Enrich the raw ``orders`` with the raw ``products`` and store the table below ``root``,
    which must be a new folder."""
    (country_orders(checked_orders(orders), country).withColumn("day", utc_date("timestamp"))
     .write.partitionBy("day").parquet(f"{root}/orders"))
    joinable_versions(product_versions(spark, "", country, products)).write.parquet(
        f"{root}/versions")
    stored = spark.read.schema(ORDERS).parquet(f"{root}/orders")
    rows = _enriched(stored, spark.read.parquet(f"{root}/versions"), _days(stored))
    _add_run(rows.withColumn("action", F.lit("insert")).withColumn(
        "old_registration_id", F.lit(None).cast("string")), root, 0)


def read_table(spark: SparkSession, root: str, days: list[int] | None = None) -> DataFrame:
    """The enriched orders as last corrected, of all days or of some."""
    rows = _runs(spark, root)
    if days is not None:
        rows = rows.where(F.unix_date("day").isin(days))
    return (rows.groupBy(*ORDER_KEY).agg(F.max_by(F.struct(*ENRICHED_COLUMNS), "run").alias("r"))
            .select("r.*"))


def apply_late_products(spark: SparkSession, late: DataFrame, root: str,
                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Correct the table to what it would be with the raw product records ``late``.

    Returns one row per order that changed: its key, ``action`` ('insert' if it had no row,
    else 'update') and the registration ids before and after. Records that were applied
    before change nothing.
    """
    versions = spark.read.parquet(f"{root}/versions")
    new = joinable_versions(product_versions(spark, "", country, late)).join(
        versions, ["partition", "offset"], "left_anti").select(*versions.columns).persist()
    run = 1 + (_runs(spark, root).agg(F.max("run")).first()[0] or 0)
    try:
        touched = versions.unionByName(new).join(
            new.select("catalog_number").distinct(), "catalog_number", "left_semi")
        orders = spark.read.schema(ORDERS).parquet(f"{root}/orders")
        ids = new.select(F.col("partition").alias("version_partition"),
                         F.col("offset").alias("version_offset"))
        # Days on which a late version is the current one of its catalog number.
        pieces = interval_pieces(touched, "catalog_number", _days(orders)).join(
            new.select("partition", "offset"), ["partition", "offset"], "left_semi")
        days = sorted(r[0] for r in pieces.select("_bucket").distinct().collect())
        rows = _enriched(orders.where(F.unix_date("day").isin(days)), touched, days).join(
            ids, ["version_partition", "version_offset"], "left_semi").select(*ENRICHED_COLUMNS)
        before = read_table(spark, root, days).select(*ORDER_KEY,
                                                      F.struct(*ENRICHED_COLUMNS).alias("old"))
        changed = rows.join(before, ORDER_KEY, "left").where(
            ~F.struct(*ENRICHED_COLUMNS).eqNullSafe(F.col("old")))
        _add_run(changed.withColumn("action", F.when(F.col("old").isNull(), "insert")
                                    .otherwise("update"))
                 .withColumn("old_registration_id", F.col("old.registration_id")), root, run)
        new.write.mode("append").parquet(f"{root}/versions")
    finally:
        new.unpersist()
    return _runs(spark, root).where(F.col("run") == run).select(
        *ORDER_KEY, "action", "old_registration_id",
        F.col("registration_id").alias("new_registration_id"))
