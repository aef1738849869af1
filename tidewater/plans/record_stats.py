"""Topic health: copies, lateness, partition summaries, rates and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.quantities import fitting_long, whole_number
from tidewater.functions.time_columns import floor_to, utc_date
from tidewater.operators.ordering import number_slice, running_extreme
from tidewater.plans.inputs import checked_orders, raw_orders
from tidewater.sources.records import distinct_records

COPY_KEY = ["key", "value", "timestamp"]

# DuckDB statements stating the results, over the tables as views.
PARTITION_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM order_records)
SELECT partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM r GROUP BY partition
"""

FIRST_COPIES_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
           FROM order_records),
g AS (SELECT *, row_number() OVER (PARTITION BY key, value, "timestamp"
                                   ORDER BY partition, "offset") AS rn FROM r)
SELECT partition, "offset", key, value, "timestamp" FROM g WHERE rn = 1
"""

LATER_COPIES_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
           FROM order_records),
g AS (SELECT *, row_number() OVER w AS rn, first_value(partition) OVER w AS first_partition,
             first_value("offset") OVER w AS first_offset
      FROM r WINDOW w AS (PARTITION BY key, value, "timestamp" ORDER BY partition, "offset"))
SELECT partition, "offset", first_partition, first_offset FROM g WHERE rn > 1
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp"
           FROM order_records),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r)
SELECT partition, "offset", "timestamp",
       CAST(floor((epoch_us(prev_max) - epoch_us("timestamp")) / 1000) AS BIGINT) AS behind_ms
FROM m WHERE epoch_us(prev_max) - epoch_us("timestamp") > CAST(3600 AS BIGINT) * 1000000
"""


def _first_copies(records: DataFrame) -> DataFrame:
    """Per group of copies (equal key, value and timestamp; nulls equal): the first record.

    A hash aggregate with a map-side step: however many copies a group has,
    each task sends one row for it to the shuffle.
    """
    return records.groupBy(*COPY_KEY).agg(
        F.min(F.struct("partition", "offset")).alias("_first"), F.count("*").alias("_copies"))


def dedupe_raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first copy of each redelivered record, and every record without copies."""
    records = distinct_records(raw_orders(spark, base_dir).select(
        "partition", "offset", *COPY_KEY))
    first = _first_copies(records)
    return first.select(F.col("_first.partition").alias("partition"),
                        F.col("_first.offset").alias("offset"), *COPY_KEY)


def duplicate_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redelivered records that are not the first of their group, with the first."""
    records = distinct_records(raw_orders(spark, base_dir).select(
        "partition", "offset", *COPY_KEY))
    digest = F.xxhash64(*[F.struct(c) for c in COPY_KEY])
    first = _first_copies(records).where("_copies > 1").withColumn("_digest", digest)
    records = records.withColumn("_digest", digest)
    # Joined on a digest, confirmed on the whole text.
    cond = [records[c].eqNullSafe(first[c]) for c in COPY_KEY]
    joined = records.join(first, [records["_digest"] == first["_digest"], *cond])
    later = joined.filter((F.col("partition") != F.col("_first.partition"))
                          | (F.col("offset") != F.col("_first.offset")))
    return later.select("partition", "offset",
                        F.col("_first.partition").alias("first_partition"),
                        F.col("_first.offset").alias("first_offset"))


def partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: records, offset and time ranges, null keys and values."""
    records = distinct_records(raw_orders(spark, base_dir).select(
        "partition", "offset", "timestamp", F.col("key").isNull().alias("nk"),
        F.col("value").isNull().alias("nv")))
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("nk"), F.lit(1))).alias("null_keys"),
        F.count(F.when(F.col("nv"), F.lit(1))).alias("null_values"))


def out_of_order_records(spark: SparkSession, base_dir: str,
                         lateness_seconds: int = 3600) -> DataFrame:
    """Records whose timestamp is more than ``lateness`` behind earlier arrivals.

    The running maximum is taken per topic partition in offset order, with a
    running extreme over offset ranges of a million, so one busy topic
    partition is not sorted in a single task.
    """
    records = distinct_records(raw_orders(spark, base_dir).select(
        "partition", "offset", "timestamp"))
    with_max = running_extreme(records, "partition", ["offset"], "timestamp", "_prev_max",
                               number_slice("offset"), inclusive=False)
    behind = F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col("timestamp"))
    late = with_max.filter(behind > F.lit(lateness_seconds * 1_000_000))
    return late.select("partition", "offset", "timestamp",
                       F.floor(behind / F.lit(1000)).cast("long").alias("behind_ms"))


def _valid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    c = checked_orders(raw_orders(spark, base_dir)).filter(F.col("is_valid"))
    return distinct_records(c.select(
        "partition", "offset", "timestamp", F.col("doc.key.country").alias("country"),
        F.col("doc.value.catalog_number").alias("catalog_number"),
        F.col("doc.value.order_number").alias("order_number"),
        whole_number("doc.value.quantity").alias("quantity")))


def dead_letter_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: records, dead letters and their share."""
    c = checked_orders(raw_orders(spark, base_dir))
    records = distinct_records(c.select("partition", "offset", "timestamp", "is_valid"))
    return hourly_rates(records)


def hourly_rates(records: DataFrame) -> DataFrame:
    hourly = records.groupBy(floor_to("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("dead_letters"))
    return hourly.withColumn("rate", F.col("dead_letters") / F.col("records"))


def order_totals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and key country: records, distinct order numbers, quantity."""
    v = _valid_orders(spark, base_dir)
    return v.groupBy(utc_date("timestamp").alias("day"), "country").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("order_number").alias("orders"),
        fitting_long(F.sum("quantity")).alias("quantity"))


def approx_distinct_orders_daily(spark: SparkSession, base_dir: str,
                                 lg_config_k: int = 14) -> DataFrame:
    """Per day and key country: distinct order numbers estimated with an HLL sketch.

    Each task keeps one bounded sketch per group (2^lg_config_k slots at
    most), merged after the shuffle, so memory does not grow with the number
    of orders. The sketch stores exact hashes while a group is small and
    switches to HyperLogLog registers only when it is large, so small days
    are not hit by register collisions; at lg_config_k 14 the relative error
    of large groups is under 1%.
    """
    v = _valid_orders(spark, base_dir)
    sketch = F.hll_sketch_agg("order_number", lg_config_k)
    return v.groupBy(utc_date("timestamp").alias("day"), "country").agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("est_orders"))


def order_quantity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key country: median, 90th and 99th percentile of quantity (rank error < 1%)."""
    v = _valid_orders(spark, base_dir)
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], 10000)
    return v.groupBy("country").agg(q.alias("q")).select(
        "country", F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def hot_catalog_numbers(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The catalog numbers with the most valid orders, with their share.

    The share's total is a window over the per-number counts, which hold at
    most one row per five-digit catalog number (100,000) after the map-side
    combined aggregation, never the orders themselves.
    """
    v = _valid_orders(spark, base_dir)
    counts = v.groupBy("catalog_number").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    ranked = counts.withColumn("share", F.col("records") / total)
    top_rows = ranked.orderBy(F.col("records").desc(), F.col("catalog_number").asc()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("catalog_number").asc())
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "catalog_number",
                           "records", "share")


def approx_hot_catalog_numbers(spark: SparkSession, base_dir: str,
                               min_share: float = 0.01) -> DataFrame:
    """Catalog numbers holding at least ``min_share`` of valid orders, in one pass.

    Counts per catalog number are combined map-side (one row per number per
    task), so even a number holding a third of all orders costs one row per
    task in the shuffle; the threshold is applied to the global total, a
    window over at most one row per five-digit catalog number.
    """
    v = _valid_orders(spark, base_dir)
    counts = v.groupBy("catalog_number").agg(F.count(F.lit(1)).alias("est_records"))
    total = F.sum("est_records").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
                  .filter(F.col("est_records") >= F.col("_total") * F.lit(min_share))
                  .select("catalog_number", "est_records"))
