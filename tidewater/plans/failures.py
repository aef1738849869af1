"""Jobs over the failure log of the running services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time_columns import utc_date
from tidewater.operators.monitoring import failure_blocks, first_shutdown
from tidewater.sources.records import table_path

BLOCK_COLUMNS = ["app_id", "block", "first_failure_id", "last_failure_id", "first_at",
                 "last_at", "span_ms", "is_burst"]

# DuckDB statements stating the results, over the tables as views.
FAILURE_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT ON (failure_id) * FROM failure_events)
SELECT app_id, exception_class, CAST(failed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS failures, count(DISTINCT thread_name) AS threads,
       count(message) AS with_message, min(failed_at) AS first_at, max(failed_at) AS last_at
FROM f GROUP BY ALL
"""

FAILURE_BLOCKS_SQL = """
WITH f AS (SELECT DISTINCT ON (failure_id) failure_id, app_id, failed_at FROM failure_events),
n AS (SELECT f.*, coalesce(c.max_failures, 5) AS n, coalesce(c.failure_window_ms, 10000) AS w,
             row_number() OVER (PARTITION BY f.app_id ORDER BY failed_at, failure_id) AS rn
      FROM f LEFT JOIN country_configs c USING (app_id)),
b AS (SELECT app_id, (rn - 1) // n + 1 AS block, any_value(n) AS n, any_value(w) AS w,
             count(*) AS size, arg_min(failure_id, rn) AS first_failure_id,
             arg_max(failure_id, rn) AS last_failure_id, min(failed_at) AS first_at,
             max(failed_at) AS last_at
      FROM n GROUP BY app_id, (rn - 1) // n + 1)
SELECT app_id, CAST(block AS BIGINT) AS block, first_failure_id, last_failure_id, first_at, last_at,
       CAST((epoch_us(last_at) - epoch_us(first_at)) // 1000 AS BIGINT) AS span_ms,
       (epoch_us(last_at) - epoch_us(first_at)) <= w * 1000 AS is_burst
FROM b WHERE size = n
"""

BURSTS_SQL = "SELECT * FROM (" + FAILURE_BLOCKS_SQL + ") WHERE is_burst"

SHUTDOWN_TIMES_SQL = """
WITH blocks AS (""" + FAILURE_BLOCKS_SQL + """),
cfg AS (SELECT app_id, max_failures FROM country_configs)
SELECT app_id, arg_min(last_at, block) AS shutdown_at,
       CAST(min(block) * any_value(coalesce(max_failures, 5)) AS BIGINT) AS failures_seen
FROM blocks LEFT JOIN cfg USING (app_id) WHERE is_burst GROUP BY app_id
"""


def failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failure log, one row per failure id (shipped copies dropped)."""
    return spark.read.parquet(table_path(base_dir, "failure_events")).dropDuplicates(
        ["failure_id"])


def failure_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = spark.read.parquet(table_path(base_dir, "country_configs"))
    return cfg.select("app_id", "max_failures", "failure_window_ms")


def failure_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every full block of failures per service, flagged when it is a burst."""
    blocks = failure_blocks(failures(spark, base_dir), failure_rules(spark, base_dir))
    return blocks.select(*BLOCK_COLUMNS)


def shutdown_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each service would have shut itself down, and after how many failures."""
    blocks = failure_blocks(failures(spark, base_dir), failure_rules(spark, base_dir))
    return first_shutdown(blocks)


def failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per service, exception class and UTC day."""
    f = failures(spark, base_dir)
    return f.groupBy("app_id", "exception_class", utc_date("failed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("thread_name").alias("threads"),
        F.count("message").alias("with_message"),
        F.min("failed_at").alias("first_at"), F.max("failed_at").alias("last_at"))


def log_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service: median, 95th and 99th percentile of log delay in ms (rank error < 1%)."""
    f = failures(spark, base_dir)
    delay = F.floor((F.unix_micros("logged_at") - F.unix_micros("failed_at")) / F.lit(1000))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], 10000)
    return f.groupBy("app_id").agg(q.alias("q")).select(
        "app_id", F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p95_ms"), F.col("q")[2].cast("long").alias("p99_ms"))
