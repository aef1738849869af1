"""Jobs that read, route, filter, re-key and store raw order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.routing import filter_country, split
from tidewater.plans.inputs import checked_orders, raw_orders
from tidewater.plans.products import DEFAULT_COUNTRY
from tidewater.session import new_work_dir
from tidewater.sources.records import ENVELOPE, ENVELOPE_COLUMNS, distinct_records

# DuckDB statement stating the result, over the tables as views.
SOURCE_RECORDS_SQL = """
SELECT DISTINCT ON (partition, "offset") key, value, topic, partition, "offset", "timestamp"
FROM order_records
"""

BRANCH_CANONICAL = "canonical"
BRANCH_DEAD_LETTER = "dead_letter"


def source_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order topic under the declared envelope, one row per record."""
    return distinct_records(raw_orders(spark, base_dir))


def routed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record labelled canonical or dead_letter, envelope unchanged."""
    c = checked_orders(raw_orders(spark, base_dir))
    labelled = split(c, [(BRANCH_CANONICAL, F.col("is_valid"))], default=BRANCH_DEAD_LETTER)
    return distinct_records(labelled.select("partition", "offset", "key", "value",
                                            "timestamp", "branch"))


def write_routed(df: DataFrame, root: str) -> None:
    """Both outputs in one pass: ``<root>/branch=canonical`` and ``branch=dead_letter``."""
    df.write.mode("overwrite").partitionBy("branch").parquet(root)


def route_raw_orders(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Split the raw topic into canonical orders and dead letters; write both."""
    root = out_root or new_work_dir(spark, "routed_orders")
    write_routed(routed_orders(spark, base_dir), root)
    return read_branches(spark, root)


def read_branches(spark: SparkSession, root: str) -> DataFrame:
    """Both outputs with their label; an output without rows has no folder."""
    return spark.read.schema("partition int, offset bigint, key string, value string, "
                             "timestamp timestamp, branch string").parquet(root)


def dead_letters(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Store rejected orders exactly as received, and read the dead-letter output back."""
    root = out_root or new_work_dir(spark, "dead_letters")
    write_routed(routed_orders(spark, base_dir), root)
    return read_branches(spark, root).where(F.col("branch") == BRANCH_DEAD_LETTER).select(
        "key", "value", "partition", "offset", "timestamp")


def filter_orders(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Valid orders whose key country equals ``country`` exactly."""
    c = checked_orders(raw_orders(spark, base_dir))
    kept = filter_country(c.filter(F.col("is_valid")), country)
    return distinct_records(kept.select("partition", "offset"))


def rekey_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders re-keyed by the payload catalog number, payload unchanged."""
    c = checked_orders(raw_orders(spark, base_dir)).filter(F.col("is_valid"))
    return distinct_records(c.select("partition", "offset", F.col("key").alias("old_key"),
                                     F.col("doc.value.catalog_number").alias("new_key"), "value"))


def publish_filtered_orders(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                            out_dir: str | None = None) -> DataFrame:
    """Write the country's valid orders re-keyed by catalog number, payload unchanged."""
    c = checked_orders(raw_orders(spark, base_dir))
    kept = c.filter(F.col("is_valid") & (F.col("doc.key.country") == F.lit(country)))
    out = distinct_records(kept.select("partition", "offset", "timestamp", "value",
                                       F.col("doc.value.catalog_number").alias("new_key")))
    path = out_dir or new_work_dir(spark, "filtered_orders")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_canonical_by_country(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Store canonical orders in folders by key country, exactly as given.

    The folder column is a copy of the country, and the country itself stays
    in the files: folder names cannot hold every string (an empty one
    becomes a default folder), while the data column keeps it byte for byte.
    Reading one country is a filter on the folder column, pruned to its
    folder.
    """
    path = out_dir or new_work_dir(spark, "canonical_by_country")
    c = checked_orders(raw_orders(spark, base_dir)).filter(F.col("is_valid"))
    rows = distinct_records(c.select("partition", "offset",
                                     F.col("doc.key.country").alias("country"),
                                     "key", "value", "timestamp"))
    # All rows of a country in few files; large countries are split by size.
    (rows.withColumn("country_dir", F.col("country")).hint("rebalance", "country_dir")
         .write.mode("overwrite").partitionBy("country_dir").parquet(path))
    return read_country(spark, path)


def read_country(spark: SparkSession, path: str, country: str | None = None) -> DataFrame:
    """Canonical orders of one country (or all), reading only the needed folders."""
    schema = ("partition int, offset bigint, country string, key string, value string, "
              "timestamp timestamp, country_dir string")
    df = spark.read.schema(schema).parquet(path)
    if country is not None:
        # The folder of the empty country reads as null.
        df = df.filter(F.col("country_dir").eqNullSafe(F.lit(country or None))
                       & (F.col("country") == F.lit(country)))
    return df.drop("country_dir")


def sink_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record to a dataset, write the same batch again, read it back.

    The sink keys each write by a batch id and replaces that batch's folder
    on a repeat, so appending the same batch twice doubles nothing.
    """
    path = out_dir or new_work_dir(spark, "records_sink")
    records = source_records(spark, base_dir)
    for _ in range(2):
        append_batch(records, path, batch_id=0)
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent append: rows of one batch go to their own folder, replaced on retry."""
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))
