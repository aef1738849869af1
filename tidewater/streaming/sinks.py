"""Sinks for streaming queries that stay correct across retries and restarts.

File sinks with a checkpoint are exactly once on their own. Queries whose
output changes rows already written (aggregations in update mode, keyed
state) write each micro-batch to its own folder through ``foreachBatch``;
a retried batch rewrites its folder, and readers take the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.offset_ranges import (common_runs, counted_runs, joined_runs, single_ids,
                                               without_repeats)
from tidewater.sources.records import replace_partitions

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing it if the batch is retried."""
    cols = list(partition_by or []) + [BATCH_COL]
    replace_partitions(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path, cols)


def batch_writer(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, partition_by)
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all micro-batches; none if there were none yet."""
    rows = spark.read.schema(f"{schema}, {BATCH_COL} long").parquet(path)
    return rows.drop(BATCH_COL)


def delivered_again(spark: SparkSession, batch: DataFrame, keys: list[str], path: str,
                    batch_id: int) -> DataFrame:
    """Ids (``keys`` and offset) of a micro-batch that an earlier batch had, ``_known``, or
    that it holds more than once, not ``_known``.

    Offsets are kept below ``path`` as runs of consecutive ones, in two folders that take
    turns: a retried batch starts from the runs before it and replaces its own. Only runs are
    compared, and only those that came again are written out as single ids: they are few, so
    that Spark can broadcast them and the records are not shuffled.
    """
    slot = batch_id % 2
    counted = counted_runs(batch, keys)
    counted.write.mode("overwrite").parquet(f"{path}/read{slot}")
    new = spark.read.schema(counted.schema).parquet(f"{path}/read{slot}")
    runs = new.drop("repeated")
    before = (spark.read.schema(runs.schema).parquet(f"{path}/slot{1 - slot}")
              if batch_id else spark.createDataFrame([], runs.schema))
    (joined_runs(before.unionByName(runs), keys).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{path}/slot{slot}"))
    again = common_runs(runs, before, keys).withColumn("_known", F.lit(True)).unionByName(
        new.where("repeated").drop("repeated").withColumn("_known", F.lit(False)))
    (single_ids(again).groupBy(*keys, "offset").agg(F.max("_known").alias("_known"))
     .write.mode("overwrite").parquet(f"{path}/again{slot}"))
    return spark.read.schema(batch.select(*keys, "offset").schema.add("_known", "boolean")).parquet(
        f"{path}/again{slot}")


def first_seen(spark: SparkSession, batch: DataFrame, keys: list[str], path: str,
               batch_id: int) -> DataFrame:
    """One row for each record of a micro-batch whose offset no earlier batch had in the
    partition that ``keys`` name."""
    return without_repeats(batch, delivered_again(spark, batch, keys, path, batch_id))


def run_to_end(writer, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Process everything available now, commit it, and stop; with ``every`` (such as
    "1 minute") keep running with that interval and return the running query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
