"""Record sources and sinks: keyed string records under a declared envelope.

A record is what a topic holds: a string key, a string value (here a JSON
document), the topic, the partition, the offset within it and the producer
timestamp. Dumps are read with this schema declared, nothing inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The identity of a record: a dump may repeat a row with the same partition
# and offset, and such rows are one record.
RECORD_ID = ["partition", "offset"]


def table_path(base_dir: str, name: str) -> str:
    """Location of a named parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_tasks(spark: SparkSession) -> int | None:
    """The session's setting ``tidewater.scan.tasks``; None if it is not set."""
    tasks = spark.conf.get("tidewater.scan.tasks", None)
    return int(tasks) if tasks else None


def read_records(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Read a topic dump stored as parquet under the declared envelope.

    A file written as one large row group is scanned by one task, and every
    JSON parse after it runs there. For such dumps give ``tasks``: the records
    are then dealt out to that many tasks first, at the cost of a shuffle.
    """
    df = spark.read.schema(ENVELOPE).parquet(path)
    return df.repartition(tasks) if tasks else df


def read_records_stream(spark: SparkSession, path: str | DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of record files as an unbounded stream; a streaming DataFrame of
    records, such as that of ``read_kafka_stream``, is taken as it is.

    The file source starts from the earliest file present and records the
    files it has processed in the query checkpoint, so a restarted query
    carries on after the last committed micro-batch.
    """
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic as a stream of envelope rows.

    Needs the Kafka connector on the classpath. Keys and values arrive as
    bytes and are cast to strings, as the string serdes of a topic would.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: rows repeating (partition, offset) are copies.

    Copies are whole-row repeats of one record, so every column a job
    derives from a record is the same on each copy, and a plain distinct
    over the projected columns keeps one of them. That runs as a hash
    aggregate on the grouping keys alone, combined map-side: a record copied
    many times costs one row per task in the shuffle, and no task sorts its
    input. Project to the columns a job needs before calling this, and keep
    ``partition`` and ``offset`` among them.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return df.distinct()


def replace_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` partitioned by ``columns``, replacing the partitions that it has rows for.

    A task keeps up to ten files open, so that it need not sort its rows by partition first.
    """
    df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "10")
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns).parquet(path))


def write_records(df: DataFrame, path: str, mode: str = "append",
                  partition_by: list[str] | None = None) -> None:
    """Store envelope rows as parquet; append keeps what is there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_records_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish key and value to a Kafka topic (needs the Kafka connector)."""
    (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
       .write.format("kafka")
       .option("kafka.bootstrap.servers", servers)
       .option("topic", topic)
       .save())
