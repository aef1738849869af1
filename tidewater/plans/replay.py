"""Replaying dead letters after a contract fix.

Dead letters are re-validated against a corrected contract; those that now
pass go back to the raw topic, key, payload and timestamp unchanged, so that
the live enrichment, run with the same contract, picks them up as new records.

Partition p is replayed as partition -1 - p with the offsets kept. Such an id
never meets one that the topic gives out later, and a record replayed twice
keeps its id, so it counts once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import ORDER, Contract
from tidewater.operators.decoding import decode
from tidewater.operators.validation import violation_count
from tidewater.plans.inputs import checked_orders, raw_orders
from tidewater.session import new_work_dir
from tidewater.sources.records import ENVELOPE, ENVELOPE_COLUMNS, RECORD_ID, distinct_records

# An example fix: quantities written with leading zeros ("05") are accepted.
ZERO_PADDED_QUANTITY = "^0*[1-9][0-9]*$"
ORDER_ACCEPTING_PADDED_QUANTITY = replace(
    ORDER, patterns={**ORDER.patterns, "value.quantity": ZERO_PADDED_QUANTITY})


def replayable(dead: DataFrame, fixed: Contract) -> DataFrame:
    """Dead letters that pass the fixed contract."""
    d = decode(dead, fixed)
    n = violation_count(fixed, F.col("decoded"), F.col("doc"), include_lengths=False)
    return d.filter(n == 0).drop("decoded", "doc")


def replay(spark: SparkSession, raw: DataFrame, fixed: Contract, path: str) -> DataFrame:
    """Append the dead letters of ``raw`` that pass ``fixed`` to the record folder ``path``.

    ``path`` may lie inside the folder that the live enrichment reads, and ``raw`` may
    hold records replayed before. A later replay adds only what is new. Returns all
    records replayed so far.
    """
    spark.createDataFrame([], ENVELOPE).write.mode("ignore").parquet(path)
    earlier = spark.read.schema(ENVELOPE).parquet(path).select(*RECORD_ID)
    dead = distinct_records(checked_orders(raw.filter("partition >= 0")).filter(
        ~F.col("is_valid")).select(*ENVELOPE_COLUMNS))
    sent = replayable(dead, fixed).withColumn("partition", -1 - F.col("partition"))
    sent.join(earlier, RECORD_ID, "left_anti").select(*ENVELOPE_COLUMNS).write.mode(
        "append").parquet(path)
    return spark.read.schema(ENVELOPE).parquet(path)


def replay_dead_letters(spark: SparkSession, base_dir: str,
                        fixed: Contract = ORDER_ACCEPTING_PADDED_QUANTITY,
                        out_dir: str | None = None) -> DataFrame:
    """Replay the stored topic's dead letters that pass ``fixed`` into ``out_dir``."""
    return replay(spark, raw_orders(spark, base_dir), fixed,
                  out_dir or new_work_dir(spark, "replayed_orders"))
