"""Correcting a stored table of enriched orders to what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.enrichment import ENRICHED_COLUMNS

ORDER_KEY = ["order_partition", "order_offset"]


def corrections(stored: DataFrame, correct: DataFrame) -> DataFrame:
    """One row per order that differs: the key, ``action`` ('insert', 'delete' or 'update')
    and both rows, ``live`` and ``correct``, as structs; a missing row is null.

    Nulls equal each other. Each side holds an order at most once.
    """
    row = F.struct(*ENRICHED_COLUMNS)
    both = stored.select(*ORDER_KEY, row.alias("live")).join(
        correct.select(*ORDER_KEY, row.alias("correct")), ORDER_KEY, "full")
    action = (F.when(F.col("live").isNull(), "insert").when(F.col("correct").isNull(), "delete")
              .otherwise("update"))
    return both.where(~F.col("live").eqNullSafe(F.col("correct"))).select(
        *ORDER_KEY, action.alias("action"), "live", "correct")


def corrected(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """``stored`` with the corrections applied; all other rows stay as they are."""
    return (stored.select(*ENRICHED_COLUMNS).join(fixes, ORDER_KEY, "left_anti")
            .unionByName(fixes.where("correct is not null").select("correct.*")))


def correct_table(spark: SparkSession, live: DataFrame, correct: DataFrame,
                  root: str) -> DataFrame:
    """Store ``live`` below ``root``, correct it to ``correct`` and list the corrections.

    The stored rows are in ``live``, the corrections in ``corrections`` and the corrected
    table in ``corrected``; each is written once, so that a failed run can start again.
    """
    live.write.mode("overwrite").parquet(f"{root}/live")
    stored = spark.read.parquet(f"{root}/live")
    corrections(stored, correct).write.mode("overwrite").parquet(f"{root}/corrections")
    fixes = spark.read.parquet(f"{root}/corrections")
    corrected(stored, fixes).write.mode("overwrite").parquet(f"{root}/corrected")
    return fixes.select(*ORDER_KEY, "action",
                        F.col("live.registration_id").alias("live_registration_id"),
                        F.col("correct.registration_id").alias("correct_registration_id"))
