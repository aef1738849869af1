"""Sets of offsets as runs of consecutive ones: a compact account of what was read.

A run is a row with the columns that name a partition (``keys``), ``first_offset`` and
``last_offset``, both inclusive. Runs of one partition neither overlap nor touch, so their
number grows with the gaps between the offsets, not with the offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets that one task handles together. A partition with more is spread over tasks.
BLOCK = 1_000_000


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK).cast("long")


def joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs that overlap or touch become one."""
    order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    before = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_offset") > before + 1, F.lit(True)).cast("int")
    return (runs.select(*keys, "first_offset", "last_offset").withColumn("_apart", apart)
            .withColumn("_run", F.sum("_apart").over(order)).groupBy(*keys, "_run")
            .agg(F.min("first_offset").alias("first_offset"),
                 F.max("last_offset").alias("last_offset")).drop("_run"))


def counted_runs(records: DataFrame, keys: list[str]) -> DataFrame:
    """Runs within blocks of the offsets in ``records``, which come in any order; those that
    ``records`` hold more than once have runs of their own, marked ``repeated``.

    The ids are shuffled once: blocks stay together for counting and for numbering.
    """
    block = [*keys, "_block"]
    ids = (records.select(*keys, "offset", _block("offset").alias("_block")).repartition(*block)
           .groupBy(*block, "offset").agg((F.count(F.lit(1)) > 1).alias("repeated")))
    place = F.row_number().over(Window.partitionBy(*block, "repeated").orderBy("offset"))
    return (ids.withColumn("_run", F.col("offset") - place).groupBy(*block, "repeated", "_run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .drop("_block", "_run"))


def offset_runs(records: DataFrame, keys: list[str]) -> DataFrame:
    """The runs of the offsets in ``records``, which may repeat and come in any order."""
    return joined_runs(counted_runs(records, keys), keys)


def common_runs(runs: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The offsets that lie both in ``runs`` and in ``others``, as runs. Neither side may
    overlap itself."""
    both = runs.select(*keys, "first_offset", "last_offset").unionByName(
        others.select(*keys, "first_offset", "last_offset"))
    edges = (both.select(*keys, F.col("first_offset").alias("first_offset"), F.lit(1).alias("_open"))
             .unionByName(both.select(*keys, (F.col("last_offset") + 1).alias("first_offset"),
                                      F.lit(-1).alias("_open")))
             .groupBy(*keys, "first_offset").agg(F.sum("_open").alias("_open")))
    order = Window.partitionBy(*keys).orderBy("first_offset")
    return (edges.withColumn("_depth", F.sum("_open").over(order))
            .withColumn("last_offset", F.lead("first_offset").over(order) - 1)
            .where("_depth = 2").select(*keys, "first_offset", "last_offset"))


def inside_runs(ids: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``ids`` (``keys`` and ``offset``) whose offset lies in one of ``runs``.

    In each block of offsets that the ids touch, ids and starts of runs are sorted together:
    an id lies in a run if the last run that starts up to it also ends at or after it. Runs
    may be many, as late records leave gaps.
    """
    blocks = ids.withColumn("_block", _block("offset"))
    starts = blocks.select(*keys, "_block").distinct().join(runs, keys).where(
        (F.col("_block") >= _block("first_offset")) & (F.col("_block") <= _block("last_offset")))
    order = Window.partitionBy(*keys, "_block").orderBy("offset")
    both = blocks.unionByName(
        starts.select(*keys, "_block", F.col("first_offset").alias("offset"),
                      F.col("last_offset").alias("_end")), allowMissingColumns=True)
    # Rows of equal offset are in one another's frame.
    reached = F.max("_end").over(order.rangeBetween(Window.unboundedPreceding, 0))
    return both.withColumn("_reached", reached).where(
        F.col("_end").isNull() & (F.col("_reached") >= F.col("offset"))).select(*ids.columns)


def outside_runs(records: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``records`` whose offset lies in none of ``runs``."""
    ids = [*keys, "offset"]
    return records.join(inside_runs(records.select(*ids), runs, keys), ids, "left_anti")


def single_ids(runs: DataFrame) -> DataFrame:
    """One row with its ``offset`` for each offset of the runs."""
    return runs.withColumn("offset", F.explode(F.sequence("first_offset", "last_offset"))).drop(
        "first_offset", "last_offset")


def without_repeats(rows: DataFrame, again: DataFrame,
                    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``derive(rows)`` without rows of known ids, and with one row for each other id of
    ``again``. ``derive`` works row by row and keeps the ids.

    All but the few repeated rows pass ``derive`` once, before the join: in one piece of
    generated code with the join above it, a JSON parse runs much slower.
    """
    ids = [c for c in again.columns if c != "_known"]
    derived = derive(rows)
    once = derived.join(again, ids, "left").where(F.col("_known").isNull()).select(*derived.columns)
    twice = rows.join(again.where("not _known"), ids, "left_semi").dropDuplicates(ids)
    return once.unionByName(derive(twice))
