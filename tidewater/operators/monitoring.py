"""Failure bursts: fixed blocks of consecutive failures that came too close together.

A service counts its failures in fixed blocks of ``n``: when the n-th failure
of a block arrives, the time since the block's first is compared with the
allowed interval. At or under it, the service shuts itself down; over it, a
new block starts. Blocks do not slide: failures at 0, 20, 21, 22, 23 and 24
seconds make no burst for n = 5, although five of them fit in 4 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import position_within, time_slice

DEFAULT_MAX_FAILURES = 5
DEFAULT_WINDOW_MS = 10_000


def failure_blocks(failures: DataFrame, rules: DataFrame, by: str = "app_id",
                   time_col: str = "failed_at", id_col: str = "failure_id",
                   blocks_before: DataFrame | None = None) -> DataFrame:
    """One row per full block of consecutive failures per ``by``.

    ``failures`` holds one row per failure; ``rules`` holds ``by``,
    ``max_failures`` and ``failure_window_ms`` (defaults apply to groups
    without a rule). Failures are ordered by time, then id. A trailing
    partial block is dropped. Columns: by, block, first/last failure id,
    first_at, last_at, span_ms (whole milliseconds, rounded down), is_burst.

    ``blocks_before`` (``by`` and ``blocks``) says how many full blocks of a
    group come before the given failures, when only the tail of a group's
    failures is renumbered; its blocks are numbered on from there.
    """
    numbered = position_within(failures.select(by, time_col, id_col), by, [time_col, id_col],
                               time_slice(time_col, 3600))
    with_rule = numbered.join(rules.select(by, "max_failures", "failure_window_ms"), by, "left")
    n = F.coalesce(F.col("max_failures"), F.lit(DEFAULT_MAX_FAILURES)).cast("long")
    window_ms = F.coalesce(F.col("failure_window_ms"), F.lit(DEFAULT_WINDOW_MS)).cast("long")
    if blocks_before is not None:
        with_rule = with_rule.join(blocks_before.select(by, F.col("blocks").alias("_skip")),
                                   by, "left")
        skip = F.coalesce(F.col("_skip"), F.lit(0)).cast("long")
    else:
        skip = F.lit(0).cast("long")
    blocks = (with_rule.withColumn("_n", n).withColumn("_window_ms", window_ms)
              .withColumn("block", F.floor((F.col("position") - 1) / F.col("_n")).cast("long")
                          + 1 + skip))
    order = F.struct(time_col, id_col)
    agg = blocks.groupBy(by, "block").agg(
        F.count(F.lit(1)).alias("_size"), F.first("_n").alias("_n"),
        F.first("_window_ms").alias("_window_ms"),
        F.min(order).alias("_first"), F.max(order).alias("_last"))
    span_us = F.unix_micros(F.col("_last." + time_col)) - F.unix_micros(F.col("_first." + time_col))
    return agg.filter(F.col("_size") == F.col("_n")).select(
        by, "block",
        F.col("_first." + id_col).alias("first_failure_id"),
        F.col("_last." + id_col).alias("last_failure_id"),
        F.col("_first." + time_col).alias("first_at"),
        F.col("_last." + time_col).alias("last_at"),
        F.floor(span_us / F.lit(1000)).cast("long").alias("span_ms"),
        (span_us <= F.col("_window_ms") * F.lit(1000)).alias("is_burst"),
        F.col("_n").alias("block_size"))


def first_shutdown(blocks: DataFrame, by: str = "app_id") -> DataFrame:
    """Per group, the first burst: when the service would have stopped itself."""
    bursts = blocks.filter(F.col("is_burst"))
    first = bursts.groupBy(by).agg(F.min(F.struct("block", "last_at", "block_size")).alias("_b"))
    return first.select(by, F.col("_b.last_at").alias("shutdown_at"),
                        (F.col("_b.block") * F.col("_b.block_size")).cast("long")
                        .alias("failures_seen"))
