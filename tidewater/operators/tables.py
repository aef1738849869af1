"""Changelogs read as tables: latest row per key, state at a time, history.

A changelog holds versions of a row per key. The version that wins is the
last to arrive: the greatest offset, then the greater partition. Timestamps
play no part in choosing it, only in deciding which versions existed at a
given time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time_columns import instant
from tidewater.operators.ordering import number_slice, running_extreme, time_slice

ARRIVAL = ("offset", "partition")


def arrival_order(cols=ARRIVAL) -> Column:
    """A struct that orders versions by arrival: offset, then partition."""
    return F.struct(*[F.col(c) for c in cols])


def latest_by_key(df: DataFrame, key: str, order_cols=ARRIVAL) -> DataFrame:
    """One row per non-null key: the version with the greatest ``order_cols``.

    A hash aggregate of ``max_by``: each task keeps only its best version per
    key before the shuffle, so a key with millions of versions costs one row
    per task, and the shuffle carries at most keys x tasks rows.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), arrival_order(order_cols))
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key).agg(best.alias("_best"))
              .select(key, *[F.col("_best." + c).alias(c) for c in others]))


def state_at(df: DataFrame, key: str, at, time_col: str = "timestamp") -> DataFrame:
    """The table as it stood at ``at``: latest version among those at or before it."""
    at_col = instant(at) if isinstance(at, str) else F.lit(at)
    return latest_by_key(df.filter(F.col(time_col) <= at_col), key)


def version_intervals(df: DataFrame, key: str, time_col: str = "timestamp",
                      payload: list[str] | None = None) -> DataFrame:
    """Validity intervals of the current version per key.

    At time t the current version is the one with the greatest (offset,
    partition) among versions with timestamp at or before t. The result has
    one row per maximal interval [valid_from, valid_to) in which the current
    version stays the same; valid_to is null for the last interval. Versions
    that are never current get no row.

    ``payload`` names further columns of the version carried along with its
    identity, so callers need no join back to the versions.

    Versions are first reduced to the best one per (key, timestamp). The
    running maximum over time and the next change are computed per (key,
    day) with the days before carried in, so a key holding a third of all
    versions is spread over as many tasks as it has days.
    """
    payload = list(payload or [])
    version = F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in payload])
    per_time = (df.filter(F.col(key).isNotNull())
                  .groupBy(key, time_col)
                  .agg(F.max(version).alias("_best")))
    day = time_slice(time_col)
    both = running_extreme(per_time, key, [time_col], "_best", "_current", day,
                           exclusive_out="_before")
    changes = both.filter(F.col("_before").isNull() | (F.col("_before") != F.col("_current")))
    with_next = running_extreme(changes.select(key, time_col, "_current"), key, [time_col],
                                time_col, "valid_to", day, how="min", inclusive=False,
                                descending=True)
    return with_next.select(
        key, F.col("_current.partition").alias("partition"),
        F.col("_current.offset").alias("offset"),
        F.col(time_col).alias("valid_from"), "valid_to",
        *[F.col("_current." + c).alias(c) for c in payload])


def previous_value_changes(df: DataFrame, key: str, value_col: str,
                           order_cols=ARRIVAL) -> DataFrame:
    """Versions whose ``value_col`` differs from the previous version of the key.

    Adds ``previous`` (the earlier version's value). First versions and
    versions repeating the previous value are left out. The previous
    version is the exclusive running maximum of (order, value), computed
    without sorting a whole key in one task.
    """
    keyed = df.filter(F.col(key).isNotNull()).withColumn(
        "_ord", F.struct(*[F.col(c) for c in order_cols], F.col(value_col).alias("_v")))
    with_prev = running_extreme(keyed, key, list(order_cols), "_ord", "_prev",
                                number_slice(order_cols[0]), inclusive=False)
    return (with_prev.filter(F.col("_prev").isNotNull()
                             & ~F.col("_prev._v").eqNullSafe(F.col(value_col)))
                     .withColumn("previous", F.col("_prev._v"))
                     .drop("_ord", "_prev"))


def merge_latest(stored: DataFrame, batch: DataFrame, key: str,
                 order_cols=ARRIVAL) -> DataFrame:
    """Upsert a batch of versions into a latest-per-key table.

    A batch version replaces the stored row only when it arrived later; new
    keys are inserted and nothing is deleted. Merging the same batch twice
    gives the same table.
    """
    return latest_by_key(stored.unionByName(batch.select(*stored.columns)), key, order_cols)
