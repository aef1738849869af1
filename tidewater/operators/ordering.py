"""Order-dependent values within a group, without sorting a whole group in one task.

Rows of a group are cut into slices by a value that never decreases along
the order (a time bucket, an offset bucket). Each (group, slice) is sorted
by one task; what a slice needs from the slices before it (a count, or a
running maximum) comes from a small table with one row per (group, slice).
A group holding a third of all rows is spread over as many tasks as it has
slices. The slice is a pure function of each row, so every branch of the
plan sees the same slices however often the input is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time_columns import MICROS_PER_SECOND


def time_slice(col: str, seconds: int = 86_400) -> Column:
    """Slice rows by fixed time buckets of a timestamp column."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def number_slice(col: str, width: int = 1_000_000) -> Column:
    """Slice rows by fixed ranges of an integer column, such as an offset."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def position_within(df: DataFrame, group: str, order: list[str], slice_by: Column,
                    out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order``.

    ``order`` must make rows unique within a group, and ``slice_by`` must
    not decrease along it.
    """
    sliced = df.withColumn("_slice", slice_by)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(group).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = local.join(offsets.select(group, "_slice", "_before"), [group, "_slice"])
    return joined.withColumn(out, (F.col("_local") + F.col("_before")).cast("long")).drop(
        "_slice", "_local", "_before")


def running_extreme(df: DataFrame, group: str, order: list[str], value: str, out: str | None,
                    slice_by: Column, how: str = "max", inclusive: bool = True,
                    descending: bool = False, exclusive_out: str | None = None) -> DataFrame:
    """Add ``out``: the max (or min) of ``value`` over the group's rows up to this one.

    Rows are taken in ``order`` (reversed with ``descending``, which turns
    "rows before" into "rows after"); ``slice_by`` must not decrease along
    ``order``. With ``inclusive`` the row itself counts, else only rows
    strictly before it; ``out`` is null when no row counts. ``order`` must
    make rows unique within a group. Nulls in ``value`` are ignored. Works
    for any orderable type, structs included, so a "previous row" lookup is
    the exclusive maximum of a struct led by the ordering columns.

    ``exclusive_out`` adds the value over rows strictly before as well, in
    the same pass (same sort, same carried table).
    """
    agg = F.max if how == "max" else F.min
    best = F.greatest if how == "max" else F.least
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    sliced = df.withColumn("_slice", slice_by)
    ordered = Window.partitionBy(group, "_slice").orderBy(*cols)
    wanted = []
    if out is not None:
        wanted.append((out, 0 if inclusive else -1))
    if exclusive_out is not None:
        wanted.append((exclusive_out, -1))
    local = sliced
    for name, upto in wanted:
        local = local.withColumn(
            "_local_" + name, agg(value).over(ordered.rowsBetween(Window.unboundedPreceding, upto)))
    per_slice = sliced.groupBy(group, "_slice").agg(agg(value).alias("_slice_best"))
    slice_order = F.col("_slice").desc() if descending else F.col("_slice").asc()
    earlier = (Window.partitionBy(group).orderBy(slice_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_slice.withColumn("_carry", agg("_slice_best").over(earlier)).select(
        group, "_slice", "_carry")
    joined = local.join(carry, [group, "_slice"])
    for name, _ in wanted:
        joined = joined.withColumn(name, best(F.col("_local_" + name), F.col("_carry"))).drop(
            "_local_" + name)
    return joined.drop("_slice", "_carry")
