"""Stream-table joins over stored data: as-of and latest lookups.

``as_of_lookup`` pairs each fact (an order) with the version of its key that
was current at the fact's time: among versions with timestamp at or before
it, the last to arrive (greatest offset, then partition). It is the batch
form of a stream-table join in which the table is updated as records arrive.

How it runs without putting a hot key in one task:

1. The versions (the small side) become validity intervals per key: one row
   per stretch of time in which the current version stays the same.
2. Each interval is cut at time-bucket boundaries (a day by default), giving
   pieces keyed by (key, bucket), for the buckets that hold facts.
3. Facts are joined on (key, bucket) with ``valid_from <= t < valid_to``.
   Exactly one piece can hold a fact, so every fact yields at most one row,
   and a key with a tenth of all facts is spread over as many partitions as
   it has buckets; AQE splits whatever partition is still skewed, and turns
   the join into a broadcast at run time when the pieces are measured small.

``latest_lookup`` pairs each fact with the latest version of its key,
whatever the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.tables import version_intervals

DAY_SECONDS = 86_400


def time_bucket(ts_col, bucket_seconds: int):
    """Index of the fixed-width time bucket holding a timestamp (UTC epoch based)."""
    return F.floor(F.unix_micros(ts_col) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def occupied_buckets(facts: DataFrame, time_col: str = "timestamp",
                     bucket_seconds: int = DAY_SECONDS) -> list[int]:
    """The time buckets that hold a fact: one number per day with data, by default."""
    rows = facts.select(time_bucket(F.col(time_col), bucket_seconds).alias("b")).distinct()
    return sorted(r["b"] for r in rows.dropna().collect())


def interval_pieces(versions: DataFrame, key: str, buckets: list[int],
                    bucket_seconds: int = DAY_SECONDS, time_col: str = "timestamp") -> DataFrame:
    """Validity intervals of ``versions`` cut into (key, bucket) pieces.

    ``versions`` has the key, ``time_col``, ``partition``, ``offset`` and any
    payload columns; one row per version. Pieces carry the winning version's
    payload, so the big side is shuffled once. Only ``buckets`` get pieces: one
    fact with a time far off adds at most one piece per key.
    """
    payload = [c for c in versions.columns if c not in (key, time_col, "partition", "offset")]
    with_payload = version_intervals(versions, key, time_col, payload)
    first_b = time_bucket(F.col("valid_from"), bucket_seconds)
    # The end is exclusive: the last bucket holds an instant before it.
    last_b = time_bucket(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), bucket_seconds)
    held = F.filter(F.array(*map(F.lit, buckets)).cast("array<bigint>"),
                    lambda b: (b >= first_b) & F.coalesce(b <= last_b, F.lit(True)))
    return with_payload.withColumn("_bucket", F.explode(held))


def as_of_lookup(facts: DataFrame, versions: DataFrame, key: str, buckets: list[int],
                 fact_time: str = "timestamp", version_time: str = "timestamp",
                 bucket_seconds: int = DAY_SECONDS, how: str = "inner") -> DataFrame:
    """Join each fact to the version of its key current at the fact's time.

    ``versions`` columns other than the key and ``version_time`` must not
    clash with the facts' columns; they come back on the joined rows, among
    them ``partition`` and ``offset`` as ``version_partition`` and
    ``version_offset``. ``buckets`` must hold those of all facts (``occupied_buckets``).
    A version is visible to a fact with an equal timestamp. With
    ``how="left"`` facts without a current version keep null version columns.
    """
    pieces = interval_pieces(versions, key, buckets, bucket_seconds, version_time)
    pieces = (pieces.withColumnRenamed("partition", "version_partition")
                    .withColumnRenamed("offset", "version_offset")
                    .withColumnRenamed(key, "_vkey"))
    f = facts.withColumn("_bucket", time_bucket(F.col(fact_time), bucket_seconds))
    ts = f[fact_time]
    cond = ((f[key] == pieces["_vkey"]) & (f["_bucket"] == pieces["_bucket"])
            & (pieces["valid_from"] <= ts)
            & (pieces["valid_to"].isNull() | (ts < pieces["valid_to"])))
    joined = f.join(pieces, cond, how)
    return joined.drop("_vkey", "_bucket", "valid_from", "valid_to")


def latest_lookup(facts: DataFrame, latest: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join each fact to the single latest version of its key.

    A plain join: Spark broadcasts the table at run time if it has measured it small,
    and else splits skewed keys of a sort-merge join.
    """
    return facts.join(latest, key, how)
