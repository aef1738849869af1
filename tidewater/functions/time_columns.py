"""UTC calendar buckets of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
                   / F.lit(86_400 * MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """The instant floored to a multiple of ``seconds`` since the epoch (UTC)."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros((F.floor(micros / F.lit(width)) * F.lit(width)).cast("long"))


def instant(text: str) -> Column:
    """A timestamp literal; text without a zone is read as UTC."""
    t = text.strip().replace(" ", "T")
    if not (t.endswith("Z") or "+" in t[10:] or "-" in t[10:]):
        t += "Z"
    return F.lit(t).cast("timestamp")
