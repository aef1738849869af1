"""Shared test helpers: frames built from rows, and result comparison."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from tidewater.session import new_work_dir
from tidewater.sources.records import ENVELOPE

T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def envelope(spark, rows):
    """Envelope rows from (key, value, partition, offset, seconds after T0)."""
    data = [(k, v, "test.topic", p, o, T0 + dt.timedelta(seconds=s)) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, ENVELOPE)


def tables(spark, orders, products=()):
    """A folder with the two record tables."""
    folder = new_work_dir(spark, "test_tables")
    envelope(spark, orders).write.parquet(f"{folder}/order_records.parquet")
    (envelope(spark, list(products)) if products else envelope(spark, orders).limit(0)
     ).write.parquet(f"{folder}/product_records.parquet")
    return folder


def _canonical(value, as_date: bool):
    """A comparable text form of one cell."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if as_date else ts.isoformat(timespec="microseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return repr(round(value, 9))
    if hasattr(value, "item"):
        return _canonical(value.item(), as_date)
    return str(value)


def canonical_rows(df: pd.DataFrame, date_columns: set[str]) -> list[tuple]:
    cols = list(df.columns)
    rows = [tuple(_canonical(v, c in date_columns) for c, v in zip(cols, rec))
            for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def _date_columns(*frames: pd.DataFrame) -> set[str]:
    out = set()
    for df in frames:
        for c in df.columns:
            sample = df[c].dropna()
            if len(sample) and isinstance(sample.iloc[0], dt.date) and not isinstance(
                    sample.iloc[0], dt.datetime):
                out.add(c)
    return out


def same_rows(left: pd.DataFrame, right: pd.DataFrame) -> bool:
    """Equal as multisets of rows, timestamps compared as UTC instants."""
    right = right[list(left.columns)]
    dates = _date_columns(left, right)
    return canonical_rows(left, dates) == canonical_rows(right, dates)
