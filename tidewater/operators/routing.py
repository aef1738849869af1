"""Routing, filters and re-keying of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split(df: DataFrame, branches: list[tuple[str, Column]], default: str,
          label_col: str = "branch") -> DataFrame:
    """Label each row with the first branch whose predicate holds, else ``default``.

    A predicate that yields null counts as false, so every row gets exactly
    one label. Select a branch with a filter on the label column; the
    branches then share one scan.
    """
    label = None
    for name, pred in branches:
        cond = F.coalesce(pred, F.lit(False))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return df.withColumn(label_col, label)


def filter_country(df: DataFrame, country: str, country_col: str = "doc.key.country") -> DataFrame:
    """Keep rows whose key country equals ``country`` exactly, as text."""
    return df.filter(F.col(country_col) == F.lit(country))


def rekey(df: DataFrame, new_key: Column, key_col: str = "key") -> DataFrame:
    """Replace the record key; the payload is left untouched."""
    return df.withColumn(key_col, new_key)


def guard(df: DataFrame, reason: Column, on_error: str = "fail",
          what: str = "record") -> DataFrame:
    """Stop on unusable rows, or set them aside.

    ``reason`` is null for a usable row, else a short code. With
    ``on_error="fail"`` the job raises as soon as it meets an unusable row;
    the check is a filter in the same stage, so usable rows flow on unchanged.
    With ``on_error="route"`` the rows come back labelled with ``reason``
    (usable rows have a null reason).
    """
    if on_error == "route":
        return df.withColumn("reason", reason)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'route'")
    message = F.concat(F.lit(f"unusable {what} ("), reason, F.lit(") at partition "),
                       F.col("partition").cast("string"), F.lit(" offset "),
                       F.col("offset").cast("string"))
    return df.filter(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
