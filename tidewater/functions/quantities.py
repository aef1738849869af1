"""Quantities as exact numbers: nothing too large is dropped from a total in silence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST_LONG = 2**63 - 1


def whole_number(text: Column | str) -> Column:
    """Text of digits as decimal(38,0); raises an error for a longer number, null for null."""
    text = F.col(text) if isinstance(text, str) else text
    number = text.try_cast("decimal(38,0)")
    return (F.when(text.rlike(r"\A[0-9]{39,}\z"), F.raise_error(
        F.concat(F.lit("quantity has over 38 digits: "), text)).cast("decimal(38,0)"))
        .otherwise(number))


def fitting_long(total: Column) -> Column:
    """A decimal total as a long; raises an error if it does not fit."""
    return (F.when(F.abs(total) > F.lit(LARGEST_LONG), F.raise_error(
        F.concat(F.lit("total does not fit a long: "), total.cast("string"))).cast("long"))
        .otherwise(total.cast("long")))
