"""Decode a column of JSON text into a typed document, once per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.contracts import Contract
from tidewater.functions.json_columns import (document_columns, flag_columns, flag_name,
                                              leaf_columns, parse_document)


def decode(df: DataFrame, contract: Contract, value_col: str = "value",
           strict_booleans: bool = False) -> DataFrame:
    """Add ``decoded`` (boolean) and ``doc`` (struct) parsed from ``value_col``.

    The parse sits under a one-element explode, so filters written later on
    ``decoded`` or on fields of ``doc`` cannot be pushed below it and
    Catalyst does not copy the JSON parse into each predicate: every record
    is parsed exactly once, within the scan stage. Each leaf's text and its
    object-or-array flag are then computed once, in projections, and a
    second one-row generator assembles ``decoded`` and ``doc`` from those
    columns, so that predicates on ``doc`` read columns instead of
    repeating the conversion.

    With ``strict_booleans`` a boolean field holding an object or array
    makes the record fail to decode, as it would for a string field.
    """
    cols = [F.col(c) for c in df.columns]
    parsed = F.col("_parsed")
    staged = df.select(*cols, F.explode(F.array(parse_document(F.col(value_col), contract)))
                       .alias("_parsed"))
    leaves = staged.select("*", *leaf_columns(parsed, contract))
    flagged = leaves.select("*", *flag_columns(parsed, contract, strict_booleans))
    if not strict_booleans:
        for obj, fields in contract.objects:
            for f in fields:
                if f"{obj}.{f}" in contract.booleans:
                    flagged = flagged.withColumn(flag_name(obj, f), F.lit(False))
    decoded, doc = document_columns(parsed, contract)
    checked = F.inline(F.array(F.struct(decoded.alias("decoded"), doc.alias("doc"))))
    return flagged.select(*cols, checked)
