"""Checks of decoded documents against a contract, as table operators.

Each check is a Column expression over the whole table, so validation runs
inside the scan stage with no Python and no shuffle. A row gets an array of
violations (path, rule, message); it is valid when the array is empty. A
value that does not decode counts as exactly one violation, rule ``decode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.contracts import Contract

VIOLATION_FIELDS = ("path", "rule", "message")


def whole_match(col: Column, regex: str) -> Column:
    """True when the whole string matches: a trailing newline does not pass."""
    return col.rlike(r"\A(?:" + regex + r")\z")


def required_message(path: str) -> str:
    return f"validationError[{path} must not be null]"


def pattern_message(path: str, regex: str) -> str:
    return f'validationError[{path} must match "{regex}"]'


def length_message(path: str, lo: int, hi: int) -> str:
    return f"validationError[{path} size must be between {lo} and {hi}]"


def _violation(path: str, rule: str, message: str | None) -> Column:
    return F.struct(F.lit(path).alias("path"), F.lit(rule).alias("rule"),
                    F.lit(message).cast("string").alias("message"))


def required_checks(contract: Contract, doc: Column) -> list[tuple[str, Column]]:
    """(path, broken) for each required object and field.

    A field is only checked when its object is present, so a missing object
    is one violation rather than one per child. ``broken`` is never null.
    """
    checks = []
    for obj, fields in contract.objects:
        o = doc.getField(obj)
        checks.append((obj, o.isNull()))
        for f in fields:
            checks.append((f"{obj}.{f}", o.isNotNull() & o.getField(f).isNull()))
    return checks


def pattern_checks(contract: Contract, doc: Column) -> list[tuple[str, str, Column]]:
    """(path, regex, broken) for each pattern; null passes."""
    out = []
    for path, regex in contract.patterns.items():
        obj, f = path.split(".")
        v = doc.getField(obj).getField(f)
        out.append((path, regex, F.coalesce(~whole_match(v, regex), F.lit(False))))
    return out


def length_checks(contract: Contract, doc: Column) -> list[tuple[str, int, int, Column]]:
    """(path, lo, hi, broken) for each length rule, in code points; null passes."""
    out = []
    for path, (lo, hi) in contract.lengths.items():
        obj, f = path.split(".")
        n = F.char_length(doc.getField(obj).getField(f))
        out.append((path, lo, hi, F.coalesce((n < lo) | (n > hi), F.lit(False))))
    return out


def violations(contract: Contract, decoded: Column, doc: Column,
               include_lengths: bool = True) -> Column:
    """Array of broken checks for one row; a decode failure is one entry."""
    entries = []
    for path, broken in required_checks(contract, doc):
        entries.append(F.when(broken, _violation(path, "required", required_message(path))))
    for path, regex, broken in pattern_checks(contract, doc):
        entries.append(F.when(broken, _violation(path, "pattern", pattern_message(path, regex))))
    if include_lengths:
        for path, lo, hi, broken in length_checks(contract, doc):
            entries.append(F.when(broken, _violation(path, "length", length_message(path, lo, hi))))
    checked = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return F.when(decoded, checked).otherwise(F.array(_violation("", "decode", None)))


def validate(df: DataFrame, contract: Contract, decoded_col: str = "decoded",
             doc_col: str = "doc", include_lengths: bool = True) -> DataFrame:
    """Add ``violations`` (array), ``n_violations`` (int) and ``is_valid``."""
    v = violations(contract, F.col(decoded_col), F.col(doc_col), include_lengths)
    out = df.withColumn("violations", v)
    return (out.withColumn("n_violations", F.size("violations").cast("int"))
               .withColumn("is_valid", F.col("n_violations") == 0))


def violation_count(contract: Contract, decoded: Column, doc: Column,
                    include_lengths: bool = True) -> Column:
    """Number of broken checks as an int, without building the array."""
    total = F.lit(0)
    for _, broken in required_checks(contract, doc):
        total = total + broken.cast("int")
    for _, _, broken in pattern_checks(contract, doc):
        total = total + broken.cast("int")
    if include_lengths:
        for _, _, _, broken in length_checks(contract, doc):
            total = total + broken.cast("int")
    return F.when(decoded, total).otherwise(F.lit(1)).cast("int")
