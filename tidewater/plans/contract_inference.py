"""A contract inferred from the messages themselves, for comparison with the declared one.

Each message adds to counts per field: how often it is there, of which type, and how long
its texts are. Counts of any two sets of messages add up to those of both, so they are
combined in each task before the shuffle, and the result doesn't depend on how the messages
are spread. Fields at any depth can't be named in a schema beforehand, so the messages are
parsed in Python.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.inputs import raw_orders
from tidewater.sources.records import distinct_records

DIGITS = "^[0-9]+$"
TYPES = {str: "string", bool: "boolean", int: "number", dict: "object", list: "array"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def message_decoder() -> json.JSONDecoder:
    """Numbers are only counted, so their value doesn't matter."""
    return json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0,
                            parse_constant=_no_constant)


def first_object(text: str | None, decoder: json.JSONDecoder) -> dict | None:
    """The JSON object that a text begins with, or None. What follows it is ignored."""
    text = (text or "").lstrip(" \t\r\n")
    try:
        return decoder.raw_decode(text)[0] if text.startswith("{") else None
    except (ValueError, RecursionError):
        return None


def observe(document: dict, seen: Counter) -> None:
    """Add a message to the counts by (parent, path, kind, arg): 'type' of each value that is
    not null, and for texts 'length' and 'pattern' (arg 1 for digits only)."""
    seen["", "", "type", "object"] += 1
    objects = [("", document)]
    while objects:
        parent, fields = objects.pop()
        for name, value in fields.items():
            if value is None:
                continue
            path = (f"{parent}." if parent else "") + name.encode(errors="replace").decode()
            seen[parent, path, "type", TYPES[type(value)]] += 1
            if isinstance(value, dict):
                objects.append((path, value))
            elif isinstance(value, str):
                seen[parent, path, "length", str(len(value))] += 1
                seen[parent, path, "pattern", str(int(bool(re.fullmatch("[0-9]+", value))))] += 1


def inferred_contract(messages: DataFrame, percent: int = 98) -> DataFrame:
    """Rules that hold in at least ``percent`` (over 50) of the messages they apply to.

    ``messages`` has a column ``value``; texts that don't begin with a JSON object are left
    out. Returns path, rule ('required', 'type', 'length', 'pattern'), arg, applied and held:
    a field is required where its parent object is there, the other rules apply to values
    that are not null, length and pattern to texts only.
    """
    # Ships these functions with the job, so that executors need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = message_decoder()
        for frame in frames:
            seen: Counter = Counter()
            for text in frame["value"]:
                document = first_object(text, decoder)
                if document is not None:
                    observe(document, seen)
            if seen:
                yield pd.DataFrame([(*key, n) for key, n in seen.items()],
                                   columns=["parent", "path", "kind", "arg", "n"])

    counts = (messages.select("value").mapInPandas(
        count, "parent string, path string, kind string, arg string, n long")
        .groupBy("parent", "path", "kind", "arg").agg(F.sum("n").alias("n")))
    best = F.max_by(F.struct("arg", "n"), F.struct("n", "arg"))
    rules = counts.groupBy("parent", "path", "kind").agg(F.sum("n").alias("applied"),
                                                         best.alias("best"))
    objects = counts.where("kind = 'type' and arg = 'object'").select(
        F.col("path").alias("parent"), F.col("n").alias("parents"))
    required = (rules.where("kind = 'type' and path != ''").join(objects, "parent")
                .select("path", F.lit("required").alias("rule"), F.lit(None).cast("string").alias("arg"),
                        F.col("parents").alias("applied"), F.col("applied").alias("held")))
    others = rules.where("path != '' and (kind != 'pattern' or best.arg = '1')").select(
        "path", F.col("kind").alias("rule"),
        F.when(F.col("kind") == "pattern", DIGITS).otherwise(F.col("best.arg")).alias("arg"),
        "applied", F.col("best.n").alias("held"))
    return required.unionByName(others).where(F.col("held") * 100 >= F.col("applied") * percent)


def infer_order_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract that the raw orders keep, whatever the declared one says."""
    records = distinct_records(raw_orders(spark, base_dir).select("partition", "offset", "value"))
    return inferred_contract(records)
