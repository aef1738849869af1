"""Validation against contracts stored as rows of a rule table.

Rules name a contract, a dotted path and a rule kind with its argument:
``required``, ``type`` ('string' or 'boolean'), ``pattern`` (whole-string
regular expression), ``min_length`` / ``max_length`` (code points) and
``format`` (declared, never enforced). New rules need no code change.

Each record is parsed once against the paths its contract's rules mention;
its leaves are exploded into (path, kind, text) rows and joined to the rules
of the same contract and path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json_columns import (CORRUPT, JSON_OPTIONS, numbers_as_text,
                                              variant_text)
from tidewater.sources.records import read_records, scan_tasks, table_path

# Which table each stored contract applies to.
CONTRACT_SOURCES = {"order": "order_records", "product": "product_records"}

BOOLEAN_TEXTS = ("true", "false")


def _paths(rules: DataFrame, contract: str) -> list[str]:
    """Distinct dotted paths of one contract (a few dozen rows of configuration)."""
    rows = rules.filter(F.col("contract") == contract).select("path").distinct().collect()
    return sorted(r["path"] for r in rows)


def _tree(paths: list[str]) -> dict:
    """The paths as nested dictionaries of field names; a leaf is an empty one."""
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path.split("."):
            node = node.setdefault(name, {})
    return tree


def _schema(tree: dict) -> T.StructType:
    """Objects for fields that rules look into, anything for the others."""
    return T.StructType([T.StructField(name, _schema(inner) if inner else T.VariantType())
                         for name, inner in tree.items()])


def _parsed(records: DataFrame, paths: list[str]) -> DataFrame:
    """partition, offset and the document ``_p`` of each record, parsed once."""
    schema = _schema(_tree(paths)).add(CORRUPT, T.StringType())
    document = F.from_json(numbers_as_text(F.col("value")), schema, JSON_OPTIONS)
    return records.select("partition", "offset", F.explode(F.array(document)).alias("_p"))


def json_kind(v) -> F.Column:
    """The JSON type of a variant leaf, read from its rendering.

    OBJECT, ARRAY, STRING, BOOLEAN, NULL, INTEGER (no fraction or exponent)
    or NUMBER.
    """
    r = F.to_json(v)
    first = F.substring(r, 1, 1)
    return (F.when(first == "{", F.lit("OBJECT")).when(first == "[", F.lit("ARRAY"))
             .when(first == '"', F.lit("STRING")).when(r.isin("true", "false"), F.lit("BOOLEAN"))
             .when(r == "null", F.lit("NULL"))
             .when(r.rlike(r"\A-?[0-9]+\z"), F.lit("INTEGER"))
             .when(r.isNotNull(), F.lit("NUMBER")))


def _entries(tree: dict, parent: F.Column, parent_present: F.Column,
             prefix: str = "") -> list[F.Column]:
    """One struct per field below ``parent``: path, parent present, null, kind and text."""
    found = []
    for name, inner in tree.items():
        value, path = parent.getField(name), prefix + name
        kind = F.lit("OBJECT") if inner else json_kind(value)
        text = F.lit(None).cast("string") if inner else variant_text(value)
        found.append(F.struct(
            F.lit(path).alias("path"), parent_present.alias("parent"),
            (value.isNull() | (kind == "NULL")).alias("is_null"), kind.alias("kind"),
            text.alias("text")))
        found += _entries(inner, value, value.isNotNull(), path + ".")
    return found


def leaf_rows(records: DataFrame, paths: list[str]) -> DataFrame:
    """Per parsed record, one row per path: parent present, null, JSON kind and text."""
    ok = _parsed(records, paths).filter(F.col("_p").isNotNull() & F.col("_p." + CORRUPT).isNull())
    entries = _entries(_tree(paths), F.col("_p"), F.lit(True))
    return ok.select("partition", "offset", F.explode(F.array(*entries)).alias("l")).select(
        "partition", "offset", "l.*")


def broken_rule(kind_col: str = "kind") -> F.Column:
    """True when the joined leaf row breaks its rule."""
    kind, text, rule, arg = F.col(kind_col), F.col("text"), F.col("rule"), F.col("arg")
    present = F.col("parent") & ~F.col("is_null")
    container = kind.isin("OBJECT", "ARRAY")
    scalar = present & ~container
    n = F.char_length(text)
    good_bool = ((kind == "BOOLEAN") | ((kind == "STRING") & text.isin(*BOOLEAN_TEXTS))
                 | ((kind == "INTEGER") & text.isin("0", "1")))
    return (F.when(rule == "required", F.col("parent") & F.col("is_null"))
             .when(rule == "type", present & F.when(arg == "boolean", ~good_bool)
                   .otherwise(container))
             .when(rule == "pattern", scalar & ~F.expr(r"text rlike concat('\\A(?:', arg, ')\\z')"))
             .when(rule == "min_length", scalar & (n < arg.cast("int")))
             .when(rule == "max_length", scalar & (n > arg.cast("int")))
             .otherwise(F.lit(False)))


def validate_source(spark: SparkSession, records: DataFrame, rules: DataFrame, contract: str,
                    source: str) -> DataFrame:
    """(source, partition, offset, rule_id) for every broken rule of one table."""
    paths = _paths(rules, contract)
    contract_rules = rules.filter(F.col("contract") == contract).select(
        "rule_id", "path", "rule", "arg")
    leaves = leaf_rows(records, paths)
    broken = leaves.join(contract_rules, "path").filter(F.coalesce(broken_rule(), F.lit(False)))
    unparsed = _parsed(records, paths).filter(
        F.col("_p").isNull() | F.col("_p." + CORRUPT).isNotNull())
    out = (broken.select("partition", "offset", "rule_id")
           .unionByName(unparsed.select("partition", "offset", F.lit(0).cast("long")
                                        .alias("rule_id"))))
    return out.select(F.lit(source).alias("source"), "partition", "offset", "rule_id")


def validate_with_rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics checked against the contracts stored in ``contract_rules``."""
    rules = spark.read.parquet(table_path(base_dir, "contract_rules"))
    parts = []
    for contract, table in CONTRACT_SOURCES.items():
        records = read_records(spark, table_path(base_dir, table), scan_tasks(spark)).select(
            "partition", "offset", "value")
        parts.append(validate_source(spark, records, rules, contract, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source", "partition", "offset", "rule_id"])
