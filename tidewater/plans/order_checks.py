"""Jobs that decode and check raw orders against the order contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import ORDER
from tidewater.operators.routing import split
from tidewater.operators.validation import violations
from tidewater.plans.inputs import (checked_orders, decoded_products, order_fields, raw_orders,
                                    raw_products)
from tidewater.sources.records import distinct_records


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record: number of broken order-contract checks and validity."""
    c = checked_orders(raw_orders(spark, base_dir))
    return distinct_records(c.select(
        "partition", "offset", "is_valid", F.col("n_violations").alias("violations")))


def decode_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record: whether the value decodes, and the contract's fields as text."""
    c = checked_orders(raw_orders(spark, base_dir))
    return distinct_records(c.select("partition", "offset", "decoded", *order_fields()))


def _violation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    c = checked_orders(raw_orders(spark, base_dir))
    v = violations(ORDER, F.col("decoded"), F.col("doc"), include_lengths=False)
    rows = c.select("partition", "offset", F.explode(v).alias("v"))
    return rows.select("partition", "offset", "v.path", "v.rule", "v.message").distinct()


def violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per broken check; a value that does not decode is one 'decode' row."""
    return _violation_rows(spark, base_dir)


def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required objects and fields that are missing or null, per decoded record."""
    v = _violation_rows(spark, base_dir)
    return v.filter(F.col("rule") == "required").select("partition", "offset", "path")


def check_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields whose non-null text breaks its whole-string pattern, with the text."""
    c = checked_orders(raw_orders(spark, base_dir)).filter(F.col("decoded"))
    rows = c.select("partition", "offset", F.explode(F.array(*[
        F.struct(F.lit(path).alias("path"),
                 F.col("doc." + path).alias("text"),
                 (~F.col("doc." + path).rlike(r"\A(?:" + regex + r")\z")).alias("broken"))
        for path, regex in ORDER.patterns.items()])).alias("p"))
    rows = rows.filter(F.col("p.broken")).select("partition", "offset", "p.path", "p.text")
    return rows.dropDuplicates(["partition", "offset", "path"])


def dead_letter_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid records counted per broken check (path, rule)."""
    v = _violation_rows(spark, base_dir)
    return v.groupBy("path", "rule").agg(F.count(F.lit(1)).alias("records"))


def split_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record in exactly one branch: unparsed, valid, else invalid."""
    c = checked_orders(raw_orders(spark, base_dir))
    labelled = split(c, [("unparsed", ~F.col("decoded")), ("valid", F.col("is_valid"))],
                     default="invalid")
    return distinct_records(labelled.select("partition", "offset", "branch"))


def unknown_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema drift: undeclared fields at the top level or inside key, value, audit."""
    c = checked_orders(raw_orders(spark, base_dir)).filter(F.col("decoded"))
    maps = F.from_json("value", "struct<key: map<string,string>, value: map<string,string>, "
                                "audit: map<string,string>>")
    top = F.array_distinct(F.json_object_keys("value"))
    declared_top = F.array(*[F.lit(o) for o in ORDER.object_names])
    paths = [F.array_except(top, declared_top)]
    for obj, fields in ORDER.objects:
        keys = F.map_keys(maps.getField(obj))
        undeclared = F.array_except(F.coalesce(keys, F.array().cast("array<string>")),
                                    F.array(*[F.lit(f) for f in fields]))
        paths.append(F.transform(undeclared, _prefixer(obj + ".")))
    per_record = c.select("partition", "offset",
                          F.explode(F.array_distinct(F.concat(*paths))).alias("path"))
    per_record = per_record.dropDuplicates(["partition", "offset", "path"])
    return per_record.groupBy("path").agg(F.count(F.lit(1)).alias("records"))


def _prefixer(prefix: str):
    return lambda k: F.concat(F.lit(prefix), k)


def catalog_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders and all products whose key and payload catalog numbers differ."""
    o = checked_orders(raw_orders(spark, base_dir)).filter(F.col("is_valid"))
    p = decoded_products(raw_products(spark, base_dir))

    def pick(df, source):
        k, v = F.col("doc.key.catalog_number"), F.col("doc.value.catalog_number")
        return df.filter(k.isNotNull() & v.isNotNull() & (k != v)).select(
            F.lit(source).alias("source"), "partition", "offset",
            k.alias("key_catalog_number"), v.alias("value_catalog_number"))

    return pick(o, "order").unionByName(pick(p, "product")).dropDuplicates(
        ["source", "partition", "offset"])


# A conforming date: yyyy-MM-ddTHH:mm:ss, a dot, six digits, then Z or +hh:mm / -hh:mm.
DATE_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}(Z|[+-]\d{2}:\d{2})\z"


def layout_instant(text) -> F.Column:
    """The instant that a date in the declared layout names, or null for any other text."""
    normalised = F.regexp_replace(text, r"Z\z", "+00:00")
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(DATE_SHAPE), parsed)


def check_date_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and product dates that break the declared layout; nothing is rejected."""
    o = checked_orders(raw_orders(spark, base_dir)).filter(F.col("decoded")).select(
        F.lit("order").alias("source"), "partition", "offset",
        F.col("doc.value.sales_date").alias("text"))
    p = decoded_products(raw_products(spark, base_dir)).filter(F.col("decoded")).select(
        F.lit("product").alias("source"), "partition", "offset",
        F.col("doc.value.selling_status_date").alias("text"))
    both = o.unionByName(p)
    bad = both.filter(F.col("text").isNotNull() & layout_instant(F.col("text")).isNull())
    return bad.dropDuplicates(["source", "partition", "offset"])
