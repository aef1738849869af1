"""Broken checks, producers and countries that occur together in rejected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import ORDER
from tidewater.operators.validation import violations
from tidewater.plans.inputs import checked_orders, raw_orders
from tidewater.sources.records import distinct_records

# Traits that are not broken checks.
ORIGINS = {"source_system": "doc.audit.source_system", "country": "doc.key.country"}


def order_traits(orders: DataFrame) -> DataFrame:
    """(partition, offset, traits) of each record that parses but is invalid: its broken
    checks as 'path rule', its producer and its country."""
    rows = checked_orders(orders).where(F.col("decoded") & ~F.col("is_valid"))
    checks = F.transform(violations(ORDER, F.col("decoded"), F.col("doc"), include_lengths=False),
                         lambda v: F.concat_ws(" ", v["path"], v["rule"]))
    origins = [F.concat(F.lit(f"{name}="), F.col(path)) for name, path in ORIGINS.items()]
    traits = F.concat(checks, F.filter(F.array(*origins), lambda t: t.isNotNull()))
    return distinct_records(rows.select("partition", "offset", F.array_sort(traits).alias("traits")))


def frequent_patterns(records: DataFrame, percent: float = 1) -> DataFrame:
    """Sets of traits, with a broken check among them, that at least ``percent`` of the
    ``records`` have.

    A frequent set holds only frequent traits, so the others are dropped first. Few different
    combinations are left then; these are counted, and only they are taken apart into sets.
    """
    records = records.select("traits").groupBy("traits").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        least = (records.agg(F.sum("n")).first()[0] or 0) * percent / 100
        single = (records.select(F.explode("traits").alias("trait"), "n").groupBy("trait")
                  .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        # Each record has a trait per check and origin at most, which bounds the frequent ones.
        frequent = [r["trait"] for r in single.collect()]
    finally:
        records.unpersist()
    kept = F.array_intersect("traits", F.array(*map(F.lit, frequent)).cast("array<string>"))
    combined = (records.select(kept.alias("traits"), "n").groupBy("traits")
                .agg(F.sum("n").alias("n")).where(F.size("traits") > 0))
    chosen = F.filter("traits", lambda trait, i: F.getbit(F.col("members"), i) == 1)
    sets = (combined.withColumn("members", F.explode(F.sequence(
        F.lit(1).cast("long"), F.pow(F.lit(2), F.size("traits")).cast("long") - 1)))
        .select(chosen.alias("traits"), "n"))
    origin = rf"\A({'|'.join(ORIGINS)})="
    return (sets.where(F.exists("traits", lambda trait: ~trait.rlike(origin)))
            .groupBy("traits").agg(F.sum("n").alias("records")).where(F.col("records") >= least)
            .select(F.array_join("traits", "; ").alias("traits"),
                    F.size("traits").cast("int").alias("size"), "records"))


def violation_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """What rejected orders have in common, to trace faults to their cause."""
    return frequent_patterns(order_traits(raw_orders(spark, base_dir)))
