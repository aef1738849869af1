"""Upserts: replays change nothing, later arrivals win, nothing is deleted."""

from pyspark.sql import functions as F

from helpers import same_rows
from tidewater.operators.tables import merge_latest
from tidewater.plans import enrichment
from tidewater.plans.enrich_jobs import upsert_by_order
from tidewater.plans.products import latest_products, upsert_product_table


def test_merge_latest_is_idempotent_and_keeps_later_arrivals(spark):
    stored = spark.createDataFrame([("A", 0, 5, "a5"), ("B", 0, 2, "b2")],
                                   "k string, partition int, offset long, tag string")
    batch = spark.createDataFrame([("A", 0, 3, "a3"), ("A", 1, 5, "a5p1"), ("C", 0, 1, "c1")],
                                  "k string, partition int, offset long, tag string")
    once = merge_latest(stored, batch, "k")
    twice = merge_latest(once, batch, "k")
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [("A", 1, 5, "a5p1"), ("B", 0, 2, "b2"), ("C", 0, 1, "c1")]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_product_table_upsert_equals_latest(spark, data_dir):
    base = f"{data_dir}/odd"
    assert same_rows(latest_products(spark, base).toPandas(),
                     upsert_product_table(spark, base).toPandas())


def test_upsert_by_order_replaces_and_inserts(spark, data_dir):
    rows = enrichment.enriched_rows(spark, f"{data_dir}/sf0.001")
    cut = F.lit("2026-02-15T00:00:00Z").cast("timestamp")
    early = rows.filter(F.col("timestamp") < cut).withColumn("model", F.lit("old"))
    merged = upsert_by_order(early, rows)
    again = upsert_by_order(merged, rows)
    assert merged.count() == rows.count()
    assert merged.select("order_partition", "order_offset").distinct().count() == rows.count()
    assert merged.filter(F.col("model") == "old").count() == 0
    assert same_rows(merged.toPandas(), again.toPandas())
