"""Corrections of a stored table of enriched orders, and live orders that wait."""

from pyspark.sql import functions as F

from documents import order, product
from helpers import envelope, same_rows, tables
from tidewater.plans.enrichment import enriched_rows
from tidewater.plans.reconciliation import correct_table, corrections
from tidewater.session import new_work_dir
from tidewater.streaming import jobs


def test_corrections_make_the_tables_equal(spark):
    folder = tables(spark, [("o", order(), 0, i, 5) for i in range(5)], [("p", product(), 0, 1, 0)])
    correct = enriched_rows(spark, folder)
    offset = F.col("order_offset")
    # Made-up faults: one order too few, one too many, one other version, one null.
    live = (correct.where(offset != 0)
            .withColumn("registration_id", F.when(offset == 1, "old").otherwise(F.col("registration_id")))
            .withColumn("model", F.when(offset != 2, F.col("model")))
            .withColumn("order_offset", F.when(offset == 3, 9).otherwise(offset).cast("long")))
    root = new_work_dir(spark, "test_corrections")
    found = correct_table(spark, live, correct, root).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (0, "insert", None, "reg-1"), (1, "update", "old", "reg-1"), (2, "update", "reg-1", "reg-1"),
        (3, "insert", None, "reg-1"), (9, "delete", "reg-1", None)]
    table = spark.read.parquet(f"{root}/corrected")
    assert same_rows(table.toPandas(), correct.toPandas())
    assert corrections(table, correct).count() == 0


def test_orders_wait_for_their_first_version(spark):
    w = new_work_dir(spark, "test_waiting")
    # Made-up topics: two orders come before the product; its second version changes nothing.
    slices = [([("a", order(), 0, 1, 0)], []), ([("b", order(), 0, 2, 10)], [("p", product("v1"), 0, 1, 20)]),
              ([("c", order(), 0, 3, 40)], [("p", product("v2"), 0, 2, 30)])]
    for i, (o, p) in enumerate(slices):
        envelope(spark, o).write.parquet(f"{w}/orders/slice={i}")
        (envelope(spark, p) if p else envelope(spark, o).limit(0)).write.parquet(f"{w}/products/slice={i}")
        jobs.stream_enrich_orders(spark, f"{w}/orders/*", f"{w}/products/*", f"{w}/out", f"{w}/ckpt",
                                  wait=True)
    rows = jobs.read_enriched(spark, f"{w}/out").collect()
    assert sorted((r["order_offset"], r["registration_id"], (r["joined_at"] - r["timestamp"]).seconds)
                  for r in rows) == [(1, "v1", 20), (2, "v1", 10), (3, "v2", 0)]
