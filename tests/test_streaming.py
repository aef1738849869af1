"""Streaming jobs over hand-landed slices, restarted between slices."""

import documents
from documents import product
from helpers import T0, envelope
from tidewater.session import new_work_dir
from tidewater.streaming import jobs


def order(number, catalog="40718"):
    return documents.order(catalog=f'"{catalog}"', number=f'"{number}"')


def test_live_enrichment_across_a_restart(spark):
    w = new_work_dir(spark, "test_stream_enrich")
    # Made-up topics. Slice 1: an order before any product (dropped), then v1
    # and an order; slice 2: v2, and an order that must see v2. A product
    # update alone emits nothing.
    orders1 = envelope(spark, [("1", order("1"), 0, 1, 0), ("2", order("2"), 0, 2, 20)])
    products1 = envelope(spark, [("13", product("v1"), 0, 1, 10)])
    orders2 = envelope(spark, [("3", order("3"), 0, 3, 120), ("4", order("4"), 0, 4, 60)])
    products2 = envelope(spark, [("13", product("v2", "false"), 0, 2, 100)])
    for i, (o, p) in enumerate([(orders1, products1), (orders2, products2)]):
        o.write.parquet(f"{w}/orders/slice={i}")
        p.write.parquet(f"{w}/products/slice={i}")
        jobs.stream_enrich_orders(spark, f"{w}/orders/*", f"{w}/products/*", f"{w}/out",
                                  f"{w}/ckpt")
    rows = jobs.read_enriched(spark, f"{w}/out").collect()
    got = sorted((r["order_offset"], r["registration_id"], r["is_selling"]) for r in rows)
    assert got == [(2, "v1", True), (3, "v2", False), (4, "v1", True)]


def test_records_delivered_again_are_enriched_once(spark):
    w = new_work_dir(spark, "test_stream_again")
    # Made-up topics: the second slice repeats an order, a broken order and a version.
    orders = [("1", order("1"), 0, 1, 20), ("2", "{}", 0, 2, 21), ("3", order("3"), 0, 3, 90)]
    versions = [("13", product("v1"), 0, 1, 10), ("13", product("v2"), 0, 2, 80)]
    for i, (o, p) in enumerate([(orders[:2], versions[:1]), (orders, versions)]):
        envelope(spark, o).write.parquet(f"{w}/orders/slice={i}")
        envelope(spark, p).write.parquet(f"{w}/products/slice={i}")
        jobs.stream_enrich_orders(spark, f"{w}/orders/*", f"{w}/products/*", f"{w}/out",
                                  f"{w}/ckpt")
    rows = jobs.read_enriched(spark, f"{w}/out").collect()
    assert sorted((r["order_offset"], r["registration_id"]) for r in rows) == [(1, "v1"), (3, "v2")]
    outputs = spark.read.parquet(f"{w}/out/outputs").groupBy("topic").count().collect()
    assert sorted(r["count"] for r in outputs) == [1, 2, 2, 2]


def test_latest_products_stream_emits_changes_only(spark):
    w = new_work_dir(spark, "test_stream_latest")
    first = envelope(spark, [("13", product("v1"), 0, 1, 0), ("13", product("v2"), 0, 2, 5)])
    # A redelivery of an older version must not replace the current one.
    second = envelope(spark, [("13", product("v1"), 0, 1, 0), ("13", product("v3"), 0, 3, 1)])
    for i, df in enumerate([first, second]):
        df.write.parquet(f"{w}/in/slice={i}")
        jobs.stream_latest_products(spark, f"{w}/in/*", f"{w}/out", f"{w}/ckpt")
    emitted = sorted((r["batch_id"], r["registration_id"])
                     for r in spark.read.parquet(f"{w}/out").collect())
    assert emitted == [(0, "v2"), (1, "v3")]
    final = jobs.read_latest_products(spark, f"{w}/out").collect()
    assert [(r["catalog_number"], r["offset"]) for r in final] == [("40718", 3)]


def test_failure_bursts_stream_with_a_late_row(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidewater.operators.monitoring import failure_blocks
    w = new_work_dir(spark, "test_stream_bursts")
    t0 = dt.datetime(2026, 1, 1)
    schema = "failure_id long, app_id string, failed_at timestamp, logged_at timestamp"

    def rows(ids_seconds, logged):
        return spark.createDataFrame(
            [(i, "app", t0 + dt.timedelta(seconds=s), t0 + dt.timedelta(seconds=logged))
             for i, s in ids_seconds], schema)
    # Made-up failure log: ten failures, then one logged late that belongs
    # among the first block and shifts every block after it.
    first = rows([(i, i * 3) for i in range(10)], 100)
    late = rows([(99, 4)], 1000)
    rules = spark.createDataFrame([("app", 3, 7_000)],
                                  "app_id string, max_failures int, failure_window_ms long")
    for i, df in enumerate([first, late]):
        df.write.parquet(f"{w}/in/slice={i}")
        jobs.stream_failure_bursts(spark, f"{w}/in/*", rules, f"{w}/out", f"{w}/ckpt",
                                   first.schema)
    got = sorted(tuple(r) for r in jobs.read_failure_bursts(spark, f"{w}/out").collect())
    everything = first.unionByName(late)
    expected = sorted(tuple(r) for r in failure_blocks(everything, rules)
                      .filter(F.col("is_burst")).drop("block_size").collect())
    assert got == expected
    assert len(expected) > 0
    # A failure after all others: only the last block is new, the four before it stay.
    rows([(100, 40), (101, 41)], 2000).write.parquet(f"{w}/in/slice=2")
    jobs.stream_failure_bursts(spark, f"{w}/in/*", rules, f"{w}/out", f"{w}/ckpt", first.schema)
    written = spark.read.parquet(f"{w}/out/blocks").filter("batch_id = 2").collect()
    assert [(r["block"], r["first_failure_id"], r["renumbered_from"]) for r in written] == [
        (4, 8, 4)]


def test_a_later_copy_writes_nothing_unless_its_id_is_smaller(spark):
    w = new_work_dir(spark, "test_stream_copies")
    # Made-up records: a null key is no empty key, and times differ by a second.
    slices = [[("a", "x", 1, 5, 0), (None, "x", 1, 6, 0), ("", "x", 1, 7, 0), ("a", "x", 1, 8, 0)],
              [("a", "x", 1, 9, 0), ("a", "x", 1, 10, 1)], [("a", "x", 0, 20, 0)]]
    for i, rows in enumerate(slices):
        envelope(spark, rows).write.parquet(f"{w}/in/slice={i}")
        jobs.stream_dedupe_orders(spark, f"{w}/in/*", f"{w}/out", f"{w}/ckpt")
    written = spark.read.parquet(f"{w}/out").collect()
    assert sorted((r["batch_id"], r["offset"]) for r in written) == [
        (0, 5), (0, 6), (0, 7), (1, 10), (2, 20)]
    kept = jobs.read_deduped(spark, f"{w}/out").collect()
    assert sorted(r["offset"] for r in kept) == [6, 7, 10, 20]
    assert {r["timestamp"] for r in kept if r["offset"] < 10} == {T0}


def test_copies_are_found_without_python_workers(spark):
    w = new_work_dir(spark, "test_stream_copy_plan")
    # Made-up records, one of them on a negative partition, as replayed records are.
    rows = [("a", "x", -2, 5, 0), ("a", "x", -2, 3, 0), ("a", "x", 1, 0, 0), ("b", "x", 0, 0, 0)]
    envelope(spark, rows).write.parquet(f"{w}/in/slice=0")
    query = jobs.stream_dedupe_orders(spark, f"{w}/in/*", f"{w}/out", f"{w}/ckpt")
    # One Python call for each group of copies would take longer than all other work.
    assert not query.lastProgress["stateOperators"]
    kept = jobs.read_deduped(spark, f"{w}/out").collect()
    assert sorted((r["partition"], r["offset"]) for r in kept) == [(-2, 3), (0, 0)]
