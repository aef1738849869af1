"""As-of and latest lookups against brute-force replays."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.operators.lookup import (as_of_lookup, interval_pieces, latest_lookup,
                                        occupied_buckets)
from tidewater.operators.tables import latest_by_key, version_intervals
from tidewater.plans import enrichment as E
from tidewater.plans import inputs as I
from tidewater.plans import products as P

BASE = dt.datetime(2026, 1, 1)


def brute_as_of(orders, versions):
    out = {}
    for oid, key, t in orders:
        vis = [(off, part) for k, vt, part, off in versions if k == key and vt <= t]
        if vis:
            off, part = max(vis)
            out[oid] = (part, off)
    return out


def run_as_of(spark, orders, versions, bucket_seconds):
    o = spark.createDataFrame(orders, "oid int, catalog_number string, timestamp timestamp")
    v = spark.createDataFrame(versions,
                              "catalog_number string, timestamp timestamp, partition int, offset long")
    buckets = occupied_buckets(o, bucket_seconds=bucket_seconds)
    j = as_of_lookup(o, v, "catalog_number", buckets, bucket_seconds=bucket_seconds)
    return {r["oid"]: (r["version_partition"], r["version_offset"]) for r in j.collect()}


def test_as_of_small_cases(spark):
    # Ties are visible, later arrivals with older timestamps win once visible,
    # and orders before the first version find nothing.
    versions = [("A", BASE, 0, 1), ("A", BASE + dt.timedelta(hours=5), 0, 2),
                ("A", BASE + dt.timedelta(hours=2), 0, 3), ("B", BASE + dt.timedelta(days=3), 1, 1)]
    orders = [(1, "A", BASE - dt.timedelta(seconds=1)), (2, "A", BASE),
              (3, "A", BASE + dt.timedelta(hours=1)), (4, "A", BASE + dt.timedelta(hours=2)),
              (5, "A", BASE + dt.timedelta(hours=6)), (6, "B", BASE + dt.timedelta(days=2)),
              (7, "B", BASE + dt.timedelta(days=9)), (8, "C", BASE)]
    got = run_as_of(spark, orders, versions, 86_400)
    assert got == {2: (0, 1), 3: (0, 1), 4: (0, 3), 5: (0, 3), 7: (1, 1)}
    assert got == brute_as_of(orders, versions)


def test_a_fact_far_off_adds_one_piece_per_key(spark):
    versions = spark.createDataFrame([("A", BASE, 0, 1), ("B", BASE, 0, 2)],
                                     "catalog_number string, timestamp timestamp, partition int, offset long")
    facts = spark.createDataFrame([(BASE,), (dt.datetime(9999, 12, 30),)], "timestamp timestamp")
    buckets = occupied_buckets(facts)
    assert len(buckets) == 2
    assert interval_pieces(versions, "catalog_number", buckets).count() == 4


def test_as_of_random_against_replay(spark):
    rnd = random.Random(7)
    keys = ["k%d" % i for i in range(6)]
    versions = [(rnd.choice(keys), BASE + dt.timedelta(minutes=rnd.randrange(-60 * 24 * 400,
                                                                           60 * 24 * 20)),
                 rnd.randrange(3), off) for off in range(120)]
    orders = [(i, rnd.choice(keys + ["none"]),
               BASE + dt.timedelta(minutes=rnd.randrange(-600, 60 * 24 * 25))) for i in range(800)]
    orders += [(1000 + i, k, t) for i, (k, t, _, _) in enumerate(versions[:40])]
    for bucket in (3600, 86_400, 7 * 86_400):
        assert run_as_of(spark, orders, versions, bucket) == brute_as_of(orders, versions)


def test_version_intervals_do_not_overlap(spark):
    versions = [("A", BASE, 0, 1), ("A", BASE + dt.timedelta(hours=5), 0, 2),
                ("A", BASE + dt.timedelta(hours=2), 0, 3), ("A", BASE + dt.timedelta(hours=9), 0, 4)]
    v = spark.createDataFrame(versions,
                              "catalog_number string, timestamp timestamp, partition int, offset long")
    rows = version_intervals(v, "catalog_number").orderBy("valid_from").collect()
    assert [(r["offset"], r["valid_from"], r["valid_to"]) for r in rows] == [
        (1, BASE, BASE + dt.timedelta(hours=2)),
        (3, BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=9)),
        (4, BASE + dt.timedelta(hours=9), None)]


def test_latest_by_key_ignores_time(spark):
    v = spark.createDataFrame([("A", 0, 5, "old-time"), ("A", 1, 5, "winner"), ("A", 0, 3, "x"),
                               (None, 0, 9, "null key")],
                              "k string, partition int, offset long, tag string")
    rows = latest_by_key(v, "k").collect()
    assert [(r["k"], r["tag"]) for r in rows] == [("A", "winner")]


def test_latest_lookup_keeps_unmatched_facts(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "B")], "oid int, k string")
    table = spark.createDataFrame([("A", 7)], "k string, v int")
    rows = latest_lookup(facts, table, "k", how="left").collect()
    assert sorted((r["oid"], r["v"]) for r in rows) == [(1, 7), (2, None)]


def test_enrichment_join_matches_replay_on_odd_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    orders = E.country_orders(I.checked_orders(I.raw_orders(spark, base)), "001").select(
        F.struct("order_partition", "order_offset").alias("oid"), "catalog_number",
        "timestamp").collect()
    versions = E.joinable_versions(P.product_versions(spark, base, "001")).select(
        "catalog_number", "timestamp", "partition", "offset").collect()
    expected = brute_as_of([(tuple(o["oid"]), o["catalog_number"], o["timestamp"]) for o in orders],
                           [tuple(v) for v in versions])
    got = {(r["order_partition"], r["order_offset"]): (r["product_partition"], r["product_offset"])
           for r in E.join_as_of(spark, base).collect()}
    assert got == expected
    unmatched = E.unmatched_orders(spark, base).count()
    assert unmatched + len(got) == len(orders)
