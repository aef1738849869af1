"""Failure blocks: fixed, not sliding, with per-service rules."""

import datetime as dt

from tidewater.operators.monitoring import failure_blocks, first_shutdown

T = dt.datetime(2026, 1, 1)


def blocks(spark, seconds, n=5, window_ms=10_000):
    f = spark.createDataFrame(
        [("app", T + dt.timedelta(seconds=s), i) for i, s in enumerate(seconds)],
        "app_id string, failed_at timestamp, failure_id long")
    rules = spark.createDataFrame([("app", n, window_ms)],
                                  "app_id string, max_failures int, failure_window_ms long")
    return failure_blocks(f, rules).orderBy("block").collect()


def test_burst_at_the_limit(spark):
    rows = blocks(spark, [0, 1, 2, 3, 10])
    assert [(r["block"], r["span_ms"], r["is_burst"]) for r in rows] == [(1, 10_000, True)]


def test_just_over_the_limit(spark):
    rows = blocks(spark, [0, 1, 2, 3, 10.001])
    assert [(r["span_ms"], r["is_burst"]) for r in rows] == [(10_001, False)]


def test_blocks_do_not_slide(spark):
    rows = blocks(spark, [0, 20, 21, 22, 23, 24])
    assert [(r["block"], r["is_burst"]) for r in rows] == [(1, False)]


def test_rule_per_service_and_shutdown(spark):
    rows = blocks(spark, [0, 100, 200, 300, 301, 302, 400], n=3, window_ms=60_000)
    assert [(r["block"], r["first_failure_id"], r["is_burst"]) for r in rows] == [
        (1, 0, False), (2, 3, True)]
    f = spark.createDataFrame([("app", T + dt.timedelta(seconds=s), i) for i, s in
                               enumerate([0, 100, 200, 300, 301, 302])],
                              "app_id string, failed_at timestamp, failure_id long")
    rules = spark.createDataFrame([("app", 3, 60_000)],
                                  "app_id string, max_failures int, failure_window_ms long")
    s = first_shutdown(failure_blocks(f, rules)).collect()
    assert [(r["shutdown_at"], r["failures_seen"]) for r in s] == [
        (T + dt.timedelta(seconds=302), 6)]


def test_defaults_without_rule(spark):
    f = spark.createDataFrame([("other", T + dt.timedelta(seconds=s), i) for i, s in
                               enumerate([0, 1, 2, 3, 4])],
                              "app_id string, failed_at timestamp, failure_id long")
    rules = spark.createDataFrame([("app", 3, 60_000)],
                                  "app_id string, max_failures int, failure_window_ms long")
    rows = failure_blocks(f, rules).collect()
    assert [(r["block"], r["is_burst"]) for r in rows] == [(1, True)]
