"""Approximate aggregates held against exact counts and ranks."""

import math

from pyspark.sql import functions as F

from tidewater.plans import failures, record_stats


def test_distinct_orders_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    est = record_stats.approx_distinct_orders_daily(spark, base)
    exact = record_stats.order_totals_daily(spark, base)
    rows = est.join(exact, ["day", "country"], "full").collect()
    assert rows
    for r in rows:
        assert r["est_orders"] is not None and r["orders"] is not None
        assert abs(r["est_orders"] - r["orders"]) <= 0.05 * r["orders"]


def _rank_ok(values, got, q):
    """Some rank of ``got`` lies within 0.01 N of q N, give or take the one rank
    by which integer ranks can miss q N in a small group."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_quantity_quantiles_rank_within_one_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r["country"]: r for r in record_stats.order_quantity_quantiles(spark, base).collect()}
    valid = record_stats._valid_orders(spark, base).select("country", "quantity").collect()
    by_country = {}
    for r in valid:
        if r["quantity"] is not None:
            by_country.setdefault(r["country"], []).append(r["quantity"])
    for country, values in by_country.items():
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, got[country][col], q), (country, col)


def test_log_delay_quantiles_rank_within_one_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r["app_id"]: r for r in failures.log_delay_quantiles(spark, base).collect()}
    f = failures.failures(spark, base).select(
        "app_id", F.floor((F.unix_micros("logged_at") - F.unix_micros("failed_at")) / 1000)
        .alias("d")).collect()
    by_app = {}
    for r in f:
        by_app.setdefault(r["app_id"], []).append(r["d"])
    for app, values in by_app.items():
        for col, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert _rank_ok(values, got[app][col], q), (app, col)


def test_heavy_hitters_cover_one_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    est = {r["catalog_number"]: r["est_records"] for r in
           record_stats.approx_hot_catalog_numbers(spark, base).collect()}
    v = record_stats._valid_orders(spark, base)
    total = v.count()
    exact = {r["catalog_number"]: r["n"] for r in
             v.groupBy("catalog_number").agg(F.count(F.lit(1)).alias("n")).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in est and abs(est[k] - n) <= math.ceil(0.001 * total)
        if n < 0.009 * total:
            assert k not in est
