"""Outcomes of orders, records behind failures, the sales table and withdrawn products."""

import datetime as dt

from pyspark.sql import functions as F

from documents import order, product
from helpers import T0, envelope, same_rows, tables
from tidewater.plans.enrichment import enriched_rows
from tidewater.plans.outcomes import order_outcomes, trace_failures
from tidewater.plans.sales_facts import FACT_SCHEMA, load_sales, load_sales_facts, read_sales
from tidewater.plans.withdrawals import enrich_with_deletes
from tidewater.session import new_work_dir


def test_each_order_has_one_outcome(spark):
    orders = envelope(spark, [
        ("a", order(), 0, 1, 5), ("a", order(), 0, 1, 5), ("b", order(), 0, 2, -5),
        ("c", order(quantity='"0"'), 0, 3, 5), (None, None, 0, 4, 5),
        ("d", order(country='"002"'), 0, 5, 5), ("e", order(country='" 001"'), 0, 6, 5),
        ("f", order(catalog='"11111"'), 0, 7, 5)])
    products = envelope(spark, [("p", product(), 0, 1, 0), ("p", product(country="002"), 0, 2, 0)])
    services = spark.createDataFrame([("s1", "001", True), ("s2", "001", True), ("s3", "002", False)],
                                     "app_id string, country string, enabled boolean")
    rows = order_outcomes(orders, products, services).collect()
    assert sorted((r["offset"], r["country"], r["outcome"]) for r in rows) == [
        (1, "001", "enriched"), (2, "001", "unmatched"), (3, "", "dead_letter"),
        (4, "", "dead_letter"), (5, "002", "no_service"), (6, " 001", "no_service"),
        (7, "001", "unmatched")]


def test_outcomes_agree_with_the_enrichment(spark, data_dir):
    base = f"{data_dir}/odd"
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    rows = order_outcomes(read("order_records"), read("product_records"), read("country_configs"))
    enriched = rows.where("outcome = 'enriched' and country = '001'").select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"))
    assert same_rows(enriched.toPandas(), enriched_rows(spark, base).select(
        "order_partition", "order_offset").toPandas())


def test_failures_name_their_records(spark):
    # Made-up failures for the test.
    failed = spark.createDataFrame(
        [(1, "s1", T0, "sales.orders.raw", 0, 1), (2, "s2", T0 + dt.timedelta(1), "sales.orders.raw", 0, 1),
         (3, "s1", T0, "sales.orders.raw", 0, 2), (4, "s1", T0, "sales.orders.raw", 0, 9),
         (5, "s1", T0, "catalog.products.canonical", 0, 1), (6, "s1", T0, "other", 0, 1),
         (7, "s1", T0, None, 0, 1), (8, "s1", T0, "catalog.products.canonical", 0, 2)],
        "failure_id long, app_id string, failed_at timestamp, topic string, partition int, offset long")
    orders = envelope(spark, [("a", order(), 0, 1, 0), ("a", order(), 0, 1, 0), ("b", None, 0, 2, 0)])
    products = envelope(spark, [("p", product(), 0, 1, 0), ("p", "{", 0, 2, 0)])
    rows = trace_failures(failed, orders, products).collect()
    assert sorted((r["topic"], r["offset"], r["failures"], r["services"], r["record_status"], r["value"])
                  for r in rows if r["value"]) == [
        ("catalog.products.canonical", 1, 1, 1, "valid", product()),
        ("catalog.products.canonical", 2, 1, 1, "invalid", "{"),
        ("sales.orders.raw", 1, 2, 2, "valid", order())]
    assert sorted((r["topic"], r["offset"], r["record_status"]) for r in rows if not r["value"]) == [
        ("other", 1, "missing"), ("sales.orders.raw", 2, "invalid"), ("sales.orders.raw", 9, "missing")]


def test_sales_are_typed_and_loaded_once(spark):
    texts = [dict(date='"2026-01-09T23:30:00.000000-01:00"'), dict(date='"n/a"'),
             dict(quantity=f'"{10**38}"'), dict(quantity=f'"{10**38 - 1}"')]
    rows = [("k", order(**t), 0, i, i) for i, t in enumerate(texts)]
    # A redelivery of the first order.
    folder = tables(spark, [*rows, ("k", order(**texts[0]), 0, 9, 0)], [("p", product(), 0, 1, 0)])
    root = new_work_dir(spark, "test_sales")
    for _ in range(2):
        facts = load_sales_facts(spark, folder, root=root)
        assert facts.schema.simpleString() == spark.createDataFrame([], FACT_SCHEMA).schema.simpleString()
        assert sorted((r["order_offset"], str(r["sales_day"]), int(r["quantity"])) for r in facts.collect()) == [
            (0, "2026-01-10", 7), (3, "2026-01-10", 10**38 - 1)]
        aside = spark.read.parquet(f"{root}/set_aside").collect()
        assert sorted((r["order_offset"], r["sales_date"]) for r in aside) == [
            (1, "n/a"), (2, "2026-01-10T11:59:00.250000Z")]
    assert read_sales(spark, root).where("sales_day = date'2026-01-09'").count() == 0


def test_a_load_without_rows_gives_an_empty_table(spark):
    root = new_work_dir(spark, "test_no_sales")
    load_sales(spark, enriched_rows(spark, tables(spark, [("a", None, 0, 1, 0)])), root)
    assert read_sales(spark, root).count() == 0


def test_a_null_value_withdraws_its_product(spark):
    orders = envelope(spark, [("o", order(), 0, i, s) for i, s in enumerate((5, 15, 25, 35))])
    topic = envelope(spark, [
        ("40718", product("reg-1"), 0, 1, 0), ("40718", None, 0, 5, 10),
        # Older by offset than the delete: does not bring the product back.
        ("40718", product("reg-2"), 0, 3, 20), ("40718", product("reg-3"), 0, 7, 30),
        ("50000", product(catalog="50000"), 0, 8, 0), ("50000", None, 0, 9, 1), (None, None, 0, 10, 0)])
    path = new_work_dir(spark, "test_withdrawn")
    rows = enrich_with_deletes(orders, topic, "001", path).collect()
    assert sorted((r["order_offset"], r["registration_id"]) for r in rows) == [(0, "reg-1"), (3, "reg-3")]
    table = spark.read.parquet(path).collect()
    assert [(r["catalog_number"], r["registration_id"]) for r in table] == [("40718", "reg-3")]
