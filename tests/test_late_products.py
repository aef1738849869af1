"""Late registrations correct the enriched orders they affect, and orders stop waiting."""

import random

import documents
from documents import order, product
from helpers import envelope
from tidewater.plans.late_products import apply_late_products, build_table, read_table
from tidewater.session import new_work_dir
from tidewater.streaming import jobs


def test_no_orders_and_no_late_products(spark):
    root = new_work_dir(spark, "test_late_empty")
    none = envelope(spark, [("k", "{}", 0, 0, 0)])
    build_table(spark, none, envelope(spark, [("p", product(), 0, 1, 0)]), root)
    assert apply_late_products(spark, envelope(spark, [("p", product("r2"), 0, 2, 5)]), root).count() == 0
    assert read_table(spark, root).count() == 0


def test_waiting_orders_expire(spark):
    w = new_work_dir(spark, "test_expired")
    # Made-up topics, limit 100 s. Order 1 gets its product just in time, order 2 a second late,
    # order 3 has none, order 4 still waits at the end.
    number = {i: f'"{i}{i}{i}{i}{i}"' for i in range(1, 5)}
    slices = [([(1, 0), (2, 0), (3, 10)], []), ([], [(1, 100), (2, 101)]), ([(4, 111)], []),
              ([], [(3, 130)])]
    for i, (o, p) in enumerate(slices):
        nothing = envelope(spark, [("k", "v", 0, 0, 0)]).limit(0)
        (envelope(spark, [(str(k), order(catalog=number[k], number=f'"{k}"'), 0, k, t) for k, t in o])
         if o else nothing).write.parquet(f"{w}/orders/slice={i}")
        (envelope(spark, [(str(k), product(f"r{k}", catalog=str(k) * 5), 0, k, t) for k, t in p])
         if p else nothing).write.parquet(f"{w}/products/slice={i}")
        jobs.stream_enrich_orders(spark, f"{w}/orders/*", f"{w}/products/*", f"{w}/out", f"{w}/ckpt",
                                  wait=True, expire_after=100)
    expired = jobs.read_expired(spark, f"{w}/out").collect()
    assert sorted((r["order_offset"], r["catalog_number"], (r["expired_at"] - r["timestamp"]).seconds)
                  for r in expired) == [(2, "22222", 100), (3, "33333", 100)]
    enriched = jobs.read_enriched(spark, f"{w}/out").collect()
    assert [(r["order_offset"], r["registration_id"]) for r in enriched] == [(1, "r1")]
