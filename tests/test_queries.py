"""Each job over one small pair of topics, with the rows that follow from its rules."""

import pytest

from documents import order, product
from helpers import tables
from tidewater.plans import enrich_jobs, enrichment, order_checks, record_stats, routing_jobs

# Made-up topics. Orders 1 and 6 are valid, 6 has another catalog number in its key; the
# second version of the product is no longer sold.
ORDERS = [
    ("1", order(), 0, 1, 5), ("2", order(quantity='"0"'), 0, 2, 6),
    ("3", order(source="null", extra=', "gift": 1'), 0, 3, 7), ("4", "{}", 0, 4, 8),
    ("5", "no order", 0, 5, 9),
    ("6", order(key='{"catalog_number": "11111", "country": "001"}', quantity='"2"'), 0, 6, 30)]
PRODUCTS = [("p", product("v1"), 0, 1, 0), ("p", product("v2", "false"), 0, 2, 20)]

EXPECTED = {
    order_checks.decode_orders: ("offset, decoded, quantity", [
        (1, True, "7"), (2, True, "0"), (3, True, "7"), (4, True, None), (5, False, None),
        (6, True, "2")]),
    order_checks.violation_report: ("offset, path, rule", [
        (2, "value.quantity", "pattern"), (3, "audit.source_system", "required"),
        (4, "audit", "required"), (4, "key", "required"), (4, "value", "required"),
        (5, "", "decode")]),
    order_checks.check_required: ("offset, path", [
        (3, "audit.source_system"), (4, "audit"), (4, "key"), (4, "value")]),
    order_checks.check_pattern: ("offset, path, text", [(2, "value.quantity", "0")]),
    order_checks.dead_letter_reasons: ("path, rule, records", [
        ("", "decode", 1), ("audit", "required", 1), ("audit.source_system", "required", 1),
        ("key", "required", 1), ("value", "required", 1), ("value.quantity", "pattern", 1)]),
    order_checks.split_orders: ("offset, branch", [
        (1, "valid"), (2, "invalid"), (3, "invalid"), (4, "invalid"), (5, "unparsed"), (6, "valid")]),
    order_checks.unknown_field_report: ("path, records", [("value.gift", 1)]),
    order_checks.catalog_key_mismatch: (
        "source, offset, key_catalog_number, value_catalog_number", [("order", 6, "11111", "40718")]),
    enrichment.join_latest: ("order_offset, product_offset", [(1, 2), (6, 2)]),
    enrichment.join_as_of: ("order_offset, product_offset", [(1, 1), (6, 2)]),
    enrichment.merge_projection: ("order_offset, quantity, registration_id, is_selling", [
        (1, "7", "v2", False), (6, "2", "v2", False)]),
    enrichment.asof_latest_differences: ("order_offset, asof_offset, latest_offset", [(1, 1, 2)]),
    enrichment.order_product_coverage: (
        "catalog_number, orders, matched, unmatched, quantity_matched", [("40718", 2, 2, 0, 9)]),
    enrichment.orders_for_unsold_products: ("order_offset", [(6,)]),
    enrichment.quantity_by_model_daily: (
        "cast(day as string), model, orders, quantity", [("2026-01-10", "Kettle 2", 2, 9)]),
    enrichment.audit_lineage: ("order_offset, event_name, source_system", [
        (1, "Order placed+Listed", "shop+catalog"), (6, "Order placed+Listed", "shop+catalog")]),
    enrich_jobs.validate_enriched: ("order_offset, is_valid, violations", [(1, True, 0), (6, True, 0)]),
    enrich_jobs.upsert_enriched_orders: ("order_offset, registration_id", [(1, "v1"), (6, "v2")]),
    record_stats.hot_catalog_numbers: ("catalog_number, records, share", [("40718", 2, 1.0)]),
    routing_jobs.publish_filtered_orders: ("offset, new_key", [(1, "40718"), (6, "40718")]),
}


@pytest.fixture(scope="module")
def topics(spark):
    # The first records are delivered twice.
    return tables(spark, ORDERS + ORDERS[:3], PRODUCTS + PRODUCTS[:1])


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, topics, job):
    columns, rows = EXPECTED[job]
    found = job(spark, topics).selectExpr(*columns.split(", "))
    assert sorted(tuple(r) for r in found.collect()) == rows
