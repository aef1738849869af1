"""Queries stated in SQL, compared with DuckDB over the same tables."""

import duckdb
import pytest

from helpers import same_rows
from tidewater.plans import failures, products, record_stats, routing_jobs

TABLES = ["order_records", "product_records", "failure_events", "country_configs",
          "contract_rules"]

# Each query with the statement of its result.
QUERIES = [
    (record_stats.partition_stats, record_stats.PARTITION_STATS_SQL),
    (record_stats.dedupe_raw_orders, record_stats.FIRST_COPIES_SQL),
    (record_stats.duplicate_order_records, record_stats.LATER_COPIES_SQL),
    (record_stats.out_of_order_records, record_stats.LATE_RECORDS_SQL),
    (routing_jobs.source_records, routing_jobs.SOURCE_RECORDS_SQL),
    (failures.failure_summary, failures.FAILURE_SUMMARY_SQL),
    (failures.failure_bursts, failures.FAILURE_BLOCKS_SQL),
    (failures.shutdown_times, failures.SHUTDOWN_TIMES_SQL),
    (products.filter_products, products.FILTERED_PRODUCTS_SQL),
    (products.latest_products, products.LATEST_PRODUCTS_SQL),
    (products.products_as_of_time, products.PRODUCTS_AS_OF_SQL),
    (products.products_changed_between, products.CHANGED_PRODUCTS_SQL),
    (products.product_country_moves, products.COUNTRY_MOVES_SQL),
    (products.product_version_history, products.VERSION_HISTORY_SQL),
    (products.decode_products, products.DECODED_PRODUCTS_SQL),
    (products.rekey_products, products.REKEYED_PRODUCTS_SQL),
    (products.validate_products, products.PRODUCT_VIOLATIONS_SQL),
    (products.publish_filtered_products, products.PUBLISHED_PRODUCTS_SQL),
    (products.check_length, products.CATALOG_LENGTHS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb(spark, data_dir, scale, query, sql):
    base = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(sql).fetchdf()
    # Through DuckDB too, so that whole numbers with nulls look alike.
    got = con.from_arrow(query(spark, base).toArrow()).fetchdf()
    assert list(got.columns) == list(expected.columns)
    assert same_rows(got, expected)
