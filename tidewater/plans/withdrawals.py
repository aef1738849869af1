"""Enrichment against a product topic in which a null value withdraws its key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.lookup import as_of_lookup, occupied_buckets
from tidewater.operators.tables import latest_by_key
from tidewater.plans.enrichment import country_orders, joinable_versions, merge_order_product
from tidewater.plans.inputs import checked_orders, decoded_products, product_fields
from tidewater.plans.products import TABLE_COLUMNS
from tidewater.sources.records import distinct_records


def keyed_versions(topic: DataFrame) -> DataFrame:
    """Product versions and deletes of a topic keyed by catalog number: the columns of the
    product document, ``has_audit``, and ``deleted`` where the value is null."""
    rows = decoded_products(topic.where("key is not null")).select(
        "partition", "offset", "timestamp", "key", F.col("value").isNull().alias("deleted"),
        F.col("doc.audit").isNotNull().alias("has_audit"), *product_fields())
    return distinct_records(rows.withColumn("catalog_number", F.col("key")).drop("key"))


def enrich_with_deletes(orders: DataFrame, topic: DataFrame, country: str,
                        table_path: str) -> DataFrame:
    """Enriched orders of one country; the final product table is written to ``table_path``.

    The last record of a catalog number to arrive, among those up to the order's time,
    decides: a version is joined, a delete drops the order. A delete never brings an
    older version back. The table written holds no deleted keys.
    """
    versions = keyed_versions(topic)
    (latest_by_key(versions.select(*TABLE_COLUMNS, "deleted"), "catalog_number")
     .where("not deleted").drop("deleted").write.mode("overwrite").parquet(table_path))
    pairs = as_of_lookup(country_orders(checked_orders(orders), country),
                         joinable_versions(versions, keep=["deleted"]), "catalog_number",
                         occupied_buckets(orders))
    return merge_order_product(pairs.where("not deleted"))
