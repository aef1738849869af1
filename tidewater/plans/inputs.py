"""Loading and checking the two topics, shared by the jobs.

Orders are decoded and validated against the order contract in the scan
stage. Products are decoded against the product contract but never
validated: the enrichment trusts them, and guards only against the faults
that make a product unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import ORDER, PRODUCT, Contract
from tidewater.operators.decoding import decode
from tidewater.operators.validation import violation_count
from tidewater.sources.records import read_records, scan_tasks, table_path

ORDER_TABLE = "order_records"
PRODUCT_TABLE = "product_records"


def raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, table_path(base_dir, ORDER_TABLE), scan_tasks(spark))


def raw_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, table_path(base_dir, PRODUCT_TABLE), scan_tasks(spark))


def checked_orders(raw: DataFrame, contract: Contract = ORDER) -> DataFrame:
    """Raw order rows plus ``decoded``, ``doc``, ``n_violations`` and ``is_valid``."""
    d = decode(raw, contract)
    n = violation_count(contract, F.col("decoded"), F.col("doc"), include_lengths=False)
    return d.withColumn("n_violations", n).withColumn("is_valid", F.col("n_violations") == 0)


def order_rows(raw: DataFrame, contract: Contract = ORDER) -> DataFrame:
    """Raw order rows plus ``is_valid`` and the order document as flat columns."""
    return checked_orders(raw, contract).select(*raw.columns, "is_valid", *order_fields())


def decoded_products(raw: DataFrame) -> DataFrame:
    """Raw product rows plus ``decoded`` and ``doc`` (selling flag read leniently)."""
    return decode(raw, PRODUCT, strict_booleans=True)


def order_fields() -> list:
    """The order document as flat, named columns."""
    return [
        F.col("doc.key.catalog_number").alias("key_catalog_number"),
        F.col("doc.key.country").alias("key_country"),
        F.col("doc.value.catalog_number").alias("catalog_number"),
        F.col("doc.value.order_number").alias("order_number"),
        F.col("doc.value.quantity").alias("quantity"),
        F.col("doc.value.sales_date").alias("sales_date"),
        F.col("doc.value.country").alias("value_country"),
        F.col("doc.audit.event_name").alias("event_name"),
        F.col("doc.audit.source_system").alias("source_system"),
    ]


def product_fields() -> list:
    """The product document as flat, named columns."""
    return [
        F.col("doc.key.catalog_number").alias("key_catalog_number"),
        F.col("doc.key.country").alias("key_country"),
        F.col("doc.value.catalog_number").alias("catalog_number"),
        F.col("doc.value.is_selling").alias("is_selling"),
        F.col("doc.value.model").alias("model"),
        F.col("doc.value.product_id").alias("product_id"),
        F.col("doc.value.registration_id").alias("registration_id"),
        F.col("doc.value.registration_number").alias("registration_number"),
        F.col("doc.value.selling_status_date").alias("selling_status_date"),
        F.col("doc.value.country").alias("value_country"),
        F.col("doc.audit.event_name").alias("event_name"),
        F.col("doc.audit.source_system").alias("source_system"),
    ]
