"""A typed fact table of enriched orders, stored by sales day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time_columns import utc_date
from tidewater.plans.enrichment import enriched_rows
from tidewater.plans.order_checks import layout_instant
from tidewater.plans.products import DEFAULT_COUNTRY
from tidewater.plans.record_stats import duplicate_order_records
from tidewater.session import new_work_dir

FACT_KEY = ["order_partition", "order_offset"]

FACT_SCHEMA = (
    "order_partition int, order_offset bigint, sales_day date, sold_at timestamp, "
    "catalog_number string, order_number string, quantity decimal(38,0), is_selling boolean, "
    "model string, registration_id string")

FACT_COLUMNS = [field.split()[0] for field in FACT_SCHEMA.split(", ")]


def typed_sales(enriched: DataFrame) -> DataFrame:
    """Enriched orders with ``sold_at``, ``sales_day`` and ``amount``, each null where the
    text has no such value: a date off the declared layout, a quantity of over 38 digits."""
    return (enriched.withColumn("sold_at", layout_instant(F.col("sales_date")))
            .withColumn("sales_day", utc_date("sold_at"))
            .withColumn("amount", F.col("quantity").try_cast("decimal(38,0)")))


def append_missing(rows: DataFrame, path: str, key: list[str], schema: str,
                   day: str | None = None) -> None:
    """Append the rows whose key the table at ``path`` lacks, so that a repeated load
    changes nothing. With ``day`` the table has one folder for each value of that column,
    and only the folders of the days loaded are searched for keys."""
    def writer(df: DataFrame, mode: str):
        out = (df.hint("rebalance", day) if day else df).write.mode(mode)
        return out.partitionBy(day) if day else out

    writer(rows.limit(0), "ignore").parquet(path)
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    on = [*key, day] if day else key
    writer(rows.join(stored.select(*on), on, "left_anti"), "append").parquet(path)


def load_sales(spark: SparkSession, enriched: DataFrame, root: str) -> None:
    """Load enriched orders into ``<root>/facts``, by sales day. Rows that cannot be
    converted go to ``<root>/set_aside`` with their text as given."""
    stage = new_work_dir(spark, "sales_stage")
    typed_sales(enriched).write.parquet(stage)
    rows = spark.read.parquet(stage)
    whole = F.col("sold_at").isNotNull() & F.col("amount").isNotNull()
    facts = rows.where(whole).withColumn("quantity", F.col("amount")).select(*FACT_COLUMNS)
    append_missing(facts, f"{root}/facts", FACT_KEY, FACT_SCHEMA, "sales_day")
    aside = rows.where(~whole).select(*enriched.columns)
    append_missing(aside, f"{root}/set_aside", FACT_KEY, _ddl(aside))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The fact table; a filter on ``sales_day`` reads only the folders of those days."""
    return spark.read.schema(FACT_SCHEMA).parquet(f"{root}/facts").select(*FACT_COLUMNS)


def load_sales_facts(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                     root: str | None = None) -> DataFrame:
    """Load one country's enriched orders, first copies only, and read the table back."""
    root = root or new_work_dir(spark, "sales")
    # Later copies are few, so that the enriched orders need no shuffle to lose them.
    later = duplicate_order_records(spark, base_dir).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"))
    load_sales(spark, enriched_rows(spark, base_dir, country).join(later, FACT_KEY, "left_anti"),
               root)
    return read_sales(spark, root)
