"""The enrichment job: its outputs, payloads and failure on unusable products."""

import pytest
from pyspark.sql import functions as F

from documents import order
from helpers import same_rows
from tidewater.plans import enrichment
from tidewater.plans.inputs import raw_orders


def test_services_in_one_pass_equal_one_job_per_country(spark, data_dir):
    from tidewater.plans.enrich_jobs import enrich_orders_by_config
    base = f"{data_dir}/odd"
    got = enrich_orders_by_config(spark, base).toPandas()
    cfg = spark.read.parquet(f"{base}/country_configs.parquet").filter(
        F.col("enabled") & (F.col("starting_offsets") == "earliest")).collect()
    parts = [enrichment.enriched_rows(spark, base, r["country"]).toPandas().assign(
        app_id=r["app_id"]) for r in cfg]
    import pandas as pd
    expected = pd.concat(parts, ignore_index=True)
    assert same_rows(expected[list(got.columns)], got)
