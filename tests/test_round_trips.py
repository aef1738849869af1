"""Round trips through encodings and sinks, and plan properties of the batch jobs."""

from pyspark.sql import functions as F

from helpers import same_rows

from tidewater.plans import enrich_jobs, enrichment, routing_jobs
from tidewater.plans.enrichment import ENRICHED_COLUMNS


def test_encoded_json_gives_back_the_row(spark, data_dir):
    base = f"{data_dir}/odd"
    enc = enrich_jobs.encode_enriched(spark, base)
    schema = ("struct<key: struct<catalog_number: string, country: string>, "
              "value: struct<catalog_number: string, order_number: string, quantity: string, "
              "sales_date: string, is_selling: boolean, model: string, product_id: string, "
              "registration_id: string, registration_number: string, "
              "selling_status_date: string, country: string>, "
              "audit: struct<event_name: string, source_system: string>>")
    back = enc.select("order_partition", "order_offset", F.from_json("json", schema).alias("d"))
    flat = back.select(
        "order_partition", "order_offset", F.col("d.value.catalog_number").alias("catalog_number"),
        F.col("d.key.country").alias("country"), "d.value.order_number", "d.value.quantity",
        "d.value.sales_date", F.col("d.value.country").alias("value_country"),
        "d.value.is_selling", "d.value.model", "d.value.product_id", "d.value.registration_id",
        "d.value.registration_number", "d.value.selling_status_date", "d.audit.event_name",
        "d.audit.source_system")
    rows = enrichment.enriched_rows(spark, base).drop("timestamp")
    assert same_rows(rows.select(*flat.columns).toPandas(), flat.toPandas())
    assert enc.filter(F.col("json").contains(":null")).count() == 0


def test_sink_round_trip_is_exact_and_idempotent(spark, data_dir):
    base = f"{data_dir}/odd"
    back = routing_jobs.sink_roundtrip(spark, base)
    source = routing_jobs.source_records(spark, base)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0


def test_one_country_folder_holds_exactly_its_orders(spark, data_dir):
    from tidewater.plans.inputs import checked_orders, raw_orders
    from tidewater.session import new_work_dir
    base = f"{data_dir}/odd"
    path = new_work_dir(spark, "test_by_country")
    routing_jobs.write_canonical_by_country(spark, base, out_dir=path)
    one = routing_jobs.read_country(spark, path, "001").select("partition", "offset")
    valid = (checked_orders(raw_orders(spark, base))
             .filter(F.col("is_valid") & (F.col("doc.key.country") == "001"))
             .select("partition", "offset").distinct())
    assert one.exceptAll(valid).count() == 0
    assert valid.exceptAll(one).count() == 0


def test_batch_enrichment_runs_no_python(spark, data_dir, capsys):
    enrichment.enriched_rows(spark, f"{data_dir}/odd").select(*ENRICHED_COLUMNS).explain()
    plan = capsys.readouterr().out
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in plan
