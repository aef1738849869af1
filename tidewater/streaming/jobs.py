"""Continuous versions of the jobs, over topics read as streams.

Every job takes its input folder (or folders), an output location and a
checkpoint location, processes what is available and stops; started again
on the same checkpoint it carries on after the last committed micro-batch.
Single-topic jobs take ``max_files_per_trigger`` to bound a micro-batch
during a backlog. The enrichment reads two topics and takes no such limit:
limits apply per source, so orders could outrun the products they need.
Records are never dropped for lateness: late rows count in their hour, window
or block like any other. What was read is remembered as runs of offsets, so a
record delivered again changes nothing and the memory doesn't grow with the topic.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.contracts import ORDER, Contract
from tidewater.functions.quantities import fitting_long, whole_number
from tidewater.functions.time_columns import floor_to
from tidewater.operators.lookup import as_of_lookup, occupied_buckets
from tidewater.operators.monitoring import failure_blocks
from tidewater.operators.offset_ranges import without_repeats
from tidewater.operators.routing import split
from tidewater.operators.tables import latest_by_key
from tidewater.plans.enrichment import (ENRICHED_COLUMNS, ENRICHED_SCHEMA, joinable_versions,
                                        merge_order_product)
from tidewater.plans.inputs import checked_orders, order_rows, product_fields
from tidewater.plans.pipeline import Topics, enriched_document, topic_path
from tidewater.plans.products import TABLE_COLUMNS, country_products
from tidewater.functions.json_columns import encode_document
from tidewater.sources.records import ENVELOPE_COLUMNS, distinct_records, read_records_stream
from tidewater.streaming.sinks import (BATCH_COL, batch_writer, delivered_again, first_seen,
                                       read_batches, run_to_end, write_batch)

# What names a partition among several topics.
PARTITION = ["topic", "partition"]

ENRICHED_OUTPUT_SCHEMA = (
    f"key string, value string, {ENRICHED_SCHEMA}, product_partition int, "
    f"product_offset bigint, joined_at timestamp, topic string, {BATCH_COL} bigint")


def _for_new_records(spark: SparkSession, source: str | DataFrame, checkpoint: str,
                     max_files_per_trigger: int | None, every: str | None,
                     handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Call ``handle`` with the records of each micro-batch that no earlier one had.

    What was read is remembered as runs of offsets beside the checkpoint.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        handle(first_seen(spark, batch, PARTITION, f"{checkpoint}/seen", batch_id), batch_id)

    stream = read_records_stream(spark, source, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(process), checkpoint, every)


def stream_records(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   every: str | None = None) -> StreamingQuery:
    """Copy a record stream to a parquet dataset, one row per record, exactly once."""
    return _for_new_records(
        spark, source, checkpoint, max_files_per_trigger, every,
        lambda records, batch_id: write_batch(distinct_records(records), sink, batch_id))


def stream_seen_offsets(spark: SparkSession, source: str | DataFrame, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Keep account of the offsets read from a record stream, as runs of consecutive ones."""
    return _for_new_records(spark, source, checkpoint, max_files_per_trigger, every,
                            lambda records, batch_id: None)


def read_seen_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(topic, partition, first_offset, last_offset) of each run read so far. The offsets
    between two runs of a partition are those that never came."""
    runs = spark.read.parquet(f"{checkpoint}/seen/slot*")
    last = runs.agg(F.max(BATCH_COL).alias(BATCH_COL))
    return runs.join(F.broadcast(last), BATCH_COL).drop(BATCH_COL)


def stream_route_orders(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Route a raw order stream into ``branch=canonical`` and ``branch=dead_letter``."""
    def route(records: DataFrame, batch_id: int) -> None:
        labelled = split(checked_orders(records), [("canonical", F.col("is_valid"))],
                         default="dead_letter")
        rows = distinct_records(labelled.select("partition", "offset", "key", "value", "timestamp",
                                                "branch"))
        write_batch(rows, sink, batch_id, ["branch"])

    return _for_new_records(spark, source, checkpoint, max_files_per_trigger, every, route)


FIRST_COPY = ("copies string, partition int, offset long, key string, value string, micros long, "
              "replaced_partition int, replaced_offset long")

# More than any offset: partition * OFFSETS + offset orders records as (partition, offset) does.
OFFSETS = Decimal(10 ** 19)


def _first_copies(records: DataFrame) -> DataFrame:
    """Per group of copies the smallest (partition, offset), found without sorting texts."""
    place = (F.col("partition") * F.lit(OFFSETS) + F.col("offset")).cast("decimal(38,0)")
    first = records.groupBy("key", "value", F.unix_micros("timestamp").alias("micros")).agg(
        F.min(place).alias("_place"))
    offset = F.pmod("_place", F.lit(OFFSETS))
    # Nulls have no field in the JSON text, so they differ from empty strings.
    copies = F.sha2(F.to_json(F.struct("key", "value", "micros")), 256)
    return first.select(
        copies.alias("copies"),
        ((F.col("_place") - offset) / F.lit(OFFSETS)).cast("int").alias("partition"),
        offset.cast("long").alias("offset"), "key", "value", "micros")


def stream_dedupe_orders(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         every: str | None = None) -> StreamingQuery:
    """Keep the first copy (smallest partition, then offset) of each group of copies.

    Copies share key, value and timestamp. The rows written are what the stream remembers:
    each holds a digest of these and the record's id, and a micro-batch reads digests and
    ids, no texts, of earlier rows in its own span of time. A later copy writes nothing,
    unless its id is smaller than that of the copy written before, which it then replaces.
    """
    def keep_first(batch: DataFrame, batch_id: int) -> None:
        first = _first_copies(batch)
        time = F.unix_micros("timestamp")
        start, end = batch.agg(F.min(time), F.max(time)).first()
        seen = (spark.read.schema(f"{FIRST_COPY}, {BATCH_COL} long").parquet(sink) if batch_id
                else spark.createDataFrame([], f"{FIRST_COPY}, {BATCH_COL} long"))
        here = F.col("micros").between(F.lit(start), F.lit(end)) | F.col("micros").isNull()
        before = seen.where((F.col(BATCH_COL) < batch_id) & here).groupBy("copies").agg(
            F.min(F.struct("partition", "offset")).alias("_old"))
        kept = first.join(before, "copies", "left").where(
            F.col("_old").isNull() | (F.struct("partition", "offset") < F.col("_old")))
        write_batch(kept.select("*", F.col("_old.partition").alias("replaced_partition"),
                                F.col("_old.offset").alias("replaced_offset")).drop("_old"),
                    sink, batch_id)

    stream = read_records_stream(spark, source, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(keep_first), checkpoint, every)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    """The first copies; where a smaller one came later, that one."""
    rows = read_batches(spark, sink, FIRST_COPY)
    replaced = rows.where("replaced_offset is not null").select(
        "copies", F.col("replaced_partition").alias("partition"),
        F.col("replaced_offset").alias("offset"))
    return rows.join(replaced, ["copies", "partition", "offset"], "left_anti").select(
        "partition", "offset", "key", "value", F.timestamp_micros("micros").alias("timestamp"))


def stream_hourly_dead_letter_rate(spark: SparkSession, source: str | DataFrame, sink: str,
                                   checkpoint: str,
                                   max_files_per_trigger: int | None = None,
                                   every: str | None = None) -> StreamingQuery:
    """Records and dead letters per UTC hour, counted as records arrive: each micro-batch
    adds the counts of its new records, late ones included."""
    def count(records: DataFrame, batch_id: int) -> None:
        rows = distinct_records(checked_orders(records).select("partition", "offset", "timestamp",
                                                               "is_valid"))
        write_batch(rows.groupBy(floor_to("timestamp", 3600).alias("hour")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("dead_letters")), sink, batch_id)

    return _for_new_records(spark, source, checkpoint, max_files_per_trigger, every, count)


def read_hourly_rates(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink, "hour timestamp, records long, dead_letters long")
    rows = rows.groupBy("hour").agg(
        F.sum("records").alias("records"), F.sum("dead_letters").alias("dead_letters"))
    return rows.select("hour", "records", "dead_letters",
                       (F.col("dead_letters") / F.col("records")).alias("rate"))


def stream_order_windows(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                         window_seconds: int = 600,
                         max_files_per_trigger: int | None = None,
                         every: str | None = None) -> StreamingQuery:
    """Valid orders and quantity per key country in fixed windows of record time, added up
    as for the dead letter rate."""
    def count(records: DataFrame, batch_id: int) -> None:
        rows = distinct_records(checked_orders(records).filter("is_valid").select(
            "partition", "offset", "timestamp", F.col("doc.key.country").alias("country"),
            whole_number("doc.value.quantity").alias("quantity")))
        write_batch(rows.groupBy(floor_to("timestamp", window_seconds).alias("window_start"),
                                 "country").agg(F.count(F.lit(1)).alias("orders"),
                                                F.sum("quantity").alias("quantity")),
                    sink, batch_id)

    return _for_new_records(spark, source, checkpoint, max_files_per_trigger, every, count)


def read_order_windows(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink, "window_start timestamp, country string, orders long, "
                                     "quantity decimal(38,0)")
    return rows.groupBy("window_start", "country").agg(
        F.sum("orders").alias("orders"), fitting_long(F.sum("quantity")).alias("quantity"))


PRODUCT_ROW = T.StructType([
    T.StructField("catalog_number", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("registration_id", T.StringType()),
    T.StructField("is_selling", T.BooleanType()), T.StructField("model", T.StringType()),
    T.StructField("selling_status_date", T.StringType())])
PRODUCT_STATE = T.StructType([f for f in PRODUCT_ROW.fields if f.name != "catalog_number"])


def _keep_latest(key, chunks, state):
    """Per catalog number: replace the stored version when a later arrival shows up.

    Only the best version of the micro-batch is kept while reading the
    chunks, so memory stays one row per key however many versions arrive.
    Emits the row only when it changed.
    """
    best = None
    if state.exists:
        best = state.get
    changed = False
    for pdf in chunks:
        if pdf.empty:
            continue
        top = pdf.sort_values(["offset", "partition"]).iloc[-1]
        cand = (int(top["partition"]), int(top["offset"]), top["registration_id"],
                None if pd.isna(top["is_selling"]) else bool(top["is_selling"]),
                top["model"], top["selling_status_date"])
        if best is None or (cand[1], cand[0]) > (best[1], best[0]):
            best, changed = cand, True
    if changed:
        state.update(best)
        yield pd.DataFrame([{"catalog_number": key[0], "partition": best[0], "offset": best[1],
                             "registration_id": best[2], "is_selling": best[3],
                             "model": best[4], "selling_status_date": best[5]}])


def stream_latest_products(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                           country: str = "001",
                           max_files_per_trigger: int | None = None,
                           every: str | None = None) -> StreamingQuery:
    """Keep the latest version per catalog number of one country; emit changed rows."""
    # The state function runs in Python workers; ship it with the job rather
    # than relying on this package being installed on every executor.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kept = country_products(read_records_stream(spark, source, max_files_per_trigger), country)
    versions = kept.select("partition", "offset", *product_fields()).filter(
        F.col("catalog_number").isNotNull()).select(*TABLE_COLUMNS)
    changed = versions.groupBy("catalog_number").applyInPandasWithState(
        _keep_latest, PRODUCT_ROW, PRODUCT_STATE, "append", GroupStateTimeout.NoTimeout)
    return run_to_end(changed.writeStream.outputMode("append").foreachBatch(batch_writer(sink)),
                      checkpoint, every)


def read_latest_products(spark: SparkSession, sink: str) -> DataFrame:
    rows = spark.read.parquet(sink).drop(BATCH_COL)
    return latest_by_key(rows, "catalog_number").select(*TABLE_COLUMNS)


BLOCKS = ("app_id string, block bigint, first_failure_id bigint, last_failure_id bigint, "
          "first_at timestamp, last_at timestamp, span_ms bigint, is_burst boolean, "
          f"renumbered_from bigint, {BATCH_COL} bigint")


def stream_failure_bursts(spark: SparkSession, source: str | DataFrame, rules: DataFrame, out_root: str,
                          checkpoint: str, schema: T.StructType,
                          every: str | None = None) -> StreamingQuery:
    """Flag failure bursts as the log streams in, late rows placed by failure time.

    Each micro-batch adds its rows to a failure log kept under ``out_root`` by day. A
    late row shifts every block of its service after it, but none before: only the
    failures after the last block that ends before the batch's earliest new failure are
    read and numbered again. Their blocks are written with the number from which they
    replace the service's older ones.
    """
    stream = (source if isinstance(source, DataFrame)
              else spark.readStream.schema(schema).parquet(source))
    log_path, blocks_path = f"{out_root}/log", f"{out_root}/blocks"
    spark.createDataFrame([], BLOCKS).write.mode("ignore").partitionBy(BATCH_COL).parquet(
        blocks_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.dropDuplicates(["failure_id"]).select("app_id", "failed_at", "failure_id")
                .withColumn("day", F.to_date("failed_at")))
        write_batch(rows, log_path, batch_id, ["day"])
        earliest = rows.groupBy("app_id").agg(
            F.min(F.struct("failed_at", "failure_id")).alias("_new"))
        kept = _current_blocks(spark, blocks_path, batch_id).join(earliest, "app_id").filter(
            F.struct("last_at", "last_failure_id") < F.col("_new"))
        resume = earliest.select("app_id").join(kept.groupBy("app_id").agg(
            F.count(F.lit(1)).alias("blocks"),
            F.max(F.struct(F.col("last_at").alias("failed_at"),
                           F.col("last_failure_id").alias("failure_id"))).alias("_end")),
            "app_id", "left").fillna(0, ["blocks"]).persist()
        try:
            # The first day to read; null if a service has no block to go on from.
            whole, day = resume.agg(F.bool_or(F.col("_end").isNull()),
                                    F.min(F.to_date("_end.failed_at"))).first()
            log = spark.read.schema(rows.schema.add(BATCH_COL, "long")).parquet(log_path).filter(
                F.col(BATCH_COL) <= batch_id)
            if not whole and day is not None:
                log = log.filter(F.col("day") >= F.lit(day))
            tail = (log.join(resume, "app_id").filter(
                F.col("_end").isNull() | (F.struct("failed_at", "failure_id") > F.col("_end")))
                .select("app_id", "failed_at", "failure_id").dropDuplicates(["failure_id"]))
            start = resume.select("app_id", (F.col("blocks") + 1).alias("renumbered_from"))
            fresh = failure_blocks(tail, rules, blocks_before=resume.select("app_id", "blocks"))
            # One row per touched service even if it has no full block any more.
            write_batch(start.join(fresh.drop("block_size"), "app_id", "left"), blocks_path,
                        batch_id)
        finally:
            resume.unpersist()

    return run_to_end(stream.writeStream.foreachBatch(process), checkpoint, every)


def _current_blocks(spark: SparkSession, blocks_path: str,
                    before_batch: int | None = None) -> DataFrame:
    """Full blocks that no later micro-batch has replaced."""
    stored = spark.read.schema(BLOCKS).parquet(blocks_path)
    if before_batch is not None:
        stored = stored.filter(F.col(BATCH_COL) < before_batch)
    later = Window.partitionBy("app_id").orderBy(F.desc(BATCH_COL)).rowsBetween(
        Window.unboundedPreceding, -1)
    replaced = stored.select("app_id", BATCH_COL, "renumbered_from").distinct().select(
        "app_id", BATCH_COL, F.min("renumbered_from").over(later).alias("_gone_from"))
    return stored.join(replaced, ["app_id", BATCH_COL]).filter(
        F.col("_gone_from").isNull() | (F.col("block") < F.col("_gone_from"))).filter(
        F.col("block").isNotNull()).drop("_gone_from", "renumbered_from", BATCH_COL)


def read_failure_bursts(spark: SparkSession, out_root: str) -> DataFrame:
    return _current_blocks(spark, f"{out_root}/blocks").filter("is_burst").select(
        "app_id", "block", "first_failure_id", "last_failure_id", "first_at", "last_at",
        "span_ms", "is_burst")


def stream_enrich_orders(spark: SparkSession, orders_source: str | DataFrame,
                         products_source: str | DataFrame, out_root: str, checkpoint: str, country: str = "001",
                         topics: Topics | None = None, every: str | None = None,
                         wait: bool = False, contract: Contract = ORDER,
                         expire_after: int | None = None) -> StreamingQuery:
    """The enrichment over both topics read as streams, with five outputs.

    Each micro-batch routes its orders, filters and re-keys both sides,
    joins its orders to the product versions current at their time (the
    stored product table plus the batch's own versions, through the same
    bucketed as-of join as the batch job) and stores the new product table,
    one row per catalog number, under ``out_root``, where a restart finds it:
    the tables of the last two batches are kept, so that a retried batch
    starts from the same one. Products arriving after an order never change
    that order's row, and a record delivered again changes nothing. Inputs
    must be delivered in time order across micro-batches; within one, any
    order is fine.

    An order without a current version is dropped. With ``wait`` it is stored instead,
    until the first version of its catalog number arrives, and enriched with that one;
    ``joined_at`` is then the version's time, else the order's. With ``expire_after`` it waits
    for that many seconds only: once any record of either topic is later, the order is
    reported by ``read_expired`` and no version brings it back. Orders are checked against
    ``contract``.
    """
    both = in_step(read_records_stream(spark, orders_source),
                   read_records_stream(spark, products_source))
    return enrich_in_step(spark, both, out_root, checkpoint, country, topics, every, wait, contract,
                          expire_after)


def in_step(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Both topics as one stream, so that a micro-batch holds what each delivered until then.
    Columns that only one of them has are null for the other."""
    return orders.withColumn("_side", F.lit("order")).unionByName(
        products.withColumn("_side", F.lit("product")), allowMissingColumns=True)


def enrich_in_step(spark: SparkSession, both: DataFrame, out_root: str, checkpoint: str,
                   country: str = "001", topics: Topics | None = None, every: str | None = None,
                   wait: bool = False, contract: Contract = ORDER,
                   expire_after: int | None = None) -> StreamingQuery:
    """``stream_enrich_orders`` over one stream of both topics, from ``in_step``. Orders that
    were checked already (``order_rows``) are taken as they are."""
    topics = topics or Topics.for_country(country)
    # The folder of enriched orders exists even if no order ever finds a product.
    (spark.createDataFrame([], ENRICHED_OUTPUT_SCHEMA).write.mode("ignore")
     .partitionBy("topic", BATCH_COL).parquet(f"{out_root}/outputs_enriched"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # A record delivered again is the same record.
        again = delivered_again(spark, batch, ["_side", "partition"], f"{out_root}/seen", batch_id)
        _enrich_batch(spark, batch, again, batch_id, out_root, country, topics, wait, contract,
                      expire_after)

    return run_to_end(both.writeStream.foreachBatch(process), checkpoint, every)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written once and read back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _enrich_batch(spark, batch, again, batch_id, out_root, country, topics, wait, contract,
                  expire_after) -> None:
    state_path, out_path = f"{out_root}/product_state", f"{out_root}/outputs"
    raw_o = batch.filter(F.col("_side") == "order").drop("_side")
    raw_p = batch.filter(F.col("_side") == "product").select(*ENVELOPE_COLUMNS)
    of_orders, of_products = [again.filter(F.col("_side") == side).drop("_side")
                              for side in ("order", "product")]
    checked = (without_repeats(raw_o, of_orders) if "is_valid" in batch.columns else
               without_repeats(raw_o, of_orders, lambda rows: order_rows(rows, contract)))
    routed = split(checked, [(topics.canonical, F.col("is_valid"))],
                   default=topics.dead_letters, label_col="topic")
    # The outputs keep the parsed fields: each record is parsed and written once.
    fields = routed.drop("topic").schema
    canonical = f"{topic_path(out_path, topics.canonical)}/{BATCH_COL}={batch_id}"
    # So that the folder exists without a valid order, too.
    spark.createDataFrame([], fields).write.mode("overwrite").parquet(canonical)
    write_batch(routed, out_path, batch_id, ["topic"])
    filtered = (spark.read.schema(fields).parquet(canonical)
                .filter(F.col("key_country") == F.lit(country))
                .withColumn("key", F.col("catalog_number"))
                .withColumn("topic", F.lit(topics.filtered_orders)))
    filtered = _stored(filtered, f"{state_path}/filtered")
    kept_p = country_products(without_repeats(raw_p, of_products), country, on_error="fail")
    prod_rows = kept_p.select(
        F.col("doc.value.catalog_number").alias("key"), "value",
        F.lit(topics.filtered_products).alias("topic"), "partition", "offset", "timestamp",
        *product_fields(), F.col("doc.audit").isNotNull().alias("has_audit"))
    prod_rows = _stored(prod_rows, f"{state_path}/products")
    orders = filtered.select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        "timestamp", "key_catalog_number", "key_country", "catalog_number", "order_number",
        "quantity", "sales_date", "value_country", "event_name", "source_system")
    first = orders.agg(F.min("timestamp")).first()[0]

    new_versions = joinable_versions(prod_rows.drop("key", "value", "topic"))
    if batch_id == 0:
        stored = None
        versions = new_versions
    else:
        stored = spark.read.parquet(f"{state_path}/slot{(batch_id - 1) % 2}").select(
            *new_versions.columns)
        versions = stored.unionByName(new_versions)
    latest_by_key(versions, "catalog_number").write.mode("overwrite").parquet(
        f"{state_path}/slot{batch_id % 2}")
    if stored is not None and first is not None:
        # Versions already in the table are current for every order of
        # this micro-batch, whatever their own timestamp.
        visible = stored.withColumn("timestamp", F.least("timestamp", F.lit(first)))
        versions = visible.unionByName(new_versions)
    envelope = ["key", "value", "topic", "partition", "offset", "timestamp"]
    write_batch(filtered.select(*envelope).unionByName(prod_rows.select(*envelope)), out_path,
                batch_id, ["topic"])
    if first is not None or wait:
        pairs = as_of_lookup(orders, versions, "catalog_number", occupied_buckets(orders),
                             how="left" if wait else "inner").withColumn(
            "joined_at", F.col("timestamp"))
        if wait:
            pairs = _stored(pairs, f"{state_path}/pairs")
            pairs = _with_waiting(spark, pairs, orders.columns, new_versions, out_root,
                                  batch_id, batch.agg(F.max("timestamp")).first()[0],
                                  expire_after)
        merged = merge_order_product(pairs, keep=[
            F.col("version_partition").alias("product_partition"),
            F.col("version_offset").alias("product_offset"), "joined_at"])
        enriched = merged.select(
            F.col("catalog_number").alias("key"),
            encode_document(enriched_document(merged)).alias("value"),
            F.lit(topics.enriched).alias("topic"), *ENRICHED_COLUMNS,
            "product_partition", "product_offset", "joined_at")
        write_batch(enriched, f"{out_path}_enriched", batch_id, ["topic"])


def _with_waiting(spark: SparkSession, pairs: DataFrame, order_columns: list[str],
                  new_versions: DataFrame, out_root: str, batch_id: int, latest: datetime | None,
                  expire_after: int | None) -> DataFrame:
    """The matched pairs of a micro-batch and those of orders whose first version came in it.

    Orders that wait on are stored in the batch's slot, and expired ones with the outputs.
    """
    path = f"{out_root}/product_state/waiting"
    matched = F.col("version_offset").isNotNull()
    waiting = pairs.where(~matched).select(*order_columns)
    if batch_id > 0:
        # These had no version in the stored table, or they would not wait.
        waiting = waiting.unionByName(
            spark.read.schema(waiting.schema).parquet(f"{path}{(batch_id - 1) % 2}"))
    others = [c for c in new_versions.columns if c != "catalog_number"]
    first = (new_versions.groupBy("catalog_number").agg(F.min_by(F.struct(*others), F.struct(
        F.col("timestamp"), -F.col("offset"), -F.col("partition"))).alias("_v"))
        .select("catalog_number", F.col("_v.timestamp").alias("joined_at"),
                F.col("_v.partition").alias("version_partition"),
                F.col("_v.offset").alias("version_offset"),
                *[f"_v.{c}" for c in others if c.startswith("p_")]))
    limit = F.make_dt_interval(secs=F.lit(expire_after))
    tried = waiting.join(first, "catalog_number", "left").withColumn(
        "expired_at", F.col("timestamp") + limit)
    in_time = F.col("joined_at").isNotNull() & F.coalesce(
        F.col("joined_at") <= F.col("expired_at"), F.lit(True))
    expired = ~in_time & F.coalesce(F.col("expired_at") < F.lit(latest), F.lit(False))
    (tried.where(~in_time & ~expired).select(*order_columns).write.mode("overwrite")
     .parquet(f"{path}{batch_id % 2}"))
    if expire_after is not None:
        write_batch(tried.where(expired).select(
            "order_partition", "order_offset", "catalog_number", "order_number", "timestamp",
            "expired_at"), f"{out_root}/expired", batch_id)
    return pairs.where(matched).unionByName(tried.where(in_time).drop("expired_at"))


def read_expired(spark: SparkSession, out_root: str) -> DataFrame:
    """Orders that waited longer than the limit, with the moment at which it passed."""
    return read_batches(spark, f"{out_root}/expired",
                        "order_partition int, order_offset long, catalog_number string, "
                        "order_number string, timestamp timestamp, expired_at timestamp")


def read_enriched(spark: SparkSession, out_root: str) -> DataFrame:
    """Enriched rows of every committed micro-batch."""
    return spark.read.schema(ENRICHED_OUTPUT_SCHEMA).parquet(
        f"{out_root}/outputs_enriched").drop(BATCH_COL, "topic")
