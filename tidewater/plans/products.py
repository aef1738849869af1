"""Jobs over the product-registration changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import PRODUCT
from tidewater.functions.time_columns import instant
from tidewater.operators.routing import guard
from tidewater.operators.tables import (arrival_order, latest_by_key, merge_latest,
                                        previous_value_changes, state_at, version_intervals)
from tidewater.operators.validation import violation_count
from tidewater.plans.inputs import decoded_products, product_fields, raw_products
from tidewater.session import new_work_dir
from tidewater.sources.records import distinct_records

DEFAULT_COUNTRY = "001"
DEFAULT_AT = "2026-02-01T00:00:00Z"

# DuckDB statements stating the results, over the tables as views. Product
# values always hold one JSON object, so DuckDB's JSON functions read them
# as the decoder does; the selling flag is read from its JSON rendering.
_PRODUCT_FIELDS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
           FROM product_records),
d AS (SELECT partition, "offset", "timestamp",
             json_extract_string(value, '$.key.country') AS country,
             json_extract_string(value, '$.value.catalog_number') AS catalog_number,
             json_extract_string(value, '$.value.registration_id') AS registration_id,
             CAST(json_extract(value, '$.value.is_selling') AS VARCHAR) AS selling,
             json_extract_string(value, '$.value.model') AS model,
             json_extract_string(value, '$.value.selling_status_date') AS selling_status_date
      FROM r)
"""

FILTERED_PRODUCTS_SQL = _PRODUCT_FIELDS_SQL + """
SELECT partition, "offset", catalog_number FROM d WHERE country = '001'
"""

_LATEST_SQL = """
, v AS (SELECT *, row_number() OVER (PARTITION BY catalog_number
                                     ORDER BY "offset" DESC, partition DESC) AS rn
        FROM d WHERE country = '001' AND catalog_number IS NOT NULL {extra})
SELECT catalog_number, partition, "offset", registration_id,
       CASE WHEN selling IN ('true', '"true"', '1') THEN true
            WHEN selling IN ('false', '"false"', '0') THEN false END AS is_selling,
       model, selling_status_date
FROM v WHERE rn = 1
"""

LATEST_PRODUCTS_SQL = _PRODUCT_FIELDS_SQL + _LATEST_SQL.format(extra="")

PRODUCTS_AS_OF_SQL = _PRODUCT_FIELDS_SQL + _LATEST_SQL.format(
    extra="AND \"timestamp\" <= TIMESTAMPTZ '2026-02-01 00:00:00+00'")

CHANGED_PRODUCTS_SQL = _PRODUCT_FIELDS_SQL + """
, v AS (SELECT *, "timestamp" <= TIMESTAMPTZ '2026-02-01 00:00:00+00' AS early FROM d
        WHERE country = '001' AND catalog_number IS NOT NULL
              AND "timestamp" <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
n AS (SELECT DISTINCT ON (catalog_number) * FROM v
      ORDER BY catalog_number, "offset" DESC, partition DESC),
o AS (SELECT DISTINCT ON (catalog_number) * FROM v WHERE early
      ORDER BY catalog_number, "offset" DESC, partition DESC)
SELECT n.catalog_number, o.partition AS old_partition, o."offset" AS old_offset,
       o.registration_id AS old_registration_id, n.partition AS new_partition,
       n."offset" AS new_offset, n.registration_id AS new_registration_id
FROM n LEFT JOIN o USING (catalog_number)
WHERE o.partition IS NULL OR o.registration_id IS DISTINCT FROM n.registration_id
"""

COUNTRY_MOVES_SQL = _PRODUCT_FIELDS_SQL + """
, o AS (SELECT catalog_number, partition, "offset", country,
               lag(country) OVER w AS from_country, row_number() OVER w AS rn
        FROM d WHERE catalog_number IS NOT NULL
        WINDOW w AS (PARTITION BY catalog_number ORDER BY "offset", partition))
SELECT catalog_number, partition, "offset", from_country, country AS to_country
FROM o WHERE rn > 1 AND from_country IS DISTINCT FROM country
"""

VERSION_HISTORY_SQL = _PRODUCT_FIELDS_SQL + """
, v AS (SELECT *, dense_rank() OVER (ORDER BY "offset", partition) AS arrival
        FROM d WHERE country = '001' AND catalog_number IS NOT NULL),
t AS (SELECT catalog_number, "timestamp", max(arrival) AS best FROM v GROUP BY ALL),
c AS (SELECT catalog_number, "timestamp",
             max(best) OVER (PARTITION BY catalog_number ORDER BY "timestamp"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur FROM t),
ch AS (SELECT *, lag(cur) OVER (PARTITION BY catalog_number ORDER BY "timestamp") AS prev FROM c),
k AS (SELECT catalog_number, "timestamp" AS valid_from, cur,
             lead("timestamp") OVER (PARTITION BY catalog_number ORDER BY "timestamp") AS valid_to
      FROM ch WHERE prev IS NULL OR prev <> cur)
SELECT k.catalog_number, v.partition, v."offset", v.registration_id, k.valid_from, k.valid_to
FROM k JOIN v ON v.catalog_number = k.catalog_number AND v.arrival = k.cur
"""

_PRODUCT_JSON_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value
           FROM product_records),
j AS (SELECT partition, "offset", key, value,
             coalesce(json_valid(value) AND json_type(value) = 'OBJECT', false) AS decoded,
             CASE WHEN json_valid(value) THEN value END AS doc FROM r),
f AS (SELECT partition, "offset", key, value, decoded,
             json_extract(doc, '$.key') AS k, json_extract(doc, '$.value') AS v,
             json_extract(doc, '$.audit') AS a,
             json_extract_string(doc, '$.key.catalog_number') AS key_catalog_number,
             json_extract_string(doc, '$.key.country') AS key_country,
             json_extract_string(doc, '$.value.catalog_number') AS catalog_number,
             CASE WHEN CAST(json_extract(doc, '$.value.is_selling') AS VARCHAR)
                       IN ('true', '"true"', '1') THEN true
                  WHEN CAST(json_extract(doc, '$.value.is_selling') AS VARCHAR)
                       IN ('false', '"false"', '0') THEN false END AS is_selling,
             json_extract_string(doc, '$.value.model') AS model,
             json_extract_string(doc, '$.value.product_id') AS product_id,
             json_extract_string(doc, '$.value.registration_id') AS registration_id,
             json_extract_string(doc, '$.value.registration_number') AS registration_number,
             json_extract_string(doc, '$.value.selling_status_date') AS selling_status_date,
             json_extract_string(doc, '$.value.country') AS value_country,
             json_extract_string(doc, '$.audit.event_name') AS event_name,
             json_extract_string(doc, '$.audit.source_system') AS source_system
      FROM j)
"""

DECODED_PRODUCTS_SQL = _PRODUCT_JSON_SQL + """
SELECT partition, "offset", decoded, key_catalog_number, key_country, catalog_number,
       is_selling, model, product_id, registration_id, registration_number,
       selling_status_date, value_country, event_name, source_system
FROM f
"""

REKEYED_PRODUCTS_SQL = _PRODUCT_JSON_SQL + """
SELECT partition, "offset", key AS old_key, catalog_number AS new_key, value FROM f
"""

PRODUCT_VIOLATIONS_SQL = _PRODUCT_JSON_SQL + """
, n AS (SELECT partition, "offset",
          CASE WHEN NOT decoded THEN 1 ELSE
            CAST(coalesce(json_type(k), 'NULL') = 'NULL' AS INT)
          + CAST(coalesce(json_type(v), 'NULL') = 'NULL' AS INT)
          + CAST(coalesce(json_type(a), 'NULL') = 'NULL' AS INT)
          + CASE WHEN coalesce(json_type(k), 'NULL') <> 'NULL' THEN
              CAST(key_catalog_number IS NULL AS INT) + CAST(key_country IS NULL AS INT) ELSE 0 END
          + CASE WHEN coalesce(json_type(v), 'NULL') <> 'NULL' THEN
              CAST(catalog_number IS NULL AS INT) + CAST(is_selling IS NULL AS INT)
            + CAST(model IS NULL AS INT) + CAST(product_id IS NULL AS INT)
            + CAST(registration_id IS NULL AS INT) + CAST(registration_number IS NULL AS INT)
            + CAST(selling_status_date IS NULL AS INT) + CAST(value_country IS NULL AS INT)
              ELSE 0 END
          + CASE WHEN coalesce(json_type(a), 'NULL') <> 'NULL' THEN
              CAST(event_name IS NULL AS INT) + CAST(source_system IS NULL AS INT) ELSE 0 END
          + CAST(coalesce(length(key_catalog_number) <> 5, false) AS INT)
          + CAST(coalesce(length(catalog_number) <> 5, false) AS INT)
          END AS violations
        FROM f)
SELECT partition, "offset", violations = 0 AS is_valid, CAST(violations AS INT) AS violations
FROM n
"""

PUBLISHED_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
           FROM product_records)
SELECT partition, "offset", "timestamp", value,
       json_extract_string(value, '$.value.catalog_number') AS new_key
FROM r WHERE json_extract_string(value, '$.key.country') = '001'
"""

CATALOG_LENGTHS_SQL = _PRODUCT_JSON_SQL + """
SELECT partition, "offset", path, CAST(n AS INT) AS length FROM (
    SELECT partition, "offset", 'key.catalog_number' AS path, length(key_catalog_number) AS n
    FROM f WHERE decoded
    UNION ALL
    SELECT partition, "offset", 'value.catalog_number', length(catalog_number) FROM f WHERE decoded)
WHERE n IS NOT NULL AND n <> 5
"""

# Columns of a product table row.
TABLE_COLUMNS = ["catalog_number", "partition", "offset", "registration_id", "is_selling",
                 "model", "selling_status_date"]


def unusable_reason(country: str) -> Column:
    """Why a decoded product cannot be used by the enrichment, or null.

    'decode': the value is not one JSON object; 'no_country': it has no
    key.country; 'no_value': it is in the chosen country but has no value
    object.
    """
    return (F.when(~F.col("decoded"), F.lit("decode"))
             .when(F.col("doc.key.country").isNull(), F.lit("no_country"))
             .when((F.col("doc.key.country") == F.lit(country)) & F.col("doc.value").isNull(),
                   F.lit("no_value")))


def country_products(raw: DataFrame, country: str, on_error: str = "fail") -> DataFrame:
    """Product rows of one country, guarded, decoded, with flat fields.

    The guard and the country test are one predicate, so the optimizer
    cannot drop a bad product by testing its country first. Copies of a
    record (same partition and offset) are dropped after projection.
    """
    d = decoded_products(raw)
    reason = unusable_reason(country)
    if on_error == "fail":
        message = F.concat(F.lit("unusable product ("), reason, F.lit(") at partition "),
                           F.col("partition").cast("string"), F.lit(" offset "),
                           F.col("offset").cast("string"))
        kept = d.filter(F.when(reason.isNotNull(), F.raise_error(message))
                         .otherwise(F.col("doc.key.country") == F.lit(country)))
    else:
        kept = d.filter(reason.isNull() & (F.col("doc.key.country") == F.lit(country)))
    return kept


def product_versions(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                     raw: DataFrame | None = None) -> DataFrame:
    """Versions of one country with the fields the tables and joins need."""
    raw = raw_products(spark, base_dir) if raw is None else raw
    kept = country_products(raw, country)
    return distinct_records(kept.select("partition", "offset", "timestamp", *product_fields(),
                                        F.col("doc.audit").isNotNull().alias("has_audit")))


def _table(df: DataFrame) -> DataFrame:
    return df.select(*TABLE_COLUMNS)


def decode_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record: whether it decodes and the product contract's fields."""
    d = decoded_products(raw_products(spark, base_dir))
    return distinct_records(d.select("partition", "offset", "decoded", *product_fields()))


def filter_products(spark: SparkSession, base_dir: str,
                    country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Product records whose key country equals ``country``; not validated."""
    d = decoded_products(raw_products(spark, base_dir))
    kept = d.filter(F.col("doc.key.country") == F.lit(country))
    return distinct_records(kept.select("partition", "offset",
                                        F.col("doc.value.catalog_number").alias("catalog_number")))


def rekey_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product record re-keyed by its payload catalog number."""
    d = decoded_products(raw_products(spark, base_dir))
    return distinct_records(d.select(
        "partition", "offset", F.col("key").alias("old_key"),
        F.col("doc.value.catalog_number").alias("new_key"), "value"))


def publish_filtered_products(spark: SparkSession, base_dir: str,
                              country: str = DEFAULT_COUNTRY,
                              out_dir: str | None = None) -> DataFrame:
    """Write the country's products re-keyed by catalog number; fail on unusable ones."""
    kept = country_products(raw_products(spark, base_dir), country, on_error="fail")
    out = distinct_records(kept.select(
        "partition", "offset", "timestamp", "value",
        F.col("doc.value.catalog_number").alias("new_key")))
    path = out_dir or new_work_dir(spark, "filtered_products")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_products(spark: SparkSession, base_dir: str,
                    country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The product table of one country: latest arrival per catalog number."""
    return _table(latest_by_key(product_versions(spark, base_dir, country), "catalog_number"))


def products_as_of_time(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                        at: str = DEFAULT_AT) -> DataFrame:
    """The product table as it stood at ``at`` (UTC)."""
    return _table(state_at(product_versions(spark, base_dir, country), "catalog_number", at))


def products_changed_between(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                             start: str = "2026-02-01T00:00:00Z",
                             end: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Products with another registration at ``end`` than at ``start``, or none at ``start``.

    Both states of the table come from one aggregate over the versions.
    """
    fields = ["partition", "offset", "registration_id"]
    versions = product_versions(spark, base_dir, country).filter(
        F.col("catalog_number").isNotNull() & (F.col("timestamp") <= instant(end)))
    version, arrival = F.struct(*fields), arrival_order()
    early = F.col("timestamp") <= instant(start)
    both = versions.groupBy("catalog_number").agg(
        F.max_by(version, F.when(early, arrival)).alias("old"),
        F.max_by(version, arrival).alias("new"))
    changed = F.col("old").isNull() | ~F.col("old.registration_id").eqNullSafe(
        F.col("new.registration_id"))
    return both.filter(changed).select("catalog_number", *[
        F.col(f"{state}.{name}").alias(f"{state}_{name}")
        for state in ("old", "new") for name in fields])


def product_version_history(spark: SparkSession, base_dir: str,
                            country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Intervals during which each version was the current one."""
    versions = product_versions(spark, base_dir, country).select(
        "catalog_number", "partition", "offset", "timestamp", "registration_id")
    intervals = version_intervals(versions, "catalog_number", payload=["registration_id"])
    return intervals.select("catalog_number", "partition", "offset", "registration_id",
                            "valid_from", "valid_to")


def product_country_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions whose key country differs from the previous version's."""
    d = decoded_products(raw_products(spark, base_dir))
    versions = distinct_records(d.select(
        "partition", "offset", F.col("doc.value.catalog_number").alias("catalog_number"),
        F.col("doc.key.country").alias("country")))
    moves = previous_value_changes(versions, "catalog_number", "country")
    return moves.select("catalog_number", "partition", "offset",
                        F.col("previous").alias("from_country"),
                        F.col("country").alias("to_country"))


def upsert_product_table(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                         cut: str = DEFAULT_AT, table_dir: str | None = None) -> DataFrame:
    """Build the table from records before ``cut``, then merge the later batch into it.

    Each state of the table is written as its own folder, so a failed merge
    leaves the previous state readable, and re-running a merge rewrites the
    same rows.
    """
    root = table_dir or new_work_dir(spark, "product_table")
    versions = product_versions(spark, base_dir, country).select(
        *TABLE_COLUMNS, "timestamp")
    cut_ts = instant(cut)
    first = latest_by_key(versions.filter(F.col("timestamp") < cut_ts).drop("timestamp"),
                          "catalog_number")
    first.write.mode("overwrite").parquet(f"{root}/v0")
    batch = versions.filter(F.col("timestamp") >= cut_ts).drop("timestamp")
    stored = spark.read.parquet(f"{root}/v0")
    merge_latest(stored, batch, "catalog_number").write.mode("overwrite").parquet(f"{root}/v1")
    return _table(spark.read.parquet(f"{root}/v1"))


def validate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product records checked against the product contract the enrichment never enforces."""
    d = decoded_products(raw_products(spark, base_dir))
    n = violation_count(PRODUCT, F.col("decoded"), F.col("doc"), include_lengths=True)
    return distinct_records(d.select("partition", "offset", (n == 0).alias("is_valid"),
                                     n.alias("violations")))


def check_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog numbers whose non-null text is not exactly five code points."""
    d = decoded_products(raw_products(spark, base_dir)).filter(F.col("decoded"))
    rows = d.select("partition", "offset", F.explode(F.array(*[
        F.struct(F.lit(path).alias("path"),
                 F.char_length(F.col("doc." + path)).cast("int").alias("length"))
        for path in PRODUCT.lengths])).alias("c"))
    lo_hi = PRODUCT.lengths["key.catalog_number"]
    bad = rows.filter(F.col("c.length").isNotNull()
                      & ((F.col("c.length") < lo_hi[0]) | (F.col("c.length") > lo_hi[1])))
    return bad.select("partition", "offset", "c.path", "c.length").dropDuplicates(
        ["partition", "offset", "path"])


def guard_products(raw: DataFrame, country: str = DEFAULT_COUNTRY, mode: str = "fail") -> DataFrame:
    """Unusable product records: stop the job on the first one, or list them.

    With ``mode="fail"`` the result holds the usable records unchanged and
    computing it raises on the first unusable one. With ``mode="route"`` it
    holds one row per unusable record: partition, offset, reason.
    """
    d = decoded_products(raw)
    reason = unusable_reason(country)
    if mode == "fail":
        return distinct_records(guard(d, reason, "fail", what="product")
                                .select(*raw.columns))
    routed = guard(d, reason, "route")
    return distinct_records(routed.filter(F.col("reason").isNotNull())
                            .select("partition", "offset", "reason"))
