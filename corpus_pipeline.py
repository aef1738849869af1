"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read
from tidewater.llm.credentials import without_secrets
from tidewater.llm.leaks import without_leaks
from tidewater.llm.mixing import document_domain_mix
from tidewater.llm.near_copies import without_near_copies
from tidewater.llm.toxicity import without_toxic
from tidewater.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    return without_toxic(docs, read(spark, tables, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return without_leaks(docs, read(spark, tables, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets masked and their lengths counted anew."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of the mixture, once for each epoch that reads them."""
    return document_domain_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table in the folder ``tables``. Each stage's result is
    stored below the session's checkpoint folder, where the next one reads it."""
    docs = read(spark, tables, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
