"""Passages that repeat within and across documents, found by hashing their sentences.

Texts are cut at line breaks and after sentences. Each piece is normalised and hashed;
the first place of a hash stays, later ones are repeats. Neighbouring repeats form a
passage, and passages that are long enough are to be removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import prepare, read
from tidewater.session import new_work_dir

# A sentence with its closing marks, or what is left of a line.
PIECE = re.compile(r"[^\n.!?]*[.!?]+|[^\n.!?]+")


def pieces(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, words, hash) of each piece with a word. Case and spaces don't count;
    start and end are places in the text itself."""
    for m in PIECE.finditer(text):
        words = m.group().lower().split()
        if words:
            yield (*m.span(), len(words),
                   xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "replace")) - 2**63)


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Passages of ``min_words`` words or more that stand elsewhere before.

    ``docs`` has doc_id and text; other columns are ignored. Places are ranked by doc_id,
    then by their order in the text. Null and empty texts and rows without a doc_id have
    no passages; copies of a row, with the same doc_id and text, count as one.

    Returns one row per passage to remove: doc_id, start and end (code points, end
    exclusive), n_words and first_doc_id, the smallest document that keeps a part of it.
    """
    prepare(docs.sparkSession)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, number, *piece) for doc_id, text in zip(frame["doc_id"], frame["text"])
                    for number, piece in enumerate(pieces(text))]
            yield pd.DataFrame(rows, columns=["doc_id", "number", "start", "end", "words", "hash"])

    places = (docs.select(F.col("doc_id").cast("long"), "text").dropna().mapInPandas(
        cut, "doc_id long, number int, start int, end int, words int, hash long"))
    first = (places.groupBy("hash").agg(F.min(F.struct("doc_id", "number")).alias("first"),
                                        F.count("*").alias("n")).where("n > 1").drop("n"))
    # Stored, so that both sides of the join are dealt out anew: Spark splits the places of
    # a frequent sentence over several tasks only then.
    folder = new_work_dir(docs.sparkSession, "repeated_sentences")
    first.write.parquet(folder)
    first = docs.sparkSession.read.parquet(folder)
    # Dealt out by document once, for dropping the places of repeated rows and for the runs.
    later = (places.join(first, "hash").where(F.struct("doc_id", "number") > F.col("first"))
             .repartition("doc_id").dropDuplicates(["doc_id", "number", "start", "hash"])
             .withColumn("run", F.col("number") - F.row_number().over(
                 Window.partitionBy("doc_id").orderBy("number", "start"))))
    return (later.groupBy("doc_id", "run")
            .agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
                 F.sum("words").alias("n_words"), F.min("first.doc_id").alias("first_doc_id"))
            .where(F.col("n_words") >= min_words).drop("run"))


def without_repeats(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their texts."""
    spans = (repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("cut_id"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cut_spans")))
    kept = F.aggregate(
        "cut_spans", F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, span: F.struct(
            F.concat(done["kept"], F.substring(F.col("text"), (done["at"] + 1).cast("int"),
                                               (span["start"] - done["at"]).cast("int"))
                     ).alias("kept"), span["end"].alias("at")),
        lambda done: F.concat(done["kept"], F.substring(
            F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    return (docs.join(spans, F.col("doc_id") == F.col("cut_id"), "left")
            .withColumn("text", F.when(F.col("cut_id").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(read(spark, tables, "documents"))
