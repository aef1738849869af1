"""Quality scores learned from pairs: which of two documents is the better one.

A document's score is a weighted sum of its features. The weights make a preferred
document score higher than the other one of its pair, by the logistic loss on the
difference of their features. A quantile of the scores separates good from bad. All labelled
documents take part: Spark adds up what each step of the fit needs from them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.common import prepare, read, remainder
from tidewater.operators.ordering import position_within
from tidewater.session import new_work_dir

FEATURES = 12
SIGNS = re.compile(r"[^\w\s.,;:'\"()-]{2,}|\|")


def features(text: str | None) -> list[float]:
    """Dense features of one whole text; null counts as empty."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    distinct = len(set(words))
    lines = [x for x in text.split("\n") if x.strip()]
    raw = text.encode("utf-8", "replace")
    codes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals, small, digits = codes[65:91].sum(), codes[97:123].sum(), codes[48:58].sum()
    signs = codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum()
    size = max(len(raw), 1)
    follow = sum(a == b for a, b in zip(words, words[1:]))
    return [min(n, 50) / 50, np.log1p(n), distinct / n, distinct / n ** 0.8, follow / n,
            1 - len(set(lines)) / max(len(lines), 1), capitals / max(capitals + small, 1),
            digits / size, signs / size, min(len(SIGNS.findall(text)) / n, 2),
            min(len(text) / n, 30) / 10, min(len(lines) / n, 1)]


def pair_sums(gap: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature at ``weights`` of the sum of log(1 + exp(-weights * gap))."""
    p = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
    return gap.T @ p, (gap * (p * (1 - p))[:, None]).T @ gap


def newton(sums: Callable, size: int, ridge: float = 1.0) -> np.ndarray:
    """The weights at which the loss, whose ``sums`` are given for any weights, is least."""
    weights = np.zeros(size)
    for _ in range(25):
        slope, curve = sums(weights)
        step = np.linalg.solve(curve + ridge * np.eye(size), slope - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def preference_weights(better: np.ndarray, worse: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights under which the rows of ``better`` score above those of ``worse``."""
    gap = better - worse
    return newton(lambda weights: pair_sums(gap, weights), gap.shape[1], ridge)


def stored(rows: DataFrame) -> DataFrame:
    path = new_work_dir(rows.sparkSession, "quality")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, x, has_text): the features of every text, null ones included."""
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "x": [features(t) for t in frame["text"]],
                                "has_text": frame["text"].notna()})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        measure, "doc_id long, x array<double>, has_text boolean")


def paired(rows: DataFrame, n: dict[int, int]) -> DataFrame:
    """``gap``: features of a document of label 1 less those of one of label 0, each document
    being in at least one pair. ``n`` counts the documents of either label."""
    rows = rows.withColumn("_hash", F.xxhash64("doc_id"))
    placed = stored(position_within(rows, "label", ["_hash", "doc_id"], F.shiftright("_hash", 54)))
    few, many = sorted(n, key=n.get)
    some = placed.where(F.col("label") == few).select(
        (F.col("position") % n[few]).alias("_place"), F.col("x").alias("_other"))
    pairs = placed.where(F.col("label") == many).withColumn(
        "_place", F.col("position") % n[few]).join(some, "_place")
    return pairs.select(F.zip_with("x", "_other", lambda a, b: (a - b) * (1 if many else -1)).alias("gap"))


def fit(texts: DataFrame, labels: DataFrame) -> Column:
    """A column of scores between 0 and 1, from the column ``x`` of ``measured`` texts.

    ``labels`` has doc_id and quality (0 or 1). A score of 0.3 stands for the quantile of all
    labelled documents below which the share of documents equals that of label 0. Without
    both labels every score is the share of label 1.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    rows = stored(texts.where("has_text").join(
        known.where("label in (0, 1)").dropDuplicates(["doc_id"]), "doc_id"))
    n = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(n.values())
    if len(n) < 2:
        return F.lit(float(*n) if n else 0.0)
    spread = np.array(rows.agg(*[F.stddev_pop(F.col("x")[i]) for i in range(FEATURES)]).first())
    spread = np.round(spread, 9) + 1e-9
    pairs = stored(paired(rows, n))

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, curve = np.zeros(FEATURES), np.zeros((FEATURES, FEATURES))
            for frame in frames:
                if len(frame):
                    more = pair_sums(np.array(frame["gap"].tolist()) / spread, weights)
                    slope, curve = slope + more[0], curve + more[1]
            yield pd.DataFrame({"slope": [slope], "curve": [curve.ravel()]})

        # One row for each task.
        parts = pairs.mapInPandas(add, "slope array<double>, curve array<double>").collect()
        return (np.sum([p["slope"] for p in parts], axis=0),
                np.sum([p["curve"] for p in parts], axis=0).reshape(FEATURES, FEATURES))

    # Rounded, as sums differ in their last digits with the order of the rows.
    weights = np.round(newton(sums, FEATURES), 5) / spread
    value = sum(F.col("x")[i] * float(w) for i, w in enumerate(weights))
    place = n[0] / total * (total - 1)
    ranked = position_within(rows.select("doc_id", F.lit(0).alias("all"), value.alias("value")), "all",
                             ["value", "doc_id"], F.floor(F.col("value") * 50))
    around = sorted(r["value"] for r in ranked.where(
        F.col("position").isin(int(place) + 1, min(int(place) + 2, total))).collect())
    cut = around[0] + (around[-1] - around[0]) * (place - int(place))
    margin = F.greatest(F.least(value - float(cut) + float(np.log(0.3 / 0.7)), F.lit(30.0)), F.lit(-30.0))
    return 1 / (1 + F.exp(-margin))


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) per row.

    Learns from the labelled documents whose id's crc32 does not divide by 5; the others
    are held_out. Null and empty texts are scored as texts without words; columns other
    than doc_id and text are ignored.
    """
    prepare(docs.sparkSession)
    held_out = remainder(F.col("doc_id"), 5) == 0
    texts = stored(measured(docs))
    return texts.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        fit(texts, labels.where(~held_out)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document."""
    return quality(read(spark, tables, "documents"), read(spark, tables, "labels"))
