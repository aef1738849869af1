"""Helpers shared by the operators: sessions, held-out rows, word hashes, sorted groups."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.session import checkpoint_root


def prepare(spark: SparkSession) -> SparkSession:
    """Bound the bytes in one Arrow batch, so that very long texts fit a Python
    worker, make sure that ``checkpoint()`` has a shared folder, and let Python workers
    look for this package where the session found it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    context = spark.sparkContext
    home = str(Path(__file__).resolve().parents[2])
    paths = [p for p in context.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))
    return spark


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``: splits rows for training and testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents, chosen by a hash
    of the id. Rows without an id, a label or a text are left out."""
    chosen = (labels.select("doc_id", F.col(label).alias("label")).dropna()
              .dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most ``limit`` ids and labels are broadcast.
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id"))


def small_side(rows: DataFrame, limit: int) -> DataFrame:
    """``rows``, stored, as the side of a join that is broadcast if it has at most
    ``limit`` rows; beyond it Spark is free to join by a shuffle."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= limit else rows


class WordHashes(dict):
    """64-bit hashes of words, remembered until the table holds 200,000 of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sorted_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups of equal ``key`` from batches of a partition sorted by it."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(frame)]
        for start, end in zip(bounds[:-1], bounds[1:]):
            if held and held[-1][key].iloc[0] != keys[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(frame.iloc[start:end])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
