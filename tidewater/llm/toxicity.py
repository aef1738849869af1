"""Toxicity scores: boosted trees over a few dense features of the whole text.

The features are densities of insults (a short given list and words learned from
labelled documents), insults near the second person, capitals, punctuation and
words with characters swapped in to hide them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import fitting_rows, prepare, read, remainder
from tidewater.llm.trees import BoostedTrees, isotonic

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot moron stupid loser pathetic worthless scum trash disgusting clown dumb fool
    imbecile bastard bitch asshole dickhead fucker fuck shit whore slut retard
    arschloch dummkopf hurensohn scheisse wichser trottel
    connard salope abruti putain crétin imbécile
    gilipollas cabrón imbécil estúpido puta mierda
    """.split())

SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre
    tú ti tus usted vosotros
    """.split())

WORD = re.compile(r"[^\W\d_]+")
# Letters with digits or signs between them, as in "id1ot".
DISGUISED = re.compile(r"\b[^\W\d_]{1,20}[0134578@$!*|]{1,3}[^\W\d_]{1,20}")
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
                       "@": "a", "$": "s", "!": "i", "|": "l", "*": None})
# Learned beginnings of words are marked so that they are no whole words.
STEM = 4
FITTING_ROWS = 12_000
LEARNED_WORDS = 20_000
# So strong by chance is one word of ten thousand.
EVIDENCE = math.log(10_000)


def features(text: str | None, learned: dict[str, float]) -> list[float]:
    """Dense features of one whole text; null counts as empty."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = max(len(words), 1)
    weights = [learned.get(w) or learned.get(w[:STEM] + "-", 0.0) for w in words]
    insults = [i for i, w in enumerate(words) if weights[i] or w in INSULTS]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 4):i + 5]) for i in insults)
    disguised = [m.translate(PLAIN).lower() for m in DISGUISED.findall(text)]
    hidden = sum(w in INSULTS or w in learned for w in disguised)
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    letters = max(int(codes[65:91].sum() + codes[97:123].sum()), 1)
    return [len(insults) / n, math.log1p(len(insults)), len({words[i] for i in insults}),
            sum(weights) / n, sum(weights), near / n, math.log1p(near),
            codes[65:91].sum() / letters, (codes[33] + codes[63]) / n,
            (codes[33:48].sum() + codes[58:65].sum()) / n, len(disguised) / n, hidden,
            math.log1p(n)]


def learned_words(rows: DataFrame) -> list[dict[str, float]]:
    """Words and beginnings of words that mark label 1, with the log of how much more
    often its documents hold them: as learned from the rows of part 0, from those of
    part 1, and from all. ``rows``: doc_id, text, label, part."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.array_distinct(F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM),
                                                                   F.lit("-"))))
    cells = [(part, label) for part in (0, 1) for label in (0, 1)]
    counts = [F.count_if((F.col("part") == part) & (F.col("label") == label)).alias(f"n{part}{label}")
              for part, label in cells]
    sizes = np.array(rows.agg(*counts).first(), float).reshape(2, 2)
    counted = (rows.select("part", "label", F.explode(F.concat(words, stems)).alias("word"))
               .groupBy("word").agg(*counts)
               .where("n01 + n11 >= 4 and n00 + n10 < n01 + n11 and length(word) > 2")
               .orderBy(F.desc(F.expr("n01 + n11")), "word").limit(LEARNED_WORDS).collect())
    found: list[dict[str, float]] = [{}, {}, {}]
    for word, *n in counted:
        held = np.array(n, float).reshape(2, 2)
        for lexicon, parts in zip(found, ([0], [1], [0, 1])):
            (zeros, ones), (all_zeros, all_ones) = held[parts].sum(axis=0), sizes[parts].sum(axis=0)
            share = max(all_ones, 1) / max(all_ones + all_zeros, 1)
            seen = max(ones + zeros, 1)
            # Log likelihood ratio against a word that ignores the label.
            evidence = sum(k * math.log(k / seen / p) for k, p in (
                (ones, share), (zeros, 1 - share)) if k)
            # Beginnings are shared by harmless words: they have to be almost pure.
            if evidence > EVIDENCE and ones > (50 if word.endswith("-") else 8) * zeros:
                lexicon[word] = math.log((ones + 0.1) / (all_ones + 1)
                                         / ((zeros + 0.5) / (all_zeros + 1)))
    return found


def fit(docs: DataFrame, labels: DataFrame, limit: int = FITTING_ROWS):
    """A function from texts to scores, learned from at most ``limit`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). Scores are calibrated on each quarter of
    the sample with trees grown on the rest. Without both labels all scores are 0.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    rows = fitting_rows(docs, labels, "toxic", limit).withColumn("part", part)
    # The trees see each half of the sample with the words learned from the other one.
    *by_part, learned = learned_words(rows)

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "x": [
                features(t, by_part[1 - p]) for t, p in zip(frame["text"], frame["part"])]})

    # A dozen numbers for each of at most ``limit`` rows.
    sample = rows.orderBy("doc_id").select("text", "label", "part").mapInPandas(
        measured, "label int, x array<double>").toPandas()
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        return lambda texts: np.zeros(len(texts))
    x = np.array(sample["x"].tolist())
    fold, margin = np.arange(len(y)) % 4, np.zeros(len(y))
    for i in range(4):
        margin[fold == i] = BoostedTrees().fit(x[fold != i], y[fold != i]).margin(x[fold == i])
    steps = isotonic(margin, y, prior=5)
    trees = BoostedTrees().fit(x, y)

    def score(texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return np.interp(trees.margin(np.array([features(t, learned) for t in texts])), *steps)

    return score


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) per row.

    Learns from the labelled documents whose id's crc32 does not leave 2 when divided
    by 4; the others are held_out. Null and empty texts are scored as texts without
    words; columns other than doc_id and text are ignored.
    """
    prepare(docs.sparkSession)
    held_out = remainder(F.col("doc_id"), 4) == 2
    score = fit(docs, labels.where(~held_out))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score(frame["text"])})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(scored, "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    prepare(docs.sparkSession)
    score = fit(docs, labels.where(remainder(F.col("doc_id"), 4) != 2))

    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[score(frame["text"]) < threshold]

    return docs.mapInPandas(kept, docs.schema)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity(read(spark, tables, "documents"), read(spark, tables, "labels"))
