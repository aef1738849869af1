"""Benchmark passages in documents, found by spaced seeds.

A seed hashes the words at some places of a window and ignores the others, so that it
still matches if ignored words were replaced. Seeds of documents and benchmark items are
joined; around each match the two texts are compared word by word. All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.common import prepare, read, small_side

# Places in a window of 12 words that a seed looks at; between them, the masks leave out
# every inner place at least once.
MASKS = ((0, 1, 3, 6, 8, 11), (0, 2, 4, 5, 9, 11), (0, 3, 5, 7, 10, 11))
SPAN = 12

# Benchmark items and their seeds are broadcast up to these numbers (below 100 MB) and
# joined by a shuffle beyond them.
BROADCAST_ITEMS = 100_000
BROADCAST_SEEDS = 2_000_000


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text, in order; case and punctuation don't count."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
                       lambda w: F.xxhash64(w))


def _seeds(codes: Column) -> Column:
    """One hash for each mask at each place of ``codes``; none for shorter texts."""
    def at(i: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(m), *(F.get(codes, i + place) for place in mask))
                         for m, mask in enumerate(MASKS)))

    places = F.when(F.size(codes) >= SPAN, F.sequence(F.lit(0), F.size(codes) - SPAN))
    return F.flatten(F.transform(places, at))


def _passages(equal: Column, least: Column, min_share: float) -> Column:
    """Passages (start, n_words, share) among the places of ``equal`` words, from the left.

    Each begins and ends with an equal word, has ``least`` words and ``min_share`` of them
    equal, and reaches as far as that holds. Any passage holds one with at most twice
    ``least`` equal words, so only those are tried at each place.
    """
    last = F.size(equal) - 1

    def passage(a: Column, b: Column) -> Column:
        n_words = F.get(equal, b) - F.get(equal, a) + 1
        return F.struct(F.get(equal, a).cast("long").alias("start"),
                        n_words.cast("long").alias("n_words"),
                        ((b - a + 1) / n_words).alias("share"))

    def fits(a: Column, b: Column) -> Column:
        found = passage(a, b)
        return (found["n_words"] >= least) & (found["share"] >= min_share)

    def add(done: Column, a: Column) -> Column:
        free = F.coalesce(F.get(done, F.size(done) - 1)["b"] < a, F.lit(True))
        near = F.exists(F.sequence(a, F.least(a + 2 * least, last)), lambda b: fits(a, b))
        furthest = F.array_max(F.filter(F.sequence(a, last), lambda b: fits(a, b)))
        return F.when(free & near, F.concat(done, F.array(F.struct(
            a.alias("a"), furthest.alias("b"))))).otherwise(done)

    ends = F.aggregate(F.sequence(F.lit(0), last),
                       F.array().cast("array<struct<a:int,b:int>>"), add)
    return F.transform(ends, lambda e: passage(e["a"], e["b"]))


def leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 15,
          min_share: float = 0.75) -> DataFrame:
    """Passages of benchmark items in documents, also with some words replaced.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. The item is laid over the document where their seeds match. A passage begins
    and ends with an equal word; it counts if it has ``min_words`` words, or all but three
    of a shorter item's, and ``min_share`` of them are equal. Items under 12 words, null
    texts and rows without an id match nothing.

    Returns one row per passage: doc_id, item_id, start and n_words (of the passage, in
    words from 0) and share (of equal words).
    """
    prepare(docs.sparkSession)
    items = (benchmark.select("item_id", word_codes(F.col("text")).alias("item_codes"))
             .dropna().dropDuplicates(["item_id"]))
    item_seeds = items.select("item_id", F.posexplode(_seeds(F.col("item_codes")))
                              .alias("item_place", "seed"))
    item_seeds, items = small_side(item_seeds, BROADCAST_SEEDS), small_side(items, BROADCAST_ITEMS)
    texts = docs.select(F.col("doc_id").cast("long"), word_codes(F.col("text")).alias("codes")
                        ).where("doc_id is not null")
    n = len(MASKS)
    place, item_place = F.floor(F.col("place") / n), F.floor(F.col("item_place") / n)
    met = (texts.select("doc_id", F.posexplode(_seeds(F.col("codes"))).alias("place", "seed"))
           .join(item_seeds, "seed")
           .groupBy("doc_id", "item_id", (place - item_place).alias("shift"))
           .agg(F.min(place).cast("int").alias("start"),
                (F.max(place) + SPAN).cast("int").alias("end")))
    # Replaced words can hide the seeds at an end: look further, as far as a passage may need.
    item_size, shift = F.size("item_codes"), F.col("shift")
    start = F.greatest(F.col("start") - 2 * min_words, shift, F.lit(0)).cast("int")
    end = F.least(F.col("end") + 2 * min_words, shift + item_size, F.size("codes")).cast("int")
    equal = F.filter(F.sequence(start, end - 1), lambda i: F.get("codes", i) == F.get(
        "item_codes", (i - shift).cast("int")))
    least = F.least(F.lit(min_words), item_size - 3)
    return (texts.join(met, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", equal.alias("equal"), least.alias("least"))
            .where(F.size("equal") >= min_share * F.col("least"))
            .select("doc_id", "item_id", F.inline(_passages(F.col("equal"), F.col("least"),
                                                            min_share)))
            .distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item, unchanged."""
    found = leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("leak_id"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
