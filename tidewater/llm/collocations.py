"""Phrases of two to four words that occur together more often than their parts apart.

Each word starts a window of up to four words, the beginning of a suffix of its text. Windows
are dealt out by their leading words, so that all places of a phrase meet in one task, and
sorted there word by word with a three-way quicksort: the part that equals the pivot is a
phrase, its size the count, and a part that is too small for a frequent phrase is abandoned.

A window is dealt out by its leading words up to the first that isn't hot, two at least. Hot
words are those with more places than an average task has windows. So no task gets much more
than its share, however common a word is; phrases of hot words only are counted in several
tasks and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import mixed, prepare, read
from tidewater.session import new_work_dir

LONGEST = 4
# Marks the end of a piece among the words, and a place without a word in a window.
BREAK = 0
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
WINDOWS = ", ".join(f"{w} long" for w in WORDS) + ", n long"
# ASCII letters in lower case, ends of pieces as \n, tabs as spaces.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
                             b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Codes(dict):
    """The words of one language as Spark's xxhash64(lang, word), of which 200,000 are
    remembered. Ends of pieces are ``BREAK``."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self[b"\n"] = BREAK

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
            self[b"\n"] = BREAK
        code = xxhash.xxh64_intdigest(word, self.seed)
        self[word] = code = code - 2**64 if code >= 2**63 else code
        return code


def by_language(frame: pd.DataFrame) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) of a batch of documents; pieces end with a line break."""
    for lang, texts in frame.groupby(frame["lang"].fillna("und"))["text"]:
        text = "\n".join(texts).encode().translate(CHARACTERS).replace(b"\n", b" \n ")
        yield lang, [word for word in text.split(b" ") if word]


def row_hashes(values: np.ndarray) -> np.ndarray:
    key = np.zeros(len(values), np.uint64)
    for column in values.T:
        key = mixed(key * np.uint64(3) + column.view(np.uint64))
    return key


def sums(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``values`` and their sums of ``n``. Rows are grouped by a hash and
    compared in full; in the rare case of equal hashes a row can come twice."""
    order = np.argsort(row_hashes(values), kind="stable")
    values, n = values[order], n[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    return values[starts], np.add.reduceat(n, starts) if len(n) else n


def windows(codes: np.ndarray) -> np.ndarray:
    """The window at each place that starts a phrase of two words or more. Windows end
    before a ``BREAK``, filled up with it."""
    codes = np.append(codes, [BREAK] * LONGEST)
    at = np.flatnonzero((codes[:-1] != BREAK) & (codes[1:] != BREAK))
    found = np.stack([codes[at + i] for i in range(LONGEST)], axis=1)
    for i in range(2, LONGEST):
        found[found[:, i - 1] == BREAK, i] = BREAK
    return found


def frequent_prefixes(rows: np.ndarray, n: np.ndarray, least: int, shortest: int
                      ) -> Iterator[tuple[list[int], int]]:
    """(phrase, count) of each beginning of ``rows``, of ``shortest`` words or more, whose
    rows have a sum of ``n`` of ``least`` or more.

    A three-way quicksort of pointers to the rows, one word after the other. Parts whose sum
    is too small are left unsorted; most are known as such before, from sums over hashes of
    the first ``shortest`` words.
    """
    slots = row_hashes(rows[:, :shortest]) & np.uint64((4 << len(rows).bit_length()) - 1)
    slots = slots.view(np.int64)
    parts = [(np.flatnonzero(np.bincount(slots, n)[slots] >= least), 0)]
    while parts:
        pointers, depth = parts.pop()
        if not len(pointers):
            continue
        words = rows[pointers, depth]
        pivot = words[len(words) // 2]
        for part in (pointers[words < pivot], pointers[words > pivot]):
            if n[part].sum() >= least:
                parts.append((part, depth))
        if pivot != BREAK:
            equal = pointers[words == pivot]
            count = int(n[equal].sum())
            if count >= least:
                if depth + 1 >= shortest:
                    yield rows[equal[0], :depth + 1].tolist(), count
                if depth + 1 < LONGEST:
                    parts.append((equal, depth + 1))


def _frequent_words(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Tables (lang, word, code, n) of words with ``least`` places or more, and (lang, n) of
    all words."""
    spark = docs.sparkSession

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, words in by_language(frame):
                found = pd.Series(words, dtype=object).value_counts()
                found = found[found.index != b"\n"]
                if len(found):
                    yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in found.index],
                                        "n": found.to_numpy(np.int64)})

    folder = new_work_dir(spark, "words")
    (docs.mapInPandas(count, "lang string, word string, n long")
     .groupBy("lang", "word").agg(F.sum("n").alias("n"))
     .withColumn("rare", F.col("n") < least).write.partitionBy("rare").parquet(folder))
    words = spark.read.schema("lang string, word string, n long, rare boolean").parquet(folder)
    return (words.where("not rare").select("lang", "word", F.xxhash64("lang", "word").alias("code"),
                                           "n"),
            words.groupBy("lang").agg(F.sum("n").alias("n")))


def _bitmap(codes: DataFrame, bits: int) -> np.ndarray:
    """Which of 2 ** ``bits`` slots hold a code: a filter of fixed size for any number of
    codes. Codes that share a slot pass it in vain, none is lost."""
    slot = F.col("code").bitwiseAND((1 << bits) - 1)
    filled = (codes.groupBy(F.shiftright(slot, 5).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 31 as int))")).alias("set")))
    filled = filled.toPandas()
    words = np.zeros(1 << (bits - 5), np.uint32)
    words[filled["at"].to_numpy(np.int64)] = filled["set"].to_numpy(np.int64).astype(np.uint32)
    return words


def frequent_phrases(docs: DataFrame, least: int = 30, filter_bits: int = 24,
                     task_windows: int = 1_000_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of one to four words with ``least`` places or more, per language.

    ``docs`` has text and lang; other columns are ignored, a null lang counts as ``und`` and
    a null text as empty. ASCII letters count in lower case. Phrases don't reach across line
    breaks and the marks . , ; : ! ? and each row counts, repeated ones too.

    Returns three tables: phrases (codes, n), words (lang, word, code, n) for the codes in
    them, and totals (lang, n) of all words. ``filter_bits`` sets the size of the filter that
    leaves out windows with a rare word, and ``task_windows`` how many windows a task sorts.
    """
    spark = prepare(docs.sparkSession)
    docs = docs.select("lang", "text").where("text is not null")
    words, totals = _frequent_words(docs, least)
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // task_windows + 1)
    # At most as many words as there are tasks.
    hot = np.sort(words.where(F.col("n") > total / tasks).select("code").toPandas()["code"]
                  .to_numpy(np.int64))
    bitmap = _bitmap(words, filter_bits)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Codes] = {}
        for frame in frames:
            for lang, found in by_language(frame):
                code_of = known.setdefault(lang, Codes(lang)).__getitem__
                codes = np.fromiter(map(code_of, found), np.int64, len(found))
                slots = codes & (1 << filter_bits) - 1
                codes[bitmap[slots >> 5] >> (slots & 31).astype(np.uint32) & 1 == 0] = BREAK
                rows = windows(codes)
                rows, n = sums(rows, np.ones(len(rows), np.int64))
                is_hot = np.isin(rows, hot)
                leading = np.where(is_hot[:, 0] & is_hot[:, 1], np.where(is_hot[:, 2], 4, 3), 2)
                yield pd.DataFrame(dict(zip(WORDS, rows.T))).assign(n=n, leading=leading)

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if not held:
            return
        held = pd.concat(held)
        for leading, part in held.groupby("leading"):
            rows, n = part[WORDS].to_numpy(), part["n"].to_numpy()
            found = list(frequent_prefixes(rows, n, least, leading))
            # Shorter beginnings are hot words only; other tasks have more of their places.
            for size in range(2, leading):
                some = rows[:, size - 1] != BREAK
                short, counts = sums(rows[some, :size], n[some])
                found += zip(short.tolist(), counts.tolist())
            if found:
                yield pd.DataFrame(found, columns=["codes", "n"])

    route = F.xxhash64("w1", "w2", F.when(F.col("leading") > 2, F.col("w3")),
                       F.when(F.col("leading") > 3, F.col("w4")))
    folder = new_work_dir(spark, "phrases")
    (docs.mapInPandas(cut, f"{WINDOWS}, leading byte").repartition(tasks, route)
     .mapInPandas(sort, "codes array<long>, n long")
     .groupBy("codes").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
     .union(words.select(F.array("code"), "n")).write.parquet(folder))
    return spark.read.parquet(folder), words, totals


def scored(phrases: DataFrame, covered: int = 80) -> DataFrame:
    """``phrases`` (codes, n) of several words, with the score of their weakest cut.

    Cutting a phrase in two gives the counts l and r of its parts and the score
    2,000,000 * n / (l + r), rounded down; the cut with the lowest score counts, and the
    first of equal ones. Phrases are left out if a longer one around them has ``covered``
    percent of their places or more.
    """
    size = F.size("codes")
    longer = phrases.where(size > 1)
    part = phrases.select(F.col("codes").alias("part"), F.col("n").alias("part_n"))

    def part_counts(first: bool) -> DataFrame:
        piece = F.slice("codes", 1, F.col("k")) if first else F.slice("codes", F.col("k") + 1, size)
        return (longer.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
                .withColumn("part", piece).join(part, "part")
                .select("codes", "n", "k", F.lit(first).alias("first"), "part_n"))

    cuts = (part_counts(True).union(part_counts(False)).groupBy("codes", "n", "k")
            .agg(F.max(F.when(F.col("first"), F.col("part_n"))).alias("l"),
                 F.max(F.when(~F.col("first"), F.col("part_n"))).alias("r"))
            # Decimals, as the product can pass 64 bits.
            .withColumn("score", F.expr("cast(2000000 as decimal(7)) * cast(n as decimal(19))"
                                        " div cast(l + r as decimal(19))")))
    weakest = (cuts.groupBy("codes", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("codes", "n", "cut.l", "cut.r", "cut.score"))
    # Every shorter phrase within a longer one, with the most places of such a one.
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda length: F.transform(
            F.sequence(F.lit(1), size - length + 1), lambda at: F.slice("codes", at, length))))
    around = (longer.where(size > 2).select(F.explode(inner).alias("codes"), F.col("n").alias("most"))
              .groupBy("codes").agg(F.max("most").alias("most")))
    return (weakest.join(around, "codes", "left")
            .where(F.expr("most is null or cast(100 as decimal(3)) * cast(most as decimal(19))"
                          f" < cast({covered} as decimal(3)) * cast(n as decimal(19))"))
            .drop("most"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then the phrase itself.

    Takes the rows that ``frequent_phrases`` takes, and scores them as ``scored`` does.
    Returns lang, rank (from 1), phrase, a (its places), l and r (places of the two parts of
    its weakest cut), n (words of the language) and score. No documents give no rows.
    """
    phrases, words, totals = frequent_phrases(docs, least)
    name = words.select(F.col("code").alias("first_code"), "lang")
    found = (scored(phrases).withColumn("first_code", F.col("codes")[0]).join(name, "first_code")
             .drop("first_code"))

    def best(rows: DataFrame, rank, order: list) -> DataFrame:
        """The first rows of each language, with ties of ``rank``: first in each of 64
        shares of it, so that no task sorts a whole language."""
        order = [F.desc("score"), F.desc("n"), *order]
        share = Window.partitionBy("lang", F.xxhash64("codes") % 64).orderBy(*order)
        rows = rows.withColumn("rank", rank().over(share)).where(F.col("rank") <= top)
        return (rows.withColumn("rank", rank().over(Window.partitionBy("lang").orderBy(*order)))
                .where(F.col("rank") <= top))

    # Phrases are spelled out only where they can be among the first.
    spelled = (best(found, F.rank, []).select("*", F.posexplode("codes").alias("at", "code"))
               .join(words.select("code", "word"), "code")
               .groupBy("lang", "codes", "n", "l", "r", "score")
               .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .withColumn("phrase", F.array_join(F.col("words.word"), " ")))
    return (best(spelled, F.row_number, [F.col("phrase")])
            .join(F.broadcast(totals.withColumnRenamed("n", "all_words")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                    F.col("n").alias("a"), "l", "r", F.col("all_words").alias("n"),
                    F.col("score").cast("long").alias("score")))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read(spark, tables, "documents"))
