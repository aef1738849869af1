"""Runs of words that repeat with a fixed period, such as looping model output.

A run of period q that repeats at least four times covers a block of 2^k words, q <= 2^k < 2q,
that starts at a multiple of 2^k, and the nearest place where that block occurs again lies
exactly q words away. So each such block is looked up in the windows beside it: its occurrences
are a range of the suffix array, and a wavelet tree over the array finds the one next to a
given place. Every period found that way is then extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.common import prepare

RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Order statistics of ranges of an array of numbers below ``2 ** bits``. All methods take
    arrays of queries; ranges are [low, high)."""

    def __init__(self, numbers: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (numbers >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)])
            self.levels.append((bit, zeros_before))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def count_below(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> np.ndarray:
        below = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            low_0, high_0, one = zeros[low], zeros[high], (number >> bit & 1).astype(bool)
            below += np.where(one, high_0 - low_0, 0)
            low = np.where(one, zeros[-1] + low - low_0, low_0)
            high = np.where(one, zeros[-1] + high - high_0, high_0)
        return below

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` smaller ones in its range."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            low_0, high_0 = zeros[low], zeros[high]
            one = rank >= high_0 - low_0
            found |= np.where(one, 1 << bit, 0)
            rank = np.where(one, rank - (high_0 - low_0), rank)
            low = np.where(one, zeros[-1] + low - low_0, low_0)
            high = np.where(one, zeros[-1] + high - high_0, high_0)
        return found


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of a sorted array, the first place and the size of its group of equals."""
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(new, len(ordered)))
    return np.repeat(new, sizes), np.repeat(sizes, sizes)


def candidate_periods(codes: np.ndarray) -> np.ndarray:
    """Rows (period, place) for which codes[place:place + n] equals the n codes that start a
    period later, period <= n. Each run of at least four periods has such a row.

    Suffixes are sorted by their first 2, 4, 8, ... codes; those whose beginning occurs only
    once leave the sorting, so ordinary text costs little more than one sort of its words.
    """
    order = np.argsort(codes, kind="stable")
    first, sizes = _groups(codes[order])
    rank = np.empty(len(codes), np.int64)
    rank[order] = first
    active, width, blocks, repeated = order[sizes > 1], 1, [], np.zeros(0, np.int64)
    while len(active):
        # The last code of all is unique, so a repeated beginning never reaches the end.
        key = rank[active] << 32 | rank[active + width]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        first, sizes = _groups(key)
        rank[active] = (key >> 32) + first - _groups(key >> 32)[0]
        width *= 2
        active, sizes = active[sizes > 1], sizes[sizes > 1]
        if width == 2:
            repeated = np.sort(active)
        aligned = active % width == 0
        block = active[aligned]
        blocks.append(np.stack([block, rank[block], sizes[aligned], np.full(len(block), width)]))
    if not len(repeated):
        return np.zeros((0, 2), np.int64)
    # The suffix array of the places whose first two codes occur again.
    suffixes = np.argsort(rank[repeated], kind="stable")
    tree = WaveletTree(suffixes, int(len(suffixes)).bit_length())
    place, low, size, width = np.concatenate(blocks, axis=1)
    low = np.searchsorted(rank[repeated][suffixes], low)
    own = tree.count_below(low, low + size, np.searchsorted(repeated, place))
    found = []
    for step in (-1, 1):
        some = (own + step >= 0) & (own + step < size)
        near = repeated[tree.ranked(low[some], (low + size)[some], own[some] + step)]
        period, start = np.abs(near - place[some]), np.minimum(near, place[some])
        # Shorter periods are found with shorter blocks; blocks of two words find one and two.
        fits = (period <= width[some]) & ((2 * period > width[some]) | (width[some] == 2))
        found.append(np.stack([period[fits], start[fits]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _equal_steps(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many codes from ``at`` on, in the direction of ``step``, equal the ones a period
    later. Compares slices that double in length."""
    count, size = 0, 16
    while True:
        if step > 0:
            a, b = codes[at + count:at + count + size], codes[at + count + period:][:size]
            a = a[:len(b)]
        else:
            end = at - count + 1
            a = codes[max(end - size, 0):end][::-1]
            b = codes[max(end - size, 0) + period:end + period][::-1]
        differ = np.flatnonzero(a != b)
        if len(differ) or len(a) < size:
            return count + (int(differ[0]) if len(differ) else len(a))
        count, size = count + size, size * 2


def find_runs(codes: np.ndarray, least_length: int = 6, least_repeats: int = 4
              ) -> list[tuple[int, int, int]]:
    """(start, length, period) of each stretch with that smallest period which can't be
    extended, of ``least_length`` codes and ``least_repeats`` (4 or more) periods at least,
    by start, then period. The last code must be one that occurs nowhere else."""
    runs, last_period, last_end = [], 0, 0
    for period, at in candidate_periods(codes).tolist():
        if period == last_period and at + period < last_end:
            continue
        start = at + 1 - _equal_steps(codes, at, period, -1)
        end = at + _equal_steps(codes, at, period, 1) + period
        last_period, last_end = period, end
        if end - start >= max(least_length, least_repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """Periodic runs of words in each row of ``docs`` (doc_id, text), and the text without them.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch of at least
    ``least_length`` words and ``least_repeats`` (4 or more) periods in which words one period
    apart are equal and which neither neighbouring word extends.

    Returns doc_id, runs (start, length and smallest period of each, by start, then period)
    and collapsed: the words joined by single spaces, each run cut down to its first period.
    Null, empty and blank texts have no runs and collapse to an empty text. Repeated rows and
    null ids each keep their row; other columns are ignored.
    """
    if least_repeats < 4:
        raise ValueError("runs of under four periods are not all found")
    prepare(docs.sparkSession)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [(text or "").encode().split() for text in frame["text"]]
            numbers: dict[bytes, int] = {}
            ends = np.cumsum([len(words) + 1 for words in texts])
            # All texts in one array. Each has its own codes and ends with a code of its own.
            codes = np.fromiter((numbers.setdefault(word, len(numbers) + 1)
                                 for words in texts for word in (*words, b"")), np.int64,
                                ends[-1] if len(ends) else 0)
            codes += np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)) << 32
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for start, length, period in find_runs(codes, least_length, least_repeats):
                row = int(np.searchsorted(ends, start, side="right"))
                found[row].append((start - int(ends[row]) + len(texts[row]) + 1, length, period))
            collapsed = []
            for words, runs in zip(texts, found):
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                collapsed.append(b" ".join(words).decode())
            runs = [[dict(zip(("start", "length", "period"), run)) for run in runs]
                    for runs in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "runs": runs, "collapsed": collapsed})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its periodic runs, the one that repeats most (the
    earliest of equals, then the shortest period), and digests of all runs and of the
    collapsed text."""
    def more(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"]
                                       > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("best", F.aggregate("runs", nothing, more))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
