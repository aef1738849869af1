"""License notices in texts: an exact set-similarity join of text blocks with templates.

The words of a template are ordered from the rarest to the most frequent in all
documents. A block that contains enough of the template must contain one of its first
words (prefix), have enough words (length), and after each shared word still have enough
words left to reach the threshold (position). Blocks that pass are compared in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import prepare, read

# Phrases that name a license, found wherever their words follow each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

# Notices by which projects and authors state a license.
TEMPLATES = {
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
}

# Longer lines are compared in overlapping blocks of this many words.
BLOCK_WORDS = 80

# Bytes of words: digits, small letters and everything beyond ASCII.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z as a-z: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").lower().translate(_WORD_BYTES).split()


def phrase_places(text: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[int, str]]:
    """(number of the first word, label) of each place where a phrase's words stand."""
    joined = b" " + b" ".join(text) + b" "
    found = []
    for phrase, label in phrases.items():
        number, last, at = 0, 0, joined.find(phrase)
        while at >= 0:
            number += joined.count(b" ", last, at)
            found.append((number, label))
            last, at = at, joined.find(phrase, at + 1)
    return found


def word_order(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """Rank of each word of ``vocabulary`` by its frequency in all documents, rarest first."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(filter(vocabulary.__contains__, words(text)))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    # One row for each word of the templates.
    counts = {bytes(r["word"]): r["n"] for r in docs.select("text").mapInPandas(
        count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


class TemplateJoin:
    """Finds the templates that a block of words contains to ``threshold`` or more."""

    def __init__(self, templates: Mapping[str, str], order: Mapping[bytes, int], threshold: float):
        self.order = order
        # Distinct words, how many are needed, the label, and over how many words they may be
        # spread where line breaks don't bound them.
        self.templates: list[tuple[list[bytes], int, str, int]] = []
        self.by_word: dict[bytes, list[tuple[int, int]]] = {}
        for text, label in templates.items():
            tokens = sorted(set(words(text)), key=order.__getitem__)
            need = math.ceil(threshold * len(tokens) - 1e-9)
            if not tokens:
                continue
            for place, word in enumerate(tokens[:len(tokens) - need + 1]):
                self.by_word.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((tokens, need, label, len(words(text)) * 3 // 2))
        self.reach = max((reach for *_, reach in self.templates), default=1)

    def _held(self, block: list[bytes]) -> Iterator[tuple[int, float]]:
        """(number, containment) of every template that ``block`` contains well enough."""
        held = set(block)
        first: dict[int, int] = {}
        for word in sorted(held & self.by_word.keys(), key=self.order.__getitem__):
            for number, place in self.by_word[word]:
                first.setdefault(number, place)
        for number, place in first.items():
            tokens, need, _, _ = self.templates[number]
            if len(held) < need or len(tokens) - place < need:
                continue
            common = sum(t in held for t in tokens[place:])
            if common >= need:
                yield number, common / len(tokens)

    def matches(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """(label, containment) of every template that ``block`` contains well enough."""
        for number, share in self._held(block):
            yield self.templates[number][2], share

    def wrapped(self, text: list[bytes]) -> Iterator[tuple[str, float]]:
        """(label, containment) of every template in a text of any number of lines. Its words
        must stand close together, so that those of separate remarks don't add up."""
        for start in range(0, max(len(text) - self.reach, 1), self.reach):
            block = text[start:start + 2 * self.reach]
            for number, _ in self._held(block):
                tokens, need, label, reach = self.templates[number]
                common = max(len(set(block[at:at + reach]).intersection(tokens))
                             for at in range(max(len(block) - reach, 0) + 1))
                if common >= need:
                    yield label, common / len(tokens)


def licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES,
             phrases: Mapping[str, str] = PHRASES, threshold: float = 0.9) -> DataFrame:
    """Licenses stated in each text of ``docs`` (doc_id, text; other columns are ignored).

    ``phrases`` are found word by word; ``templates`` in blocks (lines, parts of long lines,
    or neighbouring words across line breaks) that hold at least ``threshold`` of their
    distinct words. Both map a text to a label and are small lists that every task holds.

    Returns per row: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (smallest and largest first word of a place, from 0; null without one), base_labels
    and labels (comma-joined, the latter with those of the templates) and score (the
    highest containment, 1 for a phrase). A null text is empty.
    """
    prepare(docs.sparkSession)
    vocabulary = {w for text in templates for w in words(text)}
    join = TemplateJoin(templates, word_order(docs, vocabulary), threshold)
    sought = {b" " + b" ".join(words(p)) + b" ": label for p, label in phrases.items()}

    def found(doc_id: int, text: str | None) -> tuple:
        all_words = words(text)
        places = phrase_places(all_words, sought)
        base, labels, score = {label for _, label in places}, set(), float(bool(places))
        if not join.by_word.keys().isdisjoint(all_words):
            for label, share in join.wrapped(all_words):
                labels.add(label)
                score = max(score, share)
            for line in (text or "").split("\n"):
                block = words(line)
                for start in range(0, max(len(block) - BLOCK_WORDS // 2, 1), BLOCK_WORDS // 2):
                    for label, share in join.matches(block[start:start + BLOCK_WORDS]):
                        labels.add(label)
                        score = max(score, share)
        starts = [place for place, _ in places]
        return (doc_id, len(all_words), len(places), min(starts, default=None),
                max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | labels)), score)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = pd.DataFrame([found(*row) for row in zip(frame["doc_id"], frame["text"])],
                               columns=["doc_id", "n_words", "n_base", "first_word", "last_word",
                                        "base_labels", "labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses stated in every document."""
    return licenses(read(spark, tables, "documents"))
