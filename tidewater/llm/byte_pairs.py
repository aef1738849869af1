"""Byte-level BPE: texts to token ids and back, for any vocabulary stored as byte ranks.

A text is split into pre-tokens, and in each one the adjacent pair with the lowest rank is
merged until none is left; the leftmost of equal pairs comes first. Pairs wait in a queue
with a bucket for each rank and a bitmap that finds the lowest filled bucket in a few steps,
so that a pre-token of a million bytes takes time in proportion to its length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import prepare, read

# How this family of vocabularies cuts texts: endings such as 's, words, numbers, other
# signs, each with a space before it, and white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
split = regex.compile(PRE_TOKEN).findall
# White space of more than one character, or at the end of a text.
wide_space = re.compile(r"\s\s|\s\Z").search


class RankQueue:
    """Positions in buckets by rank, lowest rank first.

    Each level of the bitmap has a bit for each filled word of 64 bits below it, so that the
    lowest filled bucket is found by the lowest set bit of one word a level.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels: list[list[int]] = []
        while True:
            ranks = (ranks + 63) // 64
            self.levels.append([0] * ranks)
            if ranks <= 1:
                break

    def open(self, rank: int, positions: list[int]) -> None:
        """Fill an empty bucket."""
        self.buckets[rank] = positions
        for level in self.levels:
            word, bit = rank >> 6, 1 << (rank & 63)
            filled = level[word]
            level[word] = filled | bit
            if filled:
                return
            rank = word

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and all its positions in ascending order."""
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] ^= 1 << (at & 63)
            at >>= 6
            if level[at]:
                break
        return rank, sorted(self.buckets.pop(rank))


class Neighbours(dict):
    """Ranks of one token's pairs with the tokens after it, or before it, as they come up;
    ``none`` for those that don't merge."""

    def __init__(self, ranks: dict[bytes, int], tokens: list[bytes], own: int, after: bool):
        super().__init__()
        self.ranks, self.tokens, self.own, self.after = ranks, tokens, tokens[own], after
        self[len(tokens)] = len(tokens)

    def __missing__(self, other: int) -> int:
        token = self.tokens[other]
        pair = self.own + token if self.after else token + self.own
        self[other] = rank = self.ranks.get(pair, len(self.tokens))
        return rank


class Encoder:
    """Token ids of texts. Words and pre-tokens are remembered until they hold ``remembered``
    characters; new ones are merged together, in one queue for about ``together`` characters."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 4_000_000,
                 together: int = 2_000_000):
        self.ranks, self.tokens = ranks, tokens_by_id(ranks)
        self.remembered, self.together, self.held = remembered, together, 0
        # The ids of each word or pre-token as the bytes of 32-bit numbers.
        self.known: dict[str, bytes] = {}
        self.neighbours: dict[int, tuple[Neighbours, Neighbours]] = {}
        none = len(self.tokens)
        self.queue = RankQueue(none)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.double = np.array([[ranks.get(bytes([a, b]), none) for b in range(256)]
                                for a in range(256)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= self.together or end == len(texts):
                found += self._encode(texts[start:end])
                start, size = end, 0
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # No pre-token reaches across a single space, so words can be looked up as a whole.
        words = [split(text) if wide_space(text) else text.replace(" ", "\ud800 ").split("\ud800")
                 for text in texts]
        if self.held > self.remembered:
            self.known.clear()
            self.neighbours.clear()
            self.held = 0
        known, ranks = self.known, self.ranks
        new = {word: split(word) for word in set(chain.from_iterable(words)).difference(known)}
        pieces = {}
        for piece in set(chain.from_iterable(new.values())).difference(known):
            data = piece.encode()
            self.held += len(data)
            if data in ranks:
                known[piece] = ranks[data].to_bytes(4, "little")
            else:
                pieces[piece] = data
        if pieces:
            known.update(zip(pieces, self.merged(list(pieces.values()))))
        for word, parts in new.items():
            if len(parts) != 1:
                self.held += len(word)
                known[word] = b"".join(map(known.__getitem__, parts))
        return [np.frombuffer(b"".join(map(known.__getitem__, w)), "<i4") for w in words]

    def _beside(self, rank: int) -> tuple[Neighbours, Neighbours]:
        both = self.neighbours.get(rank)
        if both is None:
            both = self.neighbours[rank] = (Neighbours(self.ranks, self.tokens, rank, True),
                                            Neighbours(self.ranks, self.tokens, rank, False))
        return both

    def merged(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The ids of each piece. All pieces lie in one linked list that is cut between them;
        its last place stands for both ends of a piece and merges with nothing."""
        none, queue, buckets = len(self.tokens), self.queue, self.queue.buckets
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size, ends = len(data), np.cumsum([len(piece) for piece in pieces])
        places = np.arange(size + 1)
        after, before = places + 1, places - 1
        after[ends - 1] = before[np.concatenate([[0], ends[:-1]])] = size
        # The rank of the pair that starts at each place. Entries of the queue that don't
        # agree with it any more are stale.
        ranks = np.full(size + 1, none)
        ranks[:-2] = self.double[data[:-1], data[1:]]
        ranks[ends - 1] = none
        order = np.argsort(ranks, kind="stable")[:np.count_nonzero(ranks != none)]
        starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        for rank, same in zip(ranks[order[starts]].tolist(), np.split(order, starts[1:])):
            queue.open(rank, same.tolist())
        tokens = np.append(self.single[data], none).tolist()
        after, before, ranks = after.tolist(), before.tolist(), ranks.tolist()
        while buckets:
            rank, same = queue.pop()
            with_next, with_last = self._beside(rank)
            for number, i in enumerate(same):
                if ranks[i] != rank:
                    continue
                gone, left = after[i], before[i]
                after[i] = right = after[gone]
                before[right] = i
                tokens[i] = rank
                tokens[gone] = -1
                ranks[gone] = none
                ranks[i] = new = with_next[tokens[right]]
                lowest = new
                if new != none:
                    if new in buckets:
                        buckets[new].append(i)
                    else:
                        queue.open(new, [i])
                if left != size:
                    ranks[left] = new = with_last[tokens[left]]
                    if new != none:
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            queue.open(new, [left])
                        if new < lowest:
                            lowest = new
                if lowest < rank:
                    # A lower rank has come up, which goes before the rest of this bucket.
                    if number + 1 < len(same):
                        queue.open(rank, same[number + 1:])
                    break
        ids = np.array(tokens[:-1], "<i4")
        alive = ids >= 0
        stops = (4 * np.cumsum(alive)[ends - 1]).tolist()
        flat = ids[alive].tobytes()
        return (flat[a:b] for a, b in zip([0, *stops], stops))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def tokens_by_id(ranks: dict[bytes, int]) -> list[bytes]:
    """Token bytes by id; ids that the vocabulary leaves out have none."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> list[bytes]:
    return tokens_by_id(parse_ranks(content))


def read_ranks(path: str) -> bytes:
    """The vocabulary file's content. Jobs carry it along (about half a megabyte for 50,000
    tokens), so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (doc_id, text): the token ids of its whole text.

    Null and empty texts have no ids. Strings that look like special tokens are ordinary
    text. Rows with a null or repeated doc_id each keep their row; other columns are ignored.
    Letters and digits are those of the Unicode version of the installed ``regex`` module.
    """
    prepare(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = _encoder(ranks).encode
        for batch in batches:
            ids = encode_texts([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes that the ids stand for, as column ``bytes``.

    Ids without a token, negative ones and nulls are an error; null or empty lists give no
    bytes. A cut list may end within a character, so the result is binary.
    """
    prepare(tokens.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _tokens(ranks)
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                numbers = ids.values.to_numpy().tolist() if ids.is_valid else []
                if numbers and min(numbers) < 0:
                    raise ValueError("token ids start at 0")
                texts.append(b"".join(map(vocabulary.__getitem__, numbers)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        decode, "doc_id long, ids array<int>, bytes binary")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the decoded text,
    to compare two tokenizers or two runs without storing the ids."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = decoded(encoded(read(spark, tables, "documents"), ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256
               ).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
