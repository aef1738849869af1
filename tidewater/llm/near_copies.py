"""Near copies of documents: set similarity join over trees of chosen tokens.

A document is the set of its word shingles. In each of several independent trees
it follows a path: at every level the shingle with the smallest hash chooses the
branch. Similar sets choose the same shingles, so they tend to reach the same node.
Documents that share a node are compared on their full sets. A node with too many
documents is first compared in blocks around one shared member. If that does not link
all of them, the node branches further, along several paths at once; what is still too
large at the last level is compared block by block, all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import (WordHashes, mixed, prepare, read, small_side,
                                  sorted_groups)
from tidewater.llm.components import components

# Tokens on the path to a node of the first level, and from there to one of the second.
DEPTHS = (3, 5)

# Ids of documents in nodes that branch further are broadcast up to this number.
BROADCAST_IDS = 1_000_000


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words. Words are
    separated by ASCII white space, A-Z count as a-z. A shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(codes))
    rolled = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        rolled = mixed(rolled + codes[k:len(codes) - width + 1 + k])
    return np.unique(rolled)


def _path_hashes(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each hash function."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 2048):
        part = values[None, start:start + 2048] * factors[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def linked(sets: list[np.ndarray], share: float) -> list[tuple[int, int]]:
    """Links that join all sets of Jaccard similarity ``share`` or more, as a forest:
    two sets are connected by it exactly if a chain of similar sets connects them.

    Starts from the most central set and compares each set reached with those not
    reached yet, so a dense group costs little more than one pass per member.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if common >= share * (sizes.sum() - common) - 1e-9 else []
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    central = np.bincount(owner, counts[codes], len(sets)) / np.maximum(sizes, 1)
    shared = counts[codes] > 1
    codes, owner = codes[shared], owner[shared]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    own = [codes[starts[i]:starts[i + 1]] for i in range(len(sets))]
    marked = np.zeros(len(counts), bool)
    waiting = np.ones(len(sets), bool)
    links = []
    for first in np.argsort(-central, kind="stable"):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue:
            here = queue.pop()
            left = waiting[owner]
            if not left.all():
                codes, owner = codes[left], owner[left]
            if not len(codes):
                break
            marked[own[here]] = True
            common = np.bincount(owner[marked[codes]], minlength=len(sets))
            marked[own[here]] = False
            near = np.flatnonzero(waiting & (common > 0) & (
                common >= share * (sizes + sizes[here] - common) - 1e-9))
            waiting[near] = False
            links += [(here, other) for other in near]
            queue += near.tolist()
    return links


def near_copies(docs: DataFrame, width: int = 5, share: float = 0.8, recall: float = 0.998,
                node_limit: int = 1000) -> DataFrame:
    """Groups of documents whose word shingles are alike.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are linked
    if the Jaccard similarity of their distinct shingles of ``width`` words is ``share``
    or more. Every link returned is confirmed on the full sets; a pair of exactly that
    similarity is found with probability ``recall`` or more, closer pairs more surely.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included) and kept (doc_id = component_id). Texts that are
    null or without words link with nothing, and rows without a doc_id are kept.
    """
    prepare(docs.sparkSession)
    # Either level may miss half of what is allowed.
    trees, branches = (math.ceil(math.log((1 - recall) / 2) / math.log(1 - share ** d))
                       for d in DEPTHS)
    ends = np.cumsum([DEPTHS[0]] * trees + [DEPTHS[1]] * branches)
    factors = np.random.default_rng(20).integers(1, 2**63, ends[-1], np.uint64) * 2 + 1

    def signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                values = shingles(text, width, hashes)
                if not len(values):
                    rows.append((doc_id, 0, None, None))
                    continue
                paths = np.split(_path_hashes(values, factors), ends[:-1])
                rows.append((doc_id, len(values), xxhash.xxh3_128_digest(values.tobytes()),
                             [xxhash.xxh3_64_intdigest(path.tobytes(), i) - 2**63
                              for i, path in enumerate(paths)]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "nodes"])

    signed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        signatures, "doc_id long, n_shingles long, digest binary, nodes array<long>").checkpoint()
    # Copies have equal sets: one of them stands for all.
    classes = (signed.where("digest is not null and doc_id is not null")
               .groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                      F.first("nodes").alias("nodes")))
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            yield pd.DataFrame({"first_id": frame["first_id"], "shingles": [
                shingles(text, width, hashes).tobytes() for text in frame["text"]]})

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, "group_id"):
            ids = group["first_id"].to_numpy()
            found = linked([np.frombuffer(x, np.uint64) for x in group["shingles"]], share)
            if found:
                yield pd.DataFrame(ids[np.array(found)], columns=["a", "b"])

    def compared(groups: DataFrame, wanted: DataFrame) -> DataFrame:
        full = (docs.select(F.col("doc_id").cast("long").alias("first_id"), "text")
                .join(wanted, "first_id").mapInPandas(sets, "first_id long, shingles binary"))
        return (groups.join(full, "first_id").repartition("group_id")
                .sortWithinPartitions("group_id").mapInPandas(links, "a long, b long"))

    nodes = _shared(classes.select("first_id", F.posexplode(F.slice("nodes", 1, trees))
                                   .alias("tree", "node")), "tree", "node").checkpoint()
    groups = _first_groups(nodes, node_limit).checkpoint()
    joined = components(compared(groups, groups.select("first_id").distinct()))
    further = _further_groups(nodes, joined, classes.select(
        "first_id", F.slice("nodes", trees + 1, branches).alias("nodes")), node_limit).checkpoint()
    joined = components(joined.toDF("a", "b").union(
        compared(further, small_side(further.select("first_id").distinct(), BROADCAST_IDS))))
    names = (classes.select("digest", "first_id")
             .join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    return (signed.join(names, "digest", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
                    .alias("kept")))


def _shared(rows: DataFrame, *node: str) -> DataFrame:
    """The rows (first_id and the columns ``node``) of nodes with several documents: with n,
    their number, hub, the smallest, and same, equal for nodes with the same documents."""
    sizes = rows.groupBy(*node).agg(
        F.count("*").alias("n"), F.min("first_id").alias("hub"),
        F.bit_xor(F.xxhash64("first_id")).alias("same")).where("n > 1")
    return rows.join(sizes, list(node)).select("first_id", "n", "hub", "same")


def _first_groups(nodes: DataFrame, limit: int) -> DataFrame:
    """(group_id, first_id): whole nodes of up to ``limit`` documents, and blocks of larger
    ones, each with the node's hub."""
    blocks = F.ceil(F.col("n") / (limit / 2)).cast("int")
    block = F.pmod(F.xxhash64("first_id", F.lit(7)), blocks)
    whole = nodes.where(F.col("n") <= limit).select(
        F.xxhash64("same", "n").alias("group_id"), "first_id")
    around_hub = nodes.where(F.col("n") > limit).select(
        F.xxhash64("same", "n", block).alias("group_id"),
        F.explode(F.array("first_id", "hub")).alias("first_id"))
    return whole.union(around_hub).distinct()


def _further_groups(nodes: DataFrame, joined: DataFrame, paths: DataFrame,
                    limit: int) -> DataFrame:
    """(group_id, first_id) for nodes of more than ``limit`` documents that ``joined``, the
    components so far, leaves in several parts. ``paths``: first_id and nodes, the ends of
    the paths on which they branch."""
    def parted(rows: DataFrame, *node: str) -> DataFrame:
        several = rows.groupBy(*node).agg(F.min("part").alias("low"), F.max("part").alias("high"))
        return rows.join(several.where("low < high").select(*node), list(node))

    crowded = (nodes.where(F.col("n") > limit).select("first_id", "same", "n").distinct()
               .join(joined.toDF("first_id", "part"), "first_id", "left")
               .withColumn("part", F.coalesce("part", "first_id")))
    branched = parted(crowded, "same", "n").join(paths, "first_id").select(
        "first_id", "part", F.col("same").alias("above"), F.posexplode("nodes").alias("path", "node"))
    deeper = _shared(parted(branched, "above", "path", "node"), "above", "path", "node")
    whole = deeper.where(F.col("n") <= limit).select(
        F.xxhash64("same", "n").alias("group_id"), "first_id")
    # Each pair of blocks meets in one group.
    blocks = F.ceil(F.col("n") / (limit / 2)).cast("int")
    block = F.pmod(F.xxhash64("first_id", F.lit(7)), blocks)
    in_pairs = deeper.where(F.col("n") > limit).select(
        "first_id", "same", "n", block.alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        F.xxhash64("same", "n", F.least("block", "other"), F.greatest("block", "other"))
        .alias("group_id"), "first_id")
    return whole.union(in_pairs).distinct()


def without_near_copies(docs: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` but for near copies: of each group the smallest doc_id stays.
    Rows that share a doc_id stay or go together."""
    gone = (near_copies(docs, width, share).where(~F.col("kept"))
            .select(F.col("doc_id").alias("gone_id")).distinct())
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents linked at 85 % of their distinct three-word shingles."""
    return near_copies(read(spark, tables, "documents"), width=3, share=0.85)
