"""Near copies among embeddings: small-world graphs per shard, searched by every vector.

The vectors are dealt into shards. Each shard builds a hierarchical navigable small-world
graph of its own vectors and all vectors are searched in it, in batches. The beam of the
search widens until an audit against exact search passes, and again for each vector whose
beam holds nothing but links. Every link is confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import prepare, read
from tidewater.llm.components import components


class SmallWorld:
    """Layers of neighbour lists over unit vectors; each layer holds a part of the last.

    Vectors are inserted in batches: each finds its neighbours among those inserted
    before and those of its own batch. Neighbours are chosen so that they point in
    different directions, which keeps dense groups connected with the rest.
    """

    def __init__(self, vectors: np.ndarray, links: int = 12, width: int = 48, seed: int = 2):
        self.vectors = vectors.astype(np.float32)
        self.links, n = links, len(vectors)
        rng = np.random.default_rng(seed)
        height = np.minimum(-np.log(1 - rng.random(n)) / np.log(links), 6).astype(int)
        order = np.argsort(-height, kind="stable")
        self.entry = int(order[0])
        # The top layers come first: their vectors are the first ones to be inserted.
        self.layers = [np.full((n, 2 * links), -1, np.int32) for _ in range(height.max() + 1)]
        done = 0
        while done < n:
            batch = order[done:done + min(max(done, 64), 1024)]
            batch = batch[height[batch] == height[batch[0]]] if done else batch
            self._insert(batch, height[batch], width if done else 0)
            done += len(batch)

    def _insert(self, batch: np.ndarray, height: np.ndarray, width: int) -> None:
        peers = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(peers, -2)
        entry = np.full((len(batch), 1), self.entry)
        for level in range(len(self.layers) - 1, -1, -1):
            rows = np.flatnonzero(height >= level)
            if width:
                found, close = self._beam(self.vectors[batch], entry, level,
                                          width if len(rows) else 4)
                entry = found[:, :4]
            if not len(rows):
                continue
            near = np.where(height[None, rows] >= level, peers[np.ix_(rows, rows)], -2)
            best = np.argsort(-near, axis=1)[:, :self.links * 2]
            ids, sims = batch[rows][best], np.take_along_axis(near, best, 1)
            if width:
                ids, sims = np.hstack([found[rows], ids]), np.hstack([close[rows], sims])
            ids = np.where(sims > -1.5, ids, -1)
            chosen = self._spread(ids, sims, self.links)
            self.layers[level][batch[rows], :self.links] = chosen
            self._link_back(level, np.repeat(batch[rows], self.links), chosen.ravel())

    def _link_back(self, level: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add each source to the neighbours of its target, and thin out full lists."""
        real = targets >= 0
        sources, targets = sources[real], targets[real]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[sources], self.vectors[targets]),
                            targets))
        sources, targets = sources[order], targets[order]
        nodes, starts, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(starts, counts)
        keep = place < 4 * self.links
        added = np.full((len(nodes), 4 * self.links), -1, np.int32)
        added[np.repeat(np.arange(len(nodes)), counts)[keep], place[keep]] = sources[keep]
        ids = np.hstack([self.layers[level][nodes], added])
        for start in range(0, len(nodes), 512):
            part = slice(start, start + 512)
            sims = np.einsum("nd,nkd->nk", self.vectors[nodes[part]], self.vectors[ids[part]])
            self.layers[level][nodes[part]] = self._spread(
                ids[part], np.where(ids[part] >= 0, sims, -2), 2 * self.links)

    def _spread(self, ids: np.ndarray, sims: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours per row: those closer to the row's vector than to any
        neighbour taken before come first, then the closest others."""
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        fresh = np.ones(ids.shape, bool)
        by_id = np.argsort(ids, axis=1, kind="stable")
        ranked = np.take_along_axis(ids, by_id, 1)
        np.put_along_axis(fresh, by_id[:, 1:], ranked[:, 1:] != ranked[:, :-1], 1)
        usable = fresh & (ids >= 0)
        around = self.vectors[ids]
        between = around @ around.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            shaded = (taken & (between[:, k] > sims[:, k, None])).any(axis=1)
            taken[:, k] = usable[:, k] & ~shaded & (taken.sum(axis=1) < count)
        # Places left over go to the closest others.
        rank = np.where(taken, 0, np.where(usable, 1, 2))
        first = np.argsort(rank, axis=1, kind="stable")[:, :count]
        out = np.full((len(ids), count), -1, np.int32)
        out[:, :first.shape[1]] = np.where(np.take_along_axis(rank, first, 1) < 2,
                                           np.take_along_axis(ids, first, 1), -1)
        return out

    def _beam(self, queries: np.ndarray, entry: np.ndarray, level: int, width: int):
        """The ``width`` closest vectors that a best-first walk finds for each query, and
        their cosines (-2 where there are fewer); all queries take their steps together."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        ids = np.full((n, width), -1, np.int32)
        sims = np.full((n, width), -2, np.float32)
        entry = np.where(np.arange(entry.shape[1]) < width, entry, -1)[:, :width]
        ids[:, :entry.shape[1]] = entry
        sims[:, :entry.shape[1]] = np.where(
            entry >= 0, np.einsum("nd,nkd->nk", queries, self.vectors[entry]), -2)
        seen[rows, entry] = True
        opened = ids < 0
        live = np.arange(n)
        while len(live):
            at = np.arange(len(live))[:, None]
            step = np.argsort(np.where(opened[live], 3, -sims[live]), axis=1)[:, :4]
            fresh = ~opened[live][at, step]
            opened[live[:, None], step] = True
            near = np.where(fresh[:, :, None], self.layers[level][ids[live][at, step]], -1)
            near = near.reshape(len(live), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[live[:, None], near]] = -1
            seen[live[:, None], near] = True
            got = np.where(near >= 0, np.einsum("nd,nkd->nk", queries[live], self.vectors[near],
                                                optimize=True), -2)
            all_ids, all_sims = np.hstack([ids[live], near]), np.hstack([sims[live], got])
            all_open = np.hstack([opened[live], near < 0])
            best = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            ids[live], sims[live] = all_ids[at, best], all_sims[at, best]
            opened[live] = all_open[at, best]
            live = live[~opened[live].all(axis=1)]
        order = np.argsort(-sims, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the closest vectors, best first. A beam as wide as the graph
        compares all of them."""
        queries = queries.astype(np.float32)
        if width >= len(self.vectors):
            sims = queries @ self.vectors.T
            order = np.argsort(-sims, axis=1)
            return order, np.take_along_axis(sims, order, 1)
        entry = np.full((len(queries), 1), self.entry)
        for level in range(len(self.layers) - 1, 0, -1):
            entry = self._beam(queries, entry, level, 4)[0]
        return self._beam(queries, entry, 0, width)


def unit(vectors) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def audited_width(graph: SmallWorld, least: float, recall: float, width: int = 16,
                  probes: int = 200) -> int:
    """The first beam, doubling from ``width``, that finds a share ``recall`` of the links
    of some probes: vectors turned away from members of the graph to the cosine ``least``."""
    n, dims = graph.vectors.shape
    members = graph.vectors[np.linspace(0, n - 1, min(probes, n)).astype(int)]
    aside = np.random.default_rng(7).normal(size=members.shape).astype(np.float32)
    aside -= (aside * members).sum(axis=1, keepdims=True) * members
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    queries = least * members + (1 - least ** 2) ** 0.5 * aside
    linked = (queries @ graph.vectors.T >= least - 1e-4).sum(axis=1)
    while width < n:
        # Links beyond the beam don't count: a beam full of them is widened anyway.
        found = (graph.search(queries, width)[1] >= least - 1e-4).sum(axis=1)
        if found.sum() >= recall * np.minimum(linked, width).sum():
            break
        width *= 2
    return width


class Forest:
    """Which links join what was not joined before."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, node: int) -> int:
        above = self.above
        while (up := above.get(node, node)) != node:
            above[node] = node = above.get(up, up)
        return node

    def join(self, a: int, b: int) -> bool:
        a, b = self.top(a), self.top(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def linked_vectors(embeddings: DataFrame, least: float = 0.9, shards: int = 8,
                   recall: float = 0.98, block: int = 512) -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more, and their groups.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Vectors that are
    null, empty or zero or hold a null, NaN or infinite component link with nothing, and
    neither do vectors of different lengths. Equal vectors are searched once and all
    counted. One task holds the vectors of one shard: raise ``shards`` with the table.

    Returns one row per input row: vec_id, n_links (other rows linked with it),
    component_id (the smallest vec_id that links lead to, itself included) and kept
    (vec_id = component_id).
    """
    prepare(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    fine = F.coalesce(F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    classes = (rows.where(fine & F.col("vec_id").isNotNull()).groupBy("embedding")
               .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint())
    own = F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int")
    dealt = classes.select("*", F.lit(0).alias("asks"), own.alias("shard")).union(
        classes.select("*", F.lit(1), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    dealt = dealt.withColumn("shard", F.xxhash64("shard", F.size("embedding")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, graph = None, [], None
        for frame in frames:
            for (key, asks), part in frame.groupby(["shard", "asks"], sort=False):
                if key != shard:
                    shard, held, graph = key, [], None
                if not asks:
                    held.append(part)
                    continue
                if graph is None:
                    if not held:
                        continue
                    members = pd.concat(held)
                    ids, copies = members["first_id"].to_numpy(), members["copies"].to_numpy()
                    exact = unit(members["embedding"])
                    graph, forest = SmallWorld(exact), Forest()
                    width = audited_width(graph, least, recall)
                for start in range(0, len(part), block):
                    some = part.iloc[start:start + block]
                    yield links(some["first_id"].to_numpy(), unit(some["embedding"]), ids, copies,
                                exact, graph, forest, width)

    def links(asking, queries, ids, copies, exact, graph, forest, width) -> pd.DataFrame:
        counts, joins = np.zeros(len(asking), np.int64), []
        left = np.arange(len(asking))
        while len(left):
            found, sims = graph.search(queries[left], width)
            # A beam full of links may have missed some: those vectors search again.
            full = (sims[:, -1] >= least - 1e-4) & (width < len(ids))
            for row, near, close in zip(left[~full], found[~full], sims[~full]):
                near = near[close >= least - 1e-4]
                near = near[(exact[near] @ queries[row] >= least) & (ids[near] != asking[row])]
                counts[row] = copies[near].sum()
                joins += [(asking[row], other) for other in ids[near].tolist()
                          if other < asking[row] and forest.join(int(asking[row]), other)]
            left, width = left[full], width * 4
        linked = counts > 0
        return pd.DataFrame({
            "a": np.concatenate([asking[linked], np.array([a for a, _ in joins], np.int64)]),
            "b": pd.array([None] * int(linked.sum()) + [b for _, b in joins], "Int64"),
            "n": np.concatenate([counts[linked], np.zeros(len(joins), np.int64)])})

    # With more partitions than shards, few tasks get two of them.
    found = (dealt.repartition(4 * shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInPandas(search, "a long, b long, n long").checkpoint())
    joined = components(found.where("b is not null").select("a", "b"))
    counted = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(
        F.sum("n").alias("n"))
    named = (classes.join(counted, "first_id", "left")
             .join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(named, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9."""
    return linked_vectors(read(spark, tables, "embeddings"))
