"""Near copies of texts and vectors, repeated passages and benchmark passages."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import leaks, near_copies, repeats, vectors
from tidewater.llm.common import WordHashes
from tidewater.llm.components import components

from .conftest import prose


def smallest_reachable(nodes, linked):
    """Plain search through all pairs."""
    seen = {}
    for start in sorted(nodes):
        queue = [start] if start not in seen else []
        while queue:
            here = queue.pop()
            if here not in seen:
                seen[here] = start
                queue += [n for n in nodes if n not in seen and linked(here, n)]
    return seen


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = ([(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
             + [(i, i + 1) for i in range(1000, 1100)] + [(7, 7), (None, 3)])
    found = {r["node"]: r["component"] for r in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    pairs = {frozenset(p) for p in links if None not in p}
    nodes = {n for p in pairs for n in p}
    expected = smallest_reachable(nodes, lambda a, b: frozenset((a, b)) in pairs)
    assert {n: found.get(n, n) for n in nodes} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_match_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    rng = random.Random(8)
    texts = {r["doc_id"]: r["text"] for r in docs}
    for i, source in enumerate(rng.choices(sorted(texts), k=150)):
        words = (texts[source] or "").split()
        for _ in range(rng.randint(0, max(1, len(words) // 20))):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        texts[10_000 + i] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common and 100 * common >= 85 * len(sets[a] | sets[b])

    expected = smallest_reachable(texts, linked)
    # A limit of 4 makes groups branch and end in blocks.
    for limit in (1000, 4):
        found = near_copies.near_copies(table, 3, 0.85, node_limit=limit).collect()
        assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
        wrong = [r for r in found if r["component_id"] != expected[r["doc_id"]]]
        assert len(wrong) <= 2
        assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in found)


def test_pairs_in_crowded_nodes_are_found(spark):
    """Documents that are all alike, but only those of a pair enough to be linked."""
    rng = random.Random(1)
    texts = {}
    for pair in range(100):
        own = [f"word{k}" for k in range(300)]
        for k in rng.sample(range(300), 9):
            own[k] = f"pair{pair}_{k}"
        for side in range(2):
            words = own[:]
            for k in rng.sample(range(300), 3):
                words[k] = f"side{pair}_{side}_{k}"
            texts[2 * pair + side] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_copies.near_copies(table, 3, 0.85, node_limit=20).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in texts}


def test_linked_sets_match_all_pairs():
    rng = np.random.default_rng(4)
    base = rng.choice(10_000, 80, replace=False).astype(np.uint64)
    sets = []
    for _ in range(60):
        own = base.copy()
        own[rng.choice(80, rng.integers(0, 14), replace=False)] = rng.integers(20_000, 10**6, 1)
        sets.append(np.unique(own))
    jaccard = lambda a, b: len(np.intersect1d(sets[a], sets[b])) / len(np.union1d(sets[a], sets[b]))
    links = near_copies.linked(sets, 0.85)
    assert all(jaccard(a, b) >= 0.85 for a, b in links)
    joined = smallest_reachable(range(60), lambda a, b: (a, b) in links or (b, a) in links)
    assert joined == smallest_reachable(range(60), lambda a, b: jaccard(a, b) >= 0.85)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_copies.near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[5] == groups[6] == 5 and groups[1] == 1 and groups[2] == 2 and groups[None] is None
    assert {r["n_shingles"] for r in rows if r["doc_id"] in (1, 2, 3)} == {0}
    assert near_copies.near_copies(no_docs).count() == 0
    kept = near_copies.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 6").count() == 0
    assert kept.where("doc_id = 1").count() == 1


def test_shingles_of_short_and_spaced_texts():
    hashes = WordHashes()
    cut = lambda text: near_copies.shingles(text, 3, hashes).tolist()
    assert cut("A b") == cut("a  B\n") and len(cut("a b")) == 1 and cut(None) == cut(" ") == []
    assert len(cut("a b c a b c")) == 3 and cut("é b") != cut("é b")


def random_vectors(seed=9, groups=12, size=25, dims=16):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(groups, 1, dims))
    near = centers + rng.normal(size=(groups, size, dims)) * 0.25
    return np.vstack([near.reshape(-1, dims), rng.normal(size=(300, dims))]).astype(np.float32)


def test_vector_links_match_all_pairs(spark):
    held = random_vectors()
    rows = [(i, v.tolist()) for i, v in enumerate(held)]
    rows += [(900 + i, held[i].tolist()) for i in range(5)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16),
             (1004, [None] * 16), (1005, [float("inf")] + [1.0] * 15), (1006, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr(
        "*", "1 as n", "'x' as kept", "2 as shard")
    fine = {i: np.array(v, float) for i, v in rows if i < 1000}
    unit = {i: v / np.linalg.norm(v) for i, v in fine.items()}
    near = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.9} for i in unit}
    expected = smallest_reachable(unit, lambda a, b: b in near[a])
    found = {r["vec_id"]: r for r in vectors.linked_vectors(table, shards=3).collect()}
    assert len(found) == len(rows)
    assert {i: found[i]["n_links"] for i in near} == {i: len(n) for i, n in near.items()}
    assert {i: found[i]["component_id"] for i in near} == expected
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1007))
    assert vectors.linked_vectors(table.limit(0)).count() == 0


def test_graph_search_finds_links():
    """Recall against exact search, for vectors that are not in the graph."""
    held = vectors.unit(random_vectors(seed=10, groups=40, size=40))
    graph = vectors.SmallWorld(held[::2])
    width = vectors.audited_width(graph, 0.9, 0.98)
    assert width < len(held) // 4
    sims = graph.search(held[1::2], 4 * width)[1]
    assert (sims >= 0.9).sum() >= 0.98 * (held[1::2] @ held[::2].T >= 0.9).sum() > 0


def test_repeated_passages(spark, odd_docs, no_docs):
    passage = f"{prose(0, 30)}. {prose(40, 31)}! {prose(80, 20)}?"
    texts = {1: f"Intro one. {passage} Own end.", 2: f"Other start here\n{passage}\nMore.",
             3: f"cut in {passage.upper()}", 4: "Short one. Own end.", 5: prose(300, 90)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeats.repeated_passages(docs).collect()}
    assert set(found) == {2, 3} and found[2]["first_doc_id"] == 1
    assert texts[2][found[2]["start"]:found[2]["end"]].strip() == passage
    # The sentence that the passage begins in differs, the others repeat.
    assert texts[3][found[3]["start"]:found[3]["end"]].strip() == passage[passage.index(". ") + 2:].upper()
    left = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    for i, text in texts.items():
        cut = found.get(i)
        assert left[i] == (text[:cut["start"]] + text[cut["end"]:] if cut else text)
    assert {r["doc_id"] for r in repeats.repeated_passages(odd_docs).collect()} == {6}
    assert repeats.repeated_passages(no_docs).count() == 0
    assert repeats.without_repeats(odd_docs).count() == odd_docs.count()


def test_repeated_passages_of_repeated_rows(spark):
    passage = " ".join(f"{prose(20 * i, 10)}." for i in range(6))
    rows = [(1, passage), (2, f"Own start. {passage}"), (2, f"Own start. {passage}"),
            (3, f"Short: {prose(0, 3)}. {prose(20, 10)}. {prose(40, 10)}. End."),
            (3, f"Short: {prose(0, 3)}. {prose(20, 10)}. {prose(40, 10)}. End.")]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    # 20 repeated words in document 3 stay below the limit, however often it stands there.
    assert [(r["doc_id"], r["n_words"]) for r in found.collect()] == [(2, 60)]


def test_leaks_with_replaced_words(spark, odd_docs, no_docs):
    rng = random.Random(6)
    items = {i: prose(1_000_000 + 1000 * i, 16 + 3 * i) for i in range(1, 12)}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "too short"),
                                       (None, None)], "item_id long, text string")
    texts = {}
    for i, item in items.items():
        words = item.split()
        for k in rng.sample(range(len(words)), len(words) // 12):
            words[k] = "replaced"
        texts[i] = f"{prose(77_000 + 500 * i, 35)} {' '.join(words).title()}, {prose(88_000 + i * 90, 20)}"
        texts[100 + i] = f"{prose(99_000 + 500 * i, 80)} {' '.join(item.split()[:6])}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = leaks.leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in items}
    assert all(r["start"] >= 32 and r["share"] >= 0.75 for r in found)
    assert {r["doc_id"] for r in leaks.without_leaks(docs, benchmark).collect()} == {100 + i for i in items}
    assert leaks.leaks(odd_docs, benchmark).count() == 0
    assert leaks.leaks(no_docs, benchmark).count() == leaks.leaks(docs, benchmark.limit(0)).count() == 0
    assert leaks.without_leaks(odd_docs, benchmark).count() == odd_docs.count()


def test_leaks_of_parts_of_an_item(spark):
    words = prose(2_000_000, 90).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    replaced = lambda part, places: ["new" if k in places else w for k, w in enumerate(part)]
    # Words of the item, and how many of them the passage has.
    parts = {15: (words[30:45], 15), 16: (words[30:46], 16), 17: (words[40:57], 17),
             24: (replaced(words[30:54], (7, 15)), 24),
             50: (replaced(words[20:70], range(4, 50, 5)), 49), 14: (words[30:44], None)}
    texts = [(i, f"{prose(70_000 + 500 * i, 40)} {' '.join(part)} {prose(90_000 + 500 * i, 40)}")
             for i, (part, _) in parts.items()]
    found = leaks.leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {r["doc_id"]: (r["start"], r["n_words"]) for r in found} == {
        i: (40, n) for i, (_, n) in parts.items() if n}


def test_leaks_of_separate_quotes_from_an_item(spark):
    words = prose(2_000_000, 60).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    text = " ".join(words[:20] + prose(70_000, 20).split() + words[40:])
    found = leaks.leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), benchmark)
    assert sorted((r["start"], r["n_words"], r["share"]) for r in found.collect()) == [
        (0, 20, 1), (40, 20, 1)]


def test_leaks_match_a_plain_search(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("text").alias("item"))
    plain = docs.join(F.broadcast(items), F.contains("text", "item")).select("doc_id").distinct()
    found = leaks.benchmark_leaks(spark, folder).select("doc_id").distinct()
    assert {r[0] for r in plain.collect()} == {r[0] for r in found.collect()}
