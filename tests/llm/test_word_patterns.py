"""Periodic runs, tokens and phrases, each against a plain search or another implementation."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from tidewater.llm import byte_pairs, collocations, periodic_runs


def plain_runs(words):
    """Every stretch of at least 6 words and 4 periods, tried period by period."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                runs.append((i, len(run), q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        words = [100 + i for i in range(rng.randrange(5))]
        for _ in range(rng.randrange(1, 7)):
            unit = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 14))]
            words += (unit * rng.randrange(1, 8))[:rng.randrange(1, 80)]
        assert periodic_runs.find_runs(np.array([*words, 10**6])) == plain_runs(words)


def test_run_table(spark, odd_docs, no_docs):
    texts = {1: "so a b  a b\na b a b end", 2: "x " * 9 + "y z y z y z y z y", 3: None, 4: " \n",
             5: "a b a b a b", 6: "a b " * 7}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert {i: [tuple(run) for run in r["runs"]] for i, r in found.items()} == {
        1: [(1, 8, 2)], 2: [(0, 9, 1), (9, 9, 2)], 3: [], 4: [], 5: [], 6: [(0, 7, 1)]}
    assert {i: r["collapsed"] for i, r in found.items()} == {
        1: "so a b end", 2: "x y z", 3: "", 4: "", 5: "a b a b a b", 6: "a b"}
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    row = digests[2]
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (2, 0, 9, 1)
    assert row["exponent_milli"] == 9000
    assert row["runs_sha256"] == hashlib.sha256(b"0,9,1\n9,9,2\n").hexdigest()
    assert digests[3]["start"] is None
    assert digests[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_digests(odd_docs).count() == odd_docs.count()
    assert periodic_runs.run_digests(no_docs).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_another_implementation(ranks):
    """Made-up texts of mixed signs, of word parts and of one very long word."""
    rng = random.Random(1)
    signs = [(32, 127), (9, 14), (0x80, 0x500), (0x4E00, 0x4F00), (0x1F600, 0x1F640), (32, 33)]
    texts = ["".join(chr(rng.randrange(*rng.choice(signs))) for _ in range(rng.randrange(300)))
             for _ in range(500)]
    texts += ["".join(rng.choice(["the", "re", "in", "ab", "a", "st", "ion", "er"])
                      for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["", "aaaa", "a" * 37, "x" * 100_000, "ab" * 50_000, "<|endoftext|>", "it's  \n\n 12"]
    vocabulary = byte_pairs.parse_ranks(ranks)
    expected = tiktoken.Encoding("check", pat_str=byte_pairs.PRE_TOKEN, special_tokens={},
                                 mergeable_ranks=vocabulary).encode_ordinary_batch(texts)
    found = byte_pairs.Encoder(vocabulary).encode(texts)
    assert [ids.tolist() for ids in found] == expected
    # Forgets what it knows after each batch.
    forgetful = byte_pairs.Encoder(vocabulary, remembered=0)
    assert [forgetful.encode([text])[0].tolist() for text in texts[:50]] == expected[:50]


def test_lower_ranks_that_come_up_go_first():
    """Merging b and c brings up the pair a, bc, which ranks below b, c itself."""
    vocabulary = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"bcb": 258}
    texts = ["abcbc", "bcabcbcb", "abcabcabc", "bcbcbc"]
    expected = tiktoken.Encoding("check", pat_str=byte_pairs.PRE_TOKEN, special_tokens={},
                                 mergeable_ranks=vocabulary).encode_ordinary_batch(texts)
    assert [ids.tolist() for ids in byte_pairs.Encoder(vocabulary).encode(texts)] == expected


def test_token_round_trip(spark, ranks, odd_docs, no_docs):
    tokens = byte_pairs.encoded(odd_docs, ranks)
    back = byte_pairs.decoded(tokens, ranks).collect()
    texts = sorted((r["doc_id"] or 0, (r["text"] or "").encode()) for r in odd_docs.collect())
    assert sorted((r["doc_id"] or 0, bytes(r["bytes"])) for r in back) == texts
    assert byte_pairs.decoded(byte_pairs.encoded(no_docs, ranks), ranks).count() == 0
    lists = spark.createDataFrame([(1, None), (2, []), (3, [64, 65])], "doc_id long, ids array<int>")
    assert [bytes(r["bytes"]) for r in byte_pairs.decoded(lists, ranks).orderBy("doc_id").collect()
            ] == [b"", b"", b"ab"]


def plain_collocations(docs, least, top):
    """Counts every phrase and compares each with all longer ones around it."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, n in counts.items():
        around, found = Counter(), []
        for phrase, a in n.items():
            for size in range(2, len(phrase) if a >= least else 0):
                for i in range(len(phrase) - size + 1):
                    inner = phrase[i:i + size]
                    around[inner] = max(around[inner], a)
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= least and 100 * around[phrase] < 80 * a:
                score, _, left, right = min(
                    (2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k, n[phrase[:k]],
                     n[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


def test_phrases_match_plain_counts(spark):
    """Made-up texts with one word that is a third of all, and with ties at the end of the list."""
    rng = random.Random(4)
    words = ["the"] * 12 + "of And a cat, dog sat. on\ton mat é É zebra; end\n x\x0b".split(" ") * 2
    docs = [(rng.choice(["en", "de", None]),
             " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for _ in range(600)]
    docs += [("en", None), ("en", ""), (None, " \n "), ("fr", "one two")]
    docs += [("en", "exactly the same words here")] * 40
    table = spark.createDataFrame(docs, "lang string, text string")
    for least, top in ((5, 2000), (30, 7)):
        found = collocations.collocations(table, top, least).collect()
        assert sorted(tuple(r) for r in found) == plain_collocations(docs, least, top)


def test_phrases_of_odd_tables(odd_docs, no_docs):
    assert collocations.collocations(no_docs).count() == 0
    docs = [(r["lang"], r["text"]) for r in odd_docs.collect()]
    found = collocations.collocations(odd_docs, 50, 2).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(docs, 2, 50)
