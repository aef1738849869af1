"""Runs of offsets: compared with plain sets, over many micro-batches and restarts."""

import random

from helpers import envelope
from tidewater.operators import offset_ranges
from tidewater.session import new_work_dir
from tidewater.streaming import jobs
from tidewater.streaming.sinks import read_batches

KEYS = ["topic", "partition"]


def plain_runs(ids):
    """(partition, first, last) of each longest stretch of a set of (partition, offset)."""
    firsts = sorted(i for i in ids if (i[0], i[1] - 1) not in ids)
    lasts = sorted(i for i in ids if (i[0], i[1] + 1) not in ids)
    return [(*a, b[1]) for a, b in zip(firsts, lasts)]


def test_runs_and_what_lies_outside(spark, monkeypatch):
    # Small blocks, so that runs reach across them.
    monkeypatch.setattr(offset_ranges, "BLOCK", 10)
    rng = random.Random(2)
    rows = [(rng.randrange(3), rng.randrange(150)) for _ in range(260)]

    def table(ids):
        return envelope(spark, [("k", "v", p, o, 0) for p, o in ids])

    runs = offset_ranges.offset_runs(table(rows), KEYS)
    assert sorted(tuple(r)[1:] for r in runs.collect()) == plain_runs(set(rows))
    others = [(rng.randrange(4), rng.randrange(200)) for _ in range(200)]
    left = offset_ranges.outside_runs(table(others), runs, KEYS).collect()
    assert sorted((r["partition"], r["offset"]) for r in left) == sorted(
        i for i in others if i not in set(rows))
    halves = offset_ranges.offset_runs(table(rows[::2]), KEYS).union(
        offset_ranges.offset_runs(table(rows[1::2] + others), KEYS))
    assert sorted(tuple(r)[1:] for r in offset_ranges.joined_runs(halves, KEYS).collect()
                  ) == plain_runs(set(rows + others))


def test_state_stays_small_over_many_batches(spark):
    """Made-up records, late and repeated ones among them, in 12 micro-batches with restarts."""
    w = new_work_dir(spark, "test_offsets")
    rng = random.Random(7)
    offsets = [o for o in range(300) if o % 50 != 7]
    late = rng.sample(offsets, 20)
    order = sorted(offsets, key=lambda o: o + (80 if o in late else 0))
    for i in range(12):
        part = order[i * 25:(i + 1) * 25] + rng.sample(order[:(i + 1) * 25], 5)
        envelope(spark, [(f"k{o}", "v", 0, o, o) for o in part]).coalesce(1).write.parquet(
            f"{w}/in/slice={i:02d}")
        if i % 4 == 3:
            jobs.stream_records(spark, f"{w}/in/*", f"{w}/out", f"{w}/ckpt", 1)
    copied = read_batches(spark, f"{w}/out", "key string, offset long").collect()
    assert sorted(r["offset"] for r in copied) == offsets
    runs = jobs.read_seen_offsets(spark, f"{w}/ckpt").collect()
    assert sorted(tuple(r)[1:] for r in runs) == plain_runs({(0, o) for o in offsets})
    # Two folders with a few runs, however many micro-batches there were.
    assert spark.read.parquet(f"{w}/ckpt/seen/slot*").count() < 40


def test_many_gaps_are_looked_up_in_one_pass(spark):
    # Made-up offsets: every third one was read before, each a run of its own.
    ids = spark.range(0, 60_000).selectExpr("'a' topic", "0 partition", "id offset")
    runs = ids.where("offset % 3 = 0").selectExpr("topic", "partition", "offset first_offset",
                                                  "offset last_offset")
    found = offset_ranges.inside_runs(ids, runs, ["topic", "partition"])
    assert found.where("offset % 3 = 0").count() == found.count() == 20_000


def test_common_runs_equal_plain_sets(spark):
    rng = random.Random(4)
    sides = [{(rng.randrange(3), rng.randrange(120)) for _ in range(200)} for _ in range(2)]
    runs = [offset_ranges.offset_runs(envelope(spark, [("k", "v", p, o, 0) for p, o in side]), KEYS)
            for side in sides]
    found = offset_ranges.single_ids(offset_ranges.common_runs(*runs, KEYS)).collect()
    assert sorted((r["partition"], r["offset"]) for r in found) == sorted(sides[0] & sides[1])
