"""Sliced positions and running extremes against plain replays."""

import random

from pyspark.sql import functions as F

from tidewater.operators.ordering import number_slice, position_within, running_extreme
from tidewater.operators.tables import previous_value_changes


def rows(n=400, seed=3):
    rnd = random.Random(seed)
    # One group holds most rows, as a hot key would.
    return [(("hot" if rnd.random() < 0.7 else "g%d" % rnd.randrange(4)), i,
             rnd.choice([None, rnd.randrange(1000)])) for i in range(n)]


def frame(spark, data):
    return spark.createDataFrame(data, "g string, o long, v long")


def test_position_within_matches_replay(spark):
    data = rows()
    got = {r["o"]: r["position"] for r in
           position_within(frame(spark, data), "g", ["o"], number_slice("o", 7)).collect()}
    seen = {}
    for g, o, _ in sorted(data, key=lambda r: r[1]):
        seen[g] = seen.get(g, 0) + 1
        assert got[o] == seen[g]


def test_running_extremes_match_replay(spark):
    data = rows()
    df = frame(spark, data)
    for how, inclusive, descending in [("max", True, False), ("max", False, False),
                                       ("min", False, True), ("min", True, False)]:
        out = running_extreme(df, "g", ["o"], "v", "r", number_slice("o", 9), how=how,
                              inclusive=inclusive, descending=descending)
        got = {r["o"]: r["r"] for r in out.collect()}
        for g, o, _ in data:
            if descending:
                pool = [v for g2, o2, v in data if g2 == g and (o2 > o or (inclusive and o2 == o))]
            else:
                pool = [v for g2, o2, v in data if g2 == g and (o2 < o or (inclusive and o2 == o))]
            pool = [v for v in pool if v is not None]
            expected = (max(pool) if how == "max" else min(pool)) if pool else None
            assert got[o] == expected, (how, inclusive, descending, o)


def test_previous_value_changes(spark):
    data = [("A", 0, 1, "001"), ("A", 0, 2, "001"), ("A", 0, 3, "002"), ("A", 1, 3, "002"),
            ("A", 0, 4, None), ("A", 0, 5, "001"), ("B", 0, 1, "003")]
    df = spark.createDataFrame(data, "k string, partition int, offset long, country string")
    out = previous_value_changes(df, "k", "country").select(
        "partition", "offset", "previous", "country").orderBy("offset", "partition").collect()
    assert [tuple(r) for r in out] == [(0, 3, "001", "002"), (0, 4, "002", None),
                                      (0, 5, None, "001")]


def test_inclusive_and_exclusive_in_one_pass(spark):
    data = rows(200, seed=11)
    out = running_extreme(frame(spark, data), "g", ["o"], "v", "inc", number_slice("o", 5),
                          exclusive_out="exc").collect()
    got = {r["o"]: (r["inc"], r["exc"]) for r in out}
    for g, o, v in data:
        before = [x for g2, o2, x in data if g2 == g and o2 < o and x is not None]
        upto = before + ([v] if v is not None else [])
        assert got[o] == (max(upto) if upto else None, max(before) if before else None)
