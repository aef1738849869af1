"""Dead-letter replay: re-validation under a fixed contract, and the way back into the topic."""

from documents import order, product
from helpers import envelope, tables
from tidewater.functions.contracts import ORDER
from tidewater.plans.replay import ORDER_ACCEPTING_PADDED_QUANTITY, replay, replay_dead_letters
from tidewater.session import new_work_dir
from tidewater.sources.records import ENVELOPE
from tidewater.streaming import jobs

PADDED = order(quantity='"05"')


def ids(rows):
    return sorted((r["key"], r["partition"], r["offset"]) for r in rows.collect())


def test_replayed_orders_keep_their_text_in_partitions_of_their_own(spark):
    # Made-up orders; the one with quantity 0 stays a dead letter.
    rows = [("a", PADDED, 0, 3, 0), ("b", order(quantity='"0"'), 0, 4, 0), ("c", PADDED, 1, 2, 0),
            ("d", order(), 0, 1, 0), ("a", PADDED, 0, 3, 0)]
    found = replay_dead_letters(spark, tables(spark, rows))
    assert ids(found) == [("a", -1, 3), ("c", -2, 2)]
    assert {r["value"] for r in found.collect()} == {PADDED}


def test_a_second_replay_adds_only_what_is_new(spark):
    # Made-up topics: the second one has one more order with a padded quantity.
    rows = [("a", PADDED, 0, 1, 0), ("b", order(), 0, 2, 0), ("c", PADDED, 0, 3, 0)]
    out = new_work_dir(spark, "test_replays")
    assert replay_dead_letters(spark, tables(spark, rows[:2]), ORDER, out).count() == 0
    for topic, expected in ((rows[:2], ["a"]), (rows, ["a", "c"]), (rows, ["a", "c"])):
        found = replay_dead_letters(spark, tables(spark, topic), out_dir=out)
        assert [key for key, *_ in ids(found)] == expected


def test_live_enrichment_takes_up_replayed_orders_once(spark):
    w = new_work_dir(spark, "test_live_replay")
    # Made-up topics: one order has a padded quantity.
    envelope(spark, [("1", PADDED, 0, 1, 20), ("2", order(), 0, 2, 21)]).write.parquet(
        f"{w}/orders/slice=0")
    envelope(spark, [("13", product("v1"), 0, 1, 10)]).write.parquet(f"{w}/products/slice=0")

    def run(contract):
        jobs.stream_enrich_orders(spark, f"{w}/orders/*", f"{w}/products/*", f"{w}/out",
                                  f"{w}/ckpt", contract=contract)
        rows = jobs.read_enriched(spark, f"{w}/out").collect()
        return sorted((r["order_partition"], r["order_offset"]) for r in rows)

    assert run(ORDER) == [(0, 2)]
    for _ in range(2):
        topic = spark.read.schema(ENVELOPE).parquet(f"{w}/orders/*")
        replay(spark, topic, ORDER_ACCEPTING_PADDED_QUANTITY, f"{w}/orders/slice=replayed")
        assert run(ORDER_ACCEPTING_PADDED_QUANTITY) == [(-1, 1), (0, 2)]
