"""Jobs over inputs that leave an output empty, and run again into the same folders."""

import pytest
from pyspark.sql import functions as F

from documents import order
from helpers import tables
from tidewater.functions.quantities import fitting_long, whole_number
from tidewater.plans.order_checks import check_date_format
from tidewater.plans.record_stats import duplicate_order_records, order_totals_daily
from tidewater.plans.routing_jobs import (dead_letters, filter_orders, read_country, rekey_orders,
                                          split, write_canonical_by_country)
from tidewater.session import new_work_dir


def test_dates_off_the_layout(spark):
    dates = {'""': True, "null": False, '"n/a"': True, '"2026-02-30T10:00:00.000000Z"': True,
             '"2026-02-03T10:00:00.000000+01:00"': False, '"2026-02-03T10:00:00.000000Z"': False}
    folder = tables(spark, [("k", order(date=d), 0, i, 0) for i, d in enumerate(dates)])
    found = {r["offset"] for r in check_date_format(spark, folder).collect()}
    assert found == {i for i, broken in enumerate(dates.values()) if broken}


def test_large_quantities_are_summed_or_reported(spark):
    small = [("k", order(number=f'"{i}"', quantity=f'"{4 * 10**18}"'), 0, i, 0) for i in range(2)]
    assert order_totals_daily(spark, tables(spark, small)).first()["quantity"] == 8 * 10**18
    for quantity in (10**19, 10**41):
        with pytest.raises(Exception, match="does not fit|over 38 digits"):
            order_totals_daily(spark, tables(spark, [
                ("k", order(quantity=f'"{quantity}"'), 0, 1, 0)])).collect()
    empty = spark.createDataFrame([(None,)], "q string").agg(fitting_long(F.sum(whole_number("q"))))
    assert empty.first()[0] is None


def test_filtered_and_rekeyed_orders(spark):
    folder = tables(spark, [("a", order(), 0, 1, 0), ("b", order(country='"002"'), 0, 2, 0),
                            ("c", order(quantity='"0"'), 0, 3, 0), ("a", order(), 0, 1, 0)])
    assert [tuple(r) for r in filter_orders(spark, folder).collect()] == [(0, 1)]
    rows = sorted(tuple(r)[:4] for r in rekey_orders(spark, folder).collect())
    assert rows == [(0, 1, "a", "40718"), (0, 2, "b", "40718")]


def test_split_takes_the_first_branch(spark):
    rows = split(spark.range(4), [("low", F.col("id") < 1), ("mid", F.col("id") < 3)], default="rest")
    assert [r["branch"] for r in rows.orderBy("id").collect()] == ["low", "mid", "mid", "rest"]


def test_each_country_is_readable_alone(spark):
    folder, out = tables(spark, [("a", order(), 0, 1, 0), ("b", order(country='""'), 0, 2, 0),
                                 ("c", order(country='" 1"'), 0, 3, 0)]), new_work_dir(spark, "test_countries")
    assert write_canonical_by_country(spark, folder, out).count() == 3
    assert {c: [r["offset"] for r in read_country(spark, out, c).collect()]
            for c in ("001", "", " 1", "x")} == {"001": [1], "": [2], " 1": [3], "x": []}


def test_later_copies_name_the_first(spark):
    folder = tables(spark, [("a", "v", 0, 5, 0), ("a", "v", 0, 2, 0), ("a", "v", 1, 1, 0), (None, None, 0, 7, 0),
                            (None, None, 0, 8, 0), ("a", "w", 0, 3, 0), ("a", "v", 0, 9, 1)])
    assert sorted(tuple(r) for r in duplicate_order_records(spark, folder).collect()) == [
        (0, 5, 0, 2), (0, 8, 0, 7), (1, 1, 0, 2)]
