"""What can be learnt from raw and rejected orders: suggestions, patterns, a contract."""

import json
import random
from collections import Counter
from itertools import combinations

from documents import order, product
from helpers import envelope
from tidewater.plans.catalog_suggestions import catalog_suggestions
from tidewater.plans.contract_inference import inferred_contract
from tidewater.plans.violation_patterns import frequent_patterns, order_traits


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_suggestions_equal_comparing_all_pairs(spark):
    """Made-up numbers of few digits, so that many are alike; some texts hold other signs."""
    rng = random.Random(6)
    typed = ["", "1", "é1111", " 11111", "11111\n", "1\n1111", "x" * 50, "🙂1121", "112121"]
    typed += ["".join(rng.choice("12") for _ in range(rng.choice([4, 5, 6]))) for _ in range(60)]
    typed = [t for t in typed if not (len(t) == 5 and t.isdigit())]
    countries = [rng.choice(["001", "002"]) for _ in typed]
    orders = [("k", order(catalog=json.dumps(t), country=json.dumps(c),
                          quantity='"0"' if i % 3 == 0 else '"7"'), 0, i, 0)
              for i, (t, c) in enumerate(zip(typed, countries))]
    numbers = {("".join(rng.choice("12") for _ in range(5)), rng.choice(["001", "002"]))
               for _ in range(25)} | {("1112", "001")}
    products = [("k", product(catalog=n, country=c), 0, i, 0) for i, (n, c) in enumerate(numbers)]
    found = catalog_suggestions(envelope(spark, orders + orders[:5]),
                                envelope(spark, products + products[:5])).collect()
    expected = []
    for i, (text, country) in enumerate(zip(typed, countries)):
        near = [n for n, c in numbers if c == country and len(n) == 5 and one_edit_apart(text, n)]
        expected += [(0, i, text, n, len(near), i % 3 != 0) for n in near]
    assert expected and sorted(tuple(r) for r in found) == sorted(expected)


def test_patterns_equal_plain_counting(spark):
    rng = random.Random(9)
    texts = [order(quantity=rng.choice(['"0"', '"7"', "null"]), catalog=rng.choice(['"4"', '"40718"']),
                   source=rng.choice(['"shop"', '"web; x"', "null"]),
                   country=rng.choice(['"001"', '"002"']), audit=rng.choice([None, None, ""]))
             for _ in range(400)] + ["{}", "no order", None]
    traits = order_traits(envelope(spark, [("k", t, 0, i, 0) for i, t in enumerate(texts)]))
    rows = [r["traits"] for r in traits.collect()]
    assert len(rows) > 100
    counts = Counter(subset for row in rows for size in range(1, len(row) + 1)
                     for subset in combinations(sorted(row), size))
    for percent in (1, 10):
        expected = sorted(("; ".join(s), len(s), n) for s, n in counts.items()
                          if n * 100 >= percent * len(rows)
                          and any(not t.startswith(("country=", "source_system=")) for t in s))
        assert sorted(tuple(r) for r in frequent_patterns(traits, percent).collect()) == expected
    assert frequent_patterns(traits.limit(0)).count() == 0


def test_inferred_contract(spark):
    """Made-up messages: a nested object, mixed types, an array, and texts that are no objects."""
    texts = ['{"id": "1", "a": {"n": 1, "t": "xy"}, "list": [{"no": 1}]}'] * 6 + [
        ' {"id": "x", "id": "22", "a": {"n": 1.5, "t": "é🙂"}} and more', '{"id": "3", "a": null}',
        '{"id": "4", "a": {"n": "one", "t": "ab"}}', '{"id": "5", "a": "text"}',
        "[1]", '{"id": ', "{'id': 1}", '{"id": NaN}', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    found = {(r["path"], r["rule"]): (r["arg"], r["applied"], r["held"])
             for r in inferred_contract(rows, 85).collect()}
    assert found == {
        ("id", "required"): (None, 10, 10), ("id", "type"): ("string", 10, 10),
        ("id", "pattern"): ("^[0-9]+$", 10, 10), ("id", "length"): ("1", 10, 9),
        ("a", "required"): (None, 10, 9), ("a", "type"): ("object", 9, 8), ("a", "length"): ("4", 1, 1),
        ("a.n", "required"): (None, 8, 8), ("a.n", "type"): ("number", 8, 7),
        ("a.n", "length"): ("3", 1, 1), ("a.t", "required"): (None, 8, 8),
        ("a.t", "type"): ("string", 8, 8), ("a.t", "length"): ("2", 8, 8),
        ("list", "type"): ("array", 6, 6)}
    spread = inferred_contract(rows.repartition(7), 85).collect()
    assert {(r["path"], r["rule"]): (r["arg"], r["applied"], r["held"]) for r in spread} == found
    assert inferred_contract(rows.limit(0)).count() == 0
