"""Lenient decoding and order-contract validation on hand-built records."""

from pyspark.sql import functions as F

from documents import order, product
from helpers import envelope
from tidewater.functions.contracts import ORDER
from tidewater.operators.validation import violations
from tidewater.plans.inputs import checked_orders, decoded_products

GOOD = order()

# Messages made up for the test: each one is a deliberately broken or odd
# order, with the number of broken checks the contract gives it.
CASES = [
    ("good", GOOD, 0),
    ("null payload", None, 1),
    ("empty", "", 1),
    ("blank", " \n ", 1),
    ("literal null", "null", 1),
    ("truncated", GOOD[:57], 1),
    ("single quotes", GOOD.replace('"', "'"), 1),
    ("array", f"[{GOOD}]", 1),
    ("object in a string field", order(event='{"a": "b"}'), 1),
    ("array in a string field", order(source='["shop"]'), 1),
    ("empty object", "{}", 3),
    ("no audit", order(audit=""), 1),
    ("quantity zero", order(quantity='"0"'), 1),
    ("quantity negative", order(quantity='"-4"'), 1),
    ("quantity padded", order(quantity='"07"'), 1),
    ("quantity bare integer", order(quantity="7"), 0),
    ("quantity bare fraction", order(quantity="2.0"), 1),
    ("quantity bare exponent", order(quantity="1e3"), 1),
    ("quantity bare with 42 digits", order(quantity="9" * 42), 0),
    ("quantity null", order(quantity="null"), 1),
    ("order number empty", order(number='""'), 1),
    ("catalog number of four digits", order(catalog='"4071"'), 1),
    ("catalog number with a newline", order(catalog='"40718\\n"'), 1),
    ("catalog number with a space", order(catalog='" 40718"'), 1),
    ("catalog number and quantity broken", order(catalog='"4071800"', quantity='"x"'), 2),
    ("event name empty", order(event='""'), 0),
    ("unknown field", order(extra=', "gift": [1, {"wrap": true}]'), 0),
    ("odd date", order(date='"tomorrow"'), 0),
    ("text after the object", GOOD + " and more", 0),
    ("repeated field, last holds", order(quantity='"0", "quantity": "7"'), 0),
    ("repeated field, last breaks", order(quantity='"7", "quantity": "0"'), 1),
    ("escaped letter", order(event='"Bestellung \\u00fcbernommen"'), 0),
    ("not a number", order(quantity="NaN"), 1),
    ("key is text", order(key='"40718"'), 1),
    ("bare fraction as a field name", order(extra=', 1.5: "x"'), 1),
    ("bare exponent as a field name", order(extra=',1e3 :"x"'), 1),
    ("bare long number as a field name", order(extra=', 1234567890123456:"x"'), 1),
]


def test_order_violation_counts(spark):
    rows = [(name, value, 0, i, 0) for i, (name, value, _) in enumerate(CASES)]
    df = checked_orders(envelope(spark, rows))
    got = {r["offset"]: (r["n_violations"], r["is_valid"]) for r in
           df.select("offset", "n_violations", "is_valid").collect()}
    for i, (name, _, expected) in enumerate(CASES):
        assert got[i] == (expected, expected == 0), name


def test_violation_rows_match_counts(spark):
    rows = [(name, value, 0, i, 0) for i, (name, value, _) in enumerate(CASES)]
    df = checked_orders(envelope(spark, rows))
    v = df.select("offset", "n_violations",
                  F.size(violations(ORDER, F.col("decoded"), F.col("doc"), False)).alias("n"))
    for r in v.collect():
        assert r["n"] == r["n_violations"]


def test_bare_numbers_keep_their_text(spark):
    numbers = ["7", "1.50", "1.0", "1e3", "-0", "-2.50E-7", "9" * 42, "12345678901234567890"]
    # Quotes, backslashes and numbers within strings stay as they are.
    event = r'"a \"1.50\" \\ 2.0, 3.0"'
    rows = [("k", order(quantity=n, event=event), 0, i, 0) for i, n in enumerate(numbers)]
    found = checked_orders(envelope(spark, rows)).select(
        "offset", "doc.value.quantity", "doc.audit.event_name").orderBy("offset").collect()
    assert [r["quantity"] for r in found] == numbers
    assert {r["event_name"] for r in found} == {'a "1.50" \\ 2.0, 3.0'}


def test_malformed_numbers_stay_malformed(spark):
    rows = [("k", order(quantity=n), 0, i, 0) for i, n in enumerate(["01.5", "1.", ".5", "+1.5", "1.5.2"])]
    assert checked_orders(envelope(spark, rows)).filter("decoded").count() == 0


def test_required_reports_missing_object_once(spark):
    df = checked_orders(envelope(spark, [("k", order(audit=""), 0, 0, 0)]))
    v = df.select(F.explode(violations(ORDER, F.col("decoded"), F.col("doc"), False)).alias("v"))
    assert [(r["v"]["path"], r["v"]["rule"]) for r in v.collect()] == [("audit", "required")]


def test_selling_flag_read_leniently(spark):
    flags = {"true": True, "false": False, '"true"': True, '"false"': False, "1": True,
             "0": False, "null": None, '"yes"': None, "2": None, '"1"': None}
    rows = [("k", product(selling=text), 0, i, 0) for i, text in enumerate(flags)]
    df = decoded_products(envelope(spark, rows))
    got = {r["offset"]: r["is_selling"] for r in
           df.select("offset", "doc.value.is_selling").collect()}
    for i, expected in enumerate(flags.values()):
        assert got[i] == expected


def test_order_decoded_once_in_plan(spark, capsys):
    df = checked_orders(envelope(spark, [("k", GOOD, 0, 0, 0)]))
    filtered = df.filter(F.col("is_valid") & (F.col("doc.key.country") == "001"))
    filtered.explain("extended")
    text = capsys.readouterr().out
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_json(") == 1


def test_rule_table_agrees_with_order_contract(spark, data_dir):
    from tidewater.plans.order_checks import validate_orders
    from tidewater.plans.rule_table import validate_with_rule_table
    base = f"{data_dir}/odd"
    broken = (validate_with_rule_table(spark, base)
              .filter(F.col("source") == "order_records")
              .select("partition", "offset").distinct())
    invalid = validate_orders(spark, base).filter(~F.col("is_valid")).select("partition", "offset")
    assert broken.exceptAll(invalid).count() == 0
    assert invalid.exceptAll(broken).count() == 0


def test_rule_table_rule_ids_on_built_records(spark):
    from tidewater.plans.rule_table import validate_source
    rules = spark.createDataFrame(
        [(1, "order", "key", "required", None), (2, "order", "value.quantity", "pattern",
                                                 "^[1-9][0-9]*$"),
         (3, "order", "audit.event_name", "type", "string"),
         (4, "order", "value.quantity", "max_length", "2"),
         (5, "order", "value.sales_date", "format", "yyyy")],
        "rule_id long, contract string, path string, rule string, arg string")
    records = envelope(spark, [
        ("a", GOOD, 0, 1, 0),
        ("b", order(quantity='"007"'), 0, 2, 0),
        ("c", order(event='{"x": 1}'), 0, 3, 0),
        ("d", "{'single': 1}", 0, 4, 0),
        ("e", '{"value":{"quantity":12}}', 0, 5, 0)]).select("partition", "offset", "value")
    got = sorted((r["offset"], r["rule_id"]) for r in
                 validate_source(spark, records, rules, "order", "order_records").collect())
    assert got == [(2, 2), (2, 4), (3, 3), (4, 0), (5, 1)]


def test_rules_reach_fields_of_any_depth(spark):
    from tidewater.plans.rule_table import validate_source
    rules = spark.createDataFrame(
        [(1, "order", "note", "type", "string"), (2, "order", "a.b.c", "required", None),
         (3, "order", "a.b.c", "max_length", "2"), (4, "order", "note", "min_length", "2")],
        "rule_id long, contract string, path string, rule string, arg string")
    # Made-up records.
    records = envelope(spark, [
        ("a", '{"note": "fine", "a": {"b": {"c": "ok"}}}', 0, 1, 0),
        ("b", '{"note": "x", "a": {"b": {"c": "long"}}}', 0, 2, 0),
        ("c", '{"note": {"x": 1}, "a": {"b": {}}}', 0, 3, 0),
        ("d", '{"a": {}}', 0, 4, 0)]).select("partition", "offset", "value")
    got = sorted((r["offset"], r["rule_id"]) for r in
                 validate_source(spark, records, rules, "order", "order_records").collect())
    assert got == [(2, 3), (2, 4), (3, 1), (3, 2)]
