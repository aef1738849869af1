"""The decoder against Python's JSON parser on randomly written documents."""

import json
import random

from pyspark.sql import functions as F

from helpers import envelope
from tidewater.functions.contracts import ORDER
from tidewater.plans.inputs import checked_orders

TEXTS = ["", " 001", "001 ", "Café", "日本", "a\\\"b", "tab\there", "line\nbreak", "52361"]


def random_value(rnd):
    kind = rnd.random()
    if kind < 0.6:
        return rnd.choice(TEXTS) + str(rnd.randrange(100))
    if kind < 0.75:
        return rnd.randrange(-5, 100000)
    if kind < 0.8:
        return rnd.choice([True, False])
    if kind < 0.9:
        return None
    return {"nested": 1} if rnd.random() < 0.5 else [1, 2]


def random_document(rnd):
    doc = {}
    for obj, fields in ORDER.objects:
        if rnd.random() < 0.1:
            continue
        part = {f: random_value(rnd) for f in fields if rnd.random() < 0.9}
        if rnd.random() < 0.3:
            part["extra_" + str(rnd.randrange(5))] = random_value(rnd)
        items = list(part.items())
        rnd.shuffle(items)
        doc[obj] = dict(items)
    items = list(doc.items())
    rnd.shuffle(items)
    indent = rnd.choice([None, 2])
    return json.dumps(dict(items), indent=indent, ensure_ascii=rnd.random() < 0.5)


def expected_fields(text):
    doc = json.loads(text)
    out = {}
    for obj, fields in ORDER.objects:
        o = doc.get(obj)
        for f in fields:
            v = None if o is None else o.get(f)
            if isinstance(v, (dict, list)):
                return None
            if isinstance(v, bool):
                v = "true" if v else "false"
            elif v is not None:
                v = str(v)
            out[f"{obj}.{f}"] = v
    return out


def test_decoder_matches_python_json(spark):
    rnd = random.Random(13)
    # Made-up order documents, written with random layout and field order.
    texts = [random_document(rnd) for _ in range(300)]
    df = checked_orders(envelope(spark, [("k", t, 0, i, 0) for i, t in enumerate(texts)]))
    cols = [f"doc.{obj}.{f}" for obj, fields in ORDER.objects for f in fields]
    rows = {r["offset"]: r for r in df.select(
        "offset", "decoded", *[F.col(c).alias(c.replace(".", "_")) for c in cols]).collect()}
    for i, t in enumerate(texts):
        want = expected_fields(t)
        row = rows[i]
        if want is None:
            assert not row["decoded"], t
            continue
        assert row["decoded"], t
        for path, value in want.items():
            assert row["doc_" + path.replace(".", "_")] == value, (t, path)
