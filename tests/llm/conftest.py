import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for their own columns.
EXTRA = ("score double, n long, hash long, kept string, component_id long, codes string, "
         "epoch string, domain long, spans string, first_id long, node long, start string")

WORDS = "river stone cloud garden window letter music winter bridge candle".split()


def prose(start: int, count: int) -> str:
    """Made-up text in which no run of words occurs twice."""
    return " ".join(f"{WORDS[(start + i) % 10]}{'abcdefghij'[(start * 7 + i * i) % 10]}"
                    f"{'klmnopqrst'[(start + i // 10) % 10]}{'uvwxyz'[start % 6]}{start + i}"
                    for i in range(count))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty, blank, repeated and very long texts,
    and columns whose names clash with those that operators add."""
    rows = [
        (1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, "  \n\t ", None, None, None),
        (4, "word", "en", "a", 4), (5, prose(0, 60), "en", "a", 1), (5, prose(0, 60), "en", "a", 1),
        (6, prose(0, 60), None, "b", 1), (7, prose(500, 40_000), "de", None, 1),
        (8, "x" * 300_000, "de", "b", 1), (9, "🙂 ÄÖ ñ \x00 ?!", "fr", "b", 1),
        (10, prose(90, 40), "en", "a", None), (None, prose(0, 60), "en", "a", 1),
    ]
    extra = (1.5, 2, 3, "x", 4, "y", "z", 5, "w", 6, 7, "v")
    return spark.createDataFrame([r + extra for r in rows], f"{DOC_SCHEMA}, {EXTRA}")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
