"""Language of a text from a small convolutional network over its bytes.

A text is cut into windows of fixed length. In each window, filters of several widths
respond to short runs of bytes; the strongest response of each filter goes to a softmax
over the languages. The text's language has the highest mean probability over all of
its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import prepare, read, remainder

FITTING_ROWS = 4_000
WINDOW = 256
LETTER = re.compile(r"[^\W\d_]")


class ByteNetwork:
    """Filters of ``widths`` bytes, ``filters`` of each, then max pooling and softmax.

    The 63 most frequent bytes have weights of their own; all others share theirs.
    """

    def __init__(self, languages: list[str], widths=(2, 3, 4), filters: int = 8, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.languages, self.widths = languages, widths
        self.symbols = np.zeros(256, np.int64)
        self.filters = [rng.normal(0, 0.3, (filters, w, 64)).astype(np.float32) for w in widths]
        self.out = rng.normal(0, 0.1, (len(widths) * filters, len(languages)))
        self.bias = np.zeros(len(languages))

    def _pooled(self, windows: np.ndarray, places: bool = False):
        """Strongest response of each filter in each window, and where it begins."""
        values, starts = [], []
        pairs = windows[:, :-1] * 64 + windows[:, 1:]
        for bank, width in zip(self.filters, self.widths):
            length = windows.shape[1] - width + 1
            for kernel in bank:
                # Neighbouring bytes are looked up as pairs: half the reads, the same sums.
                total = 0
                for k in range(0, width - 1, 2):
                    total = total + (kernel[k][:, None] + kernel[k + 1]).ravel()[
                        pairs[:, k:k + length]]
                if width % 2:
                    total = total + kernel[width - 1][windows[:, width - 1:]]
                values.append(total.max(axis=1))
                if places:
                    starts.append(total.argmax(axis=1))
        return np.stack(values, axis=1), starts

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.out + self.bias
        raised = np.exp(logits - logits.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def fit(self, raw: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.01):
        """``raw``: windows of bytes; ``y``: the index of each one's language. Adam steps."""
        common = np.argsort(-np.bincount(raw.ravel(), minlength=256), kind="stable")[:63]
        self.symbols[common] = np.arange(1, 64)
        windows = self.symbols[raw]
        weights = [*self.filters, self.out, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng, step = np.random.default_rng(5), 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for rows in np.array_split(order, max(1, len(y) // 64)):
                step += 1
                batch = windows[rows]
                pooled, starts = self._pooled(batch, places=True)
                error = self._probabilities(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = error @ self.out.T * (pooled > 0)
                slopes = [np.zeros_like(f) for f in self.filters]
                at = 0
                for bank, slope, width in zip(self.filters, slopes, self.widths):
                    for f in range(len(bank)):
                        for k in range(width):
                            # Only the strongest place of a window passes its error back.
                            seen = batch[np.arange(len(rows)), starts[at] + k]
                            slope[f, k] += np.bincount(seen, back[:, at], 64)
                        at += 1
                slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and mean probability of each text; ``und`` and 0 without a letter."""
        parts, counts = [], []
        for text in texts:
            raw = b"" if text is None or not LETTER.search(text) else text.encode("utf-8", "replace")
            counts.append(-(-len(raw) // WINDOW))
            parts.append(raw.ljust(counts[-1] * WINDOW))
        windows = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW)
        chances = [self._probabilities(self._pooled(self.symbols[windows[i:i + 256]])[0])
                   for i in range(0, len(windows), 256)]
        ends = np.cumsum(counts)
        summed = np.vstack([np.zeros((1, len(self.languages))), *chances]).cumsum(axis=0)
        found = []
        for end, n in zip(ends, counts):
            mean = (summed[end] - summed[end - n]) / max(n, 1)
            best = int(mean.argmax())
            found.append((self.languages[best], float(min(mean[best], 1))) if n else ("und", 0.0))
        return found


def fit(docs: DataFrame, limit: int = FITTING_ROWS) -> ByteNetwork | None:
    """A network learned from doc_id, text and lang of at most ``limit`` documents, spread
    evenly over the languages, and at most eight windows spread over each. None without any."""
    known = docs.select("doc_id", "lang").dropna()
    languages = [r["lang"] for r in known.groupBy("lang").count().where("count >= 5")
                 .orderBy(F.desc("count"), "lang").limit(limit // 10).collect()]
    if not languages:
        return None
    # A share of each language: hashes below a bound that its count gives.
    counts = known.groupBy("lang").count().where(F.col("lang").isin(languages))
    share = limit / len(languages) / F.col("count")
    chosen = (known.join(F.broadcast(counts), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, lang in zip(frame["doc_id"], frame["text"], frame["lang"]):
                raw = text.encode("utf-8", "replace")
                whole = max(1, len(raw) // WINDOW)
                rows += [(doc_id, i, lang, raw[i * WINDOW:(i + 1) * WINDOW].ljust(WINDOW))
                         for i in sorted({k * whole // 8 for k in range(8)})]
            yield pd.DataFrame(rows, columns=["doc_id", "place", "lang", "bytes"])

    # At most ``limit`` ids are broadcast, and eight windows of each text gathered.
    sample = (docs.select("doc_id", "text", "lang").dropna().join(F.broadcast(chosen), "doc_id")
              .mapInPandas(cut, "doc_id long, place long, lang string, bytes binary")
              .orderBy("doc_id", "place").toPandas())
    windows = sample["bytes"].tolist()
    y = [languages.index(lang) for lang in sample["lang"]]
    if not windows:
        return None
    return ByteNetwork(languages).fit(
        np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW), np.array(y))


def language(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) per row of ``docs``.

    Learns from the documents with a lang whose id's crc32 does not leave 2 when divided
    by 4; the others are held_out. Texts that are null or hold no letter are ``und`` with
    score 0, as are all if there is nothing to learn from. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    held_out = remainder(F.col("doc_id"), 4) == 2
    network = fit(docs.where(~held_out))

    def predicted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = network.predict(frame["text"]) if network else [("und", 0.0)] * len(frame)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": [p for _, p in found]})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(predicted, "doc_id long, lang_pred string, score double")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                    "lang_pred", "score"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document."""
    return language(read(spark, tables, "documents"))
