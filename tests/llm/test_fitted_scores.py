"""Toxicity, quality and language: accuracy on held-out rows, odd rows and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language, quality, toxicity
from tidewater.llm.trees import BoostedTrees, isotonic


def held_out(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return scores.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull()).toPandas()


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = held_out(spark, folder, toxicity.toxic_documents(spark, folder), "toxic")
    assert len(found) > 500
    assert found[found.toxic == 1].predicted.mean() > 0.9
    assert found[found.toxic == 0].predicted.mean() < 0.02


def test_quality_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = held_out(spark, folder, quality.document_quality(spark, folder), "quality")
    assert (found.predicted == found.quality).mean() > 0.97


def test_language_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


@pytest.mark.parametrize("score, label", [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_scores_of_odd_rows(spark, odd_docs, no_docs, score, label):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 11)] + [(None, 1), (4, None)],
                                   f"doc_id long, {label} int")
    rows = score(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert score(no_docs, labels).count() == 0
    assert score(odd_docs, labels.limit(0)).count() == odd_docs.count()


def test_scores_do_not_depend_on_other_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet")
    changed = docs.withColumn("lang", F.lit("xx")).withColumn("source", F.lit(None).cast("string"))
    for score in (toxicity.toxicity, quality.quality):
        assert sorted(score(docs, labels).collect()) == sorted(score(changed, labels).collect())


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in language.language(odd_docs).collect()}
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} >= {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.language(no_docs).count() == 0


def test_without_toxic_keeps_rows_as_they_are(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.schema == docs.schema
    assert kept.exceptAll(docs).count() == 0
    clean = labels.where("toxic = 0").join(docs, "doc_id").count()
    assert kept.join(labels.where("toxic = 0"), "doc_id").count() > 0.97 * clean


def test_isotonic_steps_rise_and_keep_the_mean():
    rng = np.random.default_rng(1)
    margin = rng.normal(size=400).round(1)
    y = (rng.random(400) < 1 / (1 + np.exp(-3 * margin))).astype(float)
    steps = isotonic(margin, y)
    fitted = np.interp(margin, *steps)
    assert (np.diff(steps[1]) >= 0).all() and abs(fitted.mean() - y.mean()) < 1e-9


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    margin = BoostedTrees().fit(x[:1000], y[:1000]).margin(x[1000:])
    assert ((margin > 0) == y[1000:]).mean() > 0.93


def test_preference_weights_order_pairs():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4))
    value = x @ np.array([2, -1, 0, 0.5])
    a, b = rng.integers(0, 500, (2, 3000))
    first = np.where(value[a] > value[b], a, b)
    weights = quality.preference_weights(x[first], x[a + b - first])
    assert ((x[first] - x[a + b - first]) @ weights >= 0).mean() > 0.97


def test_every_labelled_document_is_in_a_pair(spark):
    # Made-up features: each document has its own number.
    rows = spark.range(1, 3004).selectExpr("id doc_id", "int(id > 3) label", "array(double(id)) x")
    gaps = [r.gap[0] for r in quality.paired(rows, {0: 3, 1: 3000}).collect()]
    assert len(gaps) == 3000 and min(gaps) > 0
    # Each document of label 1 once, so the sum is fixed but for the three others.
    assert abs(sum(gaps) - (sum(range(4, 3004)) - 1000 * (1 + 2 + 3))) < 1e-6
