"""The subword classifier on held-out labels and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ingestry.llm import rolling
from ingestry.llm.subwords import bags, fit, probability, quality_score_report


def test_held_out_documents_get_their_labels(spark, mid_dir):
    scored = quality_score_report(spark, mid_dir)
    assert scored.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    rows = scored.filter("held_out").join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert min(np.mean([r.predicted == r.quality for r in rows if r.quality == q]) for q in (0, 1)) >= 0.8


def test_scores_are_the_mean_of_the_parts(spark):
    """Blocks of several texts score each as if it stood alone, from its own parts."""
    texts = ["the cat sat", "the the the the", "", None, "###", "é", "a\tb  a", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (4, 0), (7, 1)], "id long, label int")
    model = fit(docs, labels, id_col="id")
    together = [r.p for r in docs.select("id", probability(model, 1, "text").alias("p")).orderBy("id").collect()]
    for (own, share), score in zip(bags(pa.array(texts)), together):
        logits = share @ model.weights[own] + model.bias
        assert abs(np.exp(logits[1]) / np.exp(logits).sum() - score) < 1e-5
    assert together[2] == together[3]
    alone = [model.score(d, o)[0, 1] for t in texts for _, d, o in rolling.blocks(pa.array([t], pa.string()))]
    assert np.allclose(alone, together)


def test_odd_labels_and_tables(spark):
    docs = spark.createDataFrame([(1, "good text", 5), (1, "good text", 5), (None, "no id", 5), (3, None, 5)],
                                 "doc_id long, text string, label long")
    none = spark.createDataFrame([], "doc_id long, label int")
    model = fit(docs, none)
    assert {r.p for r in docs.select(probability(model, 1, "text").alias("p")).collect()} == {0.5}
    one = fit(docs, spark.createDataFrame([(1, 1), (1, None), (None, 0), (9, 0)], "doc_id long, label int"))
    assert {r.p > 0.5 for r in docs.select(probability(one, 1, "text").alias("p")).collect()} == {True}
    assert docs.limit(0).select(probability(one, 1, "text")).count() == 0
    assert docs.select(probability(one, 7, "text").alias("p")).first().p == 0.0
