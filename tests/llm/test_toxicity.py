"""Scores of documents held out, and the label model. The insults are test data."""

from __future__ import annotations

import numpy as np

from careflow.llm import toxicity
from careflow.llm.queries import document_toxicity
from tests.llm.rows import ODD_TEXTS, corpus


def test_held_out_documents(spark, sf01):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = document_toxicity(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    hits = sum(p and t for p, t in held)
    assert hits >= 0.85 * sum(t for _, t in held) > 50
    assert hits >= 0.8 * sum(p for p, _ in held)


def test_label_model_finds_accuracies():
    rng = np.random.default_rng(0)
    toxic = rng.random(4000) < 0.2
    good = (rng.random((4000, 5)) < np.where(toxic, 0.5, 0.002)[:, None]).astype(float)
    noise = (rng.random((4000, 3)) < 0.1).astype(float)
    given = toxic ^ (rng.random(4000) < 0.05)
    belief, alone = toxicity.label_model(np.column_stack([good, good[:, :1], noise]), given)
    seen = good.any(axis=1)
    assert ((belief > 0.5) == toxic)[seen].mean() > 0.95
    assert alone[:6].min() > 0.8 and alone[6:].max() < 0.5


def test_passages_copied_with_an_insult_are_no_voters():
    stems = ["zork", "copied", "passage", "beside", "often"]
    rows = [(1, [0, 1, 2, 3])] * 30 + [(1, [0])] * 60 + [(0, [4])] * 900 + [(1, [4, 0])] * 10
    assert toxicity.pick_voters(rows, stems, 0, 10) == [0]


def test_odd_rows(spark):
    docs = corpus(spark, [*ODD_TEXTS, "you Idiot, IDIOT!"])
    labels = spark.createDataFrame([(i, int(i == len(ODD_TEXTS)), "x") for i in range(50)], "doc_id long, toxic int, text string")
    for some in (labels, labels.limit(0), labels.withColumn("toxic", labels.toxic * 0), labels.selectExpr("doc_id", "int(null) toxic")):
        model = toxicity.train(docs, some)
        scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
        assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= s < 0.7 for i, s in scores.items() if i < len(ODD_TEXTS))
    assert toxicity.score(docs.limit(0), model).count() == 0
