"""Gradients against finite differences, and languages of documents held out."""

from __future__ import annotations

import numpy as np

from careflow.llm import gru, language
from careflow.llm.queries import document_languages
from tests.llm.rows import ODD_TEXTS, corpus
from pyspark.sql import functions as F


def test_gradients():
    rng = np.random.default_rng(1)
    params = {k: v.astype(np.float64) for k, v in gru.new_params(3, 4, rng).items()}
    seqs = rng.integers(0, 5, (6, 7)).astype(np.uint8)
    targets = rng.dirichlet(np.ones(3), 6)
    _, grads = gru.gradients(params, seqs, targets)
    for name, value in params.items():
        for _ in range(8):
            at = tuple(rng.integers(0, min(n, 5)) for n in value.shape)
            kept, sides = value[at], []
            for step in (1e-5, -1e-5):
                value[at] = kept + step
                sides.append(gru.gradients(params, seqs, targets)[0])
            value[at] = kept
            assert abs((sides[0] - sides[1]) / 2e-5 - grads[name][at]) < 1e-7, name


def test_held_out_documents(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert sorted(lang) == sorted(r.doc_id for r in rows)
    held = [r for r in rows if r.held_out]
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.95 * len(held) > 200


def test_odd_rows(spark):
    docs = corpus(spark, [*ODD_TEXTS, "123 456", "x" * 5000])
    model = language.train(docs, F.col("lang"), steps=20)
    rows = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert len(rows) == len(ODD_TEXTS) + 2
    for i in (0, 1, 2, len(ODD_TEXTS)):
        assert (rows[i].lang_pred, rows[i].score) == ("und", 0.0)
    assert rows[3].lang_pred in ("en", "de")
    nothing = language.train(docs.limit(0), F.col("lang"))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}
    assert language.predict(docs.limit(0), model).count() == 0
