"""The corpus pipeline: every stage decides, and clean documents stay."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from careflow.llm.tables import stored
from tests.llm.rows import ODD_TEXTS, corpus


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns and docs.schema == before.schema, name
        sizes.append(docs.count())
    assert 0.98 * sizes[0] < sizes[1] and sizes[2] < sizes[1] and sizes[3] == sizes[2]
    assert docs.where("text like '%[secret]%'").count()
    packed = corpus_pipeline.pack_batches(spark, docs, sf001)
    assert packed.count() == sizes[4]


def test_odd_rows(spark, monkeypatch):
    docs = corpus(spark, ODD_TEXTS)
    monkeypatch.setattr(corpus_pipeline, "documents", lambda spark, root: docs)
    assert corpus_pipeline.run(spark, "").columns[0] == "doc_id"
    monkeypatch.setattr(corpus_pipeline, "documents", lambda spark, root: docs.limit(0))
    assert corpus_pipeline.run(spark, "").count() == 0


def test_languages_without_ids_or_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = sorted(r.text for r in corpus_pipeline.identify_languages(spark, docs, sf001).collect())
    # Every row is judged by its text, also where ids are missing.
    nameless = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    blank = docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("123 456")})
    kept = corpus_pipeline.identify_languages(spark, nameless.unionByName(blank), sf001)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == want
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_languages(spark, unlabelled, sf001).count() == docs.count()
