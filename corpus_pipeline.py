"""Cleans and packs a document corpus for training, stage by stage.

Every stage takes (spark, docs, corpus folder) and returns a table, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import jaccard_join, language, mixing, packing, secret_scan, token_files
from careflow.llm.tables import documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents in which one known language holds at least half of the text.

    If no document has a language to learn from, all stay.
    """
    return language.in_known_language(docs, language.train(docs, F.col("lang")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.without_copies(docs, width=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the text by a mark."""
    return secret_scan.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and thins documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document, repeats included, in a padded batch."""
    return packing.packed(token_files.token_counts(docs, token_files.installed_definition()))


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a corpus folder."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
