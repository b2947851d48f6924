"""Corpus queries: (spark, folder of the corpus tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import (
    alignment,
    byte_pairs,
    hamming_search,
    jaccard_join,
    language,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    token_files,
    toxicity,
)
from careflow.llm.tables import documents, stored
from careflow.session import new_work_dir


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document, by limits adapted to its language and source."""
    judged = quality.judge(documents(spark, root))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *quality.JUDGED, *(f"{side}_{c}" for side in ("min", "max") for c in quality.JUDGED))


def token_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to seekable files and read back."""
    definition = token_files.installed_definition()
    folder = new_work_dir(spark, "tokens")
    files = token_files.write_tokens(documents(spark, root), folder, definition, end_id=2)
    return token_files.read_tokens(files).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Length bucket and batch of every document, its length taken in tokens."""
    return packing.packed(token_files.token_counts(documents(spark, root), token_files.installed_definition()))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to forty shards whose counts differ by one at most."""
    placed = sharding.shards(documents(spark, root), n_shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the three basic kinds."""
    scanned = secret_scan.scan(documents(spark, root))
    base = F.filter("spans", lambda s: s["rank"] < 3)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        F.col("row.doc_id").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mixing.mixture(documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def _fold(n: int) -> Column:
    """A document's fold out of ``n``, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the model never sees the documents held out."""
    docs = documents(spark, root)
    held_out = _fold(4) == 2
    model = language.train(docs, F.when(~held_out, F.col("lang")))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of the documents held out are never read."""
    docs, held_out = documents(spark, root), _fold(3) == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return toxicity.score(docs, toxicity.train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return jaccard_join.similar_groups(documents(spark, root))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one, by their binary codes."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    codes = stored(hamming_search.binary_codes(vectors, "vec_id", "embedding"), "binary-codes")
    found = hamming_search.nearest(codes, codes.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "distance")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match up in every document."""
    return alignment.aligned(documents(spark, root), *alignment.installed_definitions())


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    ranks = byte_pairs.installed_ranks()
    ids = byte_pairs.encoded(documents(spark, root), ranks)
    return byte_pairs.decoded(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
