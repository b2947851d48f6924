"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a word with a language, and a document's
probabilities are the mean over all of its labelled bytes. Words are read one
by one, so a word that occurs a million times is labelled once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm import gru
from careflow.llm.arrow_words import letter_words, small_slices, sums_per_text
from careflow.llm.tables import words

UNKNOWN = "und"
# Longer words are read in pieces of this many bytes.
LONGEST = 48


@dataclass
class LanguageModel:
    labels: list[str]
    params: gru.Params


def sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers, bytes) of the words, grouped by length; long words in pieces."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    size = np.diff(offsets)
    pieces = -(-size // LONGEST)
    number = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(number)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[:-1][number] + nth * LONGEST
    length = np.minimum(LONGEST, size[number] - nth * LONGEST)
    order = np.argsort(length, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        for part in np.array_split(own, -(-len(own) // 4096)) if len(own) else ():
            yield number[part], data[start[part][:, None] + np.arange(length[part[0]])]


def train(docs: DataFrame, label: Column, per_label: int = 2000, per_doc: int = 100, hidden: int = 16, steps: int = 500) -> LanguageModel:
    """Fits the network to labelled documents (rows whose ``label`` isn't NULL).

    It learns from a sample of bounded size: about ``per_label`` documents of
    each label, picked by a hash of the text, and ``per_doc`` evenly spaced
    words of each.
    """
    labelled = docs.select(label.alias("label"), "text").where("label is not null and text is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    labels = sorted(counts)
    if not labels:
        return LanguageModel([], {})
    share = F.create_map(*(F.lit(x) for k in labels for x in (k, min(1.0, per_label / counts[k]))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    found = words(F.lower("text"))
    sample = labelled.where(draw < F.element_at(share, F.col("label"))).select("label", found.alias("w"))
    apart = F.greatest(F.lit(1), F.floor(F.size("w") / per_doc)).cast("int")
    spaced = sample.select("label", F.explode(F.filter("w", lambda w, i: i % apart == 0)).alias("word"))
    rows = spaced.groupBy("label", "word").count().orderBy("word", "label").toArrow()
    # The same trimming as when documents are read.
    distinct, numbers, _ = letter_words(rows["word"].combine_chunks())
    weight = np.zeros((len(distinct), len(labels)))
    column = {k: i for i, k in enumerate(labels)}
    for number, name, n in zip(numbers, rows["label"].to_pylist(), rows["count"].to_pylist()):
        weight[number, column[name]] += n
    weight /= np.maximum(weight.sum(axis=0), 1)
    weight *= 1e5
    mass = weight.sum(axis=1)
    by_length: dict[int, list] = {}
    for own, seqs in sequences(distinct):
        targets = (weight[own] / np.maximum(mass[own], 1e-9)[:, None]).astype(np.float32)
        by_length.setdefault(seqs.shape[1], []).append((seqs, targets, np.sqrt(mass[own])))
    groups = [tuple(np.concatenate(part) for part in zip(*parts)) for parts in by_length.values()]
    return LanguageModel(labels, gru.train(groups, len(labels), hidden, steps) if groups else {})


def word_scores(model: LanguageModel, distinct: pa.Array) -> np.ndarray:
    """Per word, the sum of its bytes' probabilities for each label, then the number of bytes."""
    scores = np.zeros((len(distinct), len(model.labels) + 1))
    for own, seqs in sequences(distinct):
        probs, _ = gru.label_positions(model.params, seqs)
        np.add.at(scores, own, np.column_stack([probs.sum(axis=0), np.full(len(own), seqs.shape[1])]))
    return scores


def _languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and its mean probability."""
    names = np.array([*model.labels, UNKNOWN], object)
    distinct, numbers, offsets = letter_words(texts)
    totals = sums_per_text(word_scores(model, distinct)[numbers], offsets)
    mean = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
    best = np.where(totals[:, -1] > 0, mean.argmax(axis=1), len(model.labels))
    return names[best], np.minimum(1.0, mean.max(axis=1))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its mean probability) of every document.

    ``und`` with score 0 if the text is NULL or has no letter, or the model
    has learned no label.
    """
    known = docs.select("doc_id", F.when(_has_letter(), F.col("text")).alias("text"))
    if not model.params:
        return known.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_slices(batch, "text"):
                names, score = _languages(shared.value, piece["text"])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return known.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with a score of ``least`` or more.

    Each row is judged by its own text, whatever its doc_id. A model that has
    learned no label can't judge, so all rows stay.
    """
    if not model.params:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_slices(batch, "text"):
                names, score = _languages(shared.value, piece["text"])
                yield piece.filter(pa.array((names != UNKNOWN) & (score >= least)))

    return docs.where(_has_letter()).mapInArrow(keep, docs.schema)
