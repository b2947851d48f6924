"""Aligns the tokens of two tokenizers by the bytes they stand for.

Each text is encoded twice. Where a token of both ends after the same byte, a
group of tokens that hold the same bytes ends. Arrow tables do that for many
texts at once: token lengths summed per text give the ends, and a hash join on
(text, end) finds those that both have. Tokens that share bytes are linked.
Links are counted for each pair of ids, first batch by batch with a grouped
Arrow table, then by Spark over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from careflow.llm.arrow_words import small_slices
from careflow.llm.byte_pairs import SPLIT
from careflow.llm.segments import SegmentEncoder, byte_slices
from careflow.llm.tables import stored

# Byte lengths of texts stay below this, so that (text, end) fits one number.
TEXT_BITS = 32


class ByteLevelTokenizer:
    """Byte-level BPE from the definition of a tokenizer whose ids follow the order of its merges."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)["model"]
        letters = {chr(c): b for b, c in enumerate(_byte_letters())}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids do not follow the order of the merges")
        # Special tokens are left out: inside texts they are plain text.
        ranks = {bytes(map(letters.get, t)): i for t, i in model["vocab"].items() if set(t) <= letters.keys()}
        ranks = {t: i for t, i in ranks.items() if len(t) == 1 or i in set(merged)}
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        names = {i: token for token, i in ranks.items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for NULL."""
        ids = [self.tokenizer.encode_to_numpy(t, disallowed_special=()) for t in texts.cast(pa.string()).fill_null("").to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))


class PieceTokenizer:
    """Pieces from a sentence-piece model that puts a space before each text and keeps white space."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.tokens = pa.array([self._bytes(i) for i in range(self.pieces.vocab_size())], pa.large_binary())
        self.encode = SegmentEncoder(self._encode_segments)

    def _bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        # The model adds the space that segments start with, but not to nothing.
        space = [self.pieces.piece_to_id("▁")]
        found = self.pieces.encode([s[1:].decode() for s in segments], num_threads=1)
        ids = [i or space for i in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return byte_slices(np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes)


def _byte_letters() -> list[int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [b if b in seen else next(others) for b in range(256)]


@cache
def _tokenizer(kind: Callable, definition: bytes):
    """One per worker process."""
    return kind(definition)


class Tokens:
    """The tokens of many texts in a row: ids, and for each its text and the bytes up to its end."""

    def __init__(self, lists: pa.ListArray, vocabulary: pa.Array):
        self.lists = lists
        self.ids = self.lists.flatten()
        self.text = pc.list_parent_indices(self.lists).to_numpy()
        self.bytes = vocabulary.take(self.ids)
        self.offsets = np.concatenate([[0], np.cumsum(self.lists.value_lengths().to_numpy())])
        total = np.concatenate([[0], np.cumsum(pc.binary_length(self.bytes).to_numpy())])
        self.ends = (self.text.astype(np.int64) << TEXT_BITS) + total[1:] - total[self.offsets[self.text]]

    def joined(self) -> pa.Array:
        """The bytes of each text's tokens."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.bytes.cast(pa.binary())), b"")


class Alignment:
    """Groups and links between two tokenizations of the same texts.

    Texts whose tokens do not give back their bytes, with a space before them,
    have no tokens at all.
    """

    def __init__(self, texts: pa.Array, first, second):
        texts = texts.cast(pa.binary())
        whole = pc.binary_join_element_wise(b" ", texts, b"")
        sides = [Tokens(t.encode(whole), t.tokens) for t in (first, second)]
        # NULL equals nothing.
        kept = pc.and_(*(pc.equal(side.joined(), whole) for side in sides)).fill_null(False)
        kept = pc.and_(kept, pc.greater(pc.binary_length(whole), 1).fill_null(False))
        if not pc.all(kept).as_py():
            whole = pc.if_else(kept, whole, None)
            sides = [Tokens(t.encode(whole), t.tokens) for t in (first, second)]
        self.a, self.b = sides
        self.n_texts = len(texts)
        # Cuts: positions of the tokens on both sides that end together.
        left, right = (
            pa.table({"end": side.ends, name: np.arange(len(side.ends))}) for side, name in ((self.a, "a"), (self.b, "b"))
        )
        cuts = left.join(right, "end", join_type="inner", use_threads=False).sort_by("a")
        self.cuts = [cuts[name].to_numpy() for name in ("a", "b")]
        # Two tokens share bytes exactly where one stretch between neighbouring ends lies in both.
        ends = np.sort(np.concatenate([self.a.ends, self.b.ends]), kind="stable")
        stretches = ends[np.diff(ends, prepend=-1) > 0]
        self.links = [np.searchsorted(side.ends, stretches) for side in (self.a, self.b)]

    def _per_text(self, texts: np.ndarray) -> np.ndarray:
        """Offsets of the texts in rows that name theirs in order."""
        return np.searchsorted(texts, np.arange(self.n_texts + 1))

    def groups(self) -> tuple[np.ndarray, pa.Array]:
        """(number of groups, groups written as 'a1,a2|b1;a3|b2') of each text."""
        sides = []
        for side, cut in zip((self.a, self.b), self.cuts):
            offsets = pa.array(np.concatenate([[0], cut + 1]), pa.int32())
            sides.append(pc.binary_join(pa.ListArray.from_arrays(offsets, side.ids.cast(pa.string())), ","))
        offsets = self._per_text(self.a.text[self.cuts[0]])
        written = pc.binary_join_element_wise(*sides, "|")
        return np.diff(offsets), pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), written), ";")

    def pairs(self) -> tuple[np.ndarray, pa.Array]:
        """(offsets of the texts, pair of ids as one number) of all links."""
        first, second = (side.ids.to_numpy()[at].astype(np.int64) for side, at in zip((self.a, self.b), self.links))
        return self._per_text(self.a.text[self.links[0]]), pa.array(first << 32 | second)


# What a task writes of each document besides its doc_id.
ALIGNED = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string",
    "pairs": "array<long>", "counts": "array<struct<pair: long, n: long>>", "row": "long",
}


def _aligned_columns(texts: pa.Array, tokenizers: list) -> list[pa.Array]:
    """The columns of ``ALIGNED`` up to counts, which stand in the first row for all texts."""
    alignment = Alignment(texts, *tokenizers)
    n_groups, written = alignment.groups()
    digests = [hashlib.sha256(w).hexdigest() if w else "" for w in written.cast(pa.binary()).to_pylist()]
    offsets, pairs = alignment.pairs()
    sizes = [np.diff(o) for o in (alignment.a.offsets, alignment.b.offsets, offsets)]
    counts = pa.table({"pair": pairs}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
    counts = pa.StructArray.from_arrays([c.combine_chunks() for c in counts.columns], ["pair", "n"])
    return [
        *map(pa.array, (*sizes[:2], n_groups, sizes[2], digests)),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs),
        pa.ListArray.from_arrays(pa.array([0] + [len(counts)] * len(texts), pa.int32()), counts),
    ]


def aligned(docs: DataFrame, byte_level: bytes, pieces: bytes, common: int = 500_000) -> DataFrame:
    """Alignment of every document, with how usual its links are in the corpus.

    ``byte_level`` is the definition of a byte-level tokenizer (side a),
    ``pieces`` a sentence-piece model (side b). Returned are doc_id, n_a and
    n_b (tokens), n_groups, n_links, groups_sha256 (digest of the groups, empty
    without tokens), count_sum (over the links, how many links of the corpus
    hold the same two ids) and n_best (links whose count is the highest of
    their b token). NULL and empty texts, and those that a tokenizer does not
    give back byte by byte, have no tokens. Repeated rows repeat and count.

    At most ``common`` pairs hold more than one in ``common`` of all links.
    These are sent to every task; links of other pairs meet their counts in a
    join, where none of them is frequent.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [_tokenizer(k, d) for k, d in zip((ByteLevelTokenizer, PieceTokenizer), shared.value)]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in small_slices(batch, "text", 2 << 20):
                names = pa.array(np.arange(row, row + len(piece)))
                row += len(piece)
                columns = _aligned_columns(piece["text"], tokenizers)
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *columns, names], ["doc_id", *ALIGNED])

    schema = ", ".join(f"{c} {t}" for c, t in {"doc_id": docs.schema["doc_id"].dataType.simpleString(), **ALIGNED}.items())
    found = stored(docs.select("doc_id", "text").mapInArrow(align, schema), "aligned")

    counts = found.select(F.inline("counts")).groupBy("pair").agg(F.sum("n").alias("n"))
    # At most one row for each token of the vocabulary.
    best = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("most"))
    counts = stored(
        counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
        .join(F.broadcast(best), "b")
        .select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")),
        "pair-counts",
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    usual = F.col("n") > total / common
    links = found.select("row", F.explode("pairs").alias("pair"))
    parts = [
        links.join(F.broadcast(counts.where(usual)), "pair"),
        links.join(F.broadcast(counts.where(usual).select("pair")), "pair", "left_anti").join(counts.where(~usual), "pair"),
    ]
    sums = [p.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")) for p in parts]
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    whole = found.select("row", *kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    rows = sums[0].unionByName(sums[1]).unionByName(whole, allowMissingColumns=True)
    return rows.groupBy("row").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in kept), *(F.sum(c).alias(c) for c in ("n_best", "count_sum"))
    ).drop("row")


def installed_definitions() -> tuple[bytes, bytes]:
    """Both tokenizers from the folder that TOKENIZER_DIR names."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()
