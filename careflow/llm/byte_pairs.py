"""Byte-level BPE on padded matrices of token ids.

The matches of the split pattern are encoded apart. Those of new segments of the
texts lie in matrices, by length: one row a word, one column a byte at first. In each round
every row merges its leftmost pair of lowest rank, which shortens all rows by
one column; rows without a mergeable pair leave. Pairs are looked up in a hash
table with open addressing.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from careflow.llm.arrow_words import small_slices
from careflow.llm.segments import SegmentEncoder, byte_slices

# What is encoded by itself: contractions, words and numbers with a space before them, and white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAD = np.int32(2**31 - 1)
NO_PAIR = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)


class PairTable:
    """Token made by each pair of tokens, in a hash table of numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys, merged = (np.array(c, t) for c, t in zip(zip(*pairs), (np.uint64, np.int32)))
        self.bits = (8 * len(keys)).bit_length()
        self.keys = np.full(1 << self.bits, EMPTY)
        self.merged = np.full(1 << self.bits, NO_PAIR)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == EMPTY]
            self.keys[slots[free]] = keys[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = self._next(slots[left])
        self.merged[slots] = merged

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        # Multiplication by 2**64 over the golden ratio spreads keys over the high bits.
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged tokens, which are their ranks; ``NO_PAIR`` where there is none."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.merged[slots], NO_PAIR)
        lost = np.nonzero((found != keys) & (found != EMPTY))
        while len(lost[0]):
            slots[lost] = self._next(slots[lost])
            found = self.keys[slots[lost]]
            out[lost] = np.where(found == keys[lost], self.merged[slots[lost]], NO_PAIR)
            going = (found != keys[lost]) & (found != EMPTY)
            lost = tuple(axis[going] for axis in lost)
        return out


class BytePairEncoder:
    """Encodes with the ranks of byte strings, which are their ids.

    Words of more than ``long_word`` bytes would take as many rounds as bytes,
    each over the whole row, so these rare ones merge their pairs from a heap,
    in the same order. ``cells`` bounds the size of a matrix. ``encode`` turns
    texts into lists of ids.
    """

    def __init__(self, ranks: dict[bytes, int], long_word: int = 1024, cells: int = 1 << 18):
        self.ranks, self.long_word, self.cells = ranks, long_word, cells
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.pairs = PairTable(ranks)
        self.encode = SegmentEncoder(self._encode_segments)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, as ``byte_slices``."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.full((len(words), width), PAD)
        rows[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ended, names = np.full_like(rows, PAD), np.arange(len(words))
        ranks = self.pairs.lookup(rows[:, :-1], rows[:, 1:])
        while ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NO_PAIR
            if not live.all():
                ended[names[~live], : rows.shape[1]] = rows[~live]
                rows, ranks, names, at, best = rows[live], ranks[live], names[live], at[live], best[live]
            if not len(rows):
                break
            row = np.arange(len(rows))
            rows[row, at] = best
            rows = self._without(rows, row, at + 1)
            ranks = self._without(ranks, row, at)
            # Only the pairs on both sides of a merged token change.
            for first in (at - 1, at):
                near = (first >= 0) & (first < ranks.shape[1])
                r, c = row[near], first[near]
                ranks[r, c] = self.pairs.lookup(rows[r, c], rows[r, c + 1])
        ended[names, : rows.shape[1]] = rows
        filled = ended != PAD
        return byte_slices(ended[filled], filled.sum(axis=1))

    @staticmethod
    def _without(matrix: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The matrix with one cell less in every row."""
        keep = np.ones(matrix.shape, bool)
        keep[row, column] = False
        return matrix[keep].reshape(len(matrix), -1)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one long word."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))

        def pair(i: int) -> tuple[int, int, bytes, int] | None:
            if i < 0 or after[i] >= len(parts):
                return None
            joined = parts[i] + parts[after[i]]
            rank = self.ranks.get(joined)
            return None if rank is None else (rank, i, joined, after[i])

        heap = [p for i in range(len(parts)) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            _, i, joined, j = heapq.heappop(heap)
            if parts[i] is None or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for p in (pair(before[i]), pair(i)):
                if p:
                    heapq.heappush(heap, p)
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit integers."""
        whole = [self.whole.get(w) for w in words]
        ids, by_width = dict(zip(words, whole)), {}
        for word in (w for w, known in zip(words, whole) if known is None):
            if len(word) > self.long_word:
                ids[word] = self._merge_long(word).tobytes()
            else:
                by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, alike in by_width.items():
            most = max(1, self.cells // width)
            for start in range(0, len(alike), most):
                part = alike[start : start + most]
                ids.update(zip(part, self._merge_rows(part, width)))
        return [ids[w] for w in words]

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        split = [SPLIT.findall(s.decode()) for s in segments]
        words = list({w for words in split for w in words})
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        return [ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words]) for words in split]


class Vocabulary:
    """The bytes of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = {i: token for token, i in ranks.items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; NULL for NULL."""
        offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
        listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.tokens.take(ids.flatten()))
        return pc.if_else(ids.is_valid(), pc.binary_join(listed, b""), None)


def parse_ranks(text: str) -> dict[bytes, int]:
    """From lines with a byte string in base64 and its rank."""
    lines = (line.split() for line in text.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def _cached(kind: Callable, ranks: str):
    """One per worker process: what an encoder remembers serves all of its tasks."""
    return kind(parse_ranks(ranks))


def installed_ranks() -> str:
    """The ranks from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids of every document. A NULL or empty text has an empty list.

    ``ranks`` holds a byte string in base64 and its rank on each line. Rows
    stay as they are: repeated ones repeat, whatever their doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _cached(BytePairEncoder, shared.value)
        for batch in batches:
            for piece in small_slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([piece["doc_id"], encoder.encode(piece["text"])], ["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decoded(docs: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``docs`` with ``decoded``, the bytes that their ``ids`` stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _cached(Vocabulary, shared.value)
        for piece in (b.slice(start, 512) for b in batches for start in range(0, len(b), 512)):
            yield pa.RecordBatch.from_arrays([*piece.columns, vocabulary.decode(piece["ids"])], [*piece.schema.names, "decoded"])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField("decoded", T.BinaryType())]))
