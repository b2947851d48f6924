"""Token-id files whose documents can be read one at a time.

A file holds one zstandard frame per document with its token ids as
little-endian unsigned 32-bit integers, then a skippable frame with the
documents' ids, then a seek table in the layout of the public zstandard
seekable format: compressed size, decompressed size and checksum (the low 32
bits of XXH64) of every frame. Any zstandard tool can decompress such a file
whole; a reader with the table decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.arrow_words import small_slices
from careflow.llm.tables import stored

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
NO_ID = np.iinfo(np.int64).min


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    Only for tokenizers that drop white space, ignore case and split letters
    from punctuation: their ids for a text are then those of its words.
    """

    def __init__(self, definition: str, remembered: int = 350_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.counted = np.zeros(1 << 20, [("hash", np.uint64), ("size", np.int64)])

    def _learn(self, parts: Iterable[str]) -> dict[str, bytes]:
        """The ids of each part. Parts not met for long are forgotten."""
        known, new = {}, []
        for part in parts:
            ids = self.recent.get(part)
            if ids is None:
                ids = self.older.get(part)
                if ids is None:
                    new.append(part)
                    continue
                self.recent[part] = ids
            known[part] = ids
        for part, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[part] = self.recent[part] = np.array(encoded.ids, "<u4").tobytes()
        if len(self.recent) > self.remembered:
            self.recent, self.older = {}, self.recent
        return known

    @staticmethod
    def _coded(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(distinct words, word numbers of all texts in a row, offsets of the texts)."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten()
        # Special tokens are matched before case is dropped.
        special = pc.match_substring(words, "<|")
        coded = pc.if_else(special, words, pc.ascii_lower(words)).dictionary_encode()
        offsets = split.offsets.to_numpy()
        return coded.dictionary.to_pylist(), coded.indices.to_numpy(), offsets - offsets[0]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as bytes; none for NULL."""
        words, at, ends = self._coded(texts)
        pairs = []
        for word in words:
            stem = word.rstrip(string.punctuation)
            # Other letters may end in a mark that belongs to the punctuation after it.
            if not (stem[-1:].isascii() and stem[-1:].isalnum()) or "<|" in word:
                stem = word
            pairs.append((stem, word[len(stem) :]))
        known = self._learn({part for pair in pairs for part in pair})
        ids = [known[stem] + known[tail] for stem, tail in pairs]
        for start, end in zip(ends[:-1], ends[1:]):
            yield b"".join([ids[i] for i in at[start:end].tolist()])

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has. Words are remembered by their hash, which takes little memory."""
        words, at, ends = self._coded(texts)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        slots = hashes % np.uint64(len(self.counted))
        sizes = np.where(self.counted["hash"][slots] == hashes, self.counted["size"][slots], -1)
        new = np.flatnonzero(sizes < 0)
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            found = self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)
            sizes[part] = [len(encoded.ids) for encoded in found]
        self.counted[slots[new]] = np.rec.fromarrays([hashes[new], sizes[new]], self.counted.dtype)
        return np.diff(np.concatenate([[0], np.cumsum(sizes[at], dtype=np.int64)])[ends])


def installed_definition() -> str:
    """The tokenizer's definition from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    """One per worker process: what it remembers serves all of its tasks."""
    return WordTokenizer(definition)


def write_file(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes (doc_id, ids) pairs to a binary file; returns documents and tokens."""
    packer, entries, doc_ids, tokens = zstandard.ZstdCompressor(level=1), [], [], 0
    for doc_id, raw in documents:
        frame = packer.compress(raw)
        out.write(frame)
        entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        tokens += len(raw) // 4
    names = np.array(doc_ids, "<i8").tobytes()
    out.write(HEADER.pack(IDS_MAGIC, len(names)) + names)
    entries.append((HEADER.size + len(names), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = np.array(entries, ENTRY).tobytes() + FOOTER.pack(len(entries), 0x80, SEEKABLE_MAGIC)
    out.write(HEADER.pack(TABLE_MAGIC, len(table)) + table)
    return len(doc_ids), tokens


def read_file(file, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, tokens before it in the file, ids) of the wanted documents, or all.

    ``file`` is seekable. Only wanted frames are read and decompressed, and
    each must match its checksum.
    """
    end = file.seek(0, 2)
    file.seek(end - FOOTER.size)
    n, flags, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE_MAGIC or not flags & 0x80:
        raise ValueError("not a token file with checksums")
    top = end - FOOTER.size - n * ENTRY.itemsize
    file.seek(top)
    entries = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
    starts = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
    before = (np.cumsum(entries["size"], dtype=np.int64) - entries["size"]) // 4
    file.seek(int(starts[-1]) + HEADER.size)
    doc_ids = np.frombuffer(file.read(int(entries["packed"][-1]) - HEADER.size), "<i8")
    opener = zstandard.ZstdDecompressor()
    for i, value in enumerate(doc_ids.tolist()):
        doc_id = None if value == NO_ID else value
        if wanted is None or doc_id in wanted:
            file.seek(int(starts[i]))
            size = int(entries["size"][i])
            raw = opener.decompress(file.read(int(entries["packed"][i])), max_output_size=size) if size else b""
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entries["checksum"][i]:
                raise ValueError(f"checksum of document {doc_id} differs")
            yield doc_id, int(before[i]), raw


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and n_tokens of every document: as many as in token files, the end id included."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for piece in small_slices(batch, "text", 1 << 20):
                sizes = pa.array(tokenizer.count(piece["text"]) + 1)
                yield pa.RecordBatch.from_arrays([piece["doc_id"], sizes], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long")


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Writes all documents in ascending doc_id order; returns the list of files.

    ``folder`` is on storage that all executors reach, ``tokenizer_json`` the
    tokenizer's definition. Each document ends with ``end_id``; a NULL or
    empty text is just that. The list has part (the files' order), file,
    n_docs and n_tokens. Every attempt of a task writes a file of its own,
    and only files of successful attempts are listed.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)

        def documents():
            for batch in batches:
                for piece in small_slices(batch, "text", 4 << 20):
                    for doc_id, ids in zip(piece["doc_id"].to_pylist(), tokenizer.encode(piece["text"])):
                        yield doc_id, ids + end

        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_tokens = write_file(out, documents())
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([n_docs]), pa.array([n_tokens])],
            ["part", "file", "n_docs", "n_tokens"],
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part int, file string, n_docs long, n_tokens long"
    )
    return stored(written, "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start, n_tokens and tokens (its ids as bytes).

    ``start`` counts the ids of all documents before it in all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "start", "n_tokens", "tokens"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for doc_id, before, raw in read_file(file):
                        rows.append((doc_id, row["before"] + before, len(raw) // 4, raw))
                        held += len(raw)
                        if held > 4 << 20:
                            yield flush(rows)
                            rows, held = [], 0
                    if rows:
                        yield flush(rows)

    # One row per file, so this window is small.
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    placed = files.where("n_docs > 0").select("file", before.alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, tokens binary"
    )
