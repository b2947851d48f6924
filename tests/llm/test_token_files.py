"""Token files hold what the tokenizer gives, and read back document by document."""

from __future__ import annotations

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from careflow.llm import token_files
from careflow.llm.queries import token_documents
from tests.llm.rows import ODD_TEXTS, corpus

WORDS = ["It's DON'T dogs' x...!?", "<|endoftext|> a<|ENDOFTEXT|>b", "é́ É, … , nbsp x", "İi ſt ﬁ 12³ ½", "a\x00b '", "--x's.", "ŞİRKETİ. BELGESİ, तरफ़, é."]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_words_encode_like_whole_texts(definition):
    texts = [t for t in ODD_TEXTS if t is not None] + WORDS
    whole = Tokenizer.from_str(definition)
    words = token_files.WordTokenizer(definition, remembered=3)
    for _ in range(2):
        for text, raw in zip(texts, words.encode(pa.array(texts))):
            assert np.frombuffer(raw, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_frames_are_independent_and_checked():
    ids = {5: b"\1\0\0\0" * 9, None: b"", 7: b"\2\0\0\0" * 5}
    out = io.BytesIO()
    assert token_files.write_file(out, ids.items()) == (3, 14)
    assert list(token_files.read_file(out)) == [(5, 0, ids[5]), (None, 9, b""), (7, 9, ids[7])]
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert plain == ids[5] + ids[7]
    # A broken first frame, made for the test, stops only its own readers.
    raw = bytearray(out.getvalue())
    raw[8] ^= 1
    assert list(token_files.read_file(io.BytesIO(raw), {7})) == [(7, 9, ids[7])]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_file(io.BytesIO(raw), {5}))


def test_round_trip(spark, sf001, definition):
    whole = Tokenizer.from_str(definition)
    at = 0
    found = {r.doc_id: r for r in token_documents(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    assert len(found) == len(docs)
    for d in docs:
        ids = np.array([*whole.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[d.doc_id] == (d.doc_id, at, len(ids), zlib.crc32(ids.tobytes())), d.doc_id
        at += len(ids)


def test_odd_rows(spark, definition, tmp_path):
    docs = corpus(spark, ODD_TEXTS)
    files = token_files.write_tokens(docs, f"{tmp_path.as_uri()}/odd", definition, end_id=2)
    rows = token_files.read_tokens(files).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(ODD_TEXTS)))
    assert [r.n_tokens for r in rows[:3]] == [1, 1, 1]
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows[:-1]]))
    empty = token_files.write_tokens(docs.limit(0), f"{tmp_path.as_uri()}/none", definition, end_id=2)
    assert token_files.read_tokens(empty).count() == 0
