"""Byte-level ids equal those of the tiktoken library, and decode to the texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from careflow.llm import byte_pairs
from careflow.llm.byte_pairs import BytePairEncoder, Vocabulary
from tests.llm.rows import ODD_TEXTS, corpus


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(byte_pairs.parse_ranks(byte_pairs.installed_ranks()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=encoder.ranks, special_tokens={})


def test_every_character(encoder, library):
    texts = [f"a{c}b {c} 1{c}{c} x" for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000), 0xE0001, 0x10FFFF])]
    found = encoder.encode(pa.array(texts))
    assert found.to_pylist() == library.encode_ordinary_batch(texts)
    assert Vocabulary(encoder.ranks).decode(found).to_pylist() == [t.encode() for t in texts]


def test_mixed_white_space_and_marks(encoder, library):
    draw = random.Random(1)
    texts = ["".join(draw.choices(" \n\t 　 aé'stREl.,!?12ſ\x1c\x85½", k=draw.randint(0, 40))) for _ in range(20_000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode_ordinary_batch(texts)


def test_words_of_any_length(encoder, library):
    """Short words go through matrices, longer ones through a heap; memory in between changes nothing."""
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdetionsrl", k=k)) for k in (1, 2, 3, 500, 1024, 1025, 60_000)]
    texts += ["a" * 3000, "=" * 1024, " " * 5000, "\n" * 1025]
    small = BytePairEncoder(encoder.ranks, cells=64)
    small.encode.remembered = 2
    for _ in range(2):
        for e in (encoder, small):
            assert e.encode(pa.array(texts)).to_pylist() == library.encode_ordinary_batch(texts)


def test_odd_rows(spark, library):
    ranks = byte_pairs.installed_ranks()
    docs = corpus(spark, ODD_TEXTS)
    rows = byte_pairs.decoded(byte_pairs.encoded(docs.union(docs), ranks), ranks).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert byte_pairs.decoded(byte_pairs.encoded(docs.limit(0), ranks), ranks).count() == 0
