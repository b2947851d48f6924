"""Shards are balanced and gapless, and few documents move."""

from __future__ import annotations

import zlib

from careflow.llm.queries import shard_assignment
from careflow.llm.sharding import place, shards
from tests.llm.rows import ODD_TEXTS, corpus


def slots(rows):
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r.slot)
    return by


def test_counts_differ_by_one(spark, sf001):
    rows = shard_assignment(spark, sf001).collect()
    by = slots(rows)
    assert set(by) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(texts) == sorted(r.doc_id for r in rows)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))


def test_odd_rows(spark):
    docs = corpus(spark, ODD_TEXTS)
    repeated = docs.union(docs).union(docs.selectExpr("null", "text", "lang", "source", "n_chars", "size", "row", "kind"))
    rows = shards(repeated, n_shards=4).collect()
    assert len(rows) == 3 * len(ODD_TEXTS)
    assert all(sorted(s) == list(range(len(s))) for s in slots(rows).values())
    assert shards(docs.limit(0), n_shards=4).count() == 0


def test_a_new_shard_moves_few_documents():
    counts = {c: 100 + c % 7 for c in range(1 << 14)}
    owner = lambda n: {(c, i // 10): s for c, a, b, s, _ in place(counts, n, 128, 0.05) for i in range(a, b, 10)}
    old, new = owner(40), owner(41)
    both = old.keys() & new.keys()
    assert sum(old[k] != new[k] for k in both) < 0.2 * len(both)
