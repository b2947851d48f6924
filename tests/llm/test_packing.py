"""Bucket bounds against all choices, and batches within their budget."""

from __future__ import annotations

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from careflow.llm import token_files
from careflow.llm.packing import bucket_bounds, packed
from careflow.llm.queries import packed_batches
from tests.llm.rows import ODD_TEXTS, corpus


def padded(histogram, bounds):
    return sum(c * min(b for b in bounds if b >= n) for n, c in histogram)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9), st.integers(1, 5))
def test_bounds_are_optimal(histogram, n_buckets):
    pairs, lengths = list(histogram.items()), sorted(histogram)
    best = min(
        padded(pairs, (*c, lengths[-1])) for k in range(min(n_buckets, len(lengths))) for c in combinations(lengths[:-1], k)
    )
    bounds = bucket_bounds(pairs, n_buckets)
    assert len(bounds) <= n_buckets
    assert padded(pairs, bounds) == best


def test_batches(spark):
    lengths = [None, 0, 1, 7, 8, 9, 500, 5000] + [i % 90 for i in range(3000)]
    sized = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, n_tokens int, bucket string")
    rows = packed(sized, n_buckets=4, token_budget=1000, chunk_rows=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    batches = {}
    for r in rows:
        assert r.n_tokens == (lengths[r.doc_id] or 0) and r.padding == r.bucket - r.n_tokens >= 0
        batches.setdefault((r.bucket, r.batch), []).append(r.row)
    for (bucket, batch), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) == 1 or len(places) * bucket <= 1000
        if (bucket, batch + 1) in batches:
            assert len(places) == max(1, 1000 // bucket)
    assert packed(sized.limit(0)).count() == 0


def test_lengths_are_those_of_the_token_files(spark, scratch):
    texts = [*ODD_TEXTS, "x" * 5000, "Unbelievably, tokenisation!"]
    corpus(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    files = token_files.write_tokens(docs, f"{scratch}/tokens", token_files.installed_definition(), end_id=2)
    want = {r.doc_id: r.n_tokens for r in token_files.read_tokens(files).select("doc_id", "n_tokens").collect()}
    assert {r.doc_id: r.n_tokens for r in packed_batches(spark, scratch).collect()} == want
    assert want[len(ODD_TEXTS)] > 2
