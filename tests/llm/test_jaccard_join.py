"""Groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.llm import jaccard_join
from careflow.llm.queries import similar_documents
from tests.llm.rows import ODD_TEXTS, corpus


def plain_set(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(upper, upper.lower())))
    return {tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set()


def plain_groups(texts):
    """doc_id -> (size of its set, smallest id of its group)."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    postings, parent = {}, {i: i for i in texts}
    for i, s in sets.items():
        for x in s:
            postings.setdefault(x, []).append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in {p for ids in postings.values() for p in combinations(sorted(ids), 2)}:
        if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_groups_equal_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark, sf001).collect()}
    want = plain_groups(texts)
    assert got == want
    assert sum(i != c for i, (_, c) in want.items()) > 20


def variants(seed):
    """Made-up texts around a few originals, at all distances near the limit."""
    rng = random.Random(seed)
    texts = list(ODD_TEXTS)
    for k in range(4):
        original = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(30):
            words = original[:]
            for _ in range(rng.randrange(0, 1 + len(words) // 15)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else "\n".join(words))
    return texts + ["a b", "A  b", "b a"]


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_odd_rows_and_blocks(spark, block_rows):
    texts = variants(block_rows)
    docs = corpus(spark, texts)
    want = plain_groups(dict(enumerate(texts)))
    got = jaccard_join.similar_groups(docs, block_rows=block_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    kept = jaccard_join.without_copies(docs.withColumn("copy", F.lit("x")))
    assert kept.columns == [*docs.columns, "copy"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, copies without ids, and a clean text that shares its id with a copy."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (None, a), (2, a + " more"), (2, b), (None, c), (None, c + " more"), (None, c), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text[:1]) for r in jaccard_join.without_copies(docs).collect())
    assert kept == [(0, "c"), (1, "a"), (2, "b"), (3, ""), (3, "")]


def test_region_links_need_no_order():
    rng = np.random.default_rng(3)
    for _ in range(50):
        base = rng.integers(0, 1 << 40, 60)
        sets = [np.unique(np.where(rng.random(60) < rng.random() * 0.15, rng.integers(0, 1 << 40, 60), base)).astype(np.uint64) for _ in range(12)]
        linked = {(i, j) for i, j in combinations(range(12), 2) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}
        want = np.arange(12)
        for _ in range(12):
            for i, j in linked:
                want[i] = want[j] = min(want[i], want[j])
        assert jaccard_join.link_region(sets, 85).tolist() == want.tolist()
