"""Targets against step-by-step sharing, and mixes near them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from careflow.llm import mixing
from careflow.llm.queries import source_mixture
from tests.llm.rows import ODD_TEXTS, corpus


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cap, and share the excess again until none is above."""
    sources = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    capped, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in sources if s not in capped]
        left, w = total - sum(capped.values()), sum(weight[s] for s in rest)
        share = {s: left * weight[s] / w for s in rest}
        above = [s for s in rest if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


def test_mix_meets_its_targets(spark, sf001):
    rows = source_mixture(spark, sf001).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert r.taken <= 3 * r["size"]
        source = texts[r.doc_id].source
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    assert len(rows) == len(texts)
    for source, target in plain_targets(sizes).items():
        assert abs(targets[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= 0.05 * target
    assert rows and sorted(rows) == sorted(source_mixture(spark, sf001).collect())


def test_ceilings_share_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 3, None: 40, "\U0001f600": 7, "￿": 900}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(totals, (5.0, 2.0, 1.0), 3.0).collect()}
    assert got.keys() == sizes.keys()
    for source, target in plain_targets(sizes).items():
        assert abs(got[source] - target) < 1e-9 * max(1, target)


def test_odd_rows(spark):
    docs = corpus(spark, ODD_TEXTS * 3)
    plan = defaultdict(int, {r.doc_id: r.copies for r in mixing.mixture(docs).collect()})
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {i: n for i, n in plan.items() if n}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
