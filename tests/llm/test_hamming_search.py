"""Neighbours against a comparison with every code."""

from __future__ import annotations

import random

from careflow.llm import hamming_search
from careflow.llm.queries import nearest_embeddings


def plain_nearest(codes, query, k):
    own, code = query
    others = sorted(((code ^ c) & (1 << 64) - 1).bit_count() * (1 << 40) + i for i, c in set(codes) if i != own)
    return [(d % (1 << 40), d >> 40) for d in others[:k]]


def check(spark, codes, queries, k):
    schema = "id long, code long"
    rows = hamming_search.nearest(spark.createDataFrame(codes, schema), spark.createDataFrame(queries, schema), k)
    got = {}
    for r in rows.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.distance))
        assert r.rank == len(got[r.query_id])
    assert got == {q[0]: near for q in queries if (near := plain_nearest(codes, q, k))}


def test_equals_full_comparison(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) - (1 << 63) for _ in range(12)]
    codes = [(i, rng.choice(centres) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))) for i in range(400)]
    codes += [(1000 + i, centres[0]) for i in range(60)] + [(2000, rng.getrandbits(63)), (2000, centres[1])]
    check(spark, codes, [codes[0], codes[410], codes[459], codes[-2]], 5)


def test_fewer_rows_than_asked(spark):
    check(spark, [(1, 5), (2, -5), (3, 5)], [(1, 5), (2, -5)], 4)
    check(spark, [(1, 5)], [(1, 5)], 4)


def test_embeddings(spark, sf001):
    rows = nearest_embeddings(spark, sf001).collect()
    ids = [r.vec_id for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted({r.query_id for r in rows}) == sorted(i for i in ids if i % 100 == 0)
    assert len(rows) == 10 * len({r.query_id for r in rows})


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [float("nan"), 2.0, None]), (5, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec long, v array<float>")
    codes = {r.id: r.code for r in hamming_search.binary_codes(vectors, "vec", "v").collect()}
    assert codes.keys() == {1, 3, 4, 5} and codes[1] == codes[5] != codes[4]
    assert hamming_search.binary_codes(vectors.limit(0), "vec", "v").count() == 0
