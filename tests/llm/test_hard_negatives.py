"""Hard negatives equal those of a search through all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.llm.hard_negatives import NOTHING, CoverTree, hard_negatives, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, vector string, copy int"


def searched(rows, anchor, positives=5, negatives=3):
    """(anchor, positive, rank, negative, their scores) from all pairs."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = set()
    for a, (label, v) in whole.items():
        if anchor(a):
            scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
            for top, p, _ in [s for s in scores if s[2] == label][:positives]:
                fit = [s for s in scores if s[2] != label and 50 * -top <= 100 * -s[0] <= 95 * -top][:negatives]
                found |= {(a, p, rank, i, -top, -score) for rank, (score, i, _) in enumerate(fit, 1)}
    return found


def clustered(n, seed=3):
    """Made-up vectors around a few centres, many of them repeated, and one of each label far out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) / 4).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(n)]
    rows += [(n + i, rows[1][1], i % 2) for i in range(n // 2)]
    return rows + [(2 * n, [9.0] * 6, 0), (2 * n + 1, [0.0] * 6, 1), (-5, [-0.25] * 6, 2)]


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_equals_search_through_all_pairs(spark, block_rows):
    rows = clustered(200)
    df = spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA)
    found = hard_negatives(whole_vectors(df), F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    assert {tuple(r) for r in found} == searched(rows, lambda i: i % 10 == 0)
    assert len(found) == len(set(found)) > 100


def test_tree_covers_its_rows():
    rng = np.random.default_rng(1)
    points = np.vstack([np.floor(rng.normal(size=(500, 5)) * 50), np.full((200, 5), 7.0)])
    tree = CoverTree(points, leaf=8)

    def below(node, centre=None, radius=math.inf):
        centres, radii, children = node
        rows = []
        for c, r, child in zip(centres, radii, children):
            rows += [c] if child is None else below(child, c, r)
        if centre is not None:
            assert np.linalg.norm(tree.points[rows] - tree.points[centre], axis=1).max() <= radius + 1e-6
        return rows

    assert sorted(below(tree.root)) == list(range(700))
    scores, found = tree.best(points[:3], *np.array([[-1e9] * 3, [1e9] * 3]), 4, np.arange(700), lambda q, r: np.ones((len(q), len(r)), bool))
    assert (scores == -np.sort(-(points[:3] @ points.T), axis=1)[:, :4]).all()
    scores, _ = tree.best(points[:3], *np.array([[1e8] * 3, [1e9] * 3]), 4, np.arange(700), lambda q, r: np.ones((len(q), len(r)), bool))
    assert (scores == NOTHING).all()


def test_rows_far_apart_stay_in_one_node():
    """Without close groups a node lists its rows, and one pass serves several windows."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 64))
    points = np.floor(points / np.linalg.norm(points, axis=1)[:, None] * 256)
    tree = CoverTree(points)
    assert all(child is None for child in tree.root[2])
    products, ids = points[:50] @ points.T, np.arange(3000)
    high = np.column_stack([np.full(50, 2e4), np.full(50, 9e3)])
    scores, found = tree.best(points[:50], high / 2, high, 3, ids, lambda q, r: q[:, None] != r)
    for query in range(50):
        for window, most in enumerate(high[query]):
            fits = (products[query] >= most / 2) & (products[query] <= most) & (ids != query)
            best = np.lexsort((ids, -np.where(fits, products[query], NOTHING)))[:3]
            assert found[query, window].tolist() == best.tolist()
            assert scores[query, window].tolist() == products[query, best].tolist()


def test_odd_rows(spark):
    """Unusable rows take no part, short vectors are filled up, an empty table gives no rows."""
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.75], 2), (3, [], 2), (4, None, 1), (None, [1.0], 1), (5, [1.0], None),
        (6, [nan], 1), (7, [inf], 2), (8, [None], 1),
    ]
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in hard_negatives(whole_vectors(df), F.lit(True)).collect()) == [
        (0, 1, 1, 2, 65536, 49152), (1, 0, 1, 2, 65536, 49152), (3, 2, 1, 0, 0, 0), (3, 2, 2, 1, 0, 0)
    ]
    assert hard_negatives(whole_vectors(df.limit(0)), F.lit(True)).collect() == []
