"""Mines hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors. Candidates lie in blocks, each
with a cover tree. One more component gives all candidates of a block the same
norm, so that the nearest are those with the highest inner product. A node
covers its rows within a radius, which bounds their scores from both sides.
Anchors go down the tree together, best bound first, and leave nodes whose
scores lie outside their windows or below what they have found. The rows
reached are scored exactly, many at a time. Rows that all lie far from one
another have no close groups, so a node lists them instead of splitting them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.tables import stored

NOTHING = -math.inf
NO_ID = np.iinfo(np.int64).max
# Anchors that go down a tree together.
TOGETHER = 256
# Rows of a node scored at once: few at first, as nothing is ruled out before some are found.
FIRST, MOST = 64, 4096
# Numbers in the vectors of a block.
BLOCK_NUMBERS = 1 << 21
# Whole numbers below this are exact in single precision.
EXACT = 2.0**24


class CoverTree:
    """Rows under centres that are rows themselves; each level halves the radius.

    A node is (centres, radii, children): arrays of row numbers and of their
    covering radii, and for each centre its node, or None if it stands for
    itself alone. Nodes of up to ``leaf`` rows list them all, and so do nodes
    whose groups would hold fewer rows than that on average.
    """

    def __init__(self, vectors: np.ndarray, leaf: int = 512):
        self.vectors, self.leaf = vectors, leaf
        norms = (vectors**2).sum(axis=1)
        self.norm = norms.max(initial=0.0)
        self.points = np.column_stack([vectors, np.sqrt(self.norm - norms)])
        rows = np.arange(len(vectors))
        self.root = self._node(rows, self._distances(rows, 0) if len(rows) else rows)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        squares = 2 * (self.norm - self.points[rows] @ self.points[centre])
        # Different rows of whole numbers are at least one apart; less is rounding.
        return np.sqrt(np.where(squares < 0.5, 0, squares))

    def _node(self, rows: np.ndarray, distances: np.ndarray) -> tuple:
        if len(rows) <= self.leaf or not distances.any():
            return rows, np.zeros(len(rows)), [None] * len(rows)
        every, within, centres, radii, groups = rows, distances.max() / 2, [], [], []
        while len(rows):
            if (len(centres) - 2) * self.leaf > len(every):
                return every, np.zeros(len(every)), [None] * len(every)
            # The first centre is that of the node above, the next ones are farthest from it.
            centre = rows[distances.argmin() if not centres else distances.argmax()]
            apart = self._distances(rows, centre)
            near = apart <= within
            centres.append(centre)
            radii.append(apart[near].max())
            groups.append((rows[near], apart[near]))
            rows, distances = rows[~near], distances[~near]
        children = [self._node(*group) if len(group[0]) > 1 else None for group in groups]
        return np.array(centres), np.array(radii), children

    def best(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, ids: np.ndarray, allowed
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows with low <= score <= high for each query.

        ``low`` and ``high`` have one value for each query, or one column for
        each of its windows; the results have one more dimension, of size ``k``.
        Higher scores come first, ties by smaller id; missing ones have the score
        ``NOTHING``. ``allowed(queries, rows)`` tells which pairs count.
        """
        shape, low, high = (*low.shape, k), low.reshape(len(queries), -1), high.reshape(len(queries), -1)
        scores, found = np.full((*low.shape, k), NOTHING), np.full((*low.shape, k), NO_ID)
        lengths, greatest = (queries**2).sum(axis=1), high.max(axis=1, initial=NOTHING)
        single = math.sqrt(lengths.max(initial=0) * self.norm) < EXACT and max(lengths.max(initial=0), self.norm) < EXACT**2
        kind = np.float32 if single else np.float64
        asking, vectors = queries.astype(kind), self.vectors.astype(kind)

        def least(asked: np.ndarray) -> np.ndarray:
            """The lowest score that could still count in any window."""
            return np.maximum(scores[asked, :, -1], low[asked]).min(axis=1)

        heap, order = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), math.inf), self.root)], 1
        while heap:
            _, _, asked, bound, (rows, radii, children) = heapq.heappop(heap)
            asked = asked[bound >= least(asked)]
            if not len(asked) or not len(rows):
                continue
            alone = np.array([c is None for c in children])
            among, start, size = rows[alone], 0, FIRST
            while start < len(among):
                part = among[start : start + size]
                products = asking[asked] @ vectors[part].T
                # Rounded to single precision, a bound may only become wider.
                bottom = np.nextafter(least(asked).astype(kind), kind(NOTHING))
                query, column = divmod(np.flatnonzero((products >= bottom[:, None]) & allowed(asked, part)), len(part))
                score, query, row = products[query, column].astype(np.float64), asked[query], part[column]
                self._take(scores, found, low, high, query, score, ids[row])
                start, size = start + size, min(2 * size, MOST)
            if alone.all():
                continue
            split = np.flatnonzero(~alone)
            products = queries[asked] @ self.vectors[rows[split]].T
            apart = np.sqrt(np.maximum(lengths[asked, None] + self.norm - 2 * products, 0))
            lowest = least(asked)
            for i, away in zip(split, apart.T):
                # Half a unit covers rounding, as scores are whole numbers.
                top, bottom = (
                    (lengths[asked] + self.norm - d**2) / 2 for d in (np.maximum(away - radii[i], 0), away + radii[i])
                )
                top, bottom = top + 0.5, bottom - 0.5
                meets = (top >= lowest) & (bottom <= greatest[asked])
                if meets.any():
                    heapq.heappush(heap, (-top[meets].max(), order, asked[meets], top[meets], children[i]))
                    order += 1
        return scores.reshape(shape), found.reshape(shape)

    @staticmethod
    def _take(scores, found, low, high, query, score, name) -> None:
        """Keeps in each window the best of what was found before and what is new."""
        k = scores.shape[2]
        for window in range(scores.shape[1]):
            fits = (score >= np.maximum(scores[query, window, -1], low[query, window])) & (score <= high[query, window])
            if not fits.any():
                continue
            changed = np.unique(query[fits])
            owner = np.concatenate([np.repeat(changed, k), query[fits]])
            value = np.concatenate([scores[changed, window].ravel(), score[fits]])
            names = np.concatenate([found[changed, window].ravel(), name[fits]])
            first = np.lexsort((names, -value, owner))
            place = np.arange(len(first)) - np.searchsorted(owner[first], owner[first])
            first, place = first[place < k], place[place < k]
            scores[owner[first], window, place], found[owner[first], window, place] = value[first], names[first]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(vectors.combine_chunks().flatten(), np.float64).reshape(-1, width)


def _search(anchors: DataFrame, rows: DataFrame, k: int, width: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows in each window of an anchor: anchor_id, turn, id, score and rank.

    anchors: anchor_id, label, vector and windows, an array of (turn, low,
    high); rows: id, label, vector. Every block of anchors meets every block of
    rows, whose tree is built for that.
    """
    n_anchors, n_rows = blocks

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        if same_label:
            labels = pc.unique(left["label"])
            pairs = [tuple(t.filter(pc.equal(t["label"], label)) for t in (left, right)) for label in labels]
        else:
            pairs = [(left, right)]
        return pa.concat_tables([schema.empty_table(), *(table for pair in pairs for table in compare(*pair))])

    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        ids, labels = (right[c].to_numpy() for c in ("id", "label"))
        tree = CoverTree(_matrix(right["vector"], width))
        for start in range(0, len(left), TOGETHER):
            part = left.slice(start, TOGETHER)
            asking, wanted = (part[c].to_numpy() for c in ("anchor_id", "label"))
            windows = part["windows"].combine_chunks()
            owner, flat = pc.list_parent_indices(windows).to_numpy(), windows.flatten()
            turn, place = flat.field("turn").to_numpy(), np.arange(len(owner)) - np.searchsorted(owner, owner)
            turns = np.zeros((len(part), place.max(initial=0) + 1), np.int32)
            low, high = np.full(turns.shape, math.inf), np.full(turns.shape, -math.inf)
            turns[owner, place] = turn
            low[owner, place], high[owner, place] = flat.field("low").to_numpy(), flat.field("high").to_numpy()

            def allowed(asked: np.ndarray, among: np.ndarray) -> np.ndarray:
                return asking[asked, None] != ids[among] if same_label else wanted[asked, None] != labels[among]

            scores, found = tree.best(_matrix(part["vector"], width), low, high, k, ids, allowed)
            best = np.nonzero(scores > NOTHING)
            columns = asking[best[0]], turns[best[:2]], found[best], scores[best].astype(np.int64)
            yield pa.table(list(columns), schema=schema)

    schema = pa.schema([("anchor_id", pa.int64()), ("turn", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def block(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    left = anchors.withColumn("part", block("anchor_id", n_anchors)).withColumn("block", every(n_rows))
    right = rows.withColumn("block", block("id", n_rows)).withColumn("part", every(n_anchors))
    pairs = left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
    found = pairs.applyInArrow(search, "anchor_id long, turn int, id long, score long")
    best = Window.partitionBy("anchor_id", "turn").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector, its components times ``scale`` as whole numbers, rounded down.

    Rows without vec_id, label or vector, or with a component that is no
    finite number, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    block_rows: int | None = None,
) -> DataFrame:
    """For each anchor and positive, the best negatives that score within ``percent`` of the positive.

    ``rows`` has vec_id (unique), label and vector (whole numbers), as from
    ``whole_vectors``; ``anchors`` says which rows are anchors. The positives of
    an anchor are the best other rows of its label. Returned are anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score. Ties go
    to the smaller id. Shorter vectors are filled up with zeros. Scores must
    stay below 2**53. A positive with a negative score has no negatives.

    Of rows with equal vector and label only the smallest ids can be among the
    best, so no more of them are searched. Each block of anchors is compared
    with each block of ``block_rows`` rows, by default as many as hold
    ``BLOCK_NUMBERS`` numbers: rows are sent once for each block of the others.
    """
    width, = rows.agg(F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)
    rows = stored(rows.select(F.col("vec_id").alias("id"), "label", filled.alias("vector"), anchors.alias("anchor")), "vectors")
    alike = Window.partitionBy("label", "vector").orderBy("id")
    most = max(positives + 1, negatives)
    searched = stored(
        rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= most).select("id", "label", "vector"),
        "distinct-vectors",
    )
    asking = rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    block_rows = block_rows or max(1, BLOCK_NUMBERS // width)
    blocks = tuple(max(1, math.ceil(n / block_rows)) for n in (asking.count(), searched.count()))

    anything = F.array(F.struct(F.lit(0).alias("turn"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    found = _search(asking.withColumn("windows", anything), searched, positives, width, True, blocks)
    near = stored(
        found.select(
            "anchor_id", F.col("rank").alias("turn"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    least, most = (F.col("positive_score") * p / 100 for p in percent)
    window = F.struct("turn", F.ceil(least).cast("double").alias("low"), F.floor(most).cast("double").alias("high"))
    windows = near.select("anchor_id", window.alias("window")).where("window.low <= window.high")
    windows = windows.groupBy("anchor_id").agg(F.collect_list("window").alias("windows"))
    found = _search(asking.join(windows, "anchor_id"), searched, negatives, width, False, blocks)
    return found.join(near, ["anchor_id", "turn"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
