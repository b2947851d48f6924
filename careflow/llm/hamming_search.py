"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and an index lists the codes by the value of
each segment. Codes at most d bits apart agree in some segment up to a share
of d, so a query looks up its own segment values first, then those one bit
away, and so on. Every segment finished at a radius covers one bit more of the
whole distance, so a query goes on in just as many segments as its k-th
neighbour so far still needs, and then stops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.tables import stored

BITS = 64


def binary_codes(vectors: DataFrame, id_col: str, vector_col: str, seed: int = 0) -> DataFrame:
    """(id, code): on which side of 64 random hyperplanes each vector lies.

    NULL vectors have no code and are left out. NaN and missing trailing
    elements count as zero.
    """
    known = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("v")).where("v is not null")
    width = known.agg(F.max(F.size("v"))).first()[0] or 0
    planes = np.random.default_rng(seed).standard_normal((width, BITS)).astype(np.float32)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["v"]
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            row = np.repeat(np.arange(len(lists)), np.diff(ends))
            dense = np.zeros((len(lists), width), np.float32)
            dense[row, np.arange(ends[-1]) - ends[:-1][row]] = np.nan_to_num(
                lists.flatten().to_numpy(zero_copy_only=False), posinf=0, neginf=0
            )
            packed = np.packbits(dense @ planes > 0, axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(packed)], ["id", "code"])

    kind = known.schema["id"].dataType.simpleString()
    return known.mapInArrow(sides, f"id {kind}, code long")


def segments(code: Column, widths: list[int]) -> Column:
    """The code's segments as (segment, width, value)."""
    starts = np.cumsum([0, *widths[:-1]]).tolist()
    return F.array(
        *(
            F.struct(
                F.lit(n).alias("segment"),
                F.lit(w).alias("width"),
                F.shiftrightunsigned(code, s).bitwiseAND(F.lit((1 << w) - 1)).alias("value"),
            )
            for n, (s, w) in enumerate(zip(starts, widths))
        )
    )


def nearest(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each query: query_id, rank, id, distance.

    Both tables have id and code. A query doesn't find its own id; equal
    distances go by the smaller id. All neighbours are exact. Rows with equal
    codes are searched once, and as only the smallest ``k`` + 1 ids of a code
    can be among the nearest, a code that many rows share stays small.
    """
    by_code = Window.partitionBy("code").orderBy("id")
    ranked = codes.distinct().withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1)
    listed = stored(ranked.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-codes")
    # A segment has no more values than there are codes: wider ones would mostly be looked up in vain.
    n = math.ceil(BITS / min(BITS, max(8.0, math.log2(max(2, listed.count())))))
    widths = [BITS // n + (i < BITS % n) for i in range(n)]
    index = stored(
        listed.select("code", "ids", F.explode(segments(F.col("code"), widths)).alias("s")).select("code", "ids", "s.segment", "s.value"),
        "segment-index",
    )
    asked = queries.select(F.col("code").alias("query")).distinct()
    probes = asked.select("query", F.explode(segments(F.col("query"), widths)).alias("s")).select(
        "query", "s.*", F.lit(0).alias("next"), F.lit(BITS).alias("reach")
    )
    best = None
    for radius in count():
        probes = stored(probes, "probes")
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        p, i = probes.alias("p"), index.alias("i")
        # Codes beyond the neighbours found so far leave inside the join.
        near = (F.col("p.segment") == F.col("i.segment")) & (F.col("p.value") == F.col("i.value")) & (distance <= F.col("reach"))
        hits = p.join(i, near).select("query", distance.alias("distance"), "ids")
        found = hits.distinct().select("query", "distance", F.explode("ids").alias("id"))
        if best is not None:
            found = found.union(best.select(found.columns)).distinct()
        order = Window.partitionBy("query").orderBy("distance", "id")
        best = stored(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1), "nearest-so-far")
        # Every code closer than this differs by at most radius in some segment.
        covered = len(widths) * (radius + 1) - 1
        last = best.where(F.col("n") == k + 1).select("query", F.col("distance").alias("reach"))
        # The next radius flips one more bit, beyond those already flipped.
        probes = (
            probes.drop("reach")
            .join(last, "query", "left")
            .withColumn("reach", F.coalesce("reach", F.lit(BITS)))
            .where((F.col("next") < F.col("width")) & (F.col("segment") < F.col("reach") - covered))
            .select("query", "segment", "width", "value", "reach", F.explode(F.sequence("next", F.col("width") - 1)).alias("bit"))
            .select(
                "query",
                "segment",
                "width",
                F.col("value").bitwiseXOR(F.expr("shiftleft(1L, bit)")).alias("value"),
                (F.col("bit") + 1).alias("next"),
                "reach",
            )
        )
        if probes.isEmpty():
            break
    q, b = queries.select("id", "code").alias("q"), best.alias("b")
    final = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        q.join(b, (F.col("q.code") == F.col("b.query")) & ~F.col("q.id").eqNullSafe(F.col("b.id")))
        .select(F.col("q.id").alias("query_id"), F.col("b.id").alias("id"), "distance")
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )
