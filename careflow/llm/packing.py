"""Packing documents into padded batches with optimal length buckets.

A batch pads its documents to the bucket's length. Dynamic programming over
the histogram of all lengths picks the bucket boundaries with the least
padding; batches of a fixed token budget then form inside each bucket.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.tables import stored


def bucket_bounds(histogram: list[tuple[int, int]], n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least padding.

    ``histogram`` lists (length, documents). The cost of a bucket is its
    bound times its documents, so the best last bucket for each prefix is the
    lowest of a family of lines. The lines come by falling slope and are
    asked at rising lengths, which keeps each layer linear in the lengths.
    """
    histogram = sorted((n, c) for n, c in histogram if c)
    lengths, before = [n for n, _ in histogram], [0]
    for _, c in histogram:
        before.append(before[-1] + c)
    cost = [0] + [before[-1] * lengths[-1] + 1 if lengths else 0] * len(lengths)
    cuts = []
    for _ in range(min(n_buckets, len(lengths))):
        lines: deque[tuple[int, int, int]] = deque()  # slope, intercept, index
        new, cut = [0], [0]
        for j, length in enumerate(lengths):
            slope, at = -before[j], cost[j]
            while len(lines) > 1 and (at - lines[-2][1]) * (lines[-2][0] - lines[-1][0]) <= (
                lines[-1][1] - lines[-2][1]
            ) * (lines[-2][0] - slope):
                lines.pop()
            lines.append((slope, at, j))
            while len(lines) > 1 and lines[1][0] * length + lines[1][1] <= lines[0][0] * length + lines[0][1]:
                lines.popleft()
            new.append(before[j + 1] * length + lines[0][0] * length + lines[0][1])
            cut.append(lines[0][2])
        cost = new
        cuts.append(cut)
    bounds, end = [], len(lengths)
    for cut in reversed(cuts):
        if end:
            bounds.append(lengths[end - 1])
            end = cut[end]
    return sorted(bounds)


def packed(
    sized: DataFrame, n_buckets: int = 16, token_budget: int = 65_536, multiple: int = 8, chunk_rows: int = 65_536
) -> DataFrame:
    """Assigns every document to a length bucket and a batch.

    ``sized`` has doc_id and n_tokens (NULL counts as 0). Lengths are padded
    to a multiple of ``multiple`` (at least one), as hardware wants them.
    Returns doc_id, n_tokens, bucket (its padded length), batch (numbered
    from 0 in each bucket), row (place in the batch) and padding. A batch
    holds as many documents as fit ``token_budget`` at the bucket's length;
    a document longer than the budget is a batch of its own. Only each
    bucket's last batch can be short.
    """
    # Lengths may be costly to count and are looked at several times.
    sized = stored(sized.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    tokens = F.col("n_tokens")
    units = F.greatest(F.lit(1), F.ceil(tokens / multiple)).cast("long")
    histogram = [(r["units"], r["count"]) for r in sized.groupBy(units.alias("units")).count().collect()]
    bounds = bucket_bounds(histogram, n_buckets)
    # One chunk per so many documents of the largest bucket spreads the
    # numbering, however many documents have the same length.
    largest = max((sum(c for n, c in histogram if a < n <= b) for a, b in zip([0, *bounds], bounds)), default=0)
    chunks = max(1, -(-largest // chunk_rows))
    edges = F.array(*(F.lit(b) for b in bounds)) if bounds else F.array(F.lit(1))
    placed = sized.select(
        "doc_id",
        "n_tokens",
        (F.get(F.filter(edges, lambda b: b >= units), F.lit(0)) * multiple).cast("long").alias("bucket"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(chunks)).alias("chunk"),
    )
    counts = placed.groupBy("bucket", "chunk").agg(F.count("*").alias("rows"))
    offsets = counts.select(
        "bucket",
        "chunk",
        (F.sum("rows").over(Window.partitionBy("bucket").orderBy("chunk")) - F.col("rows")).alias("before"),
    )
    numbered = placed.withColumn(
        "n", F.row_number().over(Window.partitionBy("bucket", "chunk").orderBy(F.xxhash64("doc_id"), "doc_id", "n_tokens")) - 1
    )
    capacity = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket"))).cast("long")
    at = F.col("before") + F.col("n")
    return numbered.join(offsets, ["bucket", "chunk"]).select(
        "doc_id",
        "n_tokens",
        "bucket",
        F.floor(at / capacity).cast("long").alias("batch"),
        (at % capacity).cast("int").alias("row"),
        (F.col("bucket") - F.col("n_tokens")).alias("padding"),
    )
