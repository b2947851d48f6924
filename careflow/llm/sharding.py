"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of cells. A document
hashes to a cell and goes to the first shard clockwise that still has room.
With the bound at the mean, shards end at most one document apart; documents
whose own shard has room never move when the others change.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring(n_shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    return sorted((zlib.crc32(f"{s}/{v}".encode()) % CELLS, s) for s in range(n_shards) for v in range(points))


def place(counts: Mapping[int, int], n_shards: int, points: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each cell go: (cell, first, end, shard, slot).

    The cell's documents number ``first`` to ``end`` - 1 take the shard's
    slots from ``slot`` on. First every cell fills its own shard; what finds
    no room asks the next shard clockwise, and so on. The work depends on the
    number of cells and shards, not on the documents.
    """
    nodes, total = ring(n_shards, points), sum(counts.values())
    room = [int(total // n_shards * (1 + slack)) + (s < total % n_shards) for s in range(n_shards)]
    slot, at, waiting, placed = [0] * n_shards, 0, [], []
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        waiting.append((cell, 0, at % len(nodes)))
    while waiting:
        overflow = []
        for cell, first, node in waiting:
            shard = nodes[node][1]
            fits = min(counts[cell] - first, room[shard] - slot[shard])
            if fits:
                placed.append((cell, first, first + fits, shard, slot[shard]))
                slot[shard] += fits
            if first + fits < counts[cell]:
                overflow.append((cell, first + fits, (node + 1) % len(nodes)))
        waiting = overflow
    return placed


def shards(docs: DataFrame, n_shards: int, points: int = 128, slack: float = 0.0) -> DataFrame:
    """Each document with its shard and its slot there, gapless from 0.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard
    and slot. A NULL text has no bytes. Rows with equal doc_id share a cell
    and are ordered by their text's checksum; equal rows are interchangeable.
    ``slack`` lets shards exceed the mean by that fraction, so that fewer
    documents leave their own shard. Only counts per cell (a fixed number)
    come to the driver.
    """
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["count"] for r in docs.groupBy(cell.alias("cell")).count().collect()}
    plan = spark.createDataFrame(
        place(counts, n_shards, points, slack), "cell int, first long, end long, shard int, slot long"
    )
    raw = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    keyed = docs.select(
        cell.alias("cell"),
        "doc_id",
        (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "text_crc32", "size")
    ranked = keyed.withColumn("n", F.row_number().over(order) - 1)
    # One row per cell and a few more for cells that span shards.
    d, p = ranked.alias("d"), F.broadcast(plan).alias("p")
    return d.join(
        p, (F.col("d.cell") == F.col("p.cell")) & (F.col("n") >= F.col("first")) & (F.col("n") < F.col("end"))
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("n") - F.col("first")).alias("slot"))
