"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so a pivot document's distances bound those of
all others. Two facts shape the join:

* Unrelated texts are all at distance one from each other, whatever the
  pivot. Regions are therefore drawn by anchors: of its shingles in one
  global order a document shows the first few, enough that any document
  close enough shares one. Each anchor belongs to its smallest document, the
  pivot, and a document lies in the region of every pivot it shares an
  anchor with. Boundary documents are so replicated into all regions where a
  partner may be. It leaves those that hold so few of its anchors that any
  partner must share others.
* Within a region distances do tell documents apart. The join takes one
  pivot after the other, links what is close, and leaves out every pair that
  the triangle inequality or an existing link already decides.

Regions too large for one task are joined block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.arrow_words import small_slices
from careflow.llm.tables import stored
from careflow.operators.graph import connected_components

# Distances to this many pivots are kept for the triangle inequality.
REMEMBERED = 8


# Close documents share one anchor and one more for every so many shingles.
SHINGLES_PER_SPARE = 16


def shingle_sets(texts: pa.Array, width: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit numbers.

    Words end at ASCII white space and A to Z are lowered. A text of fewer
    than ``width`` words is one shingle; without words it has none. Shingles
    in the sorted array ``common`` come after all others.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = split.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[numbers] if len(numbers) else numbers > 0
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = hashes[numbers[real]]
    mixed = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        mixed = _mix(mixed ^ words[k : len(words) - width + 1 + k])
    mixed = _order(mixed, common)
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= width:
            yield np.unique(mixed[start : end - width + 1])
        elif end > start:
            short = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                short = _mix(short ^ word)
            yield _order(short, common)
        else:
            yield mixed[:0]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number (the finaliser of splitmix64)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _order(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """63-bit numbers, with the top bit set for common shingles."""
    low = shingles >> np.uint64(1)
    if not len(common):
        return low
    at = np.minimum(np.searchsorted(common, low), len(common) - 1)
    return low | ((common[at] == low).astype(np.uint64) << np.uint64(63))


def common_shingles(docs: DataFrame, width: int, least: int = 3, most: int = 1 << 20) -> np.ndarray:
    """The most frequent shingles of the corpus, sorted.

    Every task counts all of its documents' shingles and passes on those in at
    least ``least`` of its documents. They only order the anchors: the result
    of the join is the same for any list, but rare anchors make small regions.
    """
    nothing = np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_slices(batch, "text"):
                shingles, n = np.unique(np.concatenate(list(shingle_sets(piece["text"], width, nothing))), return_counts=True)
                often = n >= least
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["s", "n"])

    found = docs.select("text").mapInArrow(count, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "s").limit(most).select("s").toArrow()
    return np.sort(top["s"].to_numpy()).astype(np.uint64)


def anchored(docs: DataFrame, width: int, percent: int, common) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and anchors of each document."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_slices(batch, "text"):
                sets = list(shingle_sets(piece["text"], width, common.value))
                # With at least percent of both sets in common, 1 + spare shingles lie among these.
                shown = [s[: len(s) - -(-percent * len(s) // 100) + 1 + len(s) // SHINGLES_PER_SPARE].view(np.int64) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in shown])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(shown))),
                    ],
                    ["doc_id", "n_shingles", "set_key", "anchors"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        show, f"doc_id {kind}, n_shingles long, set_key binary, anchors array<long>"
    )


def link_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first member of its component within the region.

    Every pair in different components is compared, unless a pivot shows that
    it can't be close: distances to a pivot differ by at most the distance of
    the two. Overlaps come from the region's own inverted index.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    component, far = np.arange(n), 1 - percent / 100 + 1e-9
    pivots: list[np.ndarray] = []
    for i in range(n - 1):
        rest = component[i + 1 :] != component[i]
        smaller, larger = np.minimum(size[i], size[i + 1 :]), np.maximum(size[i], size[i + 1 :])
        rest &= 100 * smaller >= percent * larger
        for distance in pivots:
            rest &= np.abs(distance[i + 1 :] - distance[i]) <= far
        if not rest.any():
            continue
        left, right = np.searchsorted(flat, sets[i], "left"), np.searchsorted(flat, sets[i], "right")
        count = right - left
        at = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=n)
        union = size[i] + size - shared
        if len(pivots) < REMEMBERED:
            pivots.append(1 - shared / union)
        for j in np.flatnonzero(rest & (100 * shared >= percent * union)[i + 1 :]) + i + 1:
            if component[j] != component[i]:
                low, high = sorted((component[i], component[j]))
                component[component == high] = low
    return component


def region_links(members: DataFrame, width: int, percent: int, common) -> DataFrame:
    """(src, dst) edges that connect the components of every region.

    ``members`` has region, block, doc_id and text, sorted so that each
    region's block stands together in one partition.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def done():
            component = link_region(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            linked = np.flatnonzero(component != np.arange(len(sets)))
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in linked], id_type), pa.array([ids[component[i]] for i in linked], id_type)],
                ["src", "dst"],
            )

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for piece in small_slices(batch, "text"):
                keys = zip(piece["region"].to_pylist(), piece["block"].to_pylist(), piece["doc_id"].to_pylist())
                for (region, block, doc_id), own in zip(keys, shingle_sets(piece["text"], width, common.value)):
                    if (region, block) != key and ids:
                        yield done()
                        ids, sets = [], []
                    key = (region, block)
                    ids.append(doc_id)
                    sets.append(own)
        if ids:
            yield done()

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.mapInArrow(link, f"src {kind}, dst {kind}")


def similar_groups(docs: DataFrame, width: int = 4, percent: int = 85, block_rows: int = 2048) -> DataFrame:
    """Groups of documents linked by similarity, directly or through others.

    Documents link when their sets of ``width``-word shingles have at least
    ``percent`` percent of their union in common. Returns doc_id, n_shingles
    and component_id, the smallest doc_id of the group. Texts without words
    link with nothing; equal texts always link. doc_id should be unique; rows
    that repeat one are returned as often as they come.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs, width))
    shown = stored(anchored(docs, width, percent, common), "shingle-anchors")
    # Equal sets are joined through their smallest document.
    twins = shown.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"), F.min_by("anchors", "doc_id").alias("anchors")
    )
    posted = twins.select("first", "size", F.explode("anchors").alias("anchor"))
    by_anchor = Window.partitionBy("anchor")
    regions = (
        posted.withColumns({"region": F.min("first").over(by_anchor), "n": F.count("*").over(by_anchor)})
        .where("n > 1")
        .groupBy("region", F.col("first").alias("doc_id"), "size")
        .agg(F.count("*").alias("held"))
    )
    # Two partners may together leave regions with fewer anchors than they
    # share. The smaller partner has percent of the larger one's size at least.
    by_size = Window.partitionBy("doc_id").orderBy("held", "region").rowsBetween(Window.unboundedPreceding, 0)
    leaves = F.floor(F.floor(F.floor(F.col("size") * percent / 100) / SHINGLES_PER_SPARE) / 2)
    regions = stored(
        regions.withColumn("so_far", F.sum("held").over(by_size)).where(F.col("so_far") > leaves).select("region", "doc_id"),
        "regions",
    )
    blocks = regions.groupBy("region").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    # A region of several blocks is joined for every pair of them.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    several = F.array_except(pairs, F.array(own * F.col("blocks") + own))
    placed = regions.join(blocks, "region").select(
        "region", "doc_id", F.explode(F.when(F.col("blocks") > 2, several).otherwise(F.array(F.lit(0)))).alias("block")
    )
    # The list of members grows with the corpus, so it is never broadcast.
    members = (
        placed.hint("merge")
        .join(docs.select("doc_id", "text"), "doc_id")
        .select("region", "block", "doc_id", "text")
        .repartition("region", "block")
        .sortWithinPartitions("region", "block", "doc_id")
    )
    labels = connected_components(region_links(members, width, percent, common))
    firsts = twins.select("set_key", "first").join(labels, F.col("first") == F.col("vertex"), "left")
    named = firsts.select("set_key", F.coalesce("component", "first").alias("component"))
    return shown.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of similar ones, that of the smallest doc_id.

    A row without doc_id stands for its group only if no other row has one.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        copies = similar_groups(docs, **options).where("doc_id <> component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti")
    # Ids that are missing or repeat don't tell rows apart, so the rows are numbered.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("row")), "numbered-rows")
    groups = similar_groups(rows.select(F.col("n").alias("doc_id"), "row.text"), **options)
    named = groups.select(F.col("doc_id").alias("n"), "component_id").join(rows.select("n", "row.doc_id"), "n")
    first = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "n"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first.n")
    return rows.join(kept, "n", "left_semi").select("row.*")
