"""Connected components of the organisation graph.

Two organisations are linked when a clinician is listed with both. Instead
of pairing all organisations of a clinician, each organisation is linked to
the clinician's smallest organisation (a star), which keeps the same
components with one edge per (clinician, organisation).

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few joins and aggregations over the edge list, the number
of rounds grows with the logarithm of the graph size rather than its
diameter, and the result is a star per component centred on its smallest
vertex. Every round cuts lineage with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    both = _both_ways(edges)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.filter(F.col("dst") > F.col("src"))
        .join(m, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and every smaller neighbour of u to the smallest of them."""
    both = _both_ways(edges)
    smaller = both.filter(F.col("dst") <= F.col("src"))
    m = smaller.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    linked = smaller.join(m, "src")
    out = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select("src", F.col("m").alias("dst"))
    )
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges in any order: their number and two combined hashes."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.bit_xor(F.xxhash64("src", "dst")),
            F.bit_xor(F.xxhash64("dst", F.lit(1), "src")),
        ).first()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component) for every vertex that has an edge; the component is
    the smallest vertex of its connected component.

    ``edges`` has columns src and dst of one comparable type. Iterates until
    a large-star round changes nothing; fails rather than return a partial
    answer if ``max_rounds`` is exceeded.
    """
    shared_dir(edges.sparkSession)
    current = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    current = current.checkpoint()
    before = _fingerprint(current)
    for _ in range(max_rounds):
        large = _large_star(current).checkpoint()
        small = _small_star(large).checkpoint()
        after = _fingerprint(small)
        current = small
        if before == after == _fingerprint(large):
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    both = _both_ways(current)
    return both.groupBy(F.col("src").alias("vertex")).agg(
        F.least(F.min("dst"), F.col("src")).alias("component")
    )


def org_affiliation_components(pairs: DataFrame) -> DataFrame:
    """Organisation networks from distinct (NPI, org_pac_id) pairs.

    One row per organisation: component is the smallest org_pac_id of its
    network (text order) and size the number of organisations in it; an
    organisation with no links is its own network.
    """
    anchor = pairs.groupBy("NPI").agg(F.min("org_pac_id").alias("anchor"))
    edges = pairs.join(anchor, "NPI").select(
        F.col("org_pac_id").alias("src"), F.col("anchor").alias("dst")
    )
    labels = connected_components(edges)
    orgs = pairs.select("org_pac_id").distinct()
    labelled = orgs.join(labels, orgs["org_pac_id"] == labels["vertex"], "left").select(
        "org_pac_id", F.coalesce("component", "org_pac_id").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("org_pac_id", "component", "size")
