"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.tables import stored, words


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Target words per source.

    ``totals`` has one row per source: source, source_size. Sources in code
    point order, NULL last, take ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``max_repeat`` times the source's own size; what
    it can't take is shared again by weight among the rest. That ends at one
    common level: each source gets the lesser of its ceiling and level times
    weight. Sorting sources by ceiling per weight finds the level directly.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    order = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turns = F.array(*(F.lit(float(w)) for w in weights))
    return (
        totals.withColumn("weight", F.get(turns, (F.row_number().over(turn) - 1) % len(weights)))
        .withColumn("ceiling", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("per_weight", F.col("ceiling") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.sum("ceiling").over(order) + F.col("ceiling"))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn(
            "level",
            F.first(F.when(F.col("level") <= F.col("per_weight"), F.col("level")), ignorenulls=True).over(everything),
        )
        .select("source", "source_size", F.least("ceiling", F.col("level") * F.col("weight")).alias("target"))
    )


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate) copies and, with the fraction as probability, one more.

    The draw is a hash of key and seed, so reruns and retried tasks agree.
    """
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixture(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3.0, n_seeds: int = 64
) -> DataFrame:
    """How often each document goes into the mix.

    Returns doc_id, source, size (words; 0 for NULL or empty text),
    source_size, target, rate, copies and taken = copies * size. With few
    large documents one set of draws can miss the target by far, so each
    source uses the one of ``n_seeds`` seeds whose draws come nearest.
    A source without words has target 0 and takes none of its documents.
    """
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(totals, weights, max_repeat).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    )
    same_source = F.col("d.source").eqNullSafe(F.col("r.source"))
    rated = sized.alias("d").join(rates.alias("r"), same_source).select("d.*", "source_size", "target", "rate")
    missed = rated.groupBy("source").agg(
        F.array_min(
            F.array(
                *(
                    F.struct(
                        F.abs(F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.lit(s))) - F.max("target")),
                        F.lit(s).alias("seed"),
                    )
                    for s in range(n_seeds)
                )
            )
        )["seed"].alias("seed")
    )
    drawn = rated.alias("d").join(missed.alias("r"), same_source).select("d.*", "r.seed")
    return drawn.withColumn("copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    plan = mixture(docs, **options).select("doc_id", "source", "copies").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    d, p = rows.alias("d"), plan.alias("p")
    matched = d.join(
        p,
        F.col("d.row.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.row.source").eqNullSafe(F.col("p.source")),
    )
    return (
        matched.where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("row.*")
    )
