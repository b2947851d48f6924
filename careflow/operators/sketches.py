"""Approximate summaries and sampling for fast dashboards over large directories.

All of them aggregate partially on the map side: HyperLogLog++ sketches for
distinct counts, quantile summaries for percentiles, and hash-based
Bernoulli sampling that needs no shuffle and does not depend on how the
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` (HyperLogLog++, relative sd ``rsd``)."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(value, rsd).alias("clinicians_est"))
    )


def approx_quantiles_by(
    values: DataFrame, group: str, value: str, probs: Sequence[float] = (0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``group``; rank
    error is at most n / ``accuracy``."""
    q = F.percentile_approx(value, list(probs), accuracy)
    return values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        group, "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)]
    )


def frequent_values(df: DataFrame, value: str, support: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of all rows, with their row counts.

    Counts are aggregated per value on the map side, so the shuffle carries
    one row per distinct value and partition; the threshold is a scalar
    subquery over the same input.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.filter(F.col("rows_est") >= F.lit(support) * total)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's values and ``seed``, so the same seed
    gives the same sample however the input is partitioned or re-run after
    a lost executor.
    """
    cols = list(columns or df.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = (F.abs(h % F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return df.filter(u < F.lit(fraction))
