"""The latest row of every key.

A winner is the row with the greatest ordering struct per key. Because
``max`` is associative and idempotent, merging batches one at a time, all at
once, or re-applying a batch gives the same table; that makes the merge safe
to rerun after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SURVEY_KEY: tuple[str, ...] = ("org_PAC_ID", "measure_cd")
SCORE_KEY: tuple[str, ...] = ("NPI", "org_pac_id", "source")


SURVEY_VALUES: tuple[str, ...] = (
    "period", "landed_at", "file_id", "prf_rate", "patient_count", "Facility_Name", "measure_title",
)


def survey_winner_order() -> Column:
    """Greatest period, landed_at, file_id; then prf_rate and patient_count
    descending with NULL last."""
    return F.struct(*SURVEY_VALUES)


def latest_by_key(rows: DataFrame, key: Sequence[str], order: Column, values: Sequence[str]) -> DataFrame:
    """One row per key: the fields ``values`` of the row with the greatest ``order``.

    ``order`` must be a struct holding every field in ``values``.
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return (
        rows.filter(present)
        .groupBy(*key)
        .agg(F.max(order).alias("w"))
        .select(*key, *[F.col(f"w.{v}").alias(v) for v in values])
    )


SCORE_VALUES: tuple[str, ...] = (
    "landed_at", "file_id", "final_MIPS_score", "Quality_category_score", "PI_category_score",
    "IA_category_score", "final_MIPS_score_without_CPB",
)


def score_winner_order() -> Column:
    """Greatest landed_at, then file_id; then greatest final and quality score."""
    return F.struct(*SCORE_VALUES)
