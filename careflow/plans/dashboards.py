"""Summary tables behind the clinician, location and patient-experience dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clinician_location(roster: DataFrame) -> DataFrame:
    """Distinct clinicians per (State, pri_spec) from the state roster.

    A clinician in several states counts in each; groups whose rows all have
    a NULL NPI show 0.
    """
    return roster.groupBy("State", "pri_spec").agg(
        F.count_distinct("NPI").alias("clinicians")
    )


def clinician_demographics(profile: DataFrame) -> DataFrame:
    """Clinicians and mean greatest experience by gender, first credential and
    telehealth flag; a clinician in two groups counts in both."""
    return (
        profile.filter(F.col("NPI").isNotNull())
        .groupBy("Gender", "First_Cred", "Telehealth")
        .agg(
            F.count_distinct("NPI").alias("clinicians"),
            F.avg("Max_Years_exp").alias("mean_years"),
        )
    )


def patient_experience(experience_map: DataFrame) -> DataFrame:
    """Mean survey rate per (State, measure_cd), counting each organisation's
    measure row once per state; unmatched organisations form the NULL state."""
    rows = experience_map.drop("City", "num_org_mem").distinct()
    return rows.groupBy("State", "measure_cd").agg(
        F.avg("prf_rate").alias("mean_rate"),
        F.count(F.lit(1)).alias("n_rows"),
    )
