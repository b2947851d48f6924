"""The four analytical views over the typed tables.

Views are lazy ``DataFrame`` functions; ``register_views`` names them in the
session catalog so SQL users and dashboards can query them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import parse_decimal

ROSTER_COLUMNS: tuple[str, ...] = (
    "NPI", "Last_name", "First_name", "gndr", "Cred", "Med_sch", "Grd_yr",
    "pri_spec", "Telehlth", "org_pac_id", "State", "Years_exp",
)


def clinician_profile(directory: DataFrame) -> DataFrame:
    """One row per distinct (NPI, gender, telehealth flag) with the clinician's
    first credential, school of the most experienced row and greatest
    experience.

    First_Cred is Cred of the row with the smallest Ind_enrl_ID (ties: the
    smallest Cred, NULL last; a NULL Cred is kept). Med_School_with_Max_Exp
    is Med_sch of the first row by Years_exp descending with unknown
    experience first, then Ind_enrl_ID, then Med_sch (NULL last).
    Max_Years_exp ignores NULL. A NULL NPI matches no clinician, so its
    rows keep NULL derived columns.

    Plan: a single aggregation on NPI. The per-clinician picks are ``min``
    over ordered structs and the (gender, flag) pairs a small ``collect_set``;
    all three aggregate partially on the map side, so a clinician with a
    huge share of rows does not land whole in one task.
    """
    cred_key = F.struct(
        F.col("Ind_enrl_ID"), F.col("Cred").isNull(), F.col("Cred")
    )
    school_key = F.struct(
        F.col("Years_exp").isNotNull(),
        -F.col("Years_exp"),
        F.col("Ind_enrl_ID"),
        F.col("Med_sch").isNull(),
        F.col("Med_sch"),
    )
    per_npi = directory.groupBy("NPI").agg(
        F.collect_set(F.struct("gndr", "Telehlth")).alias("pairs"),
        F.min(cred_key).alias("cred_pick"),
        F.min(school_key).alias("school_pick"),
        F.max("Years_exp").alias("max_years"),
    )
    known = F.col("NPI").isNotNull()
    return per_npi.select(
        "NPI",
        F.explode("pairs").alias("pair"),
        F.when(known, F.col("cred_pick.Cred")).alias("First_Cred"),
        F.when(known, F.col("school_pick.Med_sch")).alias("Med_School_with_Max_Exp"),
        F.when(known, F.col("max_years")).alias("Max_Years_exp"),
    ).select(
        "NPI",
        F.col("pair.gndr").alias("Gender"),
        F.col("pair.Telehlth").alias("Telehealth"),
        "First_Cred",
        "Med_School_with_Max_Exp",
        "Max_Years_exp",
    )


LOCATION_COLUMNS = ("State", "City", "num_org_mem")


def org_locations(directory: DataFrame, columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """Distinct organisation ids and location columns of the directory."""
    return directory.select("org_pac_id", *columns).distinct()


def org_experience_map(survey: DataFrame, directory: DataFrame, columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """Each survey row with every distinct location and size of its organisation.

    ``columns`` names what tells locations apart; with fewer of them, fewer
    rows result.

    Ids match on their value as 64-bit floating-point numbers; text that is
    not a number matches nothing. Unmatched survey rows appear once with
    NULL location, so no survey row is lost and repeats are kept.

    The location side is pre-aggregated (distinct) before the join, so the
    very large organisation contributes one row per distinct address, not
    one per clinician.
    """
    d = org_locations(directory, columns).select(
        parse_decimal("org_pac_id").alias("_dkey"), *columns
    ).filter(F.col("_dkey").isNotNull())
    s = survey.withColumn("_skey", parse_decimal("org_PAC_ID"))
    return s.join(d, s["_skey"] == d["_dkey"], "left").select(
        F.col("org_PAC_ID").alias("org_pac_id"),
        "measure_cd",
        "measure_title",
        "prf_rate",
        "patient_count",
        *columns,
    )


def clinician_state_roster(directory: DataFrame) -> DataFrame:
    """Distinct roster rows over twelve clinician columns, NULL equal to NULL."""
    return directory.select(*ROSTER_COLUMNS).distinct()


def scores_by_location(directory: DataFrame, scores: DataFrame) -> DataFrame:
    """Scores with the State and City of every directory row of equal NPI and
    org_pac_id text. Unmatched rows of either side are dropped and repeats
    multiply, as in an inner join."""
    d = directory.select("NPI", "org_pac_id", "State", "City")
    return d.join(scores, ["NPI", "org_pac_id"], "inner").select(
        "NPI",
        "org_pac_id",
        "State",
        "City",
        "source",
        "Quality_category_score",
        "PI_category_score",
        "IA_category_score",
        "final_MIPS_score_without_CPB",
        "final_MIPS_score",
    )


VIEW_NAMES: tuple[str, ...] = (
    "clinician_profile", "org_experience_map", "clinician_state_roster", "scores_by_location",
)


def register_views(survey: DataFrame, directory: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
    """Register the typed tables and the four views as temporary views."""
    views = {
        "survey": survey,
        "directory": directory,
        "scores": scores,
        "clinician_profile": clinician_profile(directory),
        "org_experience_map": org_experience_map(survey, directory),
        "clinician_state_roster": clinician_state_roster(directory),
        "scores_by_location": scores_by_location(directory, scores),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
