"""Feed layouts and typed table schemas.

Raw feeds are read as text; the typed tables fix names and types at load.
Feed column names are the normalised header names (trimmed, lower case,
non-alphanumeric runs as '_'), so files with the catalogue's original
headers (' org_PAC_ID', 'ZIP Code', ...) and the raw-zone tables agree.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Columns of the clinician directory feed, in feed order.
DIRECTORY_FEED_COLUMNS: tuple[str, ...] = (
    "npi", "ind_enrl_id", "last_name", "first_name", "gndr", "cred", "med_sch",
    "grd_yr", "pri_spec", "sec_spec_all", "telehlth", "org_pac_id", "num_org_mem",
    "adr_ln_1", "city", "state", "zip_code", "ind_assgn", "grp_assgn", "adrs_id",
    "sec_spec_1", "sec_spec_2", "sec_spec_3", "sec_spec_4", "ind_pac_id",
    "provider_middle_name", "suff", "telephone_number", "adr_ln_2", "ln_2_sprs",
    "facility_name",
)

# Directory columns the cleaning removes before de-duplication.
DIRECTORY_DROPPED_COLUMNS: tuple[str, ...] = (
    "sec_spec_1", "sec_spec_2", "sec_spec_3", "sec_spec_4", "ind_pac_id",
    "provider_middle_name", "suff", "telephone_number", "adr_ln_2", "ln_2_sprs",
    "facility_name",
)

# Columns of the patient-experience survey feed, in feed order.
SURVEY_FEED_COLUMNS: tuple[str, ...] = (
    "facility_name", "org_pac_id", "measure_cd", "measure_title", "prf_rate",
    "patient_count", "fn",
)

# Columns of the performance-score feed, in feed order.
SCORE_FEED_COLUMNS: tuple[str, ...] = (
    "npi", "org_pac_id", "source", "quality_category_score", "pi_category_score",
    "ia_category_score", "final_mips_score_without_cpb", "final_mips_score",
    "facility_based_scoring_certification_number", "facility_name",
    "cost_category_score", "provider_last_name", "provider_first_name",
)

# Score columns the cleaning removes.
SCORE_DROPPED_COLUMNS: tuple[str, ...] = (
    "facility_based_scoring_certification_number", "facility_name",
    "cost_category_score", "provider_last_name", "provider_first_name",
)

# The five typed score columns: feed name -> table name.
SCORE_VALUE_COLUMNS: dict[str, str] = {
    "quality_category_score": "Quality_category_score",
    "pi_category_score": "PI_category_score",
    "ia_category_score": "IA_category_score",
    "final_mips_score_without_cpb": "final_MIPS_score_without_CPB",
    "final_mips_score": "final_MIPS_score",
}

FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "directory": DIRECTORY_FEED_COLUMNS,
    "survey": SURVEY_FEED_COLUMNS,
    "scores": SCORE_FEED_COLUMNS,
}

# Typed tables, in load order.
SURVEY_SCHEMA = T.StructType([
    T.StructField("Facility_Name", T.StringType()),
    T.StructField("org_PAC_ID", T.StringType()),
    T.StructField("measure_cd", T.StringType()),
    T.StructField("measure_title", T.StringType()),
    T.StructField("prf_rate", T.DoubleType()),
    T.StructField("patient_count", T.LongType()),
])

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("NPI", T.StringType()),
    T.StructField("Ind_enrl_ID", T.StringType()),
    T.StructField("Last_name", T.StringType()),
    T.StructField("First_name", T.StringType()),
    T.StructField("gndr", T.StringType()),
    T.StructField("Cred", T.StringType()),
    T.StructField("Med_sch", T.StringType()),
    T.StructField("Grd_yr", T.DoubleType()),
    T.StructField("pri_spec", T.StringType()),
    T.StructField("sec_spec_all", T.StringType()),
    T.StructField("Telehlth", T.LongType()),
    T.StructField("org_pac_id", T.StringType()),
    T.StructField("num_org_mem", T.LongType()),
    T.StructField("adr_ln_1", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("ind_assgn", T.StringType()),
    T.StructField("grp_assgn", T.StringType()),
    T.StructField("adrs_id", T.StringType()),
    T.StructField("Years_exp", T.DoubleType()),
    T.StructField("zipcode", T.StringType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("NPI", T.StringType()),
    T.StructField("org_pac_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("Quality_category_score", T.DoubleType()),
    T.StructField("PI_category_score", T.DoubleType()),
    T.StructField("IA_category_score", T.DoubleType()),
    T.StructField("final_MIPS_score_without_CPB", T.DoubleType()),
    T.StructField("final_MIPS_score", T.DoubleType()),
])

TYPED_SCHEMAS: dict[str, T.StructType] = {
    "directory": DIRECTORY_SCHEMA,
    "survey": SURVEY_SCHEMA,
    "scores": SCORE_SCHEMA,
}


def text_schema(columns: tuple[str, ...]) -> T.StructType:
    """All-string schema for a raw feed."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def normalise_header(name: str) -> str:
    """Feed column name for a raw header: trimmed, lower case, '_' separated."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")
