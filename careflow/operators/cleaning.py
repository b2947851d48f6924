"""Cleaning of the three raw feeds into typed rows.

Each feed has a ``prepare_*`` step that applies the row rules and types
the values while keeping the cleaned text, a ``clean_*`` step that keeps the
rows the typed table can take, and a ``*_quarantine`` step that returns the
rows it cannot take, with the reasons. All three are pure
``DataFrame -> DataFrame`` functions, so batch jobs and streaming jobs share
them. Extra columns named in ``keep`` (period, path, landed_at, ...) are
carried through as lineage.

Only the directory cleaning shuffles: its removal of repeated rows is one
global ``dropDuplicates`` with map-side partial aggregation, so even a group
of copies holding a large share of the rows collapses before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import (
    NULL_TOKENS,
    canonical_id,
    clamp_non_negative,
    five_digit_zip,
    is_valid_telehealth,
    null_safe_not_in,
    null_tokens_to_null,
    parse_decimal,
    parse_integer,
    reasons_array,
    telehealth_flag,
    unreadable,
    years_since,
)
from careflow.schemas import (
    DIRECTORY_DROPPED_COLUMNS,
    DIRECTORY_FEED_COLUMNS,
    FEED_COLUMNS,
    SCORE_DROPPED_COLUMNS,
    SCORE_FEED_COLUMNS,
    SCORE_VALUE_COLUMNS,
    SURVEY_FEED_COLUMNS,
    normalise_header,
)

# Clinicians removed from every directory delivery by default (their rows
# disagree on the line-2 suppression flag).
DEFAULT_EXCLUDED_NPIS: tuple[str, ...] = ("1225670078",)
# The fixed year that clinician experience is measured to.
DEFAULT_EXPERIENCE_YEAR = 2021
# Survey rows whose footnote reads as this number are removed.
DEFAULT_FOOTNOTE = 1.0

REASONS = "reasons"


class MissingColumnsError(ValueError):
    """A raw feed lacks columns that its cleaning requires."""


def standardize_headers(df: DataFrame, feed: str) -> DataFrame:
    """Normalise header names and check that every feed column is present.

    Leading spaces, case and separators in raw headers are normalised
    (' org_PAC_ID' -> 'org_pac_id', 'ZIP Code' -> 'zip_code'). Columns that
    are not feed columns (lineage such as file_id) keep their names.
    """
    required = FEED_COLUMNS[feed]
    renames = {}
    for name in df.columns:
        norm = normalise_header(name)
        if norm in required and norm != name:
            renames[name] = norm
    out = df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise MissingColumnsError(f"{feed} feed lacks columns: {', '.join(missing)}")
    return out


def apply_null_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Replace missing-value tokens by NULL in the given text columns, and
    apply the id rule to the columns named in ``ids``, in one projection."""
    rules = {}
    for c in columns:
        v = null_tokens_to_null(c, tokens)
        rules[c] = canonical_id(v) if c in ids else v
    return df.withColumns(rules)


def _keep(df: DataFrame, keep: Sequence[str]) -> list[str]:
    missing = [k for k in keep if k not in df.columns]
    if missing:
        raise MissingColumnsError(f"lineage columns not present: {', '.join(missing)}")
    return list(keep)


# --------------------------------------------------------------------------- survey


def prepare_survey(
    df: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    footnote: float = DEFAULT_FOOTNOTE,
) -> DataFrame:
    """Survey row rules: null tokens, id rule, footnote filter and typing.

    Returns the cleaned text columns plus ``_prf_rate`` and
    ``_patient_count`` (typed) and ``reasons`` (why a row cannot be loaded).
    """
    df = standardize_headers(df, "survey")
    df = apply_null_tokens(df, SURVEY_FEED_COLUMNS, tokens, ids=("org_pac_id",))
    fn_value = parse_decimal("fn")
    df = df.filter(fn_value.isNull() | (fn_value != F.lit(footnote)))
    rate = parse_decimal("prf_rate")
    count = parse_integer("patient_count")
    return df.withColumns({
        "_prf_rate": rate,
        "_patient_count": count,
        REASONS: reasons_array(
            (unreadable("prf_rate", rate), "rate_invalid"),
            (unreadable("patient_count", count), "count_invalid"),
        ),
    })


def clean_survey(
    df: DataFrame,
    keep: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
    footnote: float = DEFAULT_FOOTNOTE,
) -> DataFrame:
    """Typed survey rows: Facility_Name, org_PAC_ID, measure_cd, measure_title,
    prf_rate, patient_count (plus ``keep``). Repeats are kept."""
    return split(prepare_survey(df, tokens, footnote), "survey", keep)[0]


def _survey_output(p: DataFrame, keep: Sequence[str]) -> DataFrame:
    return p.select(
        *keep,
        F.col("facility_name").alias("Facility_Name"),
        F.col("org_pac_id").alias("org_PAC_ID"),
        "measure_cd",
        "measure_title",
        F.col("_prf_rate").alias("prf_rate"),
        F.col("_patient_count").alias("patient_count"),
    )


def survey_quarantine(
    df: DataFrame,
    keep: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
    footnote: float = DEFAULT_FOOTNOTE,
) -> DataFrame:
    """Survey rows the typed table cannot take, as text, with ``reasons``."""
    return split(prepare_survey(df, tokens, footnote), "survey", keep)[1]


# ------------------------------------------------------------------------ directory


def directory_kept_text(
    df: DataFrame,
    excluded_npis: Sequence[str] = DEFAULT_EXCLUDED_NPIS,
    keep: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Directory rows after null tokens, the id rule, the column drop and the
    exclusion, before de-duplication: 20 text columns plus ``keep``."""
    df = standardize_headers(df, "directory")
    kept = [c for c in DIRECTORY_FEED_COLUMNS if c not in DIRECTORY_DROPPED_COLUMNS]
    keep = _keep(df, keep)
    rules = []
    for c in kept:
        v = null_tokens_to_null(c, tokens)
        rules.append((canonical_id(v) if c in ("npi", "org_pac_id") else v).alias(c))
    return df.select(*keep, *rules).filter(null_safe_not_in("npi", excluded_npis))


def prepare_directory(
    df: DataFrame,
    excluded_npis: Sequence[str] = DEFAULT_EXCLUDED_NPIS,
    year: int = DEFAULT_EXPERIENCE_YEAR,
    keep: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Directory row rules up to typing, with one global removal of repeats.

    Repeats are judged on the kept text (ZIP still whole) plus ``keep``, NULL
    equal to NULL; rows differing only in a dropped column collapse.
    """
    return with_directory_values(directory_kept_text(df, excluded_npis, keep, tokens).dropDuplicates(), year)


def with_directory_values(df: DataFrame, year: int = DEFAULT_EXPERIENCE_YEAR) -> DataFrame:
    """Kept directory text with its typed values and the ``reasons`` against loading a row."""
    grd = parse_decimal("grd_yr")
    members = parse_integer("num_org_mem")
    tele = telehealth_flag("telehlth")
    return df.withColumns({
        "_grd_yr": grd,
        "_num_org_mem": members,
        "_telehlth": tele,
        "_years_exp": clamp_non_negative(years_since(grd, year)),
        "_zipcode": five_digit_zip("zip_code"),
        REASONS: reasons_array(
            (~is_valid_telehealth("telehlth") | unreadable("telehlth", tele), "telehealth_invalid"),
            (unreadable("num_org_mem", members), "members_invalid"),
            (unreadable("grd_yr", grd), "grad_year_invalid"),
        ),
    })


def _directory_output(p: DataFrame, keep: Sequence[str]) -> DataFrame:
    return p.select(
        *keep,
        F.col("npi").alias("NPI"),
        F.col("ind_enrl_id").alias("Ind_enrl_ID"),
        F.col("last_name").alias("Last_name"),
        F.col("first_name").alias("First_name"),
        "gndr",
        F.col("cred").alias("Cred"),
        F.col("med_sch").alias("Med_sch"),
        F.col("_grd_yr").alias("Grd_yr"),
        "pri_spec",
        "sec_spec_all",
        F.col("_telehlth").alias("Telehlth"),
        "org_pac_id",
        F.col("_num_org_mem").alias("num_org_mem"),
        "adr_ln_1",
        F.col("city").alias("City"),
        F.col("state").alias("State"),
        "ind_assgn",
        "grp_assgn",
        "adrs_id",
        F.col("_years_exp").alias("Years_exp"),
        F.col("_zipcode").alias("zipcode"),
    )


def clean_directory(
    df: DataFrame,
    excluded_npis: Sequence[str] = DEFAULT_EXCLUDED_NPIS,
    year: int = DEFAULT_EXPERIENCE_YEAR,
    keep: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Typed directory rows (21 columns plus ``keep``).

    Drops eleven columns and the excluded clinicians (a NULL NPI stays),
    removes repeated rows, derives Years_exp (negative becomes 0, NULL stays
    NULL), the five-digit zipcode and the 0/1 Telehlth flag.
    """
    return split(prepare_directory(df, excluded_npis, year, keep, tokens), "directory", keep)[0]


def directory_quarantine(
    df: DataFrame,
    excluded_npis: Sequence[str] = DEFAULT_EXCLUDED_NPIS,
    year: int = DEFAULT_EXPERIENCE_YEAR,
    keep: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """De-duplicated directory rows that cannot be typed, with ``reasons``."""
    return split(prepare_directory(df, excluded_npis, year, keep, tokens), "directory", keep)[1]


# --------------------------------------------------------------------------- scores


def prepare_scores(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Score row rules: null tokens, id rule, column drop, organisation
    required, and typing of the five scores (``_<name>`` columns)."""
    df = standardize_headers(df, "scores").drop(*SCORE_DROPPED_COLUMNS)
    kept = [c for c in SCORE_FEED_COLUMNS if c not in SCORE_DROPPED_COLUMNS]
    df = apply_null_tokens(df, kept, tokens, ids=("npi", "org_pac_id"))
    df = df.filter(F.col("org_pac_id").isNotNull())
    typed = {f"_{c}": parse_decimal(c) for c in SCORE_VALUE_COLUMNS}
    bad = F.exists(
        F.array(*[unreadable(c, typed[f"_{c}"]) for c in SCORE_VALUE_COLUMNS]), lambda x: x
    )
    return df.withColumns(typed).withColumn(
        REASONS, reasons_array((bad, "score_invalid"))
    )


def clean_scores(
    df: DataFrame, keep: Sequence[str] = (), tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Typed score rows (8 columns plus ``keep``); repeats and restated keys stay."""
    return split(prepare_scores(df, tokens), "scores", keep)[0]


def _scores_output(p: DataFrame, keep: Sequence[str]) -> DataFrame:
    return p.select(
        *keep,
        F.col("npi").alias("NPI"),
        "org_pac_id",
        "source",
        *[F.col(f"_{c}").alias(name) for c, name in SCORE_VALUE_COLUMNS.items()],
    )


def scores_quarantine(
    df: DataFrame, keep: Sequence[str] = (), tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Score rows with an organisation but an unreadable score, with ``reasons``."""
    return split(prepare_scores(df, tokens), "scores", keep)[1]


# ------------------------------------------------------------------------ all feeds


def prepare(df: DataFrame, feed: str, keep: Sequence[str] = ()) -> DataFrame:
    """The row rules of ``feed`` at their default parameters."""
    if feed == "directory":
        return prepare_directory(df, keep=keep)
    return prepare_survey(df) if feed == "survey" else prepare_scores(df)


def split(prepared: DataFrame, feed: str, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Prepared rows as typed rows and, as text with ``reasons``, those that
    the typed table cannot take. Every prepared row is in one of the two."""
    output, dropped = {
        "survey": (_survey_output, ()),
        "directory": (_directory_output, DIRECTORY_DROPPED_COLUMNS),
        "scores": (_scores_output, SCORE_DROPPED_COLUMNS),
    }[feed]
    keep = _keep(prepared, keep)
    text = [c for c in FEED_COLUMNS[feed] if c not in dropped]
    typed = output(prepared.filter(F.size(REASONS) == 0), keep)
    return typed, prepared.filter(F.size(REASONS) > 0).select(*keep, *text, REASONS)
