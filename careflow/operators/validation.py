"""Feed validation, quarantine and data-quality profiles.

Validations emit one row per (input row, failed rule): the rules build an
array of (reason, field, value) structs per row and ``explode`` it, so the
whole check is one narrow pass over the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import (
    INTEGER_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
    canonical_id,
    is_valid_telehealth,
)
from careflow.operators.cleaning import (
    apply_null_tokens,
    directory_kept_text,
    standardize_headers,
)
from careflow.schemas import (
    DIRECTORY_FEED_COLUMNS,
    SCORE_FEED_COLUMNS,
    SCORE_VALUE_COLUMNS,
    SURVEY_FEED_COLUMNS,
)


def _is_number(c: Column) -> Column:
    return F.trim(c).rlike(f"^{NUMBER_PATTERN}$")


def _is_integer(c: Column) -> Column:
    return F.trim(c).rlike(f"^{INTEGER_PATTERN}$")


def _failures(*rules: tuple[Column, str, str | None, Column]) -> Column:
    """Array of (reason, field, value) structs for the rules that fail."""
    items = [
        F.when(
            failed,
            F.struct(
                F.lit(reason).alias("reason"),
                F.lit(field).cast("string").alias("field"),
                value.cast("string").alias("value"),
            ),
        )
        for failed, reason, field, value in rules
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def validate_directory(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Directory rows the typed load cannot take, one row per failed rule.

    Rules: npi_missing; telehealth_invalid (present, neither 'Y' nor integer
    text); members_invalid (present, not an integer value); grad_year_invalid
    (present, not a number). Output keeps file_id, period, npi and the
    failing field's text as value.
    """
    df = apply_null_tokens(standardize_headers(df, "directory"), DIRECTORY_FEED_COLUMNS, tokens)
    tele, mem, grd = F.col("telehlth"), F.col("num_org_mem"), F.col("grd_yr")
    fails = _failures(
        (F.col("npi").isNull(), "npi_missing", "npi", F.col("npi")),
        (~is_valid_telehealth(tele), "telehealth_invalid", "telehlth", tele),
        (mem.isNotNull() & ~_is_integer(mem), "members_invalid", "num_org_mem", mem),
        (grd.isNotNull() & ~_is_number(grd), "grad_year_invalid", "grd_yr", grd),
    )
    return (
        df.select("file_id", "period", "npi", F.explode(fails).alias("f"))
        .select("file_id", "period", "npi", F.col("f.reason").alias("reason"),
                F.col("f.value").alias("value"))
    )


def validate_survey(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Survey rows whose organisation, rate or count cannot be used.

    Rules: org_missing; org_not_numeric (present, not a number, after the id
    rule); rate_invalid (present, not a number); count_invalid (present, not
    an integer value).
    """
    df = apply_null_tokens(standardize_headers(df, "survey"), SURVEY_FEED_COLUMNS, tokens)
    df = df.withColumn("org_pac_id", canonical_id("org_pac_id"))
    org, rate, cnt = F.col("org_pac_id"), F.col("prf_rate"), F.col("patient_count")
    fails = _failures(
        (org.isNull(), "org_missing", "org_pac_id", org),
        (org.isNotNull() & ~_is_number(org), "org_not_numeric", "org_pac_id", org),
        (rate.isNotNull() & ~_is_number(rate), "rate_invalid", "prf_rate", rate),
        (cnt.isNotNull() & ~_is_integer(cnt), "count_invalid", "patient_count", cnt),
    )
    return (
        df.select("file_id", "period", "org_pac_id", "measure_cd", F.explode(fails).alias("f"))
        .select("file_id", "period", "org_pac_id", "measure_cd",
                F.col("f.reason").alias("reason"), F.col("f.value").alias("value"))
    )


def validate_scores(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, extra: Sequence[str] = ()
) -> DataFrame:
    """Score rows without organisation or with an unreadable score, one row
    per failed rule; ``field`` names the failing column. Columns named in
    ``extra`` (such as period) are carried through at the end."""
    df = apply_null_tokens(standardize_headers(df, "scores"), SCORE_FEED_COLUMNS, tokens)
    org = F.col("org_pac_id")
    rules = [(org.isNull(), "org_missing", "org_pac_id", org)]
    for c in SCORE_VALUE_COLUMNS:
        v = F.col(c)
        rules.append((v.isNotNull() & ~_is_number(v), "score_invalid", c, v))
    return (
        df.select("file_id", "npi", "org_pac_id", "source", *extra,
                  F.explode(_failures(*rules)).alias("f"))
        .select("file_id", "npi", "org_pac_id", "source", F.col("f.reason").alias("reason"),
                F.col("f.field").alias("field"), F.col("f.value").alias("value"), *extra)
    )


def quarantine_summary(directory: DataFrame, survey: DataFrame, scores: DataFrame) -> DataFrame:
    """Quarantined rows and files per (feed, period, reason) from the three
    validations; each input must carry period."""
    parts = [
        v.select(F.lit(feed).alias("feed"), "period", "reason", "file_id")
        for feed, v in (("directory", directory), ("survey", survey), ("scores", scores))
    ]
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allv.groupBy("feed", "period", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_id").alias("n_files")
    )


def feed_null_profile(
    tables: dict[str, DataFrame],
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Rows, NULLs, missing-value tokens and distinct present values for every
    text column of every feed table.

    Each table is unpivoted to (column_name, value) and aggregated per column;
    the exact distinct count runs as a two-level aggregation keyed by
    (column, value), so no column's values meet in one task.
    """
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        tok = F.col("value").isin(list(tokens))
        parts.append(
            long.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
                F.count(F.when(tok, 1)).alias("n_token"),
                F.count_distinct(F.when(~tok, F.col("value"))).alias("n_distinct"),
            ).select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null",
                     "n_token", "n_distinct")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _digest(columns: Sequence[str]) -> Column:
    """SHA-256 of some text columns, each with its length before it, NULL apart from ''."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def directory_duplicate_report(delivery_rows: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per delivery: rows, distinct raw rows (31 columns, exact text) and
    distinct rows after null tokens, the id rule and the column drop.

    Rows are compared by digests, so that their text is not shuffled. Equal
    raw rows stay equal after the cleaning, so one is counted within the other.
    """
    rows = standardize_headers(delivery_rows, "directory").withColumn("raw", _digest(DIRECTORY_FEED_COLUMNS))
    kept = directory_kept_text(rows, excluded_npis=(), keep=("period", "raw"), tokens=tokens)
    columns = [c for c in kept.columns if c not in ("period", "raw")]
    return (
        kept.select("period", "raw", _digest(columns).alias("kept"))
        .groupBy("period", "kept", "raw").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("period", "kept").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_raw"))
        .groupBy("period").agg(
            F.sum("n").alias("raw_rows"), F.sum("n_raw").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_kept")
        )
    )


def conflicting_clinicians(delivery_rows: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Clinicians whose rows in one delivery disagree on gender, or mix a 'Y'
    and a missing line-2 suppression flag."""
    df = apply_null_tokens(standardize_headers(delivery_rows, "directory"),
                           DIRECTORY_FEED_COLUMNS, tokens)
    df = df.withColumn("npi", canonical_id("npi")).filter(F.col("npi").isNotNull())
    ln2 = F.col("ln_2_sprs")
    return (
        df.groupBy("period", "npi")
        .agg(
            F.count_distinct("gndr").alias("genders"),
            (F.max(ln2 == "Y") & F.max(ln2.isNull())).alias("ln2_mixed"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("ln2_mixed", F.coalesce("ln2_mixed", F.lit(False)))
        .filter((F.col("genders") > 1) | F.col("ln2_mixed"))
    )


def id_spelling_variants(
    org_ids: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Organisation ids written more than one way, grouped by canonical form.

    ``org_ids`` has one column ``org_pac_id`` of raw text, one row per feed
    row. Spellings are pre-aggregated per (canonical, spelling), so the
    final group holds one row per spelling, not per feed row.
    """
    ids = org_ids.filter(F.col("org_pac_id").isNotNull() & ~F.col("org_pac_id").isin(list(tokens)))
    per_spelling = ids.groupBy(
        canonical_id("org_pac_id").alias("canonical"), F.col("org_pac_id").alias("spelling")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("canonical")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.array_sort(F.collect_list("spelling")).alias("spellings"),
            F.sum("n").alias("n_rows"),
        )
        .filter(F.col("n_spellings") > 1)
    )


def survey_org_quarantine_rate(prepared: DataFrame) -> DataFrame:
    """Per delivery and organisation: survey rows, rows the typed table cannot
    take (unreadable rate or count), and their share.

    ``prepared`` is the output of ``cleaning.prepare_survey`` with a period
    column (footnote-1 rows already removed); rows without organisation are
    left out.
    """
    bad = F.size(F.col("reasons")) > 0
    return (
        prepared.filter(F.col("org_pac_id").isNotNull())
        .groupBy("period", F.col("org_pac_id").alias("org_PAC_ID"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, 1)).alias("quarantined"))
        .withColumn("share", F.col("quarantined") / F.col("rows"))
    )


def directory_quarantine_by_org(prepared: DataFrame) -> DataFrame:
    """Per delivery, organisation and reason: de-duplicated directory rows the
    typed table cannot take. ``prepared`` is ``cleaning.prepare_directory``
    output with a period column; a row failing two rules counts under each."""
    return (
        prepared.filter(F.size("reasons") > 0)
        .select("period", "org_pac_id", F.explode("reasons").alias("reason"))
        .groupBy("period", "org_pac_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def score_quarantine_by_org(prepared: DataFrame, feed: str) -> DataFrame:
    """Per score file and organisation with unreadable scores: its rows and how
    many of them the typed table cannot take. ``prepared`` is
    ``cleaning.prepare_scores`` output with file_id, period and landed_at."""
    return (
        prepared.groupBy(F.lit(feed).alias("feed"), "file_id", "org_pac_id", "period", "landed_at")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size("reasons") > 0).alias("n_quarantined"))
        .filter(F.col("n_quarantined") > 0)
    )
