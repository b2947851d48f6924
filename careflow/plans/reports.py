"""Reports over the cleaned tables: affiliations, locations, scores, survey
measures and experience.

Every report is a grouped aggregation with map-side partial aggregation,
so a very large organisation or state is combined on the map side before
the exchange. Distinct counts are computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.functions.columns import parse_decimal
from careflow.functions.text import normalise_name

SURVEY_MEASURES: tuple[str, ...] = tuple(f"PXS_{i:02d}" for i in range(1, 13))


def _known_npi(directory: DataFrame) -> DataFrame:
    return directory.filter(F.col("NPI").isNotNull())


def npi_org_pairs(directory: DataFrame) -> DataFrame:
    """Distinct (NPI, org_pac_id) with both present."""
    return (
        directory.select("NPI", "org_pac_id")
        .filter(F.col("NPI").isNotNull() & F.col("org_pac_id").isNotNull())
        .distinct()
    )


def multi_org_clinicians(directory: DataFrame) -> DataFrame:
    """Clinicians listed with two or more distinct organisations, ids sorted."""
    return (
        npi_org_pairs(directory)
        .groupBy("NPI")
        .agg(
            F.count(F.lit(1)).alias("n_orgs"),
            F.array_sort(F.collect_list("org_pac_id")).alias("orgs"),
        )
        .filter(F.col("n_orgs") >= 2)
    )


def org_pair_shared_clinicians(directory: DataFrame) -> DataFrame:
    """Organisation pairs (org_a < org_b) with the number of shared clinicians.

    A self-join of the distinct (NPI, org) pairs on NPI: the join key is the
    clinician, so the very large organisation is spread over all clinicians'
    partitions rather than concentrated in one.
    """
    p = npi_org_pairs(directory)
    a = p.select("NPI", F.col("org_pac_id").alias("org_a"))
    b = p.select("NPI", F.col("org_pac_id").alias("org_b"))
    return (
        a.join(b, "NPI")
        .filter(F.col("org_a") < F.col("org_b"))
        .groupBy("org_a", "org_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )


def location_rollup(directory: DataFrame) -> DataFrame:
    """Distinct clinicians at city, state and national level.

    Distinct (State, City, NPI) first, then a rollup; ``grouping_id`` tells a
    rolled-up NULL from a NULL in the data.
    """
    base = _known_npi(directory).select("State", "City", "NPI").distinct()
    level = (
        F.when(F.grouping_id() == 0, "city").when(F.grouping_id() == 1, "state").otherwise("all")
    )
    return base.rollup("State", "City").agg(
        level.alias("level"), F.count_distinct("NPI").alias("clinicians")
    ).select("level", "State", "City", "clinicians")


def graduation_cohort_by_state(directory: DataFrame) -> DataFrame:
    """Distinct clinicians per state and graduation decade."""
    decade = (F.floor(F.col("Grd_yr") / 10) * 10).cast(T.IntegerType())
    return (
        _known_npi(directory)
        .select("State", decade.alias("decade"), "NPI")
        .groupBy("State", "decade")
        .agg(F.count_distinct("NPI").alias("clinicians"))
    )


def clinicians_per_zip(directory: DataFrame) -> DataFrame:
    """Clinicians, organisations and states per five-digit ZIP (not 'Unk')."""
    return (
        directory.filter(F.col("zipcode") != "Unk")
        .groupBy("zipcode")
        .agg(
            F.count_distinct("NPI").alias("clinicians"),
            F.count_distinct("org_pac_id").alias("orgs"),
            F.count_distinct("State").alias("states"),
        )
    )


def clinicians_per_org(directory: DataFrame) -> DataFrame:
    """Clinicians, rows, states and (State, City) pairs per organisation."""
    return (
        directory.filter(F.col("org_pac_id").isNotNull())
        .groupBy("org_pac_id")
        .agg(
            F.count_distinct("NPI").alias("clinicians"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("State").alias("states"),
            F.count_distinct("State", "City").alias("cities"),
        )
    )


def org_member_check(directory: DataFrame) -> DataFrame:
    """Declared member count against the clinicians listed per organisation."""
    return (
        directory.filter(F.col("org_pac_id").isNotNull())
        .groupBy("org_pac_id")
        .agg(
            F.max("num_org_mem").alias("declared_members"),
            F.count_distinct("num_org_mem").alias("declared_values"),
            F.count_distinct("NPI").alias("listed_clinicians"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def telehealth_rate_by_state_specialty(directory: DataFrame) -> DataFrame:
    """Share of clinicians offering telehealth per (State, pri_spec)."""
    tele_npi = F.when(F.col("Telehlth") == 1, F.col("NPI"))
    return (
        _known_npi(directory)
        .groupBy("State", "pri_spec")
        .agg(
            F.count_distinct("NPI").alias("clinicians"),
            F.count_distinct(tele_npi).alias("telehealth_clinicians"),
        )
        .withColumn("rate", F.col("telehealth_clinicians") / F.col("clinicians"))
    )


def experience_per_specialty_clinician(directory: DataFrame) -> DataFrame:
    """One value per (pri_spec, NPI): the greatest known Years_exp."""
    return (
        _known_npi(directory)
        .groupBy("pri_spec", "NPI")
        .agg(F.max("Years_exp").alias("years"))
        .filter(F.col("years").isNotNull())
    )


def experience_by_specialty(directory: DataFrame) -> DataFrame:
    """Exact count, mean, min, median and max of experience per specialty.

    The exact median keeps a value-to-count map per group, so its memory
    grows with the distinct experience values (a few dozen), not the rows.
    """
    return experience_per_specialty_clinician(directory).groupBy("pri_spec").agg(
        F.count(F.lit(1)).alias("clinicians"),
        F.avg("years").alias("mean_years"),
        F.min("years").alias("min_years"),
        F.median("years").alias("median_years"),
        F.max("years").alias("max_years"),
    )


def school_top10(directory: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` schools with most distinct clinicians (ties by name)."""
    counts = (
        directory.filter(F.col("Med_sch").isNotNull())
        .groupBy("Med_sch")
        .agg(F.count_distinct("NPI").alias("clinicians"))
    )
    order = [F.col("clinicians").desc(), F.col("Med_sch").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
        "Med_sch",
        "clinicians",
    )


def telehealth_trend(directory_by_period: DataFrame) -> DataFrame:
    """Clinicians and the share offering telehealth per directory delivery."""
    tele_npi = F.when(F.col("Telehlth") == 1, F.col("NPI"))
    return (
        _known_npi(directory_by_period)
        .groupBy("period")
        .agg(
            F.count_distinct("NPI").alias("clinicians"),
            F.count_distinct(tele_npi).alias("telehealth_clinicians"),
        )
        .withColumn("rate", F.col("telehealth_clinicians") / F.col("clinicians"))
    )


def clinician_presence(directory_by_period: DataFrame, latest_period: Column) -> DataFrame:
    """First and last delivery listing each clinician, how many, and whether
    the latest delivery does."""
    return (
        _known_npi(directory_by_period)
        .groupBy("NPI")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count_distinct("period").cast(T.IntegerType()).alias("n_periods"),
            F.max(F.col("period") == latest_period).alias("active"),
        )
    )


# -------------------------------------------------------------------- survey


def survey_measure_national(survey: DataFrame) -> DataFrame:
    """Rows, organisations, mean and patient-weighted mean rate per measure."""
    both = F.col("prf_rate").isNotNull() & F.col("patient_count").isNotNull()
    weight = F.sum(F.when(both, F.col("patient_count")))
    weighted = F.sum(F.when(both, F.col("prf_rate") * F.col("patient_count")))
    return survey.groupBy("measure_cd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("org_PAC_ID").alias("n_orgs"),
        F.avg("prf_rate").alias("mean_rate"),
        F.when(weight != 0, weighted / weight).alias("weighted_rate"),
    )


def survey_rate_anomalies(survey: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Survey rows more than ``threshold`` sample standard deviations from
    their measure's mean. The per-measure statistics are a tiny table, joined
    back to the rows."""
    stats = (
        survey.filter(F.col("prf_rate").isNotNull())
        .groupBy("measure_cd")
        .agg(F.avg("prf_rate").alias("mu"), F.stddev_samp("prf_rate").alias("sd"))
        .filter(F.col("sd") > 0)
    )
    z = (F.col("prf_rate") - F.col("mu")) / F.col("sd")
    return (
        survey.join(stats, "measure_cd")
        .filter(F.abs(F.col("prf_rate") - F.col("mu")) > threshold * F.col("sd"))
        .select("org_PAC_ID", "measure_cd", "prf_rate", z.alias("z"))
    )


def org_measure_pivot(survey: DataFrame, measures: tuple[str, ...] = SURVEY_MEASURES) -> DataFrame:
    """One row per organisation with its mean rate on each survey measure.

    The measure list is fixed, so the pivot needs no extra pass to find it.
    """
    p = (
        survey.filter(F.col("org_PAC_ID").isNotNull())
        .groupBy("org_PAC_ID")
        .pivot("measure_cd", list(measures))
        .agg(F.avg("prf_rate"))
    )
    names = {m: f"rate_{m.lower()}" for m in measures}
    p = p.withColumnsRenamed(names)
    rates = [F.col(n) for n in names.values()]
    n_measures = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in rates), F.lit(0))
    return p.select("org_PAC_ID", *rates, n_measures.cast(T.IntegerType()).alias("n_measures"))


# -------------------------------------------------------------------- scores


def scores_upsert_latest(scores_every_landing: DataFrame) -> DataFrame:
    """One row per (NPI, org_pac_id, source): the most recently landed row wins.

    The winner has the greatest landed_at, then file_id; within a landing the
    greatest final_MIPS_score (NULL lowest), then Quality_category_score. A
    ``max`` over an ordered struct is associative, so merging landings one
    by one, or re-applying one, gives the same table.
    """
    key = ["NPI", "org_pac_id", "source"]
    values = [
        "Quality_category_score", "PI_category_score", "IA_category_score",
        "final_MIPS_score_without_CPB", "final_MIPS_score",
    ]
    order = F.struct(
        "landed_at", "file_id", "final_MIPS_score", "Quality_category_score",
        "PI_category_score", "IA_category_score", "final_MIPS_score_without_CPB",
    )
    return (
        scores_every_landing.filter(F.col("NPI").isNotNull() & F.col("org_pac_id").isNotNull()
                                    & F.col("source").isNotNull())
        .groupBy(*key)
        .agg(F.max(order).alias("w"))
        .select(*key, *[F.col(f"w.{v}").alias(v) for v in values],
                F.col("w.landed_at").alias("updated_at"))
    )


def restated_scores_report(scores_every_landing: DataFrame) -> DataFrame:
    """Score keys whose final score took two or more distinct values across
    landings, with the first landing's and the winning value."""
    key = ["NPI", "org_pac_id", "source"]
    first = F.struct(
        F.col("landed_at"),
        F.col("file_id"),
        F.col("final_MIPS_score").isNull().alias("missing"),
        (-F.col("final_MIPS_score")).alias("neg_final"),
    )
    last = F.struct("landed_at", "file_id", "final_MIPS_score", "Quality_category_score")
    return (
        scores_every_landing.dropna(subset=key).groupBy(*key)
        .agg(
            F.count_distinct("final_MIPS_score").alias("n_values"),
            F.count_distinct("file_id").alias("n_landings"),
            F.min(first).alias("f"),
            F.max(last).alias("l"),
        )
        .filter(F.col("n_values") >= 2)
        .select(*key, "n_values", "n_landings",
                (-F.col("f.neg_final")).alias("first_final"),
                F.col("l.final_MIPS_score").alias("last_final"))
    )


def keys_by_state(upserted: DataFrame, directory: DataFrame) -> DataFrame:
    """Latest score keys joined to the distinct (NPI, org_pac_id, State)."""
    locs = directory.select("NPI", "org_pac_id", "State").distinct()
    return upserted.join(locs, ["NPI", "org_pac_id"])


def score_stats_by_state_source(upserted: DataFrame, directory: DataFrame) -> DataFrame:
    """Final score statistics per (State, source), each key once per state."""
    return keys_by_state(upserted, directory).groupBy("State", "source").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.avg("final_MIPS_score").alias("mean_final"),
        F.min("final_MIPS_score").alias("min_final"),
        F.max("final_MIPS_score").alias("max_final"),
        F.avg("Quality_category_score").alias("mean_quality"),
    )


def org_score_rank_in_state(upserted: DataFrame, directory: DataFrame) -> DataFrame:
    """Organisations ranked within their state by their clinicians' mean final
    score (equal means share a rank). The window runs over one row per
    organisation, not per clinician."""
    score = F.col("final_MIPS_score")
    exact = score.try_cast("decimal(28,9)")
    per_org = (
        keys_by_state(upserted, directory)
        .groupBy("State", "org_pac_id")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.avg("final_MIPS_score").alias("mean_final"),
            # Sums of doubles depend on their order in the last bits; decimal
            # sums don't, so equal means share a rank and others never do.
            # Scores too large for a decimal rank by their plain mean.
            F.coalesce(
                F.when(F.count(exact) == F.count(score), F.sum(exact).cast("double") / F.count(score)), F.avg(score)
            ).alias("exact_mean"),
        )
        .filter(F.col("mean_final").isNotNull())
    )
    w = Window.partitionBy("State").orderBy(F.col("exact_mean").desc())
    return per_org.withColumn("rank", F.rank().over(w).cast(T.LongType())).drop("exact_mean")


def survey_vs_score_by_org(survey: DataFrame, upserted: DataFrame) -> DataFrame:
    """Per organisation, mean survey rate beside the mean final score."""
    s = survey.filter(F.col("org_PAC_ID").isNotNull()).groupBy(
        F.col("org_PAC_ID").alias("org_pac_id")
    ).agg(F.avg("prf_rate").alias("mean_rate"), F.count(F.lit(1)).alias("n_survey_rows"))
    m = upserted.groupBy("org_pac_id").agg(
        F.avg("final_MIPS_score").alias("mean_final"), F.count(F.lit(1)).alias("n_score_keys")
    )
    return (
        s.join(m, "org_pac_id")
        .filter(F.col("mean_rate").isNotNull() & F.col("mean_final").isNotNull())
        .select("org_pac_id", "mean_rate", "mean_final", "n_survey_rows", "n_score_keys")
    )


def measure_score_correlation(survey: DataFrame, upserted: DataFrame) -> DataFrame:
    """Pearson correlation, per measure, between an organisation's rate on the
    measure and its mean final score, across organisations. A measure without
    any pair of both has n_orgs 0."""
    orgs = survey_vs_score_by_org(survey, upserted).select("org_pac_id", "mean_final")
    rates = (
        survey.groupBy(F.col("org_PAC_ID").alias("org_pac_id"), "measure_cd")
        .agg(F.avg("prf_rate").alias("rate"))
    )
    both = F.col("rate").isNotNull() & F.col("mean_final").isNotNull()
    x, y = F.when(both, F.col("rate")), F.when(both, F.col("mean_final"))
    ok = (F.count(x) >= 2) & (F.var_samp(x) > 0) & (F.var_samp(y) > 0)
    return rates.join(orgs, "org_pac_id", "left").groupBy("measure_cd").agg(
        F.count(x).alias("n_orgs"), F.when(ok, F.corr(x, y)).alias("pearson")
    )


def unmatched_score_keys(scores: DataFrame, directory: DataFrame) -> DataFrame:
    """Score (NPI, org_pac_id) keys with no directory row of equal text."""
    keys = (
        scores.filter(F.col("NPI").isNotNull() & F.col("org_pac_id").isNotNull())
        .groupBy("NPI", "org_pac_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return keys.join(npi_org_pairs(directory), ["NPI", "org_pac_id"], "left_anti")


def unmatched_survey_orgs(survey: DataFrame, directory: DataFrame) -> DataFrame:
    """Survey organisation ids that match no directory id by numeric value."""
    ids = (
        survey.filter(F.col("org_PAC_ID").isNotNull())
        .groupBy(F.col("org_PAC_ID").alias("org_pac_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("_k", parse_decimal("org_pac_id"))
    )
    dir_keys = (
        directory.select(parse_decimal("org_pac_id").alias("_k"))
        .filter(F.col("_k").isNotNull())
        .distinct()
    )
    return ids.join(dir_keys, "_k", "left_anti").select("org_pac_id", "n_rows")


def name_duplicate_candidates(directory: DataFrame) -> DataFrame:
    """Groups of two or more clinician ids with the same normalised last and
    first name, school and graduation year."""
    keyed = (
        directory.filter(
            F.col("NPI").isNotNull() & F.col("Last_name").isNotNull() & F.col("First_name").isNotNull()
            & F.col("Med_sch").isNotNull() & F.col("Grd_yr").isNotNull()
        )
        .select("NPI", "Last_name", "First_name", "Med_sch", "Grd_yr")
        .distinct()
        .select(
            "NPI", "Med_sch", "Grd_yr",
            normalise_name("Last_name").alias("last_norm"),
            normalise_name("First_name").alias("first_norm"),
        )
    )
    key = ["last_norm", "first_norm", "Med_sch", "Grd_yr"]
    return (
        keyed.select(*key, "NPI").distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_npi"), F.array_sort(F.collect_list("NPI")).alias("npis"))
        .filter(F.col("n_npi") >= 2)
    )


def score_categories_by_specialty(upserted: DataFrame, directory: DataFrame) -> DataFrame:
    """Mean category and final scores per primary specialty.

    Latest score keys are joined to the distinct (NPI, org_pac_id, pri_spec)
    of the directory, so each key counts once per specialty it is listed with.
    """
    specs = directory.select("NPI", "org_pac_id", "pri_spec").distinct()
    joined = upserted.join(specs, ["NPI", "org_pac_id"])
    return joined.groupBy("pri_spec").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.avg("Quality_category_score").alias("mean_quality"),
        F.avg("PI_category_score").alias("mean_pi"),
        F.avg("IA_category_score").alias("mean_ia"),
        F.avg("final_MIPS_score").alias("mean_final"),
    )
