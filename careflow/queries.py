"""Named queries over a raw zone.

Each function takes a ``SparkSession`` and the raw zone's root folder
(holding ``directory_raw``, ``survey_raw``, ``score_raw`` and
``landed_files`` as Parquet) and returns a lazy ``DataFrame``. Parameters
default to the current deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.operators import cleaning, graph, history, manifest, models, sketches, upserts, validation
from careflow.plans import dashboards, documents, loads, merges, recovery, reports, views, warehouse
from careflow.schemas import DIRECTORY_SCHEMA, SURVEY_SCHEMA
from careflow.session import new_work_dir
from careflow.sources import landings
from careflow.sources.csv_io import read_clean, write_clean
from careflow.sources.raw_zone import RawZone

# ------------------------------------------------------------------ cleaning


def _clean_zone(spark: SparkSession, clean_zone: str | None) -> str:
    return clean_zone.rstrip("/") if clean_zone else new_work_dir(spark, "clean")


def clean_survey(
    spark: SparkSession, root: str, period: str | None = None, clean_zone: str | None = None
) -> DataFrame:
    """One survey delivery cleaned into typed survey rows.

    They are also written as clean files, with a quarantine of unreadable rows
    beside them, to ``clean_zone`` (default: a new working folder).
    """
    z = RawZone.load(spark, root)
    rows = landings.delivery_rows(z.survey, z.landed, "survey", period)
    return loads.publish_clean(spark, "survey", rows, _clean_zone(spark, clean_zone), period or "latest")


def clean_directory(
    spark: SparkSession, root: str, period: str | None = None, clean_zone: str | None = None
) -> DataFrame:
    """One directory delivery cleaned into typed directory rows, and written like ``clean_survey``."""
    z = RawZone.load(spark, root)
    rows = landings.delivery_rows(z.directory, z.landed, "directory", period)
    return loads.publish_clean(spark, "directory", rows, _clean_zone(spark, clean_zone), period or "latest")


def clean_scores(spark: SparkSession, root: str, clean_zone: str | None = None) -> DataFrame:
    """The score feed (latest landing of every path) cleaned into typed rows,
    and written like ``clean_survey``."""
    z = RawZone.load(spark, root)
    rows = landings.all_deliveries_rows(z.scores, z.landed, "scores")
    return loads.publish_clean(spark, "scores", rows, _clean_zone(spark, clean_zone), "latest")


# --------------------------------------------------------------------- views


def clinician_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile per clinician, gender and telehealth flag; registered as a view."""
    df = views.clinician_profile(RawZone.load(spark, root).directory_delivery())
    df.createOrReplaceTempView("clinician_profile")
    return df


def org_experience_map(spark: SparkSession, root: str) -> DataFrame:
    """Survey measures with every location of the organisation; registered as a view."""
    z = RawZone.load(spark, root)
    df = views.org_experience_map(z.survey_delivery(), z.directory_delivery())
    df.createOrReplaceTempView("org_experience_map")
    return df


def clinician_state_roster(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clinician roster rows; registered as a view."""
    df = views.clinician_state_roster(RawZone.load(spark, root).directory_delivery())
    df.createOrReplaceTempView("clinician_state_roster")
    return df


def scores_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Scores with the state and city of each matching directory row; a view."""
    z = RawZone.load(spark, root)
    df = views.scores_by_location(z.directory_delivery(), z.scores_current())
    df.createOrReplaceTempView("scores_by_location")
    return df


# ---------------------------------------------------------------- dashboards


def dash_clinician_location(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians per state and primary specialty."""
    roster = views.clinician_state_roster(RawZone.load(spark, root).directory_delivery())
    return dashboards.clinician_location(roster)


def dash_clinician_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians and mean greatest experience by gender, credential, telehealth."""
    profile = views.clinician_profile(RawZone.load(spark, root).directory_delivery())
    return dashboards.clinician_demographics(profile)


def dash_patient_experience(spark: SparkSession, root: str) -> DataFrame:
    """Mean survey rate per state and measure."""
    z = RawZone.load(spark, root)
    return dashboards.patient_experience(
        views.org_experience_map(z.survey_delivery(), z.directory_delivery(), columns=("State",))
    )


# -------------------------------------------------------------- load checks


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the cleaned tables and the views, as after every load.

    The inputs are cleaned once and stored; the seven counts are global
    aggregates over them, unioned into one small result.
    """
    z = RawZone.load(spark, root)
    survey, directory, scores = (
        loads.stored(spark, df, "counted") for df in (z.survey_delivery(), z.directory_delivery(), z.scores_current())
    )
    frames = {
        "clean_survey": survey,
        "clean_directory": directory,
        "clean_scores": scores,
        "clinician_profile": views.clinician_profile(directory),
        "org_experience_map": views.org_experience_map(survey, directory),
        "clinician_state_roster": views.clinician_state_roster(directory),
        "scores_by_location": views.scores_by_location(directory, scores),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")
        for name, df in frames.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def count_distinct_orgs(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct organisation ids (as text) in the cleaned survey."""
    return RawZone.load(spark, root).survey_delivery().agg(
        F.count_distinct("org_PAC_ID").alias("n_orgs")
    )


def preview_limit(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the cleaned directory, for a quick look."""
    return RawZone.load(spark, root).directory_delivery().limit(n)


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with rank 1..n (top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType())
    ).select("rank", *df.columns)


def topk_roster_by_npi(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` roster rows by NPI, ties broken by the remaining columns."""
    roster = views.clinician_state_roster(RawZone.load(spark, root).directory_delivery())
    order = [F.col(c).asc_nulls_last() for c in views.ROSTER_COLUMNS]
    return _ranked_top(roster, order, n)


def topk_experience_map(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the survey-location map by organisation, state, city, measure."""
    z = RawZone.load(spark, root)
    m = views.org_experience_map(z.survey_delivery(), z.directory_delivery())
    keys = ["org_pac_id", "State", "City", "measure_cd", "measure_title", "prf_rate",
            "patient_count", "num_org_mem"]
    order = [F.col(c).asc_nulls_last() for c in keys]
    return _ranked_top(m, order, n)


# ------------------------------------------------------------ directory reports


def _directory(spark: SparkSession, root: str) -> DataFrame:
    return RawZone.load(spark, root).directory_delivery()


def multi_org_clinicians(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians listed with more than one organisation in the current delivery."""
    return reports.multi_org_clinicians(_directory(spark, root))


def org_pair_shared_clinicians(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of organisations sharing clinicians, with the number shared."""
    return reports.org_pair_shared_clinicians(_directory(spark, root))


def location_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Clinician counts rolled up from city to state to nation."""
    return reports.location_rollup(_directory(spark, root))


def graduation_cohort_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians per state and graduation decade."""
    return reports.graduation_cohort_by_state(_directory(spark, root))


def clinicians_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians, organisations and states per five-digit ZIP code."""
    return reports.clinicians_per_zip(_directory(spark, root))


def clinicians_per_org(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians, rows, states and cities per organisation."""
    return reports.clinicians_per_org(_directory(spark, root))


def org_member_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared member counts against listed clinicians per organisation."""
    return reports.org_member_check(_directory(spark, root))


def telehealth_rate_by_state_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Share of clinicians offering telehealth per state and specialty."""
    return reports.telehealth_rate_by_state_specialty(_directory(spark, root))


def experience_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Exact experience distribution per primary specialty."""
    return reports.experience_by_specialty(_directory(spark, root))


def school_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten schools with the most clinicians."""
    return reports.school_top10(_directory(spark, root))


def telehealth_trend(spark: SparkSession, root: str) -> DataFrame:
    """Telehealth adoption per directory delivery."""
    return reports.telehealth_trend(RawZone.load(spark, root).directory_by_period())


def clinician_presence(spark: SparkSession, root: str) -> DataFrame:
    """First, last and number of deliveries listing each clinician."""
    z = RawZone.load(spark, root)
    latest = landings.latest_period(z.landed, "directory")
    return reports.clinician_presence(z.directory_by_period(), latest)


def directory_changes_between_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians added, removed or changed between consecutive deliveries."""
    z = RawZone.load(spark, root)
    periods = landings.feed_landings(z.landed, "directory")
    return history.directory_changes(z.directory_by_period(), periods)


def clinician_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned clinician history: a persistent table that each call brings
    up to date by merging the deliveries landed since."""
    z = RawZone.load(spark, root)
    return merges.update_history(spark, merges.table_for(root, "history"), z.directory, z.landed)


# --------------------------------------------------------------- survey reports


def survey_measure_national(spark: SparkSession, root: str) -> DataFrame:
    """National summary per survey measure."""
    return reports.survey_measure_national(RawZone.load(spark, root).survey_delivery())


def survey_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows more than three standard deviations from the measure mean."""
    return reports.survey_rate_anomalies(RawZone.load(spark, root).survey_delivery())


def org_measure_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per organisation with its rate on each of the twelve measures."""
    return reports.org_measure_pivot(RawZone.load(spark, root).survey_delivery())


def unmatched_survey_orgs(spark: SparkSession, root: str) -> DataFrame:
    """Survey organisations with no directory location under the numeric match."""
    z = RawZone.load(spark, root)
    return reports.unmatched_survey_orgs(z.survey_delivery(), z.directory_delivery())


def survey_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current survey result per organisation and measure: a persistent
    table into which each call merges the deliveries landed since."""
    z = RawZone.load(spark, root)
    merged = merges.merge_surveys(spark, merges.table_for(root, "survey"), z.survey, z.landed)
    return merged.select(
        *upserts.SURVEY_KEY, "period", "Facility_Name", "measure_title", "prf_rate", "patient_count",
        F.col("landed_at").alias("updated_at"),
    )


# ---------------------------------------------------------------- score reports


def scores_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest score row per (clinician, organisation, source): a persistent
    table into which each call merges the files landed since."""
    z = RawZone.load(spark, root)
    merged = merges.merge_scores(spark, merges.table_for(root, "scores"), z.scores, z.landed)
    return merged.select(
        *upserts.SCORE_KEY, "Quality_category_score", "PI_category_score", "IA_category_score",
        "final_MIPS_score_without_CPB", "final_MIPS_score", F.col("landed_at").alias("updated_at"),
    )


def restated_scores_report(spark: SparkSession, root: str) -> DataFrame:
    """Score keys restated by a later landing, with first and latest values."""
    return reports.restated_scores_report(RawZone.load(spark, root).scores_every_landing())


def score_stats_by_state_source(spark: SparkSession, root: str) -> DataFrame:
    """Final score statistics per state and reporting source."""
    z = RawZone.load(spark, root)
    latest = reports.scores_upsert_latest(z.scores_every_landing())
    return reports.score_stats_by_state_source(latest, z.directory_delivery())


def org_score_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Organisations ranked within each state by mean final score."""
    z = RawZone.load(spark, root)
    latest = reports.scores_upsert_latest(z.scores_every_landing())
    return reports.org_score_rank_in_state(latest, z.directory_delivery())


def survey_vs_score_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Per organisation, survey rate beside mean final score."""
    z = RawZone.load(spark, root)
    latest = reports.scores_upsert_latest(z.scores_every_landing())
    return reports.survey_vs_score_by_org(z.survey_delivery(), latest)


def measure_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per measure, correlation across organisations of rate and final score."""
    z = RawZone.load(spark, root)
    latest = reports.scores_upsert_latest(z.scores_every_landing())
    return reports.measure_score_correlation(z.survey_delivery(), latest)


def unmatched_score_keys(spark: SparkSession, root: str) -> DataFrame:
    """Score keys with no row in the current directory delivery."""
    z = RawZone.load(spark, root)
    return reports.unmatched_score_keys(z.scores_current(), z.directory_delivery())


# ------------------------------------------------------------ feed validation


def validate_directory_feed(spark: SparkSession, root: str, clean_zone: str | None = None) -> DataFrame:
    """Directory rows of every landing that the typed load cannot take, also
    written to the quarantine of ``clean_zone`` (default: a new working folder)."""
    z = RawZone.load(spark, root)
    rows = landings.every_landing_rows(z.directory, z.landed, "directory", "period")
    return loads.publish_failures(validation.validate_directory(rows), _clean_zone(spark, clean_zone), "directory")


def validate_survey_feed(spark: SparkSession, root: str, clean_zone: str | None = None) -> DataFrame:
    """Survey rows of every landing that the typed table or joins cannot use,
    written as by ``validate_directory_feed``."""
    z = RawZone.load(spark, root)
    rows = landings.every_landing_rows(z.survey, z.landed, "survey", "period")
    return loads.publish_failures(validation.validate_survey(rows), _clean_zone(spark, clean_zone), "survey")


def validate_scores_feed(spark: SparkSession, root: str, clean_zone: str | None = None) -> DataFrame:
    """Score rows of every landing without organisation or with bad scores,
    written as by ``validate_directory_feed``."""
    z = RawZone.load(spark, root)
    return loads.publish_failures(validation.validate_scores(z.scores), _clean_zone(spark, clean_zone), "scores")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows and files per feed, period and reason."""
    z = RawZone.load(spark, root)
    d = validation.validate_directory(
        landings.every_landing_rows(z.directory, z.landed, "directory", "period"))
    s = validation.validate_survey(
        landings.every_landing_rows(z.survey, z.landed, "survey", "period"))
    m = validation.validate_scores(
        landings.every_landing_rows(z.scores, z.landed, "scores", "period"), extra=("period",))
    return validation.quarantine_summary(d, s, m)


def feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, tokens and distinct values of every raw feed column."""
    z = RawZone.load(spark, root)
    return validation.feed_null_profile(
        {"directory_raw": z.directory, "survey_raw": z.survey, "score_raw": z.scores}
    )


def directory_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw, distinct and distinct-after-cleaning rows per directory delivery."""
    z = RawZone.load(spark, root)
    rows = landings.all_deliveries_rows(z.directory, z.landed, "directory", "period")
    return validation.directory_duplicate_report(rows)


def conflicting_clinicians(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians whose rows in one delivery disagree on gender or line-2 flag."""
    z = RawZone.load(spark, root)
    rows = landings.all_deliveries_rows(z.directory, z.landed, "directory", "period")
    return validation.conflicting_clinicians(rows)


def id_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Organisation ids written more than one way across the three feeds."""
    z = RawZone.load(spark, root)
    ids = (
        z.directory.select("org_pac_id")
        .unionByName(z.survey.select("org_pac_id"))
        .unionByName(z.scores.select("org_pac_id"))
    )
    return validation.id_spelling_variants(ids)


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Landings that arrived after files of a later period of the same feed."""
    return history.late_file_report(RawZone.load(spark, root).landed)


# ------------------------------------------------------ files, tables and loads


def _periods(spark: SparkSession, root: str, feed: str) -> list[str]:
    """The feed's delivery periods: one value per delivery, read from the manifest."""
    rows = loads.periods_of(spark, root, feed).orderBy("period").collect()
    return [r.period for r in rows]


def directory_monthly_load(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Run the directory refresh for ``period`` (default: every delivery, the
    latest one twice, as a rerun) and return the typed directory table."""
    zones = loads.Zones.under(new_work_dir(spark, "directory-load"))
    periods = [period] if period else _periods(spark, root, "directory")
    for p in periods + periods[-1:]:
        table = loads.directory_monthly_load(spark, root, zones, p)
    cols = [f.name for f in DIRECTORY_SCHEMA.fields]
    return table.select("period", *cols)


def survey_monthly_load(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Run the survey refresh for ``period`` (default: every delivery, in reverse
    order and the first one twice) and return the typed survey table."""
    zones = loads.Zones.under(new_work_dir(spark, "survey-load"))
    periods = [period] if period else _periods(spark, root, "survey")[::-1]
    for p in periods + periods[:1]:
        table = loads.survey_monthly_load(spark, root, zones, p)
    cols = [f.name for f in SURVEY_SCHEMA.fields]
    return table.select("period", *cols)


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Publish each directory delivery as its own batch in the clean zone
    (republishing the latest one) and read every batch back."""
    zone = new_work_dir(spark, "publish")
    z = RawZone.load(spark, root)
    every = z.directory_by_period().withColumnRenamed("period", "batch")
    loads.publish_batches(every, zone, "directory")
    latest = landings.latest_period(z.landed, "directory")
    loads.publish_batches(every.filter(F.col("batch") == latest), zone, "directory")
    return loads.read_published(spark, zone, "directory", DIRECTORY_SCHEMA).select(
        "batch", "NPI", "org_pac_id", "zipcode", "Years_exp"
    )


def csv_sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Append two survey deliveries to one clean-format folder and read it back."""
    out = new_work_dir(spark, "append") + "/survey"
    z = RawZone.load(spark, root)
    for p in _periods(spark, root, "survey"):
        write_clean(z.survey_delivery(p).withColumn("period", F.lit(p)), out, mode="append",
                    partition_by=("period",))
    schema = T.StructType(SURVEY_SCHEMA.fields + [T.StructField("period", T.StringType())])
    df = read_clean(spark, out, schema)
    return df.select("period", *[f.name for f in SURVEY_SCHEMA.fields])


def truncate_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load the survey table with the first delivery, empty it keeping its
    schema, and reload it from the latest delivery."""
    zones = loads.Zones.under(new_work_dir(spark, "truncate"))
    z = RawZone.load(spark, root)
    periods = _periods(spark, root, "survey")
    table = loads.create_typed_table(spark, zones, "survey", "survey_reload")
    z.survey_delivery(periods[0]).write.insertInto(table)
    return loads.truncate_then_load(spark, table, z.survey_delivery(periods[-1]))


def create_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespaces, then the typed tables in the table namespace,
    loaded from the current deliveries; list them with their row counts."""
    work = new_work_dir(spark, "namespace")
    names = loads.create_namespace(spark, work)
    db = names[0]
    z = RawZone.load(spark, root)
    current = {
        "survey": z.survey_delivery(),
        "directory": z.directory_delivery(),
        "scores": z.scores_current(),
    }
    for feed, df in current.items():
        df.write.mode("errorifexists").option("path", f"{work}/{db}/{feed}").saveAsTable(f"{db}.{feed}")
    counts = [
        spark.table(f"{db}.{feed}").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(db).alias("namespace"), F.lit(feed).alias("table_name"), "n_rows")
        for feed in current
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def list_stage(spark: SparkSession, root: str, feed: str = "scores") -> DataFrame:
    """Files currently present in one feed's raw zone: a rewritten path shows
    its latest landing."""
    landed = RawZone.load(spark, root).landed
    return landings.latest_landings(landed, feed).select(
        "path", F.col("n_bytes").alias("size"), F.col("landed_at").alias("last_modified")
    )


def load_history(
    spark: SparkSession, root: str, as_of: str | None = None, lookback_hours: float = 1.0
) -> DataFrame:
    """Score files loaded within ``lookback_hours`` before ``as_of`` (default:
    the latest score landing), with raw and loaded row counts."""
    z = RawZone.load(spark, root)
    return manifest.load_history(z.scores, z.landed, as_of, lookback_hours)


def scores_raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw score feed unchanged in the raw zone (latest landing per
    path, one batch per period) and read it back with each row's path."""
    zone = new_work_dir(spark, "raw-landing")
    z = RawZone.load(spark, root)
    return manifest.land_raw_feed(spark, z.scores, z.landed, "scores", zone)


# ------------------------------------------------------------- networks


def org_affiliation_components(spark: SparkSession, root: str) -> DataFrame:
    """Organisation networks linked by shared clinicians, labelled by their
    smallest organisation id."""
    return graph.org_affiliation_components(reports.npi_org_pairs(_directory(spark, root)))


def name_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Different clinician ids sharing a normalised name, school and year."""
    return reports.name_duplicate_candidates(_directory(spark, root))


# --------------------------------------------------------- approximate reports


def approx_distinct_clinicians_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clinicians per state."""
    return sketches.approx_distinct_by(_directory(spark, root), "State", "NPI")


def approx_experience_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of experience per specialty."""
    values = reports.experience_per_specialty_clinician(_directory(spark, root))
    return sketches.approx_quantiles_by(values, "pri_spec", "years")


def approx_top_schools(spark: SparkSession, root: str) -> DataFrame:
    """Schools holding at least one percent of directory rows."""
    return sketches.frequent_values(_directory(spark, root), "Med_sch", 0.01)


def stratified_sample_by_state(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """About ``fraction`` of the cleaned directory rows of every state."""
    z = RawZone.load(spark, root)
    rows = landings.delivery_rows(z.directory, z.landed, "directory")
    # Rows that look alike once cleaned still differ here, so each has its own draw.
    drawn = sketches.bernoulli_sample(cleaning.prepare(rows, "directory"), fraction, seed)
    return cleaning.split(drawn, "directory")[0].select(
        "NPI", "Ind_enrl_ID", "org_pac_id", "State", "City", "pri_spec", "Years_exp", "zipcode"
    )


# ------------------------------------------------------------------- models


def telehealth_adoption_model(spark: SparkSession, root: str) -> DataFrame:
    """Telehealth probability for held-out clinicians from their profile."""
    return models.telehealth_adoption_model(_directory(spark, root))


def final_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted final score before bonus for held-out score rows."""
    return models.final_score_model(RawZone.load(spark, root).scores)


def org_measure_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of organisations with similar patient-experience profiles."""
    pivot = reports.org_measure_pivot(RawZone.load(spark, root).survey_delivery())
    rates = [c for c in pivot.columns if c.startswith("rate_")]
    return models.org_measure_clusters(pivot, rates)


def score_categories_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Mean quality, promoting-interoperability, improvement-activity and
    final scores per primary specialty of the current directory."""
    z = RawZone.load(spark, root)
    latest = reports.scores_upsert_latest(z.scores_every_landing())
    return reports.score_categories_by_specialty(latest, z.directory_delivery())


def survey_org_quarantine_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each organisation's survey rows that cannot be loaded, per delivery."""
    z = RawZone.load(spark, root)
    rows = landings.all_deliveries_rows(z.survey, z.landed, "survey", "period")
    return validation.survey_org_quarantine_rate(cleaning.prepare_survey(rows))


def directory_quarantine_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined directory rows per delivery, organisation and reason."""
    z = RawZone.load(spark, root)
    rows = landings.all_deliveries_rows(z.directory, z.landed, "directory", "period")
    return validation.directory_quarantine_by_org(cleaning.prepare_directory(rows, keep=("period",)))


def score_quarantine_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Rows with unreadable scores per file and organisation, over every landing
    of the score feed and of the organisations' own submissions."""
    z = RawZone.load(spark, root)
    scores = landings.every_landing_rows(z.scores, z.landed, "scores", "period", "landed_at")
    submissions = landings.rows_of_landings(
        landings.read_raw(spark, root, "score_submissions"),
        landings.read_raw(spark, root, "submission_files"), "period", "landed_at")
    return validation.score_quarantine_by_org(cleaning.prepare_scores(scores), "scores").unionByName(
        validation.score_quarantine_by_org(cleaning.prepare_scores(submissions), "submissions"))


# ------------------------------------------------------- warehouse and exports


def warehouse_rebuild(spark: SparkSession, root: str, database: str = "careflow_warehouse") -> DataFrame:
    """Drop the warehouse database, load every delivery anew and count its tables' periods."""
    return warehouse.rebuild(spark, root, loads.Zones.under(new_work_dir(spark, "warehouse")), database)


def catalog_views(spark: SparkSession, root: str, database: str = "careflow_views") -> DataFrame:
    """Row counts of the stored reporting views before and after the tables are reloaded."""
    zones = loads.Zones.under(new_work_dir(spark, "catalog-views"))
    warehouse.forget_database(spark, database, new_work_dir(spark, "forgotten"))
    return warehouse.view_counts_after_reload(spark, root, zones, database)


def load_reconciliation(spark: SparkSession, root: str, database: str = "careflow_audit") -> DataFrame:
    """What became of every raw row of each feed and period in a load of all deliveries."""
    zones = loads.Zones.under(new_work_dir(spark, "reconciled"))
    warehouse.forget_database(spark, database, new_work_dir(spark, "forgotten"))
    return warehouse.audited_load(spark, root, zones, database)


def clinician_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per clinician, written as JSON lines and read back."""
    z = RawZone.load(spark, root)
    latest = reports.scores_upsert_latest(z.scores_every_landing())
    found = documents.clinician_documents(z.directory_delivery(), z.survey_delivery(), latest)
    return documents.write_documents(found, new_work_dir(spark, "clinician-documents"))


def clinician_state_balance(spark: SparkSession, root: str) -> DataFrame:
    """Clinicians listed, delisted and moving between states from delivery to delivery."""
    z = RawZone.load(spark, root)
    return recovery.clinician_state_balance(z.directory_by_period(), _periods(spark, root, "directory"))


def org_id_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Proposed organisation ids for survey and score rows that lost theirs."""
    z = RawZone.load(spark, root)
    return recovery.org_id_recovery(z.directory, z.survey, z.scores)
