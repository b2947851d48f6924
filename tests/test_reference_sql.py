"""Each named query equals its reference SQL, on clean-ish and odd data."""

from __future__ import annotations

import pytest

from careflow import queries as Q
from careflow import queries_sql as S

from .compare import assert_same, duck

CASES = {
    "clean_survey": (Q.clean_survey, S.CLEAN_SURVEY_SQL),
    "clean_directory": (Q.clean_directory, S.CLEAN_DIRECTORY_SQL),
    "clean_scores": (Q.clean_scores, S.CLEAN_SCORES_SQL),
    "clinician_profile": (Q.clinician_profile, S.CLINICIAN_PROFILE_SQL),
    "org_experience_map": (Q.org_experience_map, S.ORG_EXPERIENCE_MAP_SQL),
    "clinician_state_roster": (Q.clinician_state_roster, S.CLINICIAN_STATE_ROSTER_SQL),
    "scores_by_location": (Q.scores_by_location, S.SCORES_BY_LOCATION_SQL),
    "dash_clinician_location": (Q.dash_clinician_location, S.DASH_CLINICIAN_LOCATION_SQL),
    "dash_clinician_demographics": (Q.dash_clinician_demographics, S.DASH_CLINICIAN_DEMOGRAPHICS_SQL),
    "dash_patient_experience": (Q.dash_patient_experience, S.DASH_PATIENT_EXPERIENCE_SQL),
    "row_count": (Q.row_count, S.ROW_COUNT_SQL),
    "count_distinct_orgs": (Q.count_distinct_orgs, S.COUNT_DISTINCT_ORGS_SQL),
    "topk_roster_by_npi": (Q.topk_roster_by_npi, S.TOPK_ROSTER_BY_NPI_SQL),
    "topk_experience_map": (Q.topk_experience_map, S.TOPK_EXPERIENCE_MAP_SQL),
    "multi_org_clinicians": (Q.multi_org_clinicians, S.MULTI_ORG_CLINICIANS_SQL),
    "org_pair_shared_clinicians": (Q.org_pair_shared_clinicians, S.ORG_PAIR_SHARED_CLINICIANS_SQL),
    "location_rollup": (Q.location_rollup, S.LOCATION_ROLLUP_SQL),
    "graduation_cohort_by_state": (Q.graduation_cohort_by_state, S.GRADUATION_COHORT_BY_STATE_SQL),
    "clinicians_per_zip": (Q.clinicians_per_zip, S.CLINICIANS_PER_ZIP_SQL),
    "clinicians_per_org": (Q.clinicians_per_org, S.CLINICIANS_PER_ORG_SQL),
    "org_member_check": (Q.org_member_check, S.ORG_MEMBER_CHECK_SQL),
    "telehealth_rate_by_state_specialty": (Q.telehealth_rate_by_state_specialty, S.TELEHEALTH_RATE_BY_STATE_SPECIALTY_SQL),
    "experience_by_specialty": (Q.experience_by_specialty, S.EXPERIENCE_BY_SPECIALTY_SQL),
    "school_top10": (Q.school_top10, S.SCHOOL_TOP10_SQL),
    "telehealth_trend": (Q.telehealth_trend, S.TELEHEALTH_TREND_SQL),
    "clinician_presence": (Q.clinician_presence, S.CLINICIAN_PRESENCE_SQL),
    "directory_changes_between_deliveries": (Q.directory_changes_between_deliveries, S.DIRECTORY_CHANGES_BETWEEN_DELIVERIES_SQL),
    "survey_measure_national": (Q.survey_measure_national, S.SURVEY_MEASURE_NATIONAL_SQL),
    "survey_rate_anomalies": (Q.survey_rate_anomalies, S.SURVEY_RATE_ANOMALIES_SQL),
    "org_measure_pivot": (Q.org_measure_pivot, S.ORG_MEASURE_PIVOT_SQL),
    "unmatched_survey_orgs": (Q.unmatched_survey_orgs, S.UNMATCHED_SURVEY_ORGS_SQL),
    "survey_upsert_latest": (Q.survey_upsert_latest, S.SURVEY_UPSERT_LATEST_SQL),
    "scores_upsert_latest": (Q.scores_upsert_latest, S.SCORES_UPSERT_LATEST_SQL),
    "restated_scores_report": (Q.restated_scores_report, S.RESTATED_SCORES_REPORT_SQL),
    "score_stats_by_state_source": (Q.score_stats_by_state_source, S.SCORE_STATS_BY_STATE_SOURCE_SQL),
    "org_score_rank_in_state": (Q.org_score_rank_in_state, S.ORG_SCORE_RANK_IN_STATE_SQL),
    "survey_vs_score_by_org": (Q.survey_vs_score_by_org, S.SURVEY_VS_SCORE_BY_ORG_SQL),
    "measure_score_correlation": (Q.measure_score_correlation, S.MEASURE_SCORE_CORRELATION_SQL),
    "unmatched_score_keys": (Q.unmatched_score_keys, S.UNMATCHED_SCORE_KEYS_SQL),
    "validate_directory_feed": (Q.validate_directory_feed, S.VALIDATE_DIRECTORY_FEED_SQL),
    "validate_survey_feed": (Q.validate_survey_feed, S.VALIDATE_SURVEY_FEED_SQL),
    "validate_scores_feed": (Q.validate_scores_feed, S.VALIDATE_SCORES_FEED_SQL),
    "quarantine_summary": (Q.quarantine_summary, S.QUARANTINE_SUMMARY_SQL),
    "feed_null_profile": (Q.feed_null_profile, S.FEED_NULL_PROFILE_SQL),
    "directory_duplicate_report": (Q.directory_duplicate_report, S.DIRECTORY_DUPLICATE_REPORT_SQL),
    "conflicting_clinicians": (Q.conflicting_clinicians, S.CONFLICTING_CLINICIANS_SQL),
    "id_spelling_variants": (Q.id_spelling_variants, S.ID_SPELLING_VARIANTS_SQL),
    "late_file_report": (Q.late_file_report, S.LATE_FILE_REPORT_SQL),
    "clinician_history_scd2": (Q.clinician_history_scd2, S.CLINICIAN_HISTORY_SCD2_SQL),
    "score_categories_by_specialty": (Q.score_categories_by_specialty, S.SCORE_CATEGORIES_BY_SPECIALTY_SQL),
    "survey_org_quarantine_rate": (Q.survey_org_quarantine_rate, S.SURVEY_ORG_QUARANTINE_RATE_SQL),
    "score_quarantine_by_org": (Q.score_quarantine_by_org, S.SCORE_QUARANTINE_BY_ORG_SQL),
    "directory_quarantine_by_org": (Q.directory_quarantine_by_org, S.DIRECTORY_QUARANTINE_BY_ORG_SQL),
    "directory_monthly_load": (Q.directory_monthly_load, S.DIRECTORY_MONTHLY_LOAD_SQL),
    "survey_monthly_load": (Q.survey_monthly_load, S.SURVEY_MONTHLY_LOAD_SQL),
    "publish_dataset": (Q.publish_dataset, S.PUBLISH_DATASET_SQL),
    "csv_sink_append": (Q.csv_sink_append, S.CSV_SINK_APPEND_SQL),
    "truncate_reload": (Q.truncate_reload, S.TRUNCATE_RELOAD_SQL),
    "create_namespace": (Q.create_namespace, S.CREATE_NAMESPACE_SQL),
    "list_stage": (Q.list_stage, S.LIST_STAGE_SQL),
    "load_history": (Q.load_history, S.LOAD_HISTORY_SQL),
    "scores_raw_landing": (Q.scores_raw_landing, S.SCORES_RAW_LANDING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    from .conftest import data_root

    root = f"{data_root()}/{folder}"
    query, sql = CASES[name]
    assert_same(query(spark, root), duck(root), sql)
