"""Physical plans: built-in expressions only where it matters, no pair
joins, and pruning and filters reaching the scans."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careflow import queries as Q
from careflow.operators import cleaning
from careflow.schemas import DIRECTORY_DROPPED_COLUMNS
from careflow.sources.raw_zone import RawZone

from .conftest import data_root

NO_PYTHON = [
    "clean_survey", "clean_directory", "clean_scores", "clinician_profile", "org_experience_map",
    "clinician_state_roster", "scores_by_location", "dash_clinician_location",
    "dash_clinician_demographics", "dash_patient_experience",
]
NO_PAIR_JOINS = NO_PYTHON + [
    "multi_org_clinicians", "org_pair_shared_clinicians", "late_file_report",
    "directory_changes_between_deliveries", "unmatched_survey_orgs", "score_stats_by_state_source",
    "measure_score_correlation", "id_spelling_variants", "quarantine_summary",
]


# The queries that clean one feed write files first and return what they
# stored; these are the cleanings behind them.
CLEANINGS = {
    "clean_survey": RawZone.survey_delivery,
    "clean_directory": RawZone.directory_delivery,
    "clean_scores": RawZone.scores_current,
}


def frame(spark, name: str):
    root = f"{data_root()}/sf0.001"
    return CLEANINGS[name](RawZone.load(spark, root)) if name in CLEANINGS else getattr(Q, name)(spark, root)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_evaluation(spark, name):
    p = plan(frame(spark, name))
    assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("name", NO_PAIR_JOINS)
def test_no_nested_loop_or_cartesian_join(spark, name):
    p = plan(frame(spark, name))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_scans_are_pruned_and_filtered(spark):
    df = frame(spark, "clean_directory")
    text = df._jdf.queryExecution().toString()
    scan = [line for line in text.splitlines() if "directory_raw.parquet" in line][0]
    for dropped in DIRECTORY_DROPPED_COLUMNS:
        assert f"{dropped}:" not in scan.split("ReadSchema")[-1]
    assert "EqualTo(feed,directory)" in text


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_cleaning_ignores_partitioning(spark, parts):
    raw = spark.read.parquet(f"{data_root()}/odd/directory_raw.parquet")
    base = sorted(map(tuple, cleaning.clean_directory(raw).collect()), key=str)
    again = sorted(map(tuple, cleaning.clean_directory(raw.repartition(parts)).collect()), key=str)
    assert base == again
