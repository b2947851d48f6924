"""Merged tables persist: they take in what has landed since, and nothing twice."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from careflow import queries as Q
from careflow import queries_sql as S
from careflow.plans import merges

from .compare import assert_same, duck

CASES = {
    "scores": (Q.scores_upsert_latest, S.SCORES_UPSERT_LATEST_SQL),
    "survey": (Q.survey_upsert_latest, S.SURVEY_UPSERT_LATEST_SQL),
    "history": (Q.clinician_history_scd2, S.CLINICIAN_HISTORY_SCD2_SQL),
}


def stored_files(spark, table: str) -> set[str]:
    return {r.f for r in spark.table(table).select(F.input_file_name().alias("f")).distinct().collect()}


@pytest.mark.parametrize("label", sorted(CASES))
def test_later_landings_are_merged_and_nothing_twice(spark, sf0001, scratch, label):
    query, sql = CASES[label]
    for name in os.listdir(sf0001):
        if name != "landed_files.parquet":
            os.symlink(f"{sf0001}/{name}", f"{scratch}/{name}")
    landed = pq.read_table(f"{sf0001}/landed_files.parquet")
    feed = "directory" if label == "history" else label
    times = sorted(landed.filter(pc.field("feed") == feed)["landed_at"].to_pylist())
    table = merges.table_for(scratch, label)
    # The manifest grows between the calls; rewritten and late files come in the later parts.
    for end in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        pq.write_table(landed.filter(pc.field("landed_at") <= end), f"{scratch}/landed_files.parquet")
        spark.catalog.refreshByPath(f"{scratch}/landed_files.parquet")
        assert_same(query(spark, scratch), duck(scratch), sql)
    files = stored_files(spark, table)
    assert_same(query(spark, scratch), duck(scratch), sql)
    assert stored_files(spark, table) == files


def test_only_buckets_with_a_changed_key_are_rewritten(spark, scratch):
    table = merges.table_for(scratch, "numbers")
    merges.ensure_table(spark, table, "k string, at bigint, v string, bucket int", "bucket")

    def merge(*rows):
        incoming = spark.createDataFrame(rows, "k string, at bigint, v string")
        merges.merge_latest(spark, table, incoming, ["k"], F.struct("at", "v"), ["at", "v"])

    merge(*((str(i), 1, "old") for i in range(100)), (None, 1, "no key"))
    before = stored_files(spark, table)
    merge(("7", 2, "new"), ("8", 0, "late"), ("9", 1, "old"))
    assert len(before - stored_files(spark, table)) == 1
    rows = {r.k: r.v for r in spark.table(table).collect()}
    assert len(rows) == 100 and rows["7"] == "new" and rows["8"] == rows["9"] == "old"
