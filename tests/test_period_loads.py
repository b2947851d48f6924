"""Reading one delivery, and replacing its period of a typed table."""

from __future__ import annotations

import pytest

from careflow import queries as Q
from careflow.plans import loads
from careflow.schemas import TYPED_SCHEMAS
from careflow.sources import landings
from careflow.sources.csv_io import read_clean

from .compare import bag, spark_rows


def test_a_period_can_end_empty(spark, scratch):
    spark.sql(
        f"CREATE TABLE replaced (a long, b string, period string) USING parquet PARTITIONED BY (period) LOCATION '{scratch}/t'"
    )
    try:
        rows = spark.createDataFrame([(1, "x"), (2, "y|'z")], "a long, b string")
        for period in ("2024-01", "2024-02", "2024-01"):
            loads.replace_period(rows, "replaced", period)
        assert spark.table("replaced").count() == 4
        loads.replace_period(rows.limit(0), "replaced", "2024-01")
        assert {r.period for r in spark.table("replaced").collect()} == {"2024-02"}
    finally:
        spark.sql("DROP TABLE replaced")


def test_one_delivery_reads_only_its_own_files(spark, scratch):
    for file_id in range(1, 5):
        spark.range(100).selectExpr(f"{file_id}L AS file_id", "id AS row").coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
    landed = spark.range(1, 5).selectExpr(
        "id AS file_id", "'survey' AS feed", "'p' || id AS path", "'2024-0' || id AS period",
        "timestamp_seconds(id) AS landed_at", "'' AS codec", "0L AS n_bytes")
    rows = landings.delivery_rows(spark.read.parquet(f"{scratch}/raw"), landed, "survey", "2024-02")
    assert {(r.file_id, r["count"]) for r in rows.groupBy("file_id").count().collect()} == {(2, 100)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_id,2), LessThanOrEqual(file_id,2)" in plan
    assert landings.delivery_rows(spark.read.parquet(f"{scratch}/raw"), landed, "survey", "2025-01").isEmpty()


@pytest.mark.parametrize("feed", ["survey", "directory", "scores"])
def test_cleaning_publishes_clean_files_and_a_quarantine(spark, odd, scratch, feed):
    rows = getattr(Q, f"clean_{feed}")(spark, odd, clean_zone=scratch)
    assert bag(spark_rows(read_clean(spark, f"{scratch}/{feed}/latest/*", TYPED_SCHEMAS[feed]))) == bag(spark_rows(rows))
    refused = spark.read.parquet(f"{scratch}/{feed}_quarantine/latest")
    assert refused.filter("size(reasons) = 0").isEmpty()


@pytest.mark.parametrize("feed", ["survey", "directory", "scores"])
def test_validation_writes_what_it_finds_beside_the_clean_files(spark, odd, scratch, feed):
    failures = getattr(Q, f"validate_{feed}_feed")(spark, odd, clean_zone=scratch)
    stored = spark.read.parquet(f"{scratch}/{feed}_quarantine").drop("run")
    assert not failures.isEmpty() and bag(spark_rows(stored)) == bag(spark_rows(failures))
