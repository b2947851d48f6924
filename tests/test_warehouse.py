"""Warehouse jobs, stored views and cross-delivery reports against plain counts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from careflow import queries as Q
from careflow.plans import documents, loads, recovery, reports, views, warehouse
from careflow.schemas import DIRECTORY_SCHEMA, SCORE_SCHEMA, TYPED_SCHEMAS
from careflow.sources.raw_zone import RawZone

from .compare import bag
from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def test_rebuild_replaces_whatever_the_database_held(spark, root, scratch):
    z = RawZone.load(spark, root)
    warehouse.forget_database(spark, "warehouse_test", f"{scratch}/forgotten")
    spark.sql("CREATE DATABASE warehouse_test LOCATION '" + scratch + "/old'")
    spark.range(3).write.mode("overwrite").saveAsTable("warehouse_test.other")
    spark.range(3).withColumn("p/q", F.lit("it's")).write.mode("overwrite").partitionBy("p/q").saveAsTable("warehouse_test.directory")
    spark.sql("CREATE OR REPLACE VIEW warehouse_test.clinician_profile AS SELECT 1")
    kept = spark.sql("DESCRIBE TABLE EXTENDED warehouse_test.other").where("col_name = 'Location'").first().data_type
    zones = loads.Zones.under(scratch)
    first, second = (Counter(map(tuple, warehouse.rebuild(spark, root, zones, "warehouse_test").collect())) for _ in range(2))
    assert first == second
    assert {t.name for t in spark.catalog.listTables("warehouse_test") if not t.isTemporary} == {*warehouse.FEEDS, *views.VIEW_NAMES}
    # Files of earlier tables are left alone.
    assert os.listdir(kept.removeprefix("file:"))
    wanted = {
        "directory": bag(map(tuple, z.directory_by_period().select(*DIRECTORY_SCHEMA.names, "period").collect())),
        "scores": bag(map(tuple, z.scores_current("period").select(*SCORE_SCHEMA.names, "period").collect())),
    }
    for feed, rows in wanted.items():
        assert bag(map(tuple, spark.table(f"warehouse_test.{feed}").collect())) == rows
    landed = z.landed.select("feed", "period").distinct().count()
    assert sum(first.values()) == landed
    for name, period, n_rows, n_orgs in first:
        table = spark.table(f"warehouse_test.{name}").where(F.col("period") == period)
        assert (n_rows, n_orgs) == table.agg(F.count("*"), F.count_distinct("org_pac_id")).first()


def test_stored_views_equal_the_view_functions(spark, root):
    found = {r.view_name: (r.rows_before, r.rows_after) for r in Q.catalog_views(spark, root, "views_test").collect()}
    z = RawZone.load(spark, root)
    ends = z.landed.groupBy("feed").agg(F.min("period"), F.max("period")).collect()
    scores = z.scores_current()
    for at in (0, 1):
        period = {r.feed: r[at + 1] for r in ends}
        directory, survey = z.directory_delivery(period["directory"]), z.survey_delivery(period["survey"])
        frames = {
            "clinician_profile": views.clinician_profile(directory),
            "org_experience_map": views.org_experience_map(survey, directory),
            "clinician_state_roster": views.clinician_state_roster(directory),
            "scores_by_location": views.scores_by_location(directory, scores),
        }
        assert {name: df.count() for name, df in frames.items()} == {name: n[at] for name, n in found.items()}
    other = spark.newSession()
    for name, df in frames.items():
        stored = other.table(f"views_test.{name}")
        assert stored.columns == df.columns
        assert bag(map(tuple, stored.collect())) == bag(map(tuple, df.collect())), name


def test_every_raw_row_has_one_fate(spark, root):
    z = RawZone.load(spark, root)
    audit = Q.load_reconciliation(spark, root, "audit_test").collect()
    assert {(r.feed, r.period) for r in audit} == {tuple(r) for r in z.landed.select("feed", "period").distinct().collect()}
    landed = z.landed.select("file_id", "feed", "period")
    raw = Counter()
    for feed in warehouse.FEEDS:
        for r in z.feed(feed).join(landed.where(F.col("feed") == feed), "file_id").groupBy("period").count().collect():
            raw[feed, r.period] = r["count"]
    assert all(r.raw_rows == raw[r.feed, r.period] == sum(r[f] for f in warehouse.FATES) for r in audit)
    by_period = {r.period: r["count"] for r in z.directory_by_period().groupBy("period").count().collect()}
    assert all(r.loaded == by_period.get(r.period, 0) for r in audit if r.feed == "directory")


def test_a_lost_row_fails_the_audit(spark, sf0001, scratch):
    z, zones = RawZone.load(spark, sf0001), loads.Zones.under(scratch)
    warehouse.forget_database(spark, "lossy_test", f"{scratch}/forgotten")
    warehouse.create_tables(spark, zones, "lossy_test")
    refused = warehouse.load_all(spark, z, zones, "lossy_test")
    spark.table("lossy_test.survey").limit(1).write.insertInto("lossy_test.survey")
    with pytest.raises(warehouse.LoadDoesNotAddUp, match="survey"):
        warehouse.reconcile(spark, z, "lossy_test", refused)


def test_the_audit_reads_the_directory_once(spark, sf0001):
    rows = warehouse.delivered_rows(RawZone.load(spark, sf0001), "directory")
    counts = warehouse.kept_rows(rows, "directory")
    once = {(r.period, r["count"]): r.n for r in counts.collect()}
    twice = {(r.period, r["count"]): r.n for r in warehouse.kept_rows(rows.union(rows), "directory").collect()}
    assert twice == {(p, c): n * 2 if c == "kept" else n for (p, c), n in once.items()}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Relation [npi#") == 1


def _ascending(values):
    """Sorted with None first, in nested tuples too."""
    key = lambda v: tuple(map(key, v)) if isinstance(v, tuple) else (v is not None, v if v is not None else 0)
    return sorted(values, key=key)


def test_documents_equal_a_plain_gathering(spark, root):
    z = RawZone.load(spark, root)
    directory, survey = z.directory_delivery().collect(), z.survey_delivery().collect()
    scores = reports.scores_upsert_latest(z.scores_every_landing()).collect()
    listed, scored, rated = defaultdict(list), defaultdict(set), defaultdict(set)
    for r in directory:
        if r.NPI is not None:
            listed[r.NPI].append(r)
    for r in scores:
        scored[r.NPI].add((r.org_pac_id, r.source, r.final_MIPS_score))
    for r in survey:
        if r.prf_rate is not None and r.org_PAC_ID is not None:
            rated[r.org_PAC_ID].add((r.org_PAC_ID, r.measure_cd, r.prf_rate))
    found = Q.clinician_documents(spark, root).collect()
    assert sorted(r.NPI for r in found) == sorted(listed)
    for r in found:
        rows = listed[r.NPI]
        assert r.specialties == sorted({x.pri_spec for x in rows} - {None})
        assert r.telehealth == any(x.Telehlth == 1 for x in rows)
        assert list(map(tuple, r.locations)) == _ascending({tuple(x[c] for c in documents.LOCATION) for x in rows})
        assert list(map(tuple, r.scores)) == _ascending(scored[r.NPI])
        assert list(map(tuple, r.measures)) == _ascending(set().union(*(rated[o] for o in {x.org_pac_id for x in rows})))


def test_state_balance_by_hand(spark):
    """Made-up clinicians: one stays, one moves, one adds a state, one leaves, one is new without a state."""
    rows = [
        ("1", "NY", "a"), ("1", "NY", "b"), ("2", "NY", "a"), ("2", "NJ", "b"), ("3", "NY", "a"), ("3", "NY", "b"),
        ("3", "NJ", "b"), ("4", "NY", "a"), ("5", None, "b"), (None, "NY", "b"), ("6", "NY", "a"), ("6", "NY", "c"),
    ]
    df = spark.createDataFrame(rows + rows[:3], "NPI string, State string, period string")
    found = {(r.period, r.State): tuple(r)[2:] for r in recovery.clinician_state_balance(df, ["a", "b", "c"]).collect()}
    assert found == {
        ("b", "NY"): (5, 0, 0, 2, 1, 2), ("b", "NJ"): (0, 0, 2, 0, 0, 2), ("b", None): (0, 1, 0, 0, 0, 1),
        ("c", "NY"): (2, 1, 0, 2, 0, 1), ("c", "NJ"): (2, 0, 0, 2, 0, 0), ("c", None): (1, 0, 0, 1, 0, 0),
    }


def test_state_balance_adds_up(spark, root):
    rows = Q.clinician_state_balance(spark, root).collect()
    assert rows and len({(r.period, r.State) for r in rows}) == len(rows)
    assert all(r.after == r.before + r.newly_listed + r.entered - r.delisted - r.exited for r in rows)
    listed = RawZone.load(spark, root).directory_by_period().where("NPI is not null").groupBy("period", "State")
    after = {(r.period, r.State): r.n for r in listed.agg(F.count_distinct("NPI").alias("n")).collect()}
    assert all(r.after == after.get((r.period, r.State), 0) for r in rows)


def test_ids_are_recovered_from_equal_names(spark):
    """Made-up facilities: a name with one id, one with two, one with none, and spellings of the same name."""
    columns = "facility_name string, org_pac_id string"
    directory = spark.createDataFrame([("North Clinic", "042"), ("Twin", "1"), ("Ｅast", "7.0"), (None, "9")], columns)
    survey = spark.createDataFrame([(" north  CLINIC ", None), ("NORTH CLINIC", "x"), ("Twin", "2"), ("NA", None), (" ", None)], columns)
    scores = spark.createDataFrame([("twin", "NA"), ("east", "x"), ("Lost", None), ("Lost", ""), ("Éc ole", None)], columns)
    found = {tuple(r) for r in recovery.org_id_recovery(directory, survey, scores).collect()}
    assert found == {
        ("survey", "NORTH CLINIC", 2, 1, "42"), ("scores", "TWIN", 1, 2, None), ("scores", "EAST", 1, 1, "7"),
        ("scores", "LOST", 2, 0, None), ("scores", "ÉC OLE", 1, 0, None),
    }


def test_typed_tables_keep_their_schema(spark, sf0001, scratch):
    warehouse.rebuild(spark, sf0001, loads.Zones.under(scratch), "schema_test")
    for feed, schema in TYPED_SCHEMAS.items():
        assert spark.table(f"schema_test.{feed}").columns == [*schema.names, "period"]
