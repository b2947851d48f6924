"""Queries without a fixed SQL result, checked against brute force, error
bounds or held-out quality."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from careflow import queries as Q
from careflow.operators import graph
from careflow.plans import reports

from .conftest import data_root


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_npi = defaultdict(list)
    for npi, org in pairs:
        by_npi[npi].append(org)
        find(org)
    for orgs in by_npi.values():
        for o in orgs[1:]:
            a, b = find(orgs[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for o in parent:
        groups[find(o)].append(o)
    return {o: (min(g), len(g)) for g in groups.values() for o in g}


def test_components_of_a_long_chain_and_isolated_orgs(spark):
    # A chain o00-o01-...-o39 (each clinician links two neighbours), an
    # isolated organisation, and a star around a large organisation.
    pairs = [(f"n{i}", f"o{i:02d}") for i in range(40)] + [(f"n{i}", f"o{i + 1:02d}") for i in range(39)]
    pairs += [("solo", "z9")] + [(f"s{i}", "big") for i in range(30)] + [(f"s{i}", f"leaf{i}") for i in range(30)]
    df = spark.createDataFrame(pairs, "NPI string, org_pac_id string").distinct()
    got = {r.org_pac_id: (r.component, r.size) for r in graph.org_affiliation_components(df).collect()}
    assert got == _union_find(pairs)
    assert got["o39"] == ("o00", 40) and got["z9"] == ("z9", 1) and got["leaf3"] == ("big", 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    root = f"{data_root()}/{folder}"
    pairs = [tuple(r) for r in reports.npi_org_pairs(Q._directory(spark, root)).collect()]
    got = {r.org_pac_id: (r.component, r.size) for r in Q.org_affiliation_components(spark, root).collect()}
    assert got == _union_find(pairs)


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).split()).upper()


def test_name_duplicates_match_brute_force(spark):
    root = f"{data_root()}/odd"
    d = Q._directory(spark, root).select("NPI", "Last_name", "First_name", "Med_sch", "Grd_yr").collect()
    groups = defaultdict(set)
    for r in d:
        if None in (r.NPI, r.Last_name, r.First_name, r.Med_sch, r.Grd_yr):
            continue
        groups[(_norm(r.Last_name), _norm(r.First_name), r.Med_sch, r.Grd_yr)].add(r.NPI)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.last_norm, r.first_norm, r.Med_sch, r.Grd_yr): list(r.npis)
           for r in Q.name_duplicate_candidates(spark, root).collect()}
    assert got == expected and len(got) > 0


def test_name_normalisation_ignores_case_and_spaces(spark):
    # Names made up for the test; the third uses a full-width letter.
    rows = [("1", " o'neil ", "ann", "S", 2000.0), ("2", "O'NEIL", "  ANN", "S", 2000.0),
            ("3", "Ｏ'NEIL", "Ann", "S", 2000.0), ("4", "OTHER", "ANN", "S", 2000.0)]
    df = spark.createDataFrame(rows, "NPI string, Last_name string, First_name string, "
                                     "Med_sch string, Grd_yr double")
    out = reports.name_duplicate_candidates(df).collect()
    assert [(r.last_norm, r.first_norm, list(r.npis)) for r in out] == [("O'NEIL", "ANN", ["1", "2", "3"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, folder):
    root = f"{data_root()}/{folder}"
    d = Q._directory(spark, root)
    exact = {r.State: r.n for r in d.filter(F.col("NPI").isNotNull()).groupBy("State")
             .agg(F.count_distinct("NPI").alias("n")).collect()}
    est = {r.State: r.clinicians_est for r in Q.approx_distinct_clinicians_by_state(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[s] - exact[s]) <= max(2, 0.05 * exact[s]) for s in exact)

    values = defaultdict(list)
    for r in reports.experience_per_specialty_clinician(d).collect():
        values[r.pri_spec].append(r.years)
    for r in Q.approx_experience_quantiles(spark, root).collect():
        v = sorted(values[r.pri_spec])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - target) <= 0.01 * len(v) + 1 for k in ranks)

    n = d.count()
    freq = {r.Med_sch: r.n for r in d.filter(F.col("Med_sch").isNotNull()).groupBy("Med_sch")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    top = {r.Med_sch: r.rows_est for r in Q.approx_top_schools(spark, root).collect()}
    assert all(s in top for s, f in freq.items() if f >= 0.012 * n)
    assert all(freq[s] >= 0.008 * n and abs(top[s] - freq[s]) <= 0.002 * n for s in top)


def test_stratified_sample_bounds_and_repeatability(spark):
    root = f"{data_root()}/sf0.1"
    d = Q._directory(spark, root)
    sizes = {r.State: r["count"] for r in d.groupBy("State").count().collect()}
    s1 = Q.stratified_sample_by_state(spark, root)
    kept = {r.State: r["count"] for r in s1.groupBy("State").count().collect()}
    for state, n in sizes.items():
        k = kept.get(state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99) + 1
    s2 = Q.stratified_sample_by_state(spark, root)
    rows1 = sorted(map(tuple, s1.collect()), key=str)
    assert rows1 == sorted(map(tuple, s2.collect()), key=str)
    source = Counter(map(tuple, d.select(*s1.columns).collect()))
    assert not Counter(rows1) - source


def test_preview_limit_rows_come_from_the_input(spark):
    root = f"{data_root()}/odd"
    p = Q.preview_limit(spark, root)
    rows = Counter(map(tuple, p.collect()))
    assert sum(rows.values()) == 10
    assert not rows - Counter(map(tuple, Q.clean_directory(spark, root).collect()))


def test_models_meet_quality(spark):
    root = f"{data_root()}/sf0.1"
    t = Q.telehealth_adoption_model(spark, root)
    labels = {r.label: r["count"] for r in t.groupBy("label").count().collect()}
    assert labels.get(0, 0) >= 200 and labels.get(1, 0) >= 200
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(
        t.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.60
    assert t.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    held = t.filter(~F.substring("NPI", -1, 1).isin("0", "1")).count()
    assert held == 0
    f = Q.final_score_model(spark, root)
    r = f.agg(F.sum((F.col("actual") - F.col("predicted")) ** 2).alias("ss"),
              F.var_pop("actual").alias("v"), F.count(F.lit(1)).alias("n")).first()
    assert 1 - r.ss / (r.v * r.n) >= 0.95


def test_telehealth_model_reads_stored_examples(spark):
    scored = Q.telehealth_adoption_model(spark, f"{data_root()}/sf0.01")
    assert scored.inputFiles()
    assert all("/telehealth-examples-" in f for f in scored.inputFiles())


def test_clusters_cover_every_profiled_org(spark):
    root = f"{data_root()}/sf0.01"
    c = Q.org_measure_clusters(spark, root)
    pivot = Q.org_measure_pivot(spark, root).filter(F.col("n_measures") > 0)
    assert c.count() == pivot.count()
    assert c.select("org_PAC_ID").distinct().count() == c.count()
