"""Hand-worked cases for the row rules and the views, on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careflow.functions import columns as C
from careflow.operators import cleaning, validation
from careflow.plans import views
from careflow.schemas import DIRECTORY_FEED_COLUMNS, DIRECTORY_SCHEMA, SCORE_FEED_COLUMNS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_id(spark):
    got = one_col(spark, ["042", "42.0", "42", "000", "100", "42.5", "x", None, " 042 "], C.canonical_id)
    assert got == ["42", "42", "42", "0", "100", "42.5", "x", None, "42"]


def test_null_tokens_are_exact(spark):
    got = one_col(spark, ["NA", " NA", "na", "", "NULL", "nan", "x", None], C.null_tokens_to_null)
    assert got == [None, " NA", "na", None, None, None, "x", None]


def test_years_since_and_clamp(spark):
    def experience(c):
        return C.clamp_non_negative(C.years_since(c, 2021))

    assert one_col(spark, [2000.0, 2021.0, 2023.0, None], experience, "double") == [21.0, 0.0, 0.0, None]


def test_five_digit_zip(spark):
    values = ["787011234", "78701", "21151234", "021151234", "02115", "2115", "6011234",
              "78701-1234", None, "ABCDE"]
    expected = ["78701", "78701", "21151", "02115", "02115", "Unk", "Unk", "Unk", "Unk", "ABCDE"]
    assert one_col(spark, values, C.five_digit_zip) == expected


def test_telehealth_flag(spark):
    assert one_col(spark, ["Y", None, "1", "0", "N", "y"], C.telehealth_flag) == [1, 0, 1, 0, None, None]


def test_integer_and_decimal_parsing(spark):
    assert one_col(spark, ["12", "12.0", None, "x", "12.5", " 7 "], C.parse_integer) == [12, 12, None, None, None, 7]
    assert one_col(spark, ["80", " 80.5", "NA", "1e2", "42d"], C.parse_decimal) == [80.0, 80.5, None, 100.0, None]


def _directory_rows(spark, rows):
    """Raw directory rows from dicts; unspecified feed columns are NULL."""
    base = {c: None for c in DIRECTORY_FEED_COLUMNS}
    data = [tuple({**base, **r}.values()) + (1,) for r in rows]
    schema = ", ".join(f"{c} string" for c in DIRECTORY_FEED_COLUMNS) + ", file_id bigint"
    return spark.createDataFrame(data, schema)


def test_clean_directory_rules(spark):
    # Clinician ids and names here are made up for the test.
    common = {"ind_enrl_id": "I1", "last_name": "L", "first_name": "F", "pri_spec": "S",
              "state": "TX", "adrs_id": "A1", "grd_yr": "2000.0", "num_org_mem": "12.0"}
    rows = [
        {**common, "npi": "1225670078"},                                   # excluded
        {**common, "npi": "1225670079", "telephone_number": "1"},
        {**common, "npi": "1225670079", "telephone_number": "2"},          # differs only in phone
        {**common, "npi": "101", "zip_code": "787011234"},
        {**common, "npi": "101", "zip_code": "787015678"},                 # differs only in ZIP+4
        {**common, "npi": None, "telehlth": "Y"},
        {**common, "npi": "102", "telehlth": "N"},                         # unreadable flag
        {**common, "npi": "103", "num_org_mem": "12.5"},                   # unreadable count
        {**common, "npi": "104", "grd_yr": "NA"},                          # token: missing year
    ]
    raw = _directory_rows(spark, rows)
    out = cleaning.clean_directory(raw).collect()
    assert [f.name for f in cleaning.clean_directory(raw).schema.fields] == DIRECTORY_SCHEMA.names
    npis = sorted((r.NPI or "") for r in out)
    assert npis == ["", "101", "101", "104", "1225670079"]
    r101 = [r for r in out if r.NPI == "101"]
    assert {r.zipcode for r in r101} == {"78701"} and len(r101) == 2
    r104 = [r for r in out if r.NPI == "104"][0]
    assert r104.Grd_yr is None and r104.Years_exp is None
    rnull = [r for r in out if r.NPI is None][0]
    assert rnull.Telehlth == 1 and rnull.num_org_mem == 12 and rnull.Years_exp == 21.0
    q = cleaning.directory_quarantine(raw).collect()
    assert sorted((r.npi, tuple(r.reasons)) for r in q) == [
        ("102", ("telehealth_invalid",)), ("103", ("members_invalid",))]


def test_duplicate_report_shuffles_no_text(spark):
    """Raw NULL, '' and text moved to the next column differ, cleaned '' is NULL; only digests are shuffled."""
    blank = dict.fromkeys(DIRECTORY_FEED_COLUMNS)
    changes = [{}, {}, {"city": ""}, {"city": "A", "state": "B"}, {"city": "AB"}, {"city": "A1:B"}, {"ln_2_sprs": "Y"}]
    schema = ", ".join(f"{c} string" for c in ("period", *DIRECTORY_FEED_COLUMNS))
    rows = spark.createDataFrame([("2024-01", *(blank | change).values()) for change in changes], schema)
    report = validation.directory_duplicate_report(rows)
    assert [tuple(r) for r in report.collect()] == [("2024-01", 7, 6, 4)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("city" in line for line in shuffled)


def test_clean_survey_footnotes_and_headers(spark):
    # Headers as the catalogue publishes them, with leading spaces.
    cols = ["Facility_Name", " org_PAC_ID", " measure_cd", " measure_title", " prf_rate",
            " patient_count", " FN"]
    data = [("A", "042", "M1", " T ", "80", "12.0", fn) for fn in ["1", "1.0", None, "2", "x"]]
    data.append(("B", "x", "M1", "T", "oops", "3", None))                   # unreadable rate
    df = spark.createDataFrame(data, [f"c{i}" for i in range(7)]).toDF(*cols)
    out = cleaning.clean_survey(df).collect()
    assert len(out) == 3
    assert {(r.org_PAC_ID, r.measure_title, r.prf_rate, r.patient_count) for r in out} == {
        ("42", " T ", 80.0, 12)}
    with pytest.raises(cleaning.MissingColumnsError):
        cleaning.clean_survey(df.drop(" FN"))


def test_clean_scores_requires_org(spark):
    data = [tuple(["1", org, "group", "50", "60", "30", "70", "71"] + [None] * 5) + (1,)
            for org in [None, "NA", "042"]]
    data.append(tuple(["2", "42", "group", "bad", "60", "30", "70", "71"] + [None] * 5) + (1,))
    schema = ", ".join(f"{c} string" for c in SCORE_FEED_COLUMNS) + ", file_id bigint"
    df = spark.createDataFrame(data, schema)
    out = cleaning.clean_scores(df).collect()
    assert [(r.NPI, r.org_pac_id, r.final_MIPS_score) for r in out] == [("1", "42", 71.0)]
    assert cleaning.scores_quarantine(df).count() == 1


@pytest.fixture()
def typed_directory(spark):
    """The small typed directory of the view cases (other columns constant);
    ids, schools and cities are made up for the test."""
    rows = [
        ("101", "I1", "F", None, "ALPHA", 10.0, 1, "42.0", 5, "AUSTIN", "TX"),
        ("101", "I2", "F", "MD", "BETA", 20.0, 1, "42.0", 5, "AUSTIN", "TX"),
        ("102", "I3", "M", "DO", "GAMMA", 30.0, 0, "42.0", 5, "DALLAS", "TX"),
        ("102", "I4", "M", "MD", "DELTA", None, 1, "77.0", 2, "RENO", "NV"),
        ("103", "I5", "F", "NP", "OMEGA", 0.0, 0, None, None, "BOISE", "ID"),
        ("103", "I5", "F", "NP", "OMEGA", 0.0, 0, None, None, "NAMPA", "ID"),
        (None, "I6", "M", "PA", "SIGMA", 3.0, 0, "x", 1, "MESA", "AZ"),
    ]
    df = spark.createDataFrame(
        rows, "NPI string, Ind_enrl_ID string, gndr string, Cred string, Med_sch string, "
              "Years_exp double, Telehlth bigint, org_pac_id string, num_org_mem bigint, "
              "City string, State string")
    for c in DIRECTORY_SCHEMA.names:
        if c not in df.columns:
            const = F.lit("k") if DIRECTORY_SCHEMA[c].dataType.simpleString() == "string" else F.lit(2000)
            df = df.withColumn(c, const.cast(DIRECTORY_SCHEMA[c].dataType))
    return df.select(*DIRECTORY_SCHEMA.names)


def test_clinician_profile_cases(typed_directory):
    got = {tuple(r) for r in views.clinician_profile(typed_directory).collect()}
    assert got == {
        ("101", "F", 1, None, "BETA", 20.0),
        ("102", "M", 0, "DO", "DELTA", 30.0),
        ("102", "M", 1, "DO", "DELTA", 30.0),
        ("103", "F", 0, "NP", "OMEGA", 0.0),
        (None, "M", 0, None, None, None),
    }


def test_other_view_cases(spark, typed_directory):
    survey = spark.createDataFrame(
        [("F", org, "M1", "T", 50.0, 10) for org in ["42", "077", "99", "x", None]],
        "Facility_Name string, org_PAC_ID string, measure_cd string, measure_title string, "
        "prf_rate double, patient_count bigint")
    m = views.org_experience_map(survey, typed_directory).collect()
    assert sorted((r.org_pac_id or "", r.City or "") for r in m) == [
        ("", ""), ("077", "RENO"), ("42", "AUSTIN"), ("42", "DALLAS"), ("99", ""), ("x", "")]
    assert views.clinician_state_roster(typed_directory).count() == 6
    scores = spark.createDataFrame(
        [("101", "42.0", "group", 1.0, 1.0, 1.0, 1.0, 1.0), ("102", "77", "group", 1.0, 1.0, 1.0, 1.0, 1.0),
         ("103", None, "group", 1.0, 1.0, 1.0, 1.0, 1.0)],
        "NPI string, org_pac_id string, source string, Quality_category_score double, "
        "PI_category_score double, IA_category_score double, final_MIPS_score_without_CPB double, "
        "final_MIPS_score double")
    loc = views.scores_by_location(typed_directory, scores).collect()
    assert [(r.NPI, r.City) for r in loc] == [("101", "AUSTIN"), ("101", "AUSTIN")]
    assert survey.agg(F.count_distinct("org_PAC_ID")).first()[0] == 4


def test_clinician_profile_by_hand(spark):
    """Two genders unfold; the first enrolment and the unknown experience decide."""
    columns = "NPI string, gndr string, Telehlth long, Ind_enrl_ID string, Cred string, Med_sch string, Years_exp double"
    rows = [
        ("1", "F", 1, "I2", "MD", "North", 9.0),
        ("1", "M", 1, "I1", None, "South", None),
        ("1", "F", 1, "I1", "DO", "East", 4.0),
        (None, "F", 0, "I3", "MD", "West", 2.0),
    ]
    got = {tuple(r) for r in views.clinician_profile(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        ("1", "F", 1, "DO", "South", 9.0),
        ("1", "M", 1, "DO", "South", 9.0),
        (None, "F", 0, None, None, None),
    }
