"""Reference SQL for the named queries, written for DuckDB.

Each constant states, in plain SQL over the raw-zone tables (registered as
views named ``directory_raw``, ``survey_raw``, ``score_raw`` and
``landed_files``), what the query of the same name in ``careflow.queries``
returns. The test suite runs both and compares the results. The SQL is
deliberately written in a different shape from the Spark plans (windowed
joins where Spark aggregates, explicit subqueries where Spark composes
DataFrames), so that the two check each other.
"""

from __future__ import annotations

from careflow.functions.columns import (
    CANONICAL_ID_PATTERN,
    INTEGER_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
)
from careflow.operators.cleaning import DEFAULT_EXCLUDED_NPIS, DEFAULT_EXPERIENCE_YEAR
from careflow.schemas import (
    DIRECTORY_DROPPED_COLUMNS,
    DIRECTORY_FEED_COLUMNS,
    SCORE_DROPPED_COLUMNS,
    SCORE_FEED_COLUMNS,
    SURVEY_FEED_COLUMNS,
)


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = "(" + ", ".join(_quote(t) for t in NULL_TOKENS) + ")"


def nt(x: str) -> str:
    """Null-token rule."""
    return f"CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END"


def canon(x: str) -> str:
    """Id rule."""
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '{CANONICAL_ID_PATTERN}') "
        f"THEN regexp_replace(regexp_extract(trim({x}), '^[0-9]+'), '^0+([0-9])', '\\1') "
        f"ELSE {x} END"
    )


def dec(x: str) -> str:
    """Decimal value of number text, else NULL."""
    return f"CASE WHEN regexp_full_match(trim({x}), '{NUMBER_PATTERN}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def integer(x: str) -> str:
    """Integer value of '12' or '12.0' text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '{INTEGER_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract(trim({x}), '^[+-]?[0-9]+') AS BIGINT) END"
    )


def bad(x: str, parsed: str) -> str:
    return f"({x} IS NOT NULL AND ({parsed}) IS NULL)"


def _tele(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 0 WHEN {x} = 'Y' THEN 1 "
        f"WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    )


def latest_landing_cte(feed: str, name: str) -> str:
    return f"""{name} AS (
  SELECT file_id, path, period, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM landed_files WHERE feed = '{feed}') WHERE rn = 1)"""


def _latest_period(feed: str) -> str:
    return f"(SELECT max(period) FROM landed_files WHERE feed = '{feed}')"


def survey_tokens_select(src: str) -> str:
    cols = []
    for c in SURVEY_FEED_COLUMNS:
        v = nt(c)
        if c == "org_pac_id":
            v = canon(v)
        cols.append(f"{v} AS {c}")
    return f"SELECT {src}.*, " + ", ".join(cols)


def first_landing_cte(feed: str, name: str) -> str:
    return f"""{name} AS (
  SELECT file_id, path, period, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS rn
    FROM landed_files WHERE feed = '{feed}') WHERE rn = 1)"""


def survey_clean_ctes(
    period_sql: str | None = None, every_landing: bool = False, landing: str | None = None
) -> str:
    """CTEs ending in ``clean_survey`` (plus lineage file_id, period, path,
    landed_at). ``landing`` 'first' or 'latest' takes that landing of every
    path across all periods."""
    if every_landing:
        src = """survey_in AS (
  SELECT s.* EXCLUDE (file_id), s.file_id, l.period, l.path, l.landed_at FROM survey_raw s
  JOIN landed_files l ON s.file_id = l.file_id)"""
        head = src
    elif landing is not None:
        cte = first_landing_cte if landing == "first" else latest_landing_cte
        head = cte("survey", "chosen_survey") + """,
survey_in AS (
  SELECT s.* EXCLUDE (file_id), s.file_id, l.period, l.path, l.landed_at FROM survey_raw s
  JOIN chosen_survey l ON s.file_id = l.file_id)"""
    else:
        period_sql = period_sql or _latest_period("survey")
        head = latest_landing_cte("survey", "latest_survey") + f""",
survey_in AS (
  SELECT s.* EXCLUDE (file_id), s.file_id, l.period, l.path, l.landed_at FROM survey_raw s
  JOIN latest_survey l ON s.file_id = l.file_id WHERE l.period = {period_sql})"""
    tok = ", ".join(
        f"{canon(nt(c)) if c == 'org_pac_id' else nt(c)} AS {c}" for c in SURVEY_FEED_COLUMNS
    )
    return head + f""",
survey_tok AS (SELECT file_id, period, path, landed_at, {tok} FROM survey_in),
clean_survey AS (
  SELECT file_id, period, path, landed_at,
         facility_name AS Facility_Name, org_pac_id AS org_PAC_ID, measure_cd, measure_title,
         {dec('prf_rate')} AS prf_rate, {integer('patient_count')} AS patient_count
  FROM survey_tok
  WHERE ({dec('fn')} IS NULL OR {dec('fn')} <> 1.0)
    AND NOT {bad('prf_rate', dec('prf_rate'))}
    AND NOT {bad('patient_count', integer('patient_count'))})"""


def directory_clean_ctes(period_sql: str | None = None, all_periods: bool = False) -> str:
    """CTEs ending in ``clean_directory`` (plus the column period)."""
    kept = [c for c in DIRECTORY_FEED_COLUMNS if c not in DIRECTORY_DROPPED_COLUMNS]
    tok = ", ".join(
        f"{canon(nt(c)) if c in ('npi', 'org_pac_id') else nt(c)} AS {c}" for c in kept
    )
    where = "" if all_periods else f"WHERE l.period = {period_sql or _latest_period('directory')}"
    excluded = "(" + ", ".join(_quote(n) for n in DEFAULT_EXCLUDED_NPIS) + ")"
    year = float(DEFAULT_EXPERIENCE_YEAR)
    grd = dec("grd_yr")
    return latest_landing_cte("directory", "latest_directory") + f""",
dir_tok AS (
  SELECT l.period, {tok} FROM directory_raw d
  JOIN latest_directory l ON d.file_id = l.file_id {where}),
dir_kept AS (SELECT DISTINCT * FROM dir_tok WHERE npi IS NULL OR npi NOT IN {excluded}),
clean_directory AS (
  SELECT period, npi AS NPI, ind_enrl_id AS Ind_enrl_ID, last_name AS Last_name,
         first_name AS First_name, gndr, cred AS Cred, med_sch AS Med_sch, {grd} AS Grd_yr,
         pri_spec, sec_spec_all, {_tele('telehlth')} AS Telehlth, org_pac_id,
         {integer('num_org_mem')} AS num_org_mem, adr_ln_1, city AS City, state AS State,
         ind_assgn, grp_assgn, adrs_id,
         CASE WHEN {year} - ({grd}) < 0 THEN 0.0 ELSE {year} - ({grd}) END AS Years_exp,
         CASE WHEN length(zip_code) IN (5, 8, 9) THEN substr(zip_code, 1, 5) ELSE 'Unk' END AS zipcode
  FROM dir_kept
  WHERE {_tele('telehlth')} IS NOT NULL
    AND NOT {bad('num_org_mem', integer('num_org_mem'))}
    AND NOT {bad('grd_yr', grd)})"""


SCORE_VALUES = {
    "quality_category_score": "Quality_category_score",
    "pi_category_score": "PI_category_score",
    "ia_category_score": "IA_category_score",
    "final_mips_score_without_cpb": "final_MIPS_score_without_CPB",
    "final_mips_score": "final_MIPS_score",
}


def scores_clean_ctes(every_landing: bool = False, first: bool = False) -> str:
    """CTEs ending in ``clean_scores`` (plus file_id, path, period, landed_at)."""
    kept = [c for c in SCORE_FEED_COLUMNS if c not in SCORE_DROPPED_COLUMNS]
    tok = ", ".join(
        f"{canon(nt(c)) if c in ('npi', 'org_pac_id') else nt(c)} AS {c}" for c in kept
    )
    if every_landing:
        head = """score_in AS (
  SELECT s.*, l.path, l.period, l.landed_at FROM score_raw s
  JOIN (SELECT * FROM landed_files WHERE feed = 'scores') l ON s.file_id = l.file_id)"""
    else:
        cte = first_landing_cte if first else latest_landing_cte
        head = cte("scores", "latest_scores") + """,
score_in AS (
  SELECT s.*, l.path, l.period, l.landed_at FROM score_raw s
  JOIN latest_scores l ON s.file_id = l.file_id)"""
    typed = ", ".join(f"{dec(c)} AS {name}" for c, name in SCORE_VALUES.items())
    ok = " AND ".join(f"NOT {bad(c, dec(c))}" for c in SCORE_VALUES)
    return head + f""",
score_tok AS (SELECT file_id, path, period, landed_at, {tok} FROM score_in),
clean_scores AS (
  SELECT file_id, path, period, landed_at, npi AS NPI, org_pac_id, source, {typed}
  FROM score_tok WHERE org_pac_id IS NOT NULL AND {ok})"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


_DIR_COLS = (
    "NPI, Ind_enrl_ID, Last_name, First_name, gndr, Cred, Med_sch, Grd_yr, pri_spec, "
    "sec_spec_all, Telehlth, org_pac_id, num_org_mem, adr_ln_1, City, State, ind_assgn, "
    "grp_assgn, adrs_id, Years_exp, zipcode"
)
_SCORE_COLS = (
    "NPI, org_pac_id, source, Quality_category_score, PI_category_score, IA_category_score, "
    "final_MIPS_score_without_CPB, final_MIPS_score"
)
_ROSTER_COLS = (
    "NPI, Last_name, First_name, gndr, Cred, Med_sch, Grd_yr, pri_spec, Telehlth, "
    "org_pac_id, State, Years_exp"
)

# One pass over each clinician's rows; the (gender, flag) pairs unfold afterwards.
CLINICIAN_PROFILE_BODY = """
SELECT NPI, pair.g AS Gender, pair.t AS Telehealth,
       CASE WHEN NPI IS NOT NULL THEN by_enrolment[1].v END AS First_Cred,
       CASE WHEN NPI IS NOT NULL THEN by_experience[1].v END AS Med_School_with_Max_Exp,
       CASE WHEN NPI IS NOT NULL THEN longest END AS Max_Years_exp
FROM (SELECT *, unnest(pairs) AS pair FROM (
  SELECT NPI, max(Years_exp) AS longest, list(DISTINCT {'g': gndr, 't': Telehlth}) AS pairs,
         list({'v': Cred} ORDER BY Ind_enrl_ID, Cred NULLS LAST) AS by_enrolment,
         list({'v': Med_sch} ORDER BY coalesce(Years_exp, 'inf'::DOUBLE) DESC, Ind_enrl_ID, Med_sch NULLS LAST)
           AS by_experience
  FROM clean_directory GROUP BY NPI))
"""

# Every survey row carries the list of its organisation's places, or one empty place.
ORG_EXPERIENCE_MAP_BODY = f"""
SELECT org_PAC_ID AS org_pac_id, measure_cd, measure_title, prf_rate, patient_count,
       place.s AS State, place.c AS City, place.n AS num_org_mem
FROM (SELECT survey.*, unnest(coalesce(places, [NULL])) AS place
      FROM clean_survey survey LEFT JOIN (
        SELECT {dec('org_pac_id')} AS number,
               list(DISTINCT {{'id': org_pac_id, 's': State, 'c': City, 'n': num_org_mem}}) AS places
        FROM clean_directory GROUP BY 1) found ON found.number = {dec('survey.org_PAC_ID')})
"""

SCORES_BY_LOCATION_BODY = """
SELECT d.NPI, d.org_pac_id, d.State, d.City, m.source, m.Quality_category_score,
       m.PI_category_score, m.IA_category_score, m.final_MIPS_score_without_CPB, m.final_MIPS_score
FROM clean_directory d JOIN clean_scores m ON d.NPI = m.NPI AND d.org_pac_id = m.org_pac_id
"""

_SURVEY = survey_clean_ctes()
_DIRECTORY = directory_clean_ctes()
_SCORES = scores_clean_ctes()

CLEAN_SURVEY_SQL = with_ctes(
    _SURVEY,
    body="SELECT Facility_Name, org_PAC_ID, measure_cd, measure_title, prf_rate, patient_count "
    "FROM clean_survey",
)
CLEAN_DIRECTORY_SQL = with_ctes(_DIRECTORY, body=f"SELECT {_DIR_COLS} FROM clean_directory")
CLEAN_SCORES_SQL = with_ctes(_SCORES, body=f"SELECT {_SCORE_COLS} FROM clean_scores")
CLINICIAN_PROFILE_SQL = with_ctes(_DIRECTORY, body=CLINICIAN_PROFILE_BODY)
ORG_EXPERIENCE_MAP_SQL = with_ctes(_SURVEY, _DIRECTORY, body=ORG_EXPERIENCE_MAP_BODY)
CLINICIAN_STATE_ROSTER_SQL = with_ctes(
    _DIRECTORY, body=f"SELECT DISTINCT {_ROSTER_COLS} FROM clean_directory"
)
SCORES_BY_LOCATION_SQL = with_ctes(_DIRECTORY, _SCORES, body=SCORES_BY_LOCATION_BODY)

DASH_CLINICIAN_LOCATION_SQL = with_ctes(
    _DIRECTORY,
    body=f"""SELECT State, pri_spec, count(DISTINCT NPI) AS clinicians
FROM (SELECT DISTINCT {_ROSTER_COLS} FROM clean_directory) GROUP BY State, pri_spec""",
)
DASH_CLINICIAN_DEMOGRAPHICS_SQL = with_ctes(
    _DIRECTORY,
    body=f"""SELECT Gender, First_Cred, Telehealth, count(DISTINCT NPI) AS clinicians,
       avg(Max_Years_exp) AS mean_years
FROM ({CLINICIAN_PROFILE_BODY}) p WHERE NPI IS NOT NULL GROUP BY Gender, First_Cred, Telehealth""",
)
DASH_PATIENT_EXPERIENCE_SQL = with_ctes(
    _SURVEY,
    _DIRECTORY,
    body=f"""SELECT State, measure_cd, avg(prf_rate) AS mean_rate, count(*) AS n_rows
FROM (SELECT DISTINCT org_pac_id, measure_cd, measure_title, prf_rate, patient_count, State
      FROM ({ORG_EXPERIENCE_MAP_BODY})) GROUP BY State, measure_cd""",
)
ROW_COUNT_SQL = with_ctes(
    _SURVEY,
    _DIRECTORY,
    _SCORES,
    body=f"""
SELECT 'clean_survey' AS name, count(*) AS n_rows FROM clean_survey
UNION ALL SELECT 'clean_directory', count(*) FROM clean_directory
UNION ALL SELECT 'clean_scores', count(*) FROM clean_scores
UNION ALL SELECT 'clinician_profile', count(*) FROM ({CLINICIAN_PROFILE_BODY})
UNION ALL SELECT 'org_experience_map', count(*) FROM ({ORG_EXPERIENCE_MAP_BODY})
UNION ALL SELECT 'clinician_state_roster', count(*)
  FROM (SELECT DISTINCT {_ROSTER_COLS} FROM clean_directory)
UNION ALL SELECT 'scores_by_location', count(*) FROM ({SCORES_BY_LOCATION_BODY})""",
)
COUNT_DISTINCT_ORGS_SQL = with_ctes(
    _SURVEY, body="SELECT count(DISTINCT org_PAC_ID) AS n_orgs FROM clean_survey"
)
TOPK_ROSTER_BY_NPI_SQL = with_ctes(
    _DIRECTORY,
    body=f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {', '.join(c.strip() + ' NULLS LAST' for c in _ROSTER_COLS.split(','))}) AS INTEGER) AS rank, *
  FROM (SELECT DISTINCT {_ROSTER_COLS} FROM clean_directory)) WHERE rank <= 20""",
)
TOPK_EXPERIENCE_MAP_SQL = with_ctes(
    _SURVEY,
    _DIRECTORY,
    body=f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY org_pac_id NULLS LAST, State NULLS LAST, City NULLS LAST,
      measure_cd NULLS LAST, measure_title NULLS LAST, prf_rate NULLS LAST, patient_count NULLS LAST,
      num_org_mem NULLS LAST) AS INTEGER) AS rank,
    org_pac_id, measure_cd, measure_title, prf_rate, patient_count, State, City, num_org_mem
  FROM ({ORG_EXPERIENCE_MAP_BODY})) WHERE rank <= 20""",
)


# ----------------------------------------------------------------- reports

_DIR_BY_PERIOD = directory_clean_ctes(all_periods=True)
_SURVEY_EVERY = survey_clean_ctes(every_landing=True)
_SCORES_EVERY = scores_clean_ctes(every_landing=True)

_PAIRS = "(SELECT DISTINCT NPI, org_pac_id FROM clean_directory WHERE NPI IS NOT NULL AND org_pac_id IS NOT NULL)"

MULTI_ORG_CLINICIANS_SQL = with_ctes(_DIRECTORY, body=f"""
SELECT NPI, count(*) AS n_orgs, list_sort(list(org_pac_id)) AS orgs
FROM {_PAIRS} GROUP BY NPI HAVING count(*) >= 2""")

ORG_PAIR_SHARED_CLINICIANS_SQL = with_ctes(_DIRECTORY, body=f"""
SELECT a.org_pac_id AS org_a, b.org_pac_id AS org_b, count(DISTINCT a.NPI) AS shared
FROM {_PAIRS} a JOIN {_PAIRS} b ON a.NPI = b.NPI AND a.org_pac_id < b.org_pac_id
GROUP BY 1, 2""")

LOCATION_ROLLUP_SQL = with_ctes(_DIRECTORY, body="""
SELECT 'city' AS level, State, City, count(DISTINCT NPI) AS clinicians
  FROM clean_directory WHERE NPI IS NOT NULL GROUP BY State, City
UNION ALL
SELECT 'state', State, NULL, count(DISTINCT NPI) FROM clean_directory WHERE NPI IS NOT NULL GROUP BY State
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT NPI) FROM clean_directory WHERE NPI IS NOT NULL""")

GRADUATION_COHORT_BY_STATE_SQL = with_ctes(_DIRECTORY, body="""
SELECT State, CAST(10 * floor(Grd_yr / 10) AS INTEGER) AS decade, count(DISTINCT NPI) AS clinicians
FROM clean_directory WHERE NPI IS NOT NULL GROUP BY 1, 2""")

CLINICIANS_PER_ZIP_SQL = with_ctes(_DIRECTORY, body="""
SELECT zipcode, count(DISTINCT NPI) AS clinicians, count(DISTINCT org_pac_id) AS orgs,
       count(DISTINCT State) AS states
FROM clean_directory WHERE zipcode <> 'Unk' GROUP BY zipcode""")

CLINICIANS_PER_ORG_SQL = with_ctes(_DIRECTORY, body="""
SELECT org_pac_id, count(DISTINCT NPI) AS clinicians, count(*) AS rows,
       count(DISTINCT State) AS states,
       count(DISTINCT CASE WHEN State IS NOT NULL AND City IS NOT NULL THEN [State, City] END) AS cities
FROM clean_directory WHERE org_pac_id IS NOT NULL GROUP BY org_pac_id""")

ORG_MEMBER_CHECK_SQL = with_ctes(_DIRECTORY, body="""
SELECT org_pac_id, max(num_org_mem) AS declared_members, count(DISTINCT num_org_mem) AS declared_values,
       count(DISTINCT NPI) AS listed_clinicians, count(*) AS rows
FROM clean_directory WHERE org_pac_id IS NOT NULL GROUP BY org_pac_id""")

TELEHEALTH_RATE_BY_STATE_SPECIALTY_SQL = with_ctes(_DIRECTORY, body="""
SELECT State, pri_spec, count(DISTINCT NPI) AS clinicians,
       count(DISTINCT CASE WHEN Telehlth = 1 THEN NPI END) AS telehealth_clinicians,
       count(DISTINCT CASE WHEN Telehlth = 1 THEN NPI END) / count(DISTINCT NPI) AS rate
FROM clean_directory WHERE NPI IS NOT NULL GROUP BY State, pri_spec""")

_EXP_VALUES = """(SELECT pri_spec, NPI, max(Years_exp) AS years FROM clean_directory
  WHERE NPI IS NOT NULL GROUP BY pri_spec, NPI HAVING max(Years_exp) IS NOT NULL)"""

EXPERIENCE_BY_SPECIALTY_SQL = with_ctes(_DIRECTORY, body=f"""
SELECT pri_spec, count(*) AS clinicians, avg(years) AS mean_years, min(years) AS min_years,
       quantile_cont(years, 0.5) AS median_years, max(years) AS max_years
FROM {_EXP_VALUES} GROUP BY pri_spec""")

SCHOOL_TOP10_SQL = with_ctes(_DIRECTORY, body="""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY clinicians DESC, Med_sch) AS INTEGER) AS rank, Med_sch, clinicians
  FROM (SELECT Med_sch, count(DISTINCT NPI) AS clinicians FROM clean_directory
        WHERE Med_sch IS NOT NULL GROUP BY Med_sch)) WHERE rank <= 10""")

TELEHEALTH_TREND_SQL = with_ctes(_DIR_BY_PERIOD, body="""
SELECT period, count(DISTINCT NPI) AS clinicians,
       count(DISTINCT CASE WHEN Telehlth = 1 THEN NPI END) AS telehealth_clinicians,
       count(DISTINCT CASE WHEN Telehlth = 1 THEN NPI END) / count(DISTINCT NPI) AS rate
FROM clean_directory WHERE NPI IS NOT NULL GROUP BY period""")

CLINICIAN_PRESENCE_SQL = with_ctes(_DIR_BY_PERIOD, body=f"""
SELECT NPI, min(period) AS first_period, max(period) AS last_period,
       CAST(count(DISTINCT period) AS INTEGER) AS n_periods,
       bool_or(period = {_latest_period('directory')}) AS active
FROM clean_directory WHERE NPI IS NOT NULL GROUP BY NPI""")

DIRECTORY_CHANGES_BETWEEN_DELIVERIES_SQL = with_ctes(_DIR_BY_PERIOD, body="""
, periods AS (SELECT period, lag(period) OVER (ORDER BY period) AS prev
              FROM (SELECT DISTINCT period FROM landed_files WHERE feed = 'directory')),
prof AS (SELECT NPI, period, list_sort(list(DISTINCT [org_pac_id, adrs_id, CAST(Telehlth AS VARCHAR), Cred]))
                 AS p FROM (SELECT DISTINCT NPI, period, org_pac_id, adrs_id, Telehlth, Cred
                            FROM clean_directory WHERE NPI IS NOT NULL) GROUP BY NPI, period),
cur AS (SELECT ps.period, p.NPI, p.p FROM periods ps JOIN prof p ON p.period = ps.period
        WHERE ps.prev IS NOT NULL),
prv AS (SELECT ps.period, p.NPI, p.p FROM periods ps JOIN prof p ON p.period = ps.prev),
pairs AS (
  SELECT coalesce(c.period, q.period) AS period, coalesce(c.NPI, q.NPI) AS NPI, c.p AS pa, q.p AS pb,
         c.NPI IS NOT NULL AS in_p, q.NPI IS NOT NULL AS in_q
  FROM cur c FULL OUTER JOIN prv q ON c.period = q.period AND c.NPI = q.NPI)
SELECT period, NPI, change FROM (
  SELECT period, NPI, CASE WHEN in_p AND NOT in_q THEN 'added' WHEN in_q AND NOT in_p THEN 'removed'
                           WHEN pa <> pb THEN 'changed' END AS change FROM pairs) WHERE change IS NOT NULL""")

SURVEY_MEASURE_NATIONAL_SQL = with_ctes(_SURVEY, body="""
SELECT measure_cd, count(*) AS n_rows, count(DISTINCT org_PAC_ID) AS n_orgs, avg(prf_rate) AS mean_rate,
  CASE WHEN sum(CASE WHEN prf_rate IS NOT NULL AND patient_count IS NOT NULL THEN patient_count END) <> 0
       THEN sum(CASE WHEN prf_rate IS NOT NULL AND patient_count IS NOT NULL THEN prf_rate * patient_count END)
            / sum(CASE WHEN prf_rate IS NOT NULL AND patient_count IS NOT NULL THEN patient_count END) END
    AS weighted_rate
FROM clean_survey GROUP BY measure_cd""")

SURVEY_RATE_ANOMALIES_SQL = with_ctes(_SURVEY, body="""
SELECT s.org_PAC_ID, s.measure_cd, s.prf_rate, (s.prf_rate - m.mu) / m.sd AS z
FROM clean_survey s JOIN (SELECT measure_cd, avg(prf_rate) AS mu, stddev_samp(prf_rate) AS sd
                          FROM clean_survey WHERE prf_rate IS NOT NULL GROUP BY measure_cd) m
  ON s.measure_cd = m.measure_cd
WHERE m.sd > 0 AND abs(s.prf_rate - m.mu) > 3 * m.sd""")

ORG_MEASURE_PIVOT_SQL = with_ctes(_SURVEY, body="""
SELECT org_PAC_ID, """ + ", ".join(
    f"avg(CASE WHEN measure_cd = 'PXS_{i:02d}' THEN prf_rate END) AS rate_pxs_{i:02d}" for i in range(1, 13)
) + ", CAST(" + " + ".join(
    f"(avg(CASE WHEN measure_cd = 'PXS_{i:02d}' THEN prf_rate END) IS NOT NULL)::INTEGER" for i in range(1, 13)
) + """ AS INTEGER) AS n_measures
FROM clean_survey WHERE org_PAC_ID IS NOT NULL GROUP BY org_PAC_ID""")

UNMATCHED_SURVEY_ORGS_SQL = with_ctes(_SURVEY, _DIRECTORY, body=f"""
SELECT org_PAC_ID AS org_pac_id, count(*) AS n_rows FROM clean_survey s
WHERE org_PAC_ID IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clean_directory d WHERE {dec('d.org_pac_id')} = {dec('s.org_PAC_ID')})
GROUP BY org_PAC_ID""")

SURVEY_UPSERT_LATEST_SQL = with_ctes(_SURVEY_EVERY, body="""
SELECT org_PAC_ID, measure_cd, period, Facility_Name, measure_title, prf_rate, patient_count,
       timezone('UTC', landed_at) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY org_PAC_ID, measure_cd ORDER BY period DESC, landed_at DESC,
      file_id DESC, prf_rate DESC NULLS LAST, patient_count DESC NULLS LAST, Facility_Name DESC NULLS LAST,
      measure_title DESC NULLS LAST) AS rn
  FROM clean_survey WHERE org_PAC_ID IS NOT NULL) WHERE rn = 1""")

_UPSERT_BODY = """(SELECT NPI, org_pac_id, source, Quality_category_score, PI_category_score, IA_category_score,
       final_MIPS_score_without_CPB, final_MIPS_score, timezone('UTC', landed_at) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY NPI, org_pac_id, source ORDER BY landed_at DESC, file_id DESC,
      final_MIPS_score DESC NULLS LAST, Quality_category_score DESC NULLS LAST, PI_category_score DESC NULLS LAST,
      IA_category_score DESC NULLS LAST, final_MIPS_score_without_CPB DESC NULLS LAST) AS rn
  FROM clean_scores WHERE NPI IS NOT NULL AND org_pac_id IS NOT NULL AND source IS NOT NULL) WHERE rn = 1)"""

SCORES_UPSERT_LATEST_SQL = with_ctes(_SCORES_EVERY, body=f"SELECT * FROM {_UPSERT_BODY}")

RESTATED_SCORES_REPORT_SQL = with_ctes(_SCORES_EVERY, body=f"""
SELECT k.NPI, k.org_pac_id, k.source, k.n_values, k.n_landings, f.final_MIPS_score AS first_final,
       u.final_MIPS_score AS last_final
FROM (SELECT NPI, org_pac_id, source, count(DISTINCT final_MIPS_score) AS n_values,
             count(DISTINCT file_id) AS n_landings FROM clean_scores GROUP BY 1, 2, 3
      HAVING count(DISTINCT final_MIPS_score) >= 2) k
JOIN (SELECT * FROM (SELECT NPI, org_pac_id, source, final_MIPS_score, row_number() OVER (
        PARTITION BY NPI, org_pac_id, source ORDER BY landed_at, file_id, final_MIPS_score DESC NULLS LAST) AS rn
      FROM clean_scores) WHERE rn = 1) f USING (NPI, org_pac_id, source)
JOIN {_UPSERT_BODY} u USING (NPI, org_pac_id, source)""")

_KEYS_BY_STATE = f"""(SELECT u.*, d.State FROM {_UPSERT_BODY} u
  JOIN (SELECT DISTINCT NPI, org_pac_id, State FROM clean_directory) d
  ON u.NPI = d.NPI AND u.org_pac_id = d.org_pac_id)"""

SCORE_STATS_BY_STATE_SOURCE_SQL = with_ctes(_SCORES_EVERY, _DIRECTORY, body=f"""
SELECT State, source, count(*) AS n_keys, avg(final_MIPS_score) AS mean_final, min(final_MIPS_score) AS min_final,
       max(final_MIPS_score) AS max_final, avg(Quality_category_score) AS mean_quality
FROM {_KEYS_BY_STATE} GROUP BY State, source""")

ORG_SCORE_RANK_IN_STATE_SQL = with_ctes(_SCORES_EVERY, _DIRECTORY, body=f"""
SELECT State, org_pac_id, n_keys, mean_final,
       CAST(rank() OVER (PARTITION BY State ORDER BY exact_mean DESC) AS BIGINT) AS rank
FROM (SELECT State, org_pac_id, count(*) AS n_keys, avg(final_MIPS_score) AS mean_final,
             sum(CAST(round(final_MIPS_score * 1e9) AS BIGINT))::DOUBLE / count(final_MIPS_score) AS exact_mean
      FROM {_KEYS_BY_STATE} GROUP BY State, org_pac_id HAVING avg(final_MIPS_score) IS NOT NULL)""")

_SURVEY_VS_SCORE = f"""(SELECT s.org_pac_id, s.mean_rate, m.mean_final, s.n_survey_rows, m.n_score_keys
FROM (SELECT org_PAC_ID AS org_pac_id, avg(prf_rate) AS mean_rate, count(*) AS n_survey_rows
      FROM clean_survey WHERE org_PAC_ID IS NOT NULL GROUP BY 1) s
JOIN (SELECT org_pac_id, avg(final_MIPS_score) AS mean_final, count(*) AS n_score_keys
      FROM {_UPSERT_BODY} GROUP BY 1) m ON s.org_pac_id = m.org_pac_id
WHERE s.mean_rate IS NOT NULL AND m.mean_final IS NOT NULL)"""

_SURVEY_AND_SCORES = survey_clean_ctes() + ",\n" + scores_clean_ctes(every_landing=True)

SURVEY_VS_SCORE_BY_ORG_SQL = with_ctes(_SURVEY_AND_SCORES, body=f"SELECT * FROM {_SURVEY_VS_SCORE}")

MEASURE_SCORE_CORRELATION_SQL = with_ctes(_SURVEY_AND_SCORES, body=f"""
SELECT measure_cd, coalesce(n_orgs, 0) AS n_orgs, pearson
FROM (SELECT DISTINCT measure_cd FROM clean_survey) m
LEFT JOIN (
  SELECT measure_cd AS paired, count(*) AS n_orgs,
         CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(mean_final) > 0 THEN corr(x, mean_final) END
           AS pearson
  FROM (SELECT org_PAC_ID AS org_pac_id, measure_cd, avg(prf_rate) AS x FROM clean_survey
        WHERE prf_rate IS NOT NULL GROUP BY 1, 2) x
  JOIN {_SURVEY_VS_SCORE} o USING (org_pac_id) GROUP BY measure_cd) p
ON m.measure_cd IS NOT DISTINCT FROM p.paired""")

UNMATCHED_SCORE_KEYS_SQL = with_ctes(_SCORES, _DIRECTORY, body="""
SELECT NPI, org_pac_id, count(*) AS n_rows FROM clean_scores m
WHERE NPI IS NOT NULL AND org_pac_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clean_directory d WHERE d.NPI = m.NPI AND d.org_pac_id = m.org_pac_id)
GROUP BY NPI, org_pac_id""")


def _is_num(x: str) -> str:
    return f"regexp_full_match(trim({x}), '{NUMBER_PATTERN}')"


def _is_int(x: str) -> str:
    return f"regexp_full_match(trim({x}), '{INTEGER_PATTERN}')"


_DIR_TOK_ALL = "SELECT d.file_id, l.period, " + ", ".join(
    f"{nt(c)} AS {c}" for c in DIRECTORY_FEED_COLUMNS
) + " FROM directory_raw d JOIN landed_files l ON d.file_id = l.file_id"

_VALIDATE_DIRECTORY = f"""(WITH t AS ({_DIR_TOK_ALL})
SELECT file_id, period, npi, 'npi_missing' AS reason, npi AS value FROM t WHERE npi IS NULL
UNION ALL SELECT file_id, period, npi, 'telehealth_invalid', telehlth FROM t
  WHERE telehlth IS NOT NULL AND telehlth <> 'Y' AND NOT regexp_full_match(telehlth, '[+-]?[0-9]+')
UNION ALL SELECT file_id, period, npi, 'members_invalid', num_org_mem FROM t
  WHERE num_org_mem IS NOT NULL AND NOT {_is_int('num_org_mem')}
UNION ALL SELECT file_id, period, npi, 'grad_year_invalid', grd_yr FROM t
  WHERE grd_yr IS NOT NULL AND NOT {_is_num('grd_yr')})"""

VALIDATE_DIRECTORY_FEED_SQL = f"SELECT * FROM {_VALIDATE_DIRECTORY}"

_SURVEY_TOK_ALL = (
    "SELECT s.file_id, l.period, " + ", ".join(
        f"{canon(nt(c)) if c == 'org_pac_id' else nt(c)} AS {c}" for c in SURVEY_FEED_COLUMNS
    ) + " FROM survey_raw s JOIN landed_files l ON s.file_id = l.file_id"
)

_VALIDATE_SURVEY = f"""(WITH t AS ({_SURVEY_TOK_ALL})
SELECT file_id, period, org_pac_id, measure_cd, 'org_missing' AS reason, org_pac_id AS value FROM t
  WHERE org_pac_id IS NULL
UNION ALL SELECT file_id, period, org_pac_id, measure_cd, 'org_not_numeric', org_pac_id FROM t
  WHERE org_pac_id IS NOT NULL AND NOT {_is_num('org_pac_id')}
UNION ALL SELECT file_id, period, org_pac_id, measure_cd, 'rate_invalid', prf_rate FROM t
  WHERE prf_rate IS NOT NULL AND NOT {_is_num('prf_rate')}
UNION ALL SELECT file_id, period, org_pac_id, measure_cd, 'count_invalid', patient_count FROM t
  WHERE patient_count IS NOT NULL AND NOT {_is_int('patient_count')})"""

VALIDATE_SURVEY_FEED_SQL = f"SELECT * FROM {_VALIDATE_SURVEY}"

_SCORE_TOK_ALL = "SELECT file_id, " + ", ".join(f"{nt(c)} AS {c}" for c in SCORE_FEED_COLUMNS) + " FROM score_raw"

_VALIDATE_SCORES = f"""(WITH t AS ({_SCORE_TOK_ALL})
SELECT file_id, npi, org_pac_id, source, 'org_missing' AS reason, 'org_pac_id' AS field, org_pac_id AS value
  FROM t WHERE org_pac_id IS NULL
""" + "\n".join(
    f"UNION ALL SELECT file_id, npi, org_pac_id, source, 'score_invalid', '{c}', {c} FROM t "
    f"WHERE {c} IS NOT NULL AND NOT {_is_num(c)}"
    for c in SCORE_VALUES
) + ")"

VALIDATE_SCORES_FEED_SQL = f"SELECT * FROM {_VALIDATE_SCORES}"

QUARANTINE_SUMMARY_SQL = f"""
SELECT feed, period, reason, count(*) AS n_rows, count(DISTINCT file_id) AS n_files FROM (
  SELECT 'directory' AS feed, period, reason, file_id FROM {_VALIDATE_DIRECTORY}
  UNION ALL SELECT 'survey', period, reason, file_id FROM {_VALIDATE_SURVEY}
  UNION ALL SELECT 'scores', l.period, v.reason, v.file_id FROM {_VALIDATE_SCORES} v
    JOIN landed_files l ON v.file_id = l.file_id)
GROUP BY feed, period, reason"""


def _profile(table: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({c}) AS n_null, count(CASE WHEN {c} IN {_TOKENS} THEN 1 END) AS n_token, "
            f"count(DISTINCT CASE WHEN {c} NOT IN {_TOKENS} THEN {c} END) AS n_distinct FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


FEED_NULL_PROFILE_SQL = "\nUNION ALL ".join([
    _profile("directory_raw", DIRECTORY_FEED_COLUMNS),
    _profile("survey_raw", SURVEY_FEED_COLUMNS),
    _profile("score_raw", SCORE_FEED_COLUMNS),
])

_KEPT_COLS = [c for c in DIRECTORY_FEED_COLUMNS if c not in DIRECTORY_DROPPED_COLUMNS]

DIRECTORY_DUPLICATE_REPORT_SQL = with_ctes(latest_landing_cte("directory", "latest_directory"), body=f"""
, rows AS (SELECT l.period, d.* EXCLUDE (file_id) FROM directory_raw d JOIN latest_directory l USING (file_id))
SELECT r.period, r.raw_rows, d.distinct_rows, k.distinct_kept FROM
  (SELECT period, count(*) AS raw_rows FROM rows GROUP BY period) r
  JOIN (SELECT period, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM rows) GROUP BY period) d USING (period)
  JOIN (SELECT period, count(*) AS distinct_kept FROM (SELECT DISTINCT period, {', '.join(
      f"{canon(nt(c)) if c in ('npi', 'org_pac_id') else nt(c)} AS {c}" for c in _KEPT_COLS)} FROM rows)
        GROUP BY period) k USING (period)""")

CONFLICTING_CLINICIANS_SQL = with_ctes(latest_landing_cte("directory", "latest_directory"), body=f"""
, rows AS (SELECT l.period, {canon(nt('npi'))} AS npi, {nt('gndr')} AS gndr, {nt('ln_2_sprs')} AS ln_2_sprs
           FROM directory_raw d JOIN latest_directory l USING (file_id))
SELECT * FROM (
  SELECT period, npi, count(DISTINCT gndr) AS genders,
         (bool_or(ln_2_sprs = 'Y') IS TRUE AND bool_or(ln_2_sprs IS NULL)) AS ln2_mixed, count(*) AS rows
  FROM rows WHERE npi IS NOT NULL GROUP BY period, npi) WHERE genders > 1 OR ln2_mixed""")

ID_SPELLING_VARIANTS_SQL = f"""
SELECT canonical, count(DISTINCT org_pac_id) AS n_spellings, list_sort(list(DISTINCT org_pac_id)) AS spellings,
       count(*) AS n_rows
FROM (SELECT org_pac_id, {canon('org_pac_id')} AS canonical FROM (
        SELECT org_pac_id FROM directory_raw UNION ALL SELECT org_pac_id FROM survey_raw
        UNION ALL SELECT org_pac_id FROM score_raw) WHERE org_pac_id IS NOT NULL AND org_pac_id NOT IN {_TOKENS})
GROUP BY canonical HAVING count(DISTINCT org_pac_id) > 1"""

LATE_FILE_REPORT_SQL = """
SELECT l.file_id, l.feed, l.path, l.period, timezone('UTC', l.landed_at) AS landed_at, count(*) AS newer_before
FROM landed_files l JOIN landed_files o ON o.feed = l.feed AND o.period > l.period AND o.landed_at < l.landed_at
GROUP BY l.file_id, l.feed, l.path, l.period, l.landed_at"""


# ------------------------------------------------- files, loads and streams

_SCORES_FIRST = scores_clean_ctes(first=True)
_SURVEY_FIRST = survey_clean_ctes(landing="first")
_SURVEY_ALL_PERIODS = survey_clean_ctes(landing="latest")
_SCORE_FEED = ", ".join(SCORE_FEED_COLUMNS)
_SURVEY_COLS = "Facility_Name, org_PAC_ID, measure_cd, measure_title, prf_rate, patient_count"

CSV_SCAN_SQL = f"SELECT {', '.join(DIRECTORY_FEED_COLUMNS)} FROM directory_raw"
CSV_SCAN_GZIP_SQL = f"SELECT {_SCORE_FEED} FROM score_raw"
CSV_SCAN_SPLIT_SQL = (
    "SELECT npi, ind_enrl_id, last_name, org_pac_id, zip_code, "
    f"CAST({len(DIRECTORY_FEED_COLUMNS)} AS INTEGER) AS n_columns FROM directory_raw"
)
STAGED_CSV_SCAN_SQL = CLEAN_SURVEY_SQL
COPY_INTO_SQL = CLEAN_SURVEY_SQL
TRUNCATE_RELOAD_SQL = CLEAN_SURVEY_SQL
CSV_SINK_OVERWRITE_SQL = CLEAN_SCORES_SQL
CSV_SINK_APPEND_SQL = with_ctes(_SURVEY_ALL_PERIODS, body=f"SELECT period, {_SURVEY_COLS} FROM clean_survey")
SURVEY_MONTHLY_LOAD_SQL = CSV_SINK_APPEND_SQL
DIRECTORY_MONTHLY_LOAD_SQL = with_ctes(_DIR_BY_PERIOD, body=f"SELECT period, {_DIR_COLS} FROM clean_directory")
PUBLISH_DATASET_SQL = with_ctes(
    _DIR_BY_PERIOD,
    body="SELECT period AS batch, NPI, org_pac_id, zipcode, Years_exp FROM clean_directory",
)
LIST_STAGE_SQL = with_ctes(
    latest_landing_cte("scores", "latest_scores"),
    body="""SELECT l.path, f.n_bytes AS size, timezone('UTC', l.landed_at) AS last_modified
FROM latest_scores l JOIN landed_files f USING (file_id)""",
)
SCORES_RAW_LANDING_SQL = with_ctes(
    latest_landing_cte("scores", "latest_scores"),
    body=f"SELECT l.path, {', '.join('s.' + c for c in SCORE_FEED_COLUMNS)} "
    "FROM score_raw s JOIN latest_scores l USING (file_id)",
)
OBJECT_SCAN_SQL = with_ctes(
    latest_landing_cte("scores", "latest_scores"),
    body=f"""SELECT {', '.join('s.' + c for c in SCORE_FEED_COLUMNS)}
FROM score_raw s JOIN latest_scores l USING (file_id)
WHERE l.path = (SELECT path FROM landed_files WHERE feed = 'scores'
                GROUP BY path ORDER BY count(*) DESC, path LIMIT 1)""",
)
CREATE_NAMESPACE_SQL = with_ctes(
    _SURVEY, _DIRECTORY, _SCORES,
    body="""SELECT 'careflow_tables' AS namespace, 'survey' AS table_name, count(*) AS n_rows FROM clean_survey
UNION ALL SELECT 'careflow_tables', 'directory', count(*) FROM clean_directory
UNION ALL SELECT 'careflow_tables', 'scores', count(*) FROM clean_scores""",
)
LOAD_HISTORY_SQL = with_ctes(
    _SCORES,
    body="""
, man AS (SELECT * FROM landed_files WHERE feed = 'scores'),
firsts AS (SELECT file_id FROM (SELECT file_id, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id)
                                  AS rn FROM man) WHERE rn = 1),
win AS (SELECT * FROM man WHERE landed_at >= (SELECT max(landed_at) FROM man) - INTERVAL 1 HOUR
                           AND landed_at <= (SELECT max(landed_at) FROM man)),
parsed AS (SELECT file_id, count(*) AS n FROM score_raw GROUP BY file_id),
kept AS (SELECT file_id, count(*) AS n FROM (
  SELECT s.file_id, """ + ", ".join(f"{canon(nt(c)) if c == 'org_pac_id' else nt(c)} AS {c}"
                                    for c in ("org_pac_id", *SCORE_VALUES)) + f""" FROM score_raw s) t
  WHERE org_pac_id IS NOT NULL AND {' AND '.join(f'NOT {bad(c, dec(c))}' for c in SCORE_VALUES)}
  GROUP BY file_id)
SELECT w.file_id, w.path, timezone('UTC', w.landed_at) AS loaded_at,
       CASE WHEN f.file_id IS NOT NULL THEN 'loaded' ELSE 'skipped' END AS status,
       coalesce(p.n, 0) AS rows_parsed,
       CASE WHEN f.file_id IS NOT NULL THEN coalesce(k.n, 0) ELSE 0 END AS rows_loaded
FROM win w LEFT JOIN firsts f USING (file_id) LEFT JOIN parsed p USING (file_id) LEFT JOIN kept k USING (file_id)""",
)

SCORES_CLEAN_ON_ARRIVAL_SQL = with_ctes(_SCORES_FIRST, body=f"SELECT path, {_SCORE_COLS} FROM clean_scores")
SCORES_AUTO_INGEST_SQL = with_ctes(
    _SCORES_FIRST, body=f"SELECT path, timezone('UTC', landed_at) AS loaded_at, {_SCORE_COLS} FROM clean_scores"
)
# A path that first landed by the midpoint keeps that landing; others show their latest one.
INGEST_RESTART_CATCHUP_SQL = with_ctes(_SCORES_EVERY, body=f"""
SELECT path, timezone('UTC', landed_at) AS loaded_at, {_SCORE_COLS} FROM clean_scores WHERE file_id IN (
  SELECT CASE WHEN min(landed_at) <= (SELECT min(landed_at) + (max(landed_at) - min(landed_at)) / 2
                                      FROM landed_files WHERE feed = 'scores')
              THEN arg_min(file_id, (landed_at, file_id)) ELSE arg_max(file_id, (landed_at, file_id)) END
  FROM landed_files WHERE feed = 'scores' GROUP BY path)""")
SURVEY_AUTO_INGEST_SQL = with_ctes(_SURVEY_FIRST, body=f"SELECT period, path, {_SURVEY_COLS} FROM clean_survey")
STREAM_SCORE_COUNTS_BY_SOURCE_SQL = with_ctes(_SCORES_FIRST, body="""
SELECT source, count(*) AS n_rows, count(DISTINCT path) AS n_files, avg(final_MIPS_score) AS mean_final,
       max(final_MIPS_score) AS max_final FROM clean_scores GROUP BY source""")
STREAM_SURVEY_FIRST_SEEN_SQL = with_ctes(_SURVEY_FIRST, body="""
SELECT org_PAC_ID, measure_cd, period, arg_min(path, (landed_at, file_id)) AS first_path,
       timezone('UTC', min(landed_at)) AS first_landed_at, count(*) AS n_rows
FROM clean_survey WHERE org_PAC_ID IS NOT NULL GROUP BY org_PAC_ID, measure_cd, period""")
STREAM_PERIOD_COUNTS_WITH_LATENESS_SQL = with_ctes(_SCORES_FIRST, body="""
SELECT * FROM (
  SELECT period, count(*) FILTER (WHERE NOT late) AS n_rows,
         count(DISTINCT path) FILTER (WHERE NOT late) AS n_files,
         count(DISTINCT file_id) FILTER (WHERE late) AS late_files
  FROM (SELECT *, epoch(landed_at) > epoch(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 35 DAY)
                  AS late FROM clean_scores)
  GROUP BY period) WHERE n_rows > 0""")

URL_CSV_SCAN_SQL = CSV_SCAN_GZIP_SQL
MONTHLY_REFRESH_ALL_SQL = with_ctes(
    _DIR_BY_PERIOD, _SURVEY_ALL_PERIODS, _SCORES_FIRST,
    body="""SELECT 'directory' AS table_name, count(*) AS n_rows FROM clean_directory
UNION ALL SELECT 'survey', count(*) FROM clean_survey
UNION ALL SELECT 'scores', count(*) FROM clean_scores""",
)

CLINICIAN_HISTORY_SCD2_SQL = with_ctes(_DIR_BY_PERIOD, body="""
, seq AS (SELECT period, row_number() OVER (ORDER BY period) AS idx
          FROM (SELECT DISTINCT period FROM landed_files WHERE feed = 'directory')),
st AS (SELECT NPI, period, max(Telehlth) AS telehealth, min(Cred) AS cred,
              coalesce(list_sort(list(DISTINCT org_pac_id) FILTER (WHERE org_pac_id IS NOT NULL)), []::VARCHAR[]) AS orgs
       FROM clean_directory WHERE NPI IS NOT NULL GROUP BY NPI, period),
x AS (SELECT st.*, seq.idx,
             lag(seq.idx) OVER w AS prev_idx,
             lag(telehealth) OVER w AS prev_t, lag(cred) OVER w AS prev_c, lag(orgs) OVER w AS prev_o
      FROM st JOIN seq USING (period) WINDOW w AS (PARTITION BY NPI ORDER BY seq.idx)),
y AS (SELECT *, sum(CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1
                           OR prev_t IS DISTINCT FROM telehealth OR prev_c IS DISTINCT FROM cred
                           OR prev_o IS DISTINCT FROM orgs THEN 1 ELSE 0 END)
                  OVER (PARTITION BY NPI ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM x)
SELECT NPI, min(period) AS valid_from, max(period) AS valid_to, any_value(telehealth) AS telehealth,
       any_value(cred) AS cred, any_value(orgs) AS orgs,
       max(period) = (SELECT max(period) FROM seq) AS is_current
FROM y GROUP BY NPI, run""")

SCORE_CATEGORIES_BY_SPECIALTY_SQL = with_ctes(_SCORES_EVERY, _DIRECTORY, body=f"""
SELECT d.pri_spec, count(*) AS n_keys, avg(u.Quality_category_score) AS mean_quality,
       avg(u.PI_category_score) AS mean_pi, avg(u.IA_category_score) AS mean_ia,
       avg(u.final_MIPS_score) AS mean_final
FROM {_UPSERT_BODY} u
JOIN (SELECT DISTINCT NPI, org_pac_id, pri_spec FROM clean_directory) d
  ON u.NPI = d.NPI AND u.org_pac_id = d.org_pac_id
GROUP BY d.pri_spec""")

SURVEY_ORG_QUARANTINE_RATE_SQL = with_ctes(
    latest_landing_cte("survey", "latest_survey"),
    body=f"""
, t AS (SELECT l.period, {canon(nt('org_pac_id'))} AS org, {nt('prf_rate')} AS rate,
               {nt('patient_count')} AS cnt, {nt('fn')} AS fn
        FROM survey_raw s JOIN latest_survey l USING (file_id))
SELECT period, org AS org_PAC_ID, count(*) AS rows,
       count(*) FILTER (WHERE {bad('rate', dec('rate'))} OR {bad('cnt', integer('cnt'))}) AS quarantined,
       count(*) FILTER (WHERE {bad('rate', dec('rate'))} OR {bad('cnt', integer('cnt'))}) / count(*) AS share
FROM t WHERE org IS NOT NULL AND ({dec('fn')} IS NULL OR {dec('fn')} <> 1.0)
GROUP BY period, org""",
)

_DIR_QUARANTINE_REASONS = f"""
  SELECT period, org_pac_id, 'telehealth_invalid' AS reason FROM dir_kept WHERE {_tele('telehlth')} IS NULL
  UNION ALL SELECT period, org_pac_id, 'members_invalid' FROM dir_kept
    WHERE {bad('num_org_mem', integer('num_org_mem'))}
  UNION ALL SELECT period, org_pac_id, 'grad_year_invalid' FROM dir_kept WHERE {bad('grd_yr', dec('grd_yr'))}"""

DIRECTORY_QUARANTINE_BY_ORG_SQL = with_ctes(_DIR_BY_PERIOD, body=f"""
SELECT period, org_pac_id, reason, count(*) AS n_rows FROM ({_DIR_QUARANTINE_REASONS})
GROUP BY period, org_pac_id, reason""")

_SCORE_TEXTS = ("quality_category_score", "pi_category_score", "ia_category_score",
                "final_mips_score_without_cpb", "final_mips_score")


def _refused_scores(feed: str, table: str, manifest: str) -> str:
    refused = " OR ".join(bad(nt(c), dec(nt(c))) for c in _SCORE_TEXTS)
    return f"""
SELECT '{feed}' AS feed, file_id, {canon(nt('org_pac_id'))} AS org, period, timezone('UTC', landed_at) AS landed_at,
       count(*) AS n_rows, count(*) FILTER (WHERE {refused}) AS n_quarantined
FROM {table} JOIN {manifest} USING (file_id) WHERE {canon(nt('org_pac_id'))} IS NOT NULL GROUP BY ALL"""


SCORE_QUARANTINE_BY_ORG_SQL = f"""
SELECT feed, file_id, org AS org_pac_id, period, landed_at, n_rows, n_quarantined FROM (
{_refused_scores('scores', 'score_raw', "(SELECT * EXCLUDE (feed) FROM landed_files WHERE feed = 'scores') m")}
UNION ALL {_refused_scores('submissions', 'score_submissions', '(SELECT * EXCLUDE (feed) FROM submission_files) m')}
) WHERE n_quarantined > 0"""
