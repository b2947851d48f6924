"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("directory_raw", "survey_raw", "score_raw", "landed_files", "score_submissions", "submission_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def _split(row):
    """Exact part (everything but floats) and the floats of a normalised row."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: Counter, b: Counter, rel: float = 1e-9, absolute: float = 1e-9) -> bool:
    """Multisets equal, floats compared with a tolerance within equal exact parts."""
    if a == b:
        return True
    ga, gb = {}, {}
    for src, dst in ((a, ga), (b, gb)):
        for row, n in src.items():
            exact, floats = _split(row)
            dst.setdefault(exact, []).extend([floats] * n)
    if ga.keys() != gb.keys():
        return False
    for k in ga:
        xa, xb = sorted(ga[k]), sorted(gb[k])
        if len(xa) != len(xb):
            return False
        for ra, rb in zip(xa, xb):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=absolute) for p, q in zip(ra, rb)):
                return False
    return True


def assert_same(df, con, sql: str) -> None:
    """Same columns (case-insensitive) and same multiset of rows; floats are
    compared with a small tolerance, since sums in another order may differ
    in the last bits."""
    rel = con.execute(sql)
    duck_cols = [d[0].lower() for d in rel.description]
    assert [c.lower() for c in df.columns] == duck_cols, (df.columns, duck_cols)
    expected = bag(rel.fetchall())
    got = bag(spark_rows(df))
    if not _close(got, expected):
        missing = expected - got
        extra = got - expected
        raise AssertionError(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
            f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
        )
