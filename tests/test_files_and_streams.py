"""File and stream cases on tiny files built by the tests.

Names, ids and scores below are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import time

import pytest
from pyspark.sql import functions as F

from careflow.operators.manifest import land_raw_feed
from careflow.plans import loads
from careflow.schemas import SCORE_FEED_COLUMNS, SURVEY_SCHEMA
from careflow.sources import csv_io

HEADER = ",".join(SCORE_FEED_COLUMNS)


def score_line(npi, org, final="70.5", quality="80", extra=""):
    fields = [npi, org, "group", quality, "60", "30", "70", final, "", '"Clinic, ""North"""', " 5",
              "DOE", "JO"]
    return ",".join(fields) + extra


def write(path, lines, compress=False, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join([HEADER, *lines]) + "\n").encode()
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if compress else data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_raw_csv_keeps_quotes_spaces_and_null_versus_empty(spark, scratch):
    write(f"{scratch}/a.csv", [score_line("1", "042"), '2,,"",,,,,,,,,,'])
    rows = csv_io.read_raw_csv(spark, f"{scratch}/a.csv").orderBy("npi").collect()
    assert rows[0].facility_name == 'Clinic, "North"' and rows[0].cost_category_score == " 5"
    assert rows[1].org_pac_id is None and rows[1].source == ""


def test_gzip_reads_like_plain(spark, scratch):
    lines = [score_line(str(i), "42") for i in range(20)]
    write(f"{scratch}/p/a.csv", lines)
    write(f"{scratch}/g/a.csv.gz", lines, compress=True)
    plain = csv_io.read_raw_csv(spark, f"{scratch}/p")
    packed = csv_io.read_raw_csv(spark, f"{scratch}/g")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, packed.collect()))


def test_clean_format_round_trip_and_append(spark, scratch):
    rows = [("A|B", " 42", "M1", 'say "hi", then', 80.5, 12), (None, "x", "M2", "  ", None, None)]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    csv_io.write_clean(df, f"{scratch}/s", mode="append")
    csv_io.write_clean(df, f"{scratch}/s", mode="append")
    back = csv_io.read_clean(spark, f"{scratch}/s", SURVEY_SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows * 2, key=str)


@pytest.mark.parametrize("bad", ["A|42|M1|T|80", "A|42|M1|T|80|12|extra", "A|42|M1|T|80|12.5",
                                 "A|42|M1|T|eighty|12"])
def test_strict_load_fails_whole_load(spark, scratch, bad):
    folder = f"{scratch}/stage"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as f:
        f.write("h1|h2|h3|h4|h5|h6\nB|7|M2|T|50|12.0\n" + bad + "\n")
    zones = loads.Zones.under(f"{scratch}/zones")
    table = loads.create_typed_table(spark, zones, "survey", "survey_strict")
    with pytest.raises(csv_io.LoadError):
        csv_io.strict_typed_load(spark, folder, SURVEY_SCHEMA).write.insertInto(table)
    assert spark.table(table).count() == 0


def test_strict_load_matches_by_position(spark, scratch):
    folder = f"{scratch}/stage"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as f:
        f.write("x|y|z|w|v|u\nB|7|M2|T|50|12.0\nC||M3|||\n")
    got = csv_io.strict_typed_load(spark, folder, SURVEY_SCHEMA).orderBy("Facility_Name").collect()
    assert [tuple(r) for r in got] == [("B", "7", "M2", "T", 50.0, 12), ("C", None, "M3", None, None, None)]


def test_clean_format_keeps_line_breaks_and_empty_values(spark, scratch):
    # Deliberately awkward values, made up for the test.
    rows = [("a\nb", "", "x|y", 'say "hi"', 1.5, 2), (" outer ", None, "c\r\nd", "", None, None), ('"', "|", "\n", "e\rf", 0.0, 1)]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    csv_io.write_clean(df, f"{scratch}/clean")
    for back in (csv_io.read_clean(spark, f"{scratch}/clean", SURVEY_SCHEMA),
                 csv_io.strict_typed_load(spark, f"{scratch}/clean", SURVEY_SCHEMA)):
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    csv_io.write_clean(df.limit(0).union(spark.createDataFrame([("a", '"', "b", "c", 1.0, 1)], SURVEY_SCHEMA)), f"{scratch}/flat")
    assert csv_io.holds_line_breaks(spark, f"{scratch}/clean") and not csv_io.holds_line_breaks(spark, f"{scratch}/flat")


LANDING = "file_id bigint, feed string, path string, period string, landed_at timestamp, codec string, n_bytes bigint"


def landings_of(spark, rows):
    """Manifest rows from (file_id, feed, path, landing second)."""
    return spark.createDataFrame([(i, f, p, p.split("/")[2], second, None, 0) for i, f, p, second in rows],
                                 LANDING.replace("timestamp", "double")).withColumn("landed_at", F.timestamp_micros((F.col("landed_at") * 1e6).cast("long")))


def test_raw_landing_keeps_line_breaks(spark, scratch):
    path = "raw/scores/2024-01/a.csv"
    row = [f"v{i}" for i in range(len(SCORE_FEED_COLUMNS))]
    row[9] = 'North\n"Clinic"'
    raw = spark.createDataFrame([(*row, 1)], ", ".join(f"{c} string" for c in SCORE_FEED_COLUMNS) + ", file_id bigint")
    back = land_raw_feed(spark, raw, landings_of(spark, [(1, "scores", path, 1.0)]), "scores", scratch).collect()
    assert [tuple(r) for r in back] == [(path, *row)]
