"""The warehouse as a whole: typed tables of all deliveries, stored views, and the audit of a load.

A warehouse is a catalog database with the tables directory, survey and
scores, each divided by period, and four reporting views. The views are SQL
text in the catalog: every session sees them, and they always show the latest
period that the tables hold.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.columns import NUMBER_PATTERN
from careflow.operators import cleaning
from careflow.plans.loads import Zones, _ddl
from careflow.plans.views import ROSTER_COLUMNS, VIEW_NAMES
from careflow.schemas import SCORE_SCHEMA, TYPED_SCHEMAS
from careflow.session import new_work_dir
from careflow.sources import landings
from careflow.sources.raw_zone import RawZone

FEEDS = ("directory", "survey", "scores")


def _number(column: str) -> str:
    return f"CASE WHEN trim({column}) RLIKE r'^{NUMBER_PATTERN}$' THEN try_cast(trim({column}) AS double) END"


def _latest(database: str, table: str) -> str:
    name = f"`{database}`.{table}"
    return f"(SELECT * FROM {name} WHERE period = (SELECT max(period) FROM {name}))"


def view_sql(database: str) -> dict[str, str]:
    """The query of each reporting view over the tables of ``database``."""
    directory, survey = _latest(database, "directory"), _latest(database, "survey")
    scores = ", ".join(f"s.{c}" for c in SCORE_SCHEMA.names if c not in ("NPI", "org_pac_id"))
    return {
        # A row without NPI belongs to no clinician, so nothing is derived for it.
        "clinician_profile": f"""
SELECT NPI, pair.gndr AS Gender, pair.Telehlth AS Telehealth,
       if(NPI IS NULL, NULL, cred.Cred) AS First_Cred,
       if(NPI IS NULL, NULL, school.Med_sch) AS Med_School_with_Max_Exp,
       if(NPI IS NULL, NULL, years) AS Max_Years_exp
FROM (SELECT NPI, collect_set(struct(gndr, Telehlth)) AS pairs,
             min(struct(Ind_enrl_ID, Cred IS NULL, Cred)) AS cred,
             min(struct(Years_exp IS NOT NULL, -Years_exp, Ind_enrl_ID, Med_sch IS NULL, Med_sch)) AS school,
             max(Years_exp) AS years
      FROM {directory} GROUP BY NPI)
LATERAL VIEW explode(pairs) AS pair""",
        "org_experience_map": f"""
SELECT s.org_PAC_ID AS org_pac_id, s.measure_cd, s.measure_title, s.prf_rate, s.patient_count, d.State, d.City, d.num_org_mem
FROM {survey} s LEFT JOIN (
  SELECT DISTINCT org_pac_id, State, City, num_org_mem FROM {directory}) d
ON {_number("s.org_PAC_ID")} = {_number("d.org_pac_id")}""",
        "clinician_state_roster": f"SELECT DISTINCT {', '.join(ROSTER_COLUMNS)} FROM {directory}",
        "scores_by_location": f"""
SELECT d.NPI, d.org_pac_id, d.State, d.City, {scores}
FROM {directory} d JOIN `{database}`.scores s ON d.NPI = s.NPI AND d.org_pac_id = s.org_pac_id""",
    }


def create_views(spark: SparkSession, database: str) -> None:
    """Create the reporting views in the catalog; existing ones are replaced."""
    for name, query in view_sql(database).items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query}")


def forget_database(spark: SparkSession, database: str, folder: str) -> None:
    """Drop a database with all its tables and views from the catalog.

    The files of its tables stay where they are, for whoever runs the storage
    to clear. Spark deletes the folders of a database and of its managed
    tables when it drops them, so these are first pointed to new, empty
    folders below ``folder``.
    """
    if not spark.catalog.databaseExists(database):
        return

    def elsewhere() -> str:
        return f"SET LOCATION '{folder}/{uuid.uuid4().hex}'"

    for table in spark.catalog.listTables(f"`{database}`"):
        if table.isTemporary:
            continue
        name = f"`{database}`.`{table.name}`"
        if table.tableType == "VIEW":
            spark.sql(f"DROP VIEW {name}")
            continue
        if table.tableType == "MANAGED":
            if any(c.isPartition for c in spark.catalog.listColumns(name)):
                for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
                    spark.sql(f"ALTER TABLE {name} PARTITION ({_partition(row.partition)}) {elsewhere()}")
            spark.sql(f"ALTER TABLE {name} {elsewhere()}")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER DATABASE `{database}` {elsewhere()}")
    spark.sql(f"DROP DATABASE `{database}` CASCADE")


def _partition(path: str) -> str:
    """A partition's folder name, 'a=x/b=y', as SQL."""
    values = []
    for part in path.split("/"):
        name, value = map(unquote, part.split("=", 1))
        quoted = "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        values.append(f"`{name}` = {quoted}")
    return ", ".join(values)


def create_tables(spark: SparkSession, zones: Zones, database: str) -> None:
    """Create the database, if missing, and its three typed tables, each in a new folder."""
    run = uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{zones.tables}/{database}-{run}'")
    for feed in FEEDS:
        spark.sql(
            f"CREATE TABLE `{database}`.{feed} ({_ddl(TYPED_SCHEMAS[feed])}, period string) USING parquet "
            f"PARTITIONED BY (period) LOCATION '{zones.tables}/{database}-{run}/{feed}'"
        )


def delivered_rows(raw: RawZone, feed: str) -> DataFrame:
    """Raw rows of the latest landing of every path, with their period."""
    return landings.all_deliveries_rows(raw.feed(feed), raw.landed, feed, "period")


def load_all(spark: SparkSession, raw: RawZone, zones: Zones, database: str) -> dict[str, str]:
    """Load every delivery of all feeds into the tables, which must be empty.

    Each feed is cleaned once. Returns the folders of quarantined rows, beside
    the clean zone.
    """
    refused = {}
    for feed in FEEDS:
        folder = new_work_dir(spark, f"{feed}-prepared")
        cleaning.prepare(delivered_rows(raw, feed), feed, ("period",)).write.parquet(folder)
        clean, quarantine = cleaning.split(spark.read.parquet(folder), feed, ("period",))
        refused[feed] = f"{zones.clean}/{feed}_quarantine/run={uuid.uuid4().hex[:12]}"
        quarantine.write.parquet(refused[feed])
        clean.select(*TYPED_SCHEMAS[feed].names, "period").write.insertInto(f"`{database}`.{feed}")
    return refused


def rebuild(spark: SparkSession, raw_root: str, zones: Zones, database: str) -> DataFrame:
    """Drop the database, build it anew from every delivery, and count its rows.

    Returns table_name, period, n_rows and n_orgs (distinct organisation ids)
    for every period of which a file has landed.
    """
    raw = RawZone.load(spark, raw_root)
    forget_database(spark, database, new_work_dir(spark, "forgotten"))
    create_tables(spark, zones, database)
    load_all(spark, raw, zones, database)
    create_views(spark, database)
    counts = None
    for feed in FEEDS:
        org = "org_PAC_ID" if feed == "survey" else "org_pac_id"
        part = spark.table(f"`{database}`.{feed}").groupBy(F.lit(feed).alias("table_name"), "period").agg(
            F.count("*").alias("n_rows"), F.count_distinct(org).alias("n_orgs")
        )
        counts = part if counts is None else counts.union(part)
    landed = raw.landed.select(F.col("feed").alias("table_name"), "period").distinct()
    return landed.join(counts, ["table_name", "period"], "left").na.fill(0)


def replace_tables(spark: SparkSession, raw: RawZone, database: str, periods: dict[str, str], scores: bool) -> None:
    """Make the given periods the only rows of the directory and survey tables; load all scores if asked."""
    frames = {
        "directory": raw.directory_delivery(periods["directory"]),
        "survey": raw.survey_delivery(periods["survey"]),
    }
    for feed, df in frames.items():
        table = f"`{database}`.{feed}"
        # Partitions of other periods lose their entries; the new rows are written first.
        df.select(*TYPED_SCHEMAS[feed].names, F.lit(periods[feed])).write.insertInto(table, overwrite=True)
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
            if row.partition != f"period={periods[feed]}":
                spark.sql(f"ALTER TABLE {table} DROP PARTITION ({_partition(row.partition)})")
    if scores:
        raw.scores_current("period").select(*SCORE_SCHEMA.names, "period").write.insertInto(f"`{database}`.scores")


def view_counts_after_reload(spark: SparkSession, raw_root: str, zones: Zones, database: str) -> DataFrame:
    """Row counts of the stored views over the earliest deliveries, and after the latest replaced them.

    The views are created once and read in a session of their own.
    """
    raw = RawZone.load(spark, raw_root)
    bounds = raw.landed.groupBy("feed").agg(F.min("period"), F.max("period")).collect()
    create_tables(spark, zones, database)
    reader, counts = spark.newSession(), []
    for at in (1, 2):
        replace_tables(spark, raw, database, {b.feed: b[at] for b in bounds}, scores=at == 1)
        if at == 1:
            create_views(spark, database)
        counts.append([reader.table(f"`{database}`.{name}").count() for name in VIEW_NAMES])
    return spark.createDataFrame(list(zip(VIEW_NAMES, *counts)), "view_name string, rows_before bigint, rows_after bigint")


class LoadDoesNotAddUp(RuntimeError):
    """Rows of a delivery vanished or multiplied between the raw zone and the tables."""


FATES = ("superseded", "removed", "repeated", "quarantined", "loaded")


def kept_rows(current: DataFrame, feed: str) -> DataFrame:
    """Per period, the rows that the rules of ``feed`` keep (count ``kept``) and their ``distinct`` contents.

    Returns period, count and n. Both counts come from one pass, since telling
    repeated directory rows apart shuffles them all. Other feeds keep repeats.
    """
    if feed == "directory":
        text = cleaning.directory_kept_text(current, keep=("period",))
        copies = text.groupBy(*text.columns).count()
        kept = copies.groupBy("period").agg(F.sum("count").alias("kept"), F.count("*").alias("distinct"))
    else:
        kept = cleaning.prepare(current, feed).groupBy("period").agg(F.count("*").alias("kept"))
        kept = kept.withColumn("distinct", F.col("kept"))
    return kept.unpivot("period", ["kept", "distinct"], "count", "n")


def reconcile(spark: SparkSession, raw: RawZone, database: str, refused: dict[str, str]) -> DataFrame:
    """What became of every raw row, per feed and period, after ``load_all``.

    Rows of a landing that a later one replaced are superseded; then come rows
    removed by a rule of their feed, and repeated directory rows. These are
    counted in the raw zone, quarantined and loaded rows where they were
    written. Raises ``LoadDoesNotAddUp`` if the five differ from the raw rows.
    """
    parts = []
    for feed in FEEDS:
        every = landings.every_landing_rows(raw.feed(feed), raw.landed, feed, "period").groupBy("period").count()
        current = delivered_rows(raw, feed)
        counts = {
            "raw_rows": every,
            "current": current.groupBy("period").count(),
            "quarantined": spark.read.parquet(refused[feed]).groupBy("period").count(),
            "loaded": spark.table(f"`{database}`.{feed}").groupBy("period").count(),
        }
        parts += [df.toDF("period", "n").select(F.lit(feed).alias("feed"), "period", F.lit(c).alias("count"), "n") for c, df in counts.items()]
        parts.append(kept_rows(current, feed).select(F.lit(feed).alias("feed"), "period", "count", "n"))
        parts.append(raw.landed.where(F.col("feed") == feed).select("feed", "period", F.lit("raw_rows"), F.lit(0).cast("long")).distinct())
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.union(part)
    folder = new_work_dir(spark, "reconciliation")
    names = ["raw_rows", "current", "kept", "distinct", "quarantined", "loaded"]
    table = stacked.groupBy("feed", "period").pivot("count", names).agg(F.sum("n")).na.fill(0)
    table.select(
        "feed",
        "period",
        "raw_rows",
        (F.col("raw_rows") - F.col("current")).alias("superseded"),
        (F.col("current") - F.col("kept")).alias("removed"),
        (F.col("kept") - F.col("distinct")).alias("repeated"),
        "quarantined",
        "loaded",
    ).write.parquet(folder)
    audit = spark.read.parquet(folder)
    off = audit.where(sum((F.col(c) for c in FATES), F.lit(0)) != F.col("raw_rows")).select("feed", "period").collect()
    if off:
        raise LoadDoesNotAddUp(", ".join(f"{r.feed} {r.period}" for r in off))
    return audit


def audited_load(spark: SparkSession, raw_root: str, zones: Zones, database: str) -> DataFrame:
    """Load every delivery into the new tables of ``database`` and account for every raw row."""
    raw = RawZone.load(spark, raw_root)
    create_tables(spark, zones, database)
    return reconcile(spark, raw, database, load_all(spark, raw, zones, database))
