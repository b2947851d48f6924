"""Refresh jobs: clean a delivery, publish it to the clean zone, and replace
that delivery's slice of a typed table. A delivery is cleaned once; the clean
files, the quarantine and the typed table all come from that result.

The typed tables are Parquet tables partitioned by ``period`` and registered
in the session catalog at a location under the shared zone root. A load
overwrites only its own period (dynamic partition overwrite), so a rerun
leaves one copy and no other period is touched. Clean output is published
under a new folder per period and run, with quarantined rows beside it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.operators import cleaning
from careflow.plans import views
from careflow.schemas import TYPED_SCHEMAS
from careflow.session import new_work_dir
from careflow.sources import landings
from careflow.sources.csv_io import CLEAN_FORMAT, read_clean, write_clean
from careflow.sources.raw_zone import RawZone
from careflow.streaming import ingest

DATABASE = "careflow"

TABLE_NAMES: dict[str, str] = {"directory": "directory", "survey": "survey", "scores": "scores"}


@dataclass(frozen=True)
class Zones:
    """Roots of the clean zone and of the typed tables (shared storage)."""

    clean: str
    tables: str

    @classmethod
    def under(cls, root: str) -> Zones:
        root = root.rstrip("/")
        return cls(clean=f"{root}/clean", tables=f"{root}/tables")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, zones: Zones, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{zones.tables}/_catalog'")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row.col_name == "Location":
            return row.data_type
    return None


def _bare(path: str) -> str:
    return path.removeprefix("file:").rstrip("/")


def ensure_period_table(
    spark: SparkSession, zones: Zones, feed: str, database: str = DATABASE
) -> str:
    """Create the typed, period-partitioned table of ``feed`` if absent.

    The catalog entry follows the zones: an entry that points elsewhere is
    replaced (its data is left where it is).
    """
    ensure_database(spark, zones, database)
    name = f"{database}.{TABLE_NAMES[feed]}"
    location = f"{zones.tables}/{feed}"
    current = table_location(spark, name)
    if current is not None and _bare(current) != _bare(location):
        # The table is external: dropping the entry leaves its files alone.
        spark.sql(f"DROP TABLE {name}")
        current = None
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(TYPED_SCHEMAS[feed])}, period string) "
        f"USING parquet PARTITIONED BY (period) LOCATION '{location}'"
    )
    if current is None and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_period(df: DataFrame, table: str, period: str, column: str = "period") -> None:
    """Make ``df`` (columns in table order, without the period) the whole
    content of one period. Without rows the period ends empty. ``column``
    names the table's period column."""
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = :period) SELECT * FROM {{rows}}",
        args={"period": period},
        rows=df,
    )


def _run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new working folder and read back, for results used more than once."""
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish_clean(
    spark: SparkSession, feed: str, rows: DataFrame, clean_zone: str, batch: str
) -> DataFrame:
    """Clean raw rows once and publish them to the clean zone.

    Typed rows become clean files in ``<clean_zone>/<feed>/<batch>``, in a
    folder of this run, and rows that the typed table cannot take go to
    ``<feed>_quarantine/<batch>`` beside them, with the reasons. Returns the
    typed rows.
    """
    run = f"{batch}/run={_run_id()}"
    prepared = stored(spark, cleaning.prepare(rows, feed), f"{feed}-prepared")
    clean, quarantine = cleaning.split(prepared, feed)
    write_clean(clean, f"{clean_zone}/{feed}/{run}")
    quarantine.write.mode("errorifexists").parquet(f"{clean_zone}/{feed}_quarantine/{run}")
    return clean


def publish_failures(failures: DataFrame, clean_zone: str, feed: str) -> DataFrame:
    """Write the failed rules of a feed's rows beside its clean files and read them back."""
    path = f"{clean_zone}/{feed}_quarantine/run={_run_id()}"
    failures.write.mode("errorifexists").parquet(path)
    return failures.sparkSession.read.parquet(path)


def _load_delivery(
    spark: SparkSession,
    feed: str,
    rows: DataFrame,
    zones: Zones,
    period: str,
) -> DataFrame:
    clean = publish_clean(spark, feed, rows, zones.clean, period)
    table = ensure_period_table(spark, zones, feed)
    replace_period(clean, table, period)
    return spark.table(table)


def directory_monthly_load(spark: SparkSession, raw_root: str, zones: Zones, period: str) -> DataFrame:
    """Clean one directory delivery, publish it and replace its period in the
    typed directory table. Returns the whole table."""
    z = RawZone.load(spark, raw_root)
    rows = landings.delivery_rows(z.directory, z.landed, "directory", period)
    return _load_delivery(spark, "directory", rows, zones, period)


def survey_monthly_load(spark: SparkSession, raw_root: str, zones: Zones, period: str) -> DataFrame:
    """Clean one survey delivery, publish it and replace its period in the
    typed survey table. Returns the whole table."""
    z = RawZone.load(spark, raw_root)
    rows = landings.delivery_rows(z.survey, z.landed, "survey", period)
    return _load_delivery(spark, "survey", rows, zones, period)


def periods_of(spark: SparkSession, raw_root: str, feed: str) -> DataFrame:
    """Distinct periods delivered for ``feed`` (one row each; a small table)."""
    landed = landings.read_raw(spark, raw_root, "landed_files")
    return landings.feed_landings(landed, feed).select("period").distinct()


def with_retry(step: Callable[[], DataFrame], retries: int = 1) -> DataFrame:
    """Run ``step``; on failure run it again up to ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
    raise AssertionError("unreachable")


def publish_batches(df: DataFrame, zone: str, feed: str, batch_col: str = "batch") -> None:
    """Publish rows as clean files under ``zone/feed/batch=<value>``, replacing
    only the batches present in ``df`` and leaving the others untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CLEAN_FORMAT)
        .partitionBy(batch_col)
        .csv(f"{zone}/{feed}")
    )


def read_published(spark: SparkSession, zone: str, feed: str, schema: T.StructType) -> DataFrame:
    """All published batches of ``feed`` with their ``batch`` column."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    return read_clean(spark, f"{zone}/{feed}", full)


def truncate_then_load(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Empty ``table`` keeping its schema, then load ``df`` into it."""
    empty = spark.createDataFrame([], spark.table(table).schema)
    empty.write.insertInto(table, overwrite=True)
    df.write.insertInto(table)
    return spark.table(table)


def create_typed_table(spark: SparkSession, zones: Zones, feed: str, name: str) -> str:
    """Drop and create an empty, unpartitioned typed table for ``feed``."""
    ensure_database(spark, zones)
    full = f"{DATABASE}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(
        f"CREATE TABLE {full} ({_ddl(TYPED_SCHEMAS[feed])}) USING parquet "
        f"LOCATION '{zones.tables}/{name}-{uuid.uuid4().hex[:8]}'"
    )
    return full


# The namespaces that hold the warehouse objects: typed tables, file
# formats, stages and continuous loads.
NAMESPACES: tuple[str, ...] = ("tables", "file_formats", "stages", "loads")


def create_namespace(spark: SparkSession, root: str, prefix: str = DATABASE, reset: bool = True) -> list[str]:
    """Create the databases that hold the typed tables, file formats, stages
    and continuous loads; with ``reset`` an existing one is emptied first.

    Emptying drops the catalog entries only: the tables are external, so no
    file is deleted.
    """
    names = []
    for ns in NAMESPACES:
        name = f"{prefix}_{ns}"
        if reset and spark.catalog.databaseExists(name):
            for t in spark.catalog.listTables(name):
                if not t.isTemporary:
                    spark.sql(f"DROP TABLE IF EXISTS {name}.`{t.name}`")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/{name}'")
        names.append(name)
    return names


def register_typed_views(spark: SparkSession, zones: Zones) -> dict[str, DataFrame]:
    """Register the four views over the refreshed typed tables: the latest
    period of the directory and survey tables, and all loaded scores."""
    def current(feed: str) -> DataFrame:
        t = spark.table(f"{DATABASE}.{TABLE_NAMES[feed]}")
        latest = t.agg(F.max("period")).scalar()
        return t.filter(F.col("period") == latest).drop("period")

    score_cols = [f.name for f in TYPED_SCHEMAS["scores"].fields]
    scores = spark.table(ensure_score_table(spark, zones)).select(*score_cols)
    return views.register_views(current("survey"), current("directory"), scores)


def table_count(spark: SparkSession, table: str, name: str) -> DataFrame:
    return spark.table(table).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows"
    )


def monthly_refresh_all(
    spark: SparkSession,
    raw_root: str,
    raw_zone: str,
    zones: Zones,
    period: str,
    retries: int = 1,
) -> DataFrame:
    """Scheduled refresh of all three feeds for ``period``.

    Runs the directory and survey loads for ``period`` where that feed has
    files, then catches the score load up on every pending file. Each step
    is retried ``retries`` times and the run fails if it still fails. The
    views are registered over the refreshed tables. Returns the row count
    of each typed table.
    """
    landed = landings.read_raw(spark, raw_root, "landed_files")
    feeds = {
        r.feed
        for r in landed.filter(F.col("period") == period).select("feed").distinct().collect()
    }
    if "directory" in feeds:
        with_retry(lambda: directory_monthly_load(spark, raw_root, zones, period), retries)
    if "survey" in feeds:
        with_retry(lambda: survey_monthly_load(spark, raw_root, zones, period), retries)
    score_table = f"{zones.tables}/scores"

    def catch_up() -> None:
        ingest.run_until_caught_up(
            lambda now: ingest.start_feed_load(
                spark, "scores", raw_zone, landings.table_path(raw_root, "landed_files"),
                score_table, f"{zones.tables}/_progress/scores", now,
            )
        )

    with_retry(catch_up, retries)
    directory = ensure_period_table(spark, zones, "directory")
    survey = ensure_period_table(spark, zones, "survey")
    scores = ensure_score_table(spark, zones)
    register_typed_views(spark, zones)
    return (
        table_count(spark, directory, "directory")
        .unionByName(table_count(spark, survey, "survey"))
        .unionByName(table_count(spark, scores, "scores"))
    )


def ensure_score_table(spark: SparkSession, zones: Zones, database: str = DATABASE) -> str:
    """The typed score table (written by the streaming load) in the catalog."""
    ensure_database(spark, zones, database)
    return ensure_streamed_table(spark, "scores", f"{database}.scores", f"{zones.tables}/scores")


def ensure_streamed_table(spark: SparkSession, feed: str, name: str, location: str) -> str:
    """Create the typed catalog table over what a stream of ``feed`` writes to ``location``, if absent.

    An entry of that name over another folder is replaced; its files stay.
    Called again, it takes in the micro-batches written since.
    """
    current = table_location(spark, name)
    if current is not None and _bare(current) != _bare(location):
        spark.sql(f"DROP TABLE {name}")
    lineage = ", ".join(f"{c} {'timestamp' if c == 'loaded_at' else 'string'}" for c in ingest.LINEAGE[feed])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({lineage}, {_ddl(TYPED_SCHEMAS[feed])}, batch int) "
        f"USING parquet PARTITIONED BY (batch) LOCATION '{location}'"
    )
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return name
