"""Tables that persist in the catalog and take in new landings by merge.

Each table remembers the last landing it holds, as a table property that is
set once a merge is complete. The next merge reads later landings only, and
without any it writes nothing. A merge that fails halfway leaves the property
as it was, so the next one repeats the same landings, which changes nothing
where they had arrived.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import cleaning, history, upserts
from careflow.plans.loads import replace_period
from careflow.session import new_work_dir, shared_dir
from careflow.sources import landings

DATABASE = "careflow_merged"
MERGED_THROUGH = "careflow.merged_through"
KEY_BUCKETS = "careflow.key_buckets"


def table_for(root: str, label: str) -> str:
    """Name of the table that keeps what was merged from one raw zone."""
    return f"{DATABASE}.{label}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_table(spark: SparkSession, table: str, columns: str, partition: str) -> None:
    """Create ``table`` if absent, with the columns of a DDL string, the last of which partitions it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if not spark.catalog.tableExists(table):
        buckets = spark.conf.get("spark.sql.shuffle.partitions")
        # A merge replaces the partitions that it writes and no others.
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({partition}) LOCATION '{new_work_dir(spark, table)}' TBLPROPERTIES ('{KEY_BUCKETS}' = '{buckets}')"
        )


def _property(spark: SparkSession, table: str, name: str) -> str | None:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(name)


def new_landings(spark: SparkSession, table: str, landed: DataFrame, feed: str) -> DataFrame:
    """The manifest's landings of ``feed`` that ``table`` has not taken in yet."""
    mark = _property(spark, table, MERGED_THROUGH)
    mine = landed.filter(F.col("feed") == feed)
    if mark is None:
        return mine
    micros, file_id = map(int, mark.split(":"))
    time = F.timestamp_micros(F.lit(micros))
    return mine.filter((F.col("landed_at") > time) | ((F.col("landed_at") == time) & (F.col("file_id") > file_id)))


def last_landing(new: DataFrame) -> str | None:
    """The latest of some landings as a table remembers it; None without any."""
    last = new.agg(F.max(F.struct(F.unix_micros("landed_at").alias("micros"), "file_id")).alias("last")).first().last
    return last and f"{last.micros}:{last.file_id}"


def remember(spark: SparkSession, table: str, mark: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{MERGED_THROUGH}' = '{mark}')")


def merge_latest(
    spark: SparkSession, table: str, incoming: DataFrame, key: Sequence[str], order: Column, values: Sequence[str]
) -> None:
    """Insert the incoming rows of new keys, and update a key where an incoming row wins ``order``.

    ``table`` is divided by ``bucket``, a hash of the key, into as many parts
    as the session had shuffle partitions when it was created. Only buckets
    with a changed key are read again and rewritten.
    """
    shared_dir(spark)
    buckets = int(_property(spark, table, KEY_BUCKETS))
    by_key = [*key, "bucket"]
    current = spark.table(table)
    fresh = upserts.latest_by_key(incoming, key, order, values).withColumn("bucket", F.pmod(F.xxhash64(*key), buckets).cast("int"))
    held = current.select(*by_key, order.alias("held"))
    changed = (
        fresh.withColumn("offered", order).join(held, by_key, "left")
        .filter(F.col("held").isNull() | (F.col("offered") > F.col("held")))
        .select(*current.columns).checkpoint()
    )
    touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
    if touched:
        rows = current.filter(F.col("bucket").isin(touched)).unionByName(changed).repartition("bucket")
        merged = upserts.latest_by_key(rows, by_key, order, values)
        merged.select(*current.columns).write.insertInto(table, overwrite=True)


def merge_scores(spark: SparkSession, table: str, raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge the score files landed since the last merge into ``table``, the latest row of each key."""
    columns = (
        "NPI string, org_pac_id string, source string, landed_at timestamp, file_id bigint, final_MIPS_score double, "
        "Quality_category_score double, PI_category_score double, IA_category_score double, "
        "final_MIPS_score_without_CPB double, bucket int"
    )
    ensure_table(spark, table, columns, "bucket")
    new = new_landings(spark, table, landed, "scores")
    mark = last_landing(new)
    if mark:
        rows = cleaning.clean_scores(landings.rows_of_landings(landings.near(raw, new), new, "landed_at"), keep=("file_id", "landed_at"))
        merge_latest(spark, table, rows, upserts.SCORE_KEY, upserts.score_winner_order(), upserts.SCORE_VALUES)
        remember(spark, table, mark)
    return spark.table(table)


def merge_surveys(spark: SparkSession, table: str, raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge the survey files landed since the last merge into ``table``, the latest row of each key."""
    columns = (
        "org_PAC_ID string, measure_cd string, period string, landed_at timestamp, file_id bigint, prf_rate double, "
        "patient_count bigint, Facility_Name string, measure_title string, bucket int"
    )
    ensure_table(spark, table, columns, "bucket")
    new = new_landings(spark, table, landed, "survey")
    mark = last_landing(new)
    if mark:
        keep = ("file_id", "period", "landed_at")
        rows = cleaning.clean_survey(landings.rows_of_landings(landings.near(raw, new), new, *keep), keep=keep)
        merge_latest(spark, table, rows, upserts.SURVEY_KEY, upserts.survey_winner_order(), upserts.SURVEY_VALUES)
        remember(spark, table, mark)
    return spark.table(table)


def update_history(spark: SparkSession, table: str, raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Bring the versioned clinician history up to the latest directory delivery.

    The table is divided by ``valid_to``, so a delivery rewrites the versions
    that were open before it and leaves those closed earlier alone. A reissued
    or late delivery takes the history back to the delivery before it, from
    where all later ones are merged again.
    """
    shared_dir(spark)
    ensure_table(spark, table, "NPI string, valid_from string, telehealth bigint, cred string, orgs array<string>, valid_to string", "valid_to")
    new = new_landings(spark, table, landed, "directory")
    mark = last_landing(new)
    if mark:
        start = new.agg(F.min("period")).first()[0]
        periods = [r.period for r in landings.feed_landings(landed, "directory").select("period").distinct().orderBy("period").collect()]
        before = max((p for p in periods if p < start), default=None)
        versions = spark.table(table).filter((F.col("valid_from") < start) & (F.col("valid_to") >= F.lit(before)))
        # A merge that failed may have left a version both extended and not.
        open_versions = versions.drop("valid_to").dropDuplicates(["NPI", "valid_from"]).checkpoint()
        for period in periods[periods.index(start):]:
            delivery = cleaning.clean_directory(landings.delivery_rows(raw, landed, "directory", period, "period"), keep=("period",))
            compared = history.compare_versions(open_versions, history.clinician_states(delivery)).checkpoint()
            open_versions = history.open_after(compared, period)
            replace_period(open_versions, table, period, column="valid_to")
            if before:
                replace_period(history.closed_before(compared), table, before, column="valid_to")
            before = period
        remember(spark, table, mark)
    stored = spark.table(table)
    latest = landings.latest_period(landed, "directory")
    return stored.select(
        "NPI", "valid_from", "valid_to", "telehealth", "cred", "orgs", (F.col("valid_to") == latest).alias("is_current")
    )
