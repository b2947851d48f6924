"""Jobs over the landing manifest: load history and raw landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import cleaning
from careflow.schemas import FEED_COLUMNS, text_schema
from careflow.sources import landings
from careflow.sources.csv_io import holds_line_breaks, restore_empty


def load_history(
    raw: DataFrame,
    landed: DataFrame,
    as_of: str | None = None,
    lookback_hours: float = 1.0,
    feed: str = "scores",
) -> DataFrame:
    """Landings of ``feed`` with ``as_of - lookback <= landed_at <= as_of``.

    A landing is 'loaded' when it is the first landing of its path and
    'skipped' otherwise (the loader takes each path once). rows_parsed is the
    file's raw row count; rows_loaded the rows the cleaning keeps, 0 when
    skipped. ``as_of`` defaults to the latest landing of the feed, so the
    result never depends on the clock.
    """
    man = landings.feed_landings(landed, feed)
    end = F.lit(as_of).cast("timestamp") if as_of else man.agg(F.max("landed_at")).scalar()
    start = end - F.make_dt_interval(secs=F.lit(lookback_hours * 3600.0))
    window = man.filter((F.col("landed_at") >= start) & (F.col("landed_at") <= end))
    raw = landings.rows_of_landings(landings.near(raw, window), window)
    first = landings.first_landings(landed, feed).select("file_id", F.lit(True).alias("is_first"))
    parsed = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_parsed"))
    clean, _ = cleaning.split(cleaning.prepare(raw, feed, ("file_id",)), feed, ("file_id",))
    kept = clean.groupBy("file_id").agg(F.count(F.lit(1)).alias("kept"))
    status = F.when(F.col("is_first"), "loaded").otherwise("skipped")
    return (
        window.join(first, "file_id", "left")
        .join(parsed, "file_id", "left")
        .join(kept, "file_id", "left")
        .select(
            "file_id",
            "path",
            F.col("landed_at").alias("loaded_at"),
            status.alias("status"),
            F.coalesce("rows_parsed", F.lit(0)).cast("bigint").alias("rows_parsed"),
            F.when(F.col("is_first"), F.coalesce("kept", F.lit(0))).otherwise(0)
            .cast("bigint").alias("rows_loaded"),
        )
    )


def land_raw_feed(
    spark: SparkSession, raw: DataFrame, landed: DataFrame, feed: str, zone: str
) -> DataFrame:
    """Publish the feed's raw rows unchanged under ``zone/raw/<feed>/batch=<period>``
    (the latest landing of each path) and read them back with their path.

    Values are written as CSV with every non-NULL value quoted, so spaces,
    tokens and punctuation survive the round trip exactly.
    """
    rows = landings.all_deliveries_rows(raw, landed, feed, "path", "period")
    cols = list(FEED_COLUMNS[feed])
    out = f"{zone.rstrip('/')}/raw/{feed}"
    (
        rows.select(*cols, "path", F.col("period").alias("batch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(header="true", quote='"', escape='"', nullValue="", emptyValue='""',
                 quoteAll="false", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .partitionBy("batch")
        .csv(out)
    )
    schema = text_schema((*cols, "path"))
    back = (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', emptyValue="careflow-empty", mode="FAILFAST",
                 multiLine=holds_line_breaks(spark, f"{out}/*"))
        .csv(out)
    )

    return back.select("path", *[restore_empty(c).alias(c) for c in cols])
