"""The raw zone's landing manifest and the selection of feed rows by landing.

``landed_files`` has one row per landing of a file (a rewritten path lands
twice). Raw feed rows carry the ``file_id`` of the landing they came from.
Joining rows to the manifest is a join against a table that grows with the
number of files, not with the rows, so Spark's size-checked automatic
broadcast normally applies and a shuffle join takes over beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES: tuple[str, ...] = ("directory_raw", "survey_raw", "score_raw", "landed_files")

FEED_TABLES: dict[str, str] = {
    "directory": "directory_raw",
    "survey": "survey_raw",
    "scores": "score_raw",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw-zone table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def feed_landings(landed: DataFrame, feed: str) -> DataFrame:
    """Every landing of one feed: file_id, path, period, landed_at, codec, n_bytes."""
    return landed.filter(F.col("feed") == feed).drop("feed")


def latest_landings(landed: DataFrame, feed: str) -> DataFrame:
    """For each path of ``feed``, only its latest landing.

    Latest means greatest ``landed_at``, then greatest ``file_id``; earlier
    landings of a rewritten path are superseded.
    """
    order = F.struct("landed_at", "file_id", "period", "codec", "n_bytes")
    return (
        feed_landings(landed, feed)
        .groupBy("path")
        .agg(F.max(order).alias("w"))
        .select(
            F.col("w.file_id").alias("file_id"),
            "path",
            F.col("w.period").alias("period"),
            F.col("w.landed_at").alias("landed_at"),
            F.col("w.codec").alias("codec"),
            F.col("w.n_bytes").alias("n_bytes"),
        )
    )


def first_landings(landed: DataFrame, feed: str) -> DataFrame:
    """For each path of ``feed``, only its first landing (least landed_at, file_id)."""
    order = F.struct("landed_at", "file_id", "period", "codec", "n_bytes")
    return (
        feed_landings(landed, feed)
        .groupBy("path")
        .agg(F.min(order).alias("w"))
        .select(
            F.col("w.file_id").alias("file_id"),
            "path",
            F.col("w.period").alias("period"),
            F.col("w.landed_at").alias("landed_at"),
            F.col("w.codec").alias("codec"),
            F.col("w.n_bytes").alias("n_bytes"),
        )
    )


def latest_period(landed: DataFrame, feed: str) -> Column:
    """Scalar subquery: the greatest period delivered for ``feed``."""
    return feed_landings(landed, feed).agg(F.max("period")).scalar()


def rows_of_landings(raw: DataFrame, landings: DataFrame, *lineage: str) -> DataFrame:
    """Raw rows of the given landings, with the requested lineage columns.

    ``lineage`` names columns of ``landings`` (period, path, landed_at, ...)
    to attach to each row; the rows keep their ``file_id``.
    """
    cols = ["file_id", *[c for c in lineage if c != "file_id"]]
    return raw.join(landings.select(*cols), "file_id", "inner")


def near(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Raw rows between the least and the greatest ``file_id`` of some landings.

    Both are fetched from the manifest first: as plain values in the filter
    they let the scan skip the files and row groups of other landings.
    """
    least, greatest = landings.agg(F.min("file_id"), F.max("file_id")).first()
    return raw.filter(F.col("file_id").between(least, greatest))


def delivery_rows(
    raw: DataFrame,
    landed: DataFrame,
    feed: str,
    period: str | None = None,
    *lineage: str,
) -> DataFrame:
    """Rows of one delivery: the latest landing of each path of ``period``.

    ``period`` defaults to the feed's latest period. The scan skips other
    deliveries; the join then picks the exact landings.
    """
    chosen = latest_landings(landed, feed)
    wanted = F.lit(period) if period is not None else latest_period(landed, feed)
    chosen = chosen.filter(F.col("period") == wanted)
    return rows_of_landings(near(raw, chosen), chosen, *lineage)


def all_deliveries_rows(raw: DataFrame, landed: DataFrame, feed: str, *lineage: str) -> DataFrame:
    """Rows of every path's latest landing, across all periods."""
    return rows_of_landings(raw, latest_landings(landed, feed), *lineage)


def every_landing_rows(raw: DataFrame, landed: DataFrame, feed: str, *lineage: str) -> DataFrame:
    """Rows of every landing, superseded ones included."""
    return rows_of_landings(raw, feed_landings(landed, feed), *lineage)
