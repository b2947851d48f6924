"""The raw zone as a bundle of DataFrames, and the cleaned feeds drawn from it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import cleaning
from careflow.sources import landings


class RawZone:
    """The three raw feeds and the landing manifest, each read from Parquet
    on first use (a query touching one feed never lists the others)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> RawZone:
        return cls(spark, root)

    @cached_property
    def directory(self) -> DataFrame:
        return landings.read_raw(self.spark, self.root, "directory_raw")

    @cached_property
    def survey(self) -> DataFrame:
        return landings.read_raw(self.spark, self.root, "survey_raw")

    @cached_property
    def scores(self) -> DataFrame:
        return landings.read_raw(self.spark, self.root, "score_raw")

    @cached_property
    def landed(self) -> DataFrame:
        return landings.read_raw(self.spark, self.root, "landed_files")

    def feed(self, feed: str) -> DataFrame:
        return {"directory": self.directory, "survey": self.survey, "scores": self.scores}[feed]

    # ----------------------------------------------------------- cleaned inputs

    def survey_delivery(self, period: str | None = None, *lineage: str) -> DataFrame:
        """clean_survey of one delivery (default: the latest survey period)."""
        rows = landings.delivery_rows(self.survey, self.landed, "survey", period, *lineage)
        return cleaning.clean_survey(rows, keep=lineage)

    def directory_delivery(self, period: str | None = None, *lineage: str) -> DataFrame:
        """clean_directory of one delivery (default: the latest directory period)."""
        rows = landings.delivery_rows(self.directory, self.landed, "directory", period, *lineage)
        return cleaning.clean_directory(rows, keep=lineage)

    def directory_by_period(self) -> DataFrame:
        """clean_directory of every delivery, each cleaned on its own, with period."""
        rows = landings.all_deliveries_rows(self.directory, self.landed, "directory", "period")
        return cleaning.clean_directory(rows, keep=("period",))

    def scores_current(self, *lineage: str) -> DataFrame:
        """clean_scores of every path's latest landing."""
        rows = landings.all_deliveries_rows(self.scores, self.landed, "scores", *lineage)
        return cleaning.clean_scores(rows, keep=lineage)

    def scores_every_landing(self) -> DataFrame:
        """clean_scores rules over every landing, with file_id and landed_at."""
        rows = landings.every_landing_rows(self.scores, self.landed, "scores", "landed_at")
        return cleaning.clean_scores(rows, keep=("file_id", "landed_at"))
