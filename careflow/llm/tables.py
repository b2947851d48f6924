"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.session import new_work_dir

# A word is a run of characters other than ASCII white space.
SPACE = r"\x20\x09-\x0D"


def documents(spark, root: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")
