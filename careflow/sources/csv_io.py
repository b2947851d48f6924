"""CSV at the edges: raw feed files, the clean pipe-delimited format, and the
strict positional load into typed tables.

Raw files are comma CSV with a header line, read as text; gzip files are
chosen by their ``.gz`` suffix (one task per gzip file, since gzip cannot
be split; plain files split into pieces of ``spark.sql.files.maxPartitionBytes``).
Clean files are pipe-delimited with one header line, optional double quotes
(inner quotes doubled), empty fields as NULL and quoted empty fields as ''.
Quoted values may hold line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.functions.columns import parse_decimal, parse_integer
from careflow.schemas import FEED_COLUMNS, normalise_header, text_schema

# Stands in for a quoted empty field while reading, so that '' and NULL
# (an empty unquoted field) stay distinct.
_EMPTY_SENTINEL = "careflow-empty"

CLEAN_FORMAT: dict[str, str] = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, an unquoted empty field takes the null value's text, which no
# written value equals; so '' stays apart from NULL.
CLEAN_READ_FORMAT: dict[str, str] = CLEAN_FORMAT | {"nullValue": "\u0000", "emptyValue": "", "enforceSchema": "true"}


def read_raw_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    feed: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Raw feed CSV files as text columns named by the header.

    With ``feed`` given, the feed's fixed column list is applied by position
    (the header line is skipped but not trusted), and header-based names are
    normalised otherwise. An empty unquoted field reads as NULL and a quoted
    empty field as ''. ``multiline`` allows line breaks inside quoted values
    at the cost of whole-file tasks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY_SENTINEL)
        .option("multiLine", str(multiline).lower())
        .option("mode", "FAILFAST")
    )
    if feed is not None:
        reader = reader.schema(text_schema(FEED_COLUMNS[feed]))
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path if isinstance(path, str) else list(path))
    if feed is None:
        df = df.toDF(*[normalise_header(c) for c in df.columns])
    return df.select(*[restore_empty(c).alias(c) for c in df.columns])


def restore_empty(name: str):
    """Map the quoted-empty sentinel back to ''."""
    c = F.col(name)
    return F.when(c == _EMPTY_SENTINEL, F.lit("")).otherwise(c)


def write_clean(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write rows in the clean format (pipe CSV, header, NULL as empty).

    ``mode`` is Spark's save mode: 'errorifexists' (default), 'append', or
    'overwrite' to replace what the target folder holds.
    """
    w = df.write.mode(mode).options(**CLEAN_FORMAT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def holds_line_breaks(spark: SparkSession, path: str | Sequence[str]) -> bool:
    """Whether any value in CSV files spans lines: its first line has an odd
    number of quotes."""
    lines = spark.read.text(path if isinstance(path, str) else list(path))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.filter(quotes % 2 == 1).isEmpty()


def read_clean(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType, multiline: bool | None = None
) -> DataFrame:
    """Read clean-format files with a typed schema, matched by position.

    Files whose values hold line breaks cannot be split and take one task
    each. By default a pass over the lines finds out whether there are any;
    ``multiline`` saves that pass where the answer is known.
    """
    if multiline is None:
        multiline = holds_line_breaks(spark, path)
    return (
        spark.read.options(**CLEAN_READ_FORMAT)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path if isinstance(path, str) else list(path))
    )


class LoadError(RuntimeError):
    """A staged file cannot be loaded: wrong field count or a failed cast."""


def strict_typed_load(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
) -> DataFrame:
    """Staged clean files cast strictly, by position, into ``schema``.

    Every line must have exactly as many fields as the schema, whatever
    columns a later query reads: the check parses every field (a corrupt
    record column cannot be pruned away). Doubles must be number text and
    integers integer values ('12.0' is 12); any failure raises
    ``LoadError`` before anything is returned, so callers can validate
    before committing.
    """
    text = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField("_corrupt", T.StringType())]
    )
    raw = (
        spark.read.options(**CLEAN_READ_FORMAT)
        .option("multiLine", holds_line_breaks(spark, path))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .schema(text)
        .csv(path if isinstance(path, str) else list(path))
    )
    typed_cols = []
    failed = F.col("_corrupt").isNotNull()
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            v = parse_decimal(c)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            v = parse_integer(c).cast(f.dataType)
        else:
            v = c
        failed = failed | (c.isNotNull() & v.isNull())
        typed_cols.append(v.alias(f.name))
    checked = raw.select(*typed_cols, failed.alias("_failed"))
    bad = checked.filter("_failed").limit(1).count()
    if bad:
        raise LoadError(f"staged files at {path} hold malformed rows; nothing was loaded")
    return checked.drop("_failed")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` with size and modification time (no content read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"))
    )
