"""Feeds read straight from their download addresses.

A Python data source with one input partition per URL: each executor task
opens its URL, checks the response status, and parses the body as it
streams in, block by block, into Arrow record batches of text columns. No
file is downloaded to local disk and no body is held whole in memory.

    spark.dataSource.register(UrlCsvDataSource)
    spark.read.format("url_csv").option("urls", "https://...,https://...")
        .option("feed", "scores").load()
"""

from __future__ import annotations

import gzip
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from careflow.schemas import FEED_COLUMNS, text_schema

BLOCK_BYTES = 1 << 20


class DownloadError(RuntimeError):
    """The address answered with a status other than success."""


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        self.url = url


def _open(url: str, timeout: float):
    response = urllib.request.urlopen(url, timeout=timeout)
    status = getattr(response, "status", None)
    if url.startswith(("http://", "https://")) and status != 200:
        response.close()
        raise DownloadError(f"download of {url} failed with status {status}")
    if url.endswith(".gz"):
        return gzip.GzipFile(fileobj=response)
    return response


class _UrlCsvReader(DataSourceReader):
    def __init__(self, urls: list[str], columns: list[str], timeout: float, block: int):
        self.urls = urls
        self.columns = columns
        self.timeout = timeout
        self.block = block

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition) -> Iterator[pa.RecordBatch]:
        stream = _open(partition.url, self.timeout)
        try:
            reader = pacsv.open_csv(
                stream,
                read_options=pacsv.ReadOptions(
                    column_names=self.columns, skip_rows=1, block_size=self.block
                ),
                parse_options=pacsv.ParseOptions(quote_char='"', double_quote=True),
                convert_options=pacsv.ConvertOptions(
                    column_types={c: pa.string() for c in self.columns},
                    strings_can_be_null=True,
                    null_values=[""],
                    quoted_strings_can_be_null=False,
                ),
            )
            for batch in reader:
                yield batch
        finally:
            stream.close()


class UrlCsvDataSource(DataSource):
    """CSV feeds by URL: option ``urls`` (comma-separated) and ``feed``."""

    @classmethod
    def name(cls) -> str:
        return "url_csv"

    def schema(self) -> StructType:
        return text_schema(FEED_COLUMNS[self.options["feed"]])

    def reader(self, schema: StructType) -> DataSourceReader:
        urls = [u.strip() for u in self.options["urls"].split(",") if u.strip()]
        return _UrlCsvReader(
            urls,
            [f.name for f in schema.fields],
            float(self.options.get("timeout", "60")),
            int(self.options.get("blockBytes", str(BLOCK_BYTES))),
        )


def read_urls(spark: SparkSession, urls: list[str], feed: str) -> DataFrame:
    """Rows of the feed files at ``urls`` as text columns, one task per URL."""
    spark.dataSource.register(UrlCsvDataSource)
    return spark.read.format("url_csv").option("urls", ",".join(urls)).option("feed", feed).load()
