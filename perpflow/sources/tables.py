"""Typed readers for the landed and stored tables.

Every reader declares its schema instead of inferring it, so a scan reads only
the columns a plan asks for and the types never drift between files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..feeds import FEEDS, FeedSpec

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("run_kind", T.StringType()),
    ]
)

WATERMARKS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("last_startTime", T.LongType()),
        T.StructField("update_time", T.LongType()),
        T.StructField("update_time_UTC", T.StringType()),
    ]
)


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with a declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(_path(folder, name)).select(*schema.fieldNames())


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved API responses, one row per page."""
    return read_table(spark, folder, "feed_pages", PAGES_SCHEMA)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Collector runs, one row per invocation."""
    return read_table(spark, folder, "collector_runs", RUNS_SCHEMA)


def read_watermark_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Appended load-state rows."""
    return read_table(spark, folder, "watermarks", WATERMARKS_SCHEMA)


def read_feed_table(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """One stored feed table as a flat Parquet file, in stored column order."""
    return read_table(spark, folder, spec.table, spec.schema)


@dataclass(frozen=True)
class FeedTables:
    """The seven stored feeds, one DataFrame each, keyed by table name."""

    frames: dict[str, DataFrame]

    def __getitem__(self, table: str) -> DataFrame:
        return self.frames[table]

    @property
    def klines(self) -> DataFrame:
        return self.frames["klines"]

    @property
    def index_price_klines(self) -> DataFrame:
        return self.frames["index_price_klines"]

    @property
    def funding_rate(self) -> DataFrame:
        return self.frames["funding_rate"]

    @property
    def open_interest(self) -> DataFrame:
        return self.frames["open_interest"]

    @property
    def global_ls_account_ratio(self) -> DataFrame:
        return self.frames["global_ls_account_ratio"]

    @property
    def top_ls_account_ratio(self) -> DataFrame:
        return self.frames["top_ls_account_ratio"]

    @property
    def top_ls_position_ratio(self) -> DataFrame:
        return self.frames["top_ls_position_ratio"]

    def map(self, fn) -> "FeedTables":
        """Apply ``fn(spec, df)`` to every feed."""
        return FeedTables({s.table: fn(s, self.frames[s.table]) for s in FEEDS})


def read_feed_tables(spark: SparkSession, folder: str) -> FeedTables:
    """All seven stored feeds from flat Parquet files named after their tables."""
    return FeedTables({s.table: read_feed_table(spark, folder, s) for s in FEEDS})
