"""The feed store: partitioned Parquet feed tables and append-only load state.

Layout under a store root::

    {root}/{table}/period={p}/symbol={s}/year={yyyy}/part-*.parquet
    {root}/funding_rate/symbol={s}/year={yyyy}/part-*.parquet
    {root}/_state/watermarks/part-*.parquet
    {root}/_state/compacted/watermarks-{n}/part-*.parquet
    {root}/_staging/{table}/{load_id}/...
    {root}/_changes/{load_id}/part-*.parquet

A series is a ``period=/symbol=`` directory (funding: ``symbol=``). A series
holds at most one row per period, so its size is bounded by its time span;
yearly sub-partitions bound every file further (a 5-minute series-year is
about 105,000 rows), so an upsert rewrites only the years it touches, never a
series' whole history, while files stay large enough to scan efficiently.
Files are sorted by time, so Parquet min/max statistics skip row groups for
time-range reads.

Writes replace only the partitions present in the written rows (dynamic
partition overwrite). An upsert first writes the complete merged rows of
every partition it touches to a staging folder, marks that copy as whole, and
only then writes it into the table. Staged rows lie in a few plain files, since
making a file and its folders takes longer than writing the few rows of most
partitions. The staged copy is kept until it is
published, so a publish that stopped midway is finished by running it again
from staging, and no stored row is lost between the old and the new version of
a partition. A staged copy that is not marked whole never reached the table
and is ignored.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..feeds import FEEDS, HOUR_MS, FeedSpec
from ..functions.timecols import floor_time, year_of
from ..operators.joins import join_on
from .tables import WATERMARKS_SCHEMA

TIME_PART = "year"

# Empty files that say how far a staged copy has come: written whole, and published into its table.
STAGED = "_STAGED"
PUBLISHED = "_PUBLISHED"


def partition_cols(spec: FeedSpec) -> list[str]:
    """Partition columns of a stored feed: period (if any), symbol, year."""
    return (["period"] if spec.periodic else []) + ["symbol", TIME_PART]


def _stored_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + [T.StructField(TIME_PART, T.IntegerType())])


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written to its path yet."""
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class FileSystem:
    """Existence checks and small marker files on the store's filesystem (any Hadoop URI)."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def touch(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.create(p, True).close()

    def remove_own(self, path: str) -> None:
        """Remove a folder this process created earlier in the same run (staging, work)."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


_LISTING = threading.Lock()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While a table with many partitions is opened, list its folders in a few tasks.

    Spark would start one task per symbol, which takes longer than listing the
    symbol's folders does. The session's own setting holds again afterwards.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _LISTING:
        before = spark.conf.get(key)
        spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            yield
        finally:
            spark.conf.set(key, before)


def replace_partitions(rows: DataFrame, parts: list[str], order: list[str], path: str) -> None:
    """Write rows in place of the partitions they fall into, each as one file in the given order.

    Other partitions are not touched. A table that does not exist yet has
    nothing to replace, so its files are not moved a second time.
    """
    out = rows.repartition(*parts).sortWithinPartitions(*parts, *order).write.partitionBy(*parts)
    if FileSystem(rows.sparkSession).exists(path):
        out = out.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        out = out.mode("append")
    out.parquet(path)


class FeedStore:
    """Read, write and upsert the seven feed tables and the load state under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- paths ---------------------------------------------------------------

    def path(self, spec: FeedSpec) -> str:
        return f"{self.root}/{spec.table}"

    @property
    def state_path(self) -> str:
        """Where the load state is: the first folder, or the latest one that a compaction has completed."""
        first = f"{self.root}/_state/watermarks"
        whole = [c for c in self.fs.children(f"{self.root}/_state/compacted") if self.fs.exists(f"{c}/{STAGED}")]
        return max(whole, key=lambda c: int(c.rsplit("-", 1)[1])) if whole else first

    def staging_path(self, spec: FeedSpec) -> str:
        return f"{self.root}/_staging/{spec.table}"

    # -- feed tables ---------------------------------------------------------

    def _read_raw(self, spec: FeedSpec, base: str | None = None) -> DataFrame:
        path = base or self.path(spec)
        schema = _stored_schema(spec)
        try:
            with few_listing_tasks(self.spark):
                df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def scan(self, spec: FeedSpec, period: str | None = None) -> DataFrame:
        """Typed scan of a stored feed, optionally of one period only (partition pruned)."""
        df = self._read_raw(spec)
        if period is not None and spec.periodic:
            df = df.where(F.col("period") == period)
        return df.select(*spec.columns)

    def scan_symbols(self, spec: FeedSpec, symbols: list[str]) -> DataFrame:
        """Rows of the listed symbols only, reading just their directories.

        Each symbol's directories are addressed by path, so other symbols'
        partitions are never listed. A listed symbol without data adds nothing.
        """
        schema = _stored_schema(spec)
        base = self.path(spec)
        frames = []
        for sym in symbols:
            pattern = f"{base}/period=*/symbol={sym}" if spec.periodic else f"{base}/symbol={sym}"
            try:
                df = self.spark.read.schema(schema).option("basePath", base).parquet(pattern)
            except AnalysisException as err:
                if not is_missing(err):
                    raise
                continue
            frames.append(df.where(F.col("symbol") == sym))
        if not frames:
            return self.spark.createDataFrame([], spec.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*spec.columns)

    def write(self, df: DataFrame, spec: FeedSpec, path: str | None = None) -> None:
        """Write feed rows, replacing only the ``period/symbol/year`` partitions they touch.

        Each partition is written by one task as one file sorted by time. A
        copy written to another ``path`` than the feed's table is not split
        into partitions. It is marked whole once it is, which allows
        :meth:`recover` to publish it.
        """
        rows = df.select(*spec.columns).withColumn(TIME_PART, year_of(spec.time_col))
        if path is None:
            replace_partitions(rows, partition_cols(spec), [spec.time_col], self.path(spec))
        else:
            rows.write.parquet(path)
            self.fs.touch(f"{path}/{STAGED}")

    def upsert(self, spec: FeedSpec, new_rows: DataFrame) -> str | None:
        """Merge rows into a feed: each new row replaces the stored row of its key whole.

        ``new_rows`` must hold at most one row per key. Only the years the new
        rows touch are read, merged and rewritten. Returns the staging folder
        of this load, or None when there was nothing to write. Loads that
        were interrupted are published first, so they never undo this one.
        """
        self.recover(spec)
        parts = partition_cols(spec)
        new = new_rows.select(*spec.columns).withColumn(TIME_PART, year_of(spec.time_col))
        first_year = new.agg(F.min(TIME_PART)).first()[0]
        if first_year is None:
            return None
        stored = self._touched_partitions(spec, new, first_year)
        kept = join_on(stored, new.select(*spec.key_cols), spec.key_cols, "left_anti")
        merged = kept.unionByName(new)
        stage = f"{self.staging_path(spec)}/{uuid.uuid4().hex}"
        self.write(merged.drop(TIME_PART), spec, stage)
        self.publish(spec, stage)
        # This run made the stage and has published it; a stage left by an
        # interrupted run stays until recover() publishes it.
        self.fs.remove_own(stage)
        return stage

    def _touched_partitions(self, spec: FeedSpec, new: DataFrame, first_year: int) -> DataFrame:
        """Stored rows of the partitions that ``new`` rows fall into.

        Symbol and year are matched by plain equality, which lets Spark read
        only the touched partitions while ``new`` is small. Rows without a
        symbol match nothing that way, so their partition is always included.
        """
        parts = partition_cols(spec)
        recent = self._read_raw(spec).where(F.col(TIME_PART) >= F.lit(first_year))
        touched = new.where(F.col(TIME_PART) >= F.lit(first_year)).select(*parts).distinct()
        same = [F.col(f"s.{c}") == F.col(f"n.{c}") for c in ("symbol", TIME_PART)]
        if spec.periodic:
            same.append(F.col("s.period").eqNullSafe(F.col("n.period")))
        named = recent.alias("s").join(touched.alias("n"), same, "left_semi")
        return named.unionByName(recent.where(F.col("symbol").isNull()))

    def publish(self, spec: FeedSpec, stage: str) -> None:
        """Write a staged load into the feed table, replacing exactly the partitions it holds.

        A stage holds the complete merged rows of every partition it has rows
        of, so these replace the stored ones whole (dynamic partition
        overwrite). The staged copy stays until the publish has finished and
        is marked, so an interrupted publish is finished by running it again.
        """
        replace_partitions(self._read_raw(spec, stage), partition_cols(spec), [spec.time_col], self.path(spec))
        self.fs.touch(f"{stage}/{PUBLISHED}")

    def pending_stages(self, spec: FeedSpec) -> list[str]:
        """Staged loads that were written completely, but whose publish did not finish."""
        return [
            s for s in self.fs.children(self.staging_path(spec))
            if self.fs.exists(f"{s}/{STAGED}") and not self.fs.exists(f"{s}/{PUBLISHED}")
        ]

    def recover(self, spec: FeedSpec) -> int:
        """Finish interrupted publishes of a feed; returns how many were replayed."""
        pending = self.pending_stages(spec)
        for stage in pending:
            self.publish(spec, stage)
        return len(pending)

    def bootstrap(self, tables, feeds: tuple[FeedSpec, ...] = FEEDS) -> None:
        """Load feeds from existing flat tables, e.g. a first migration; one concurrent job per feed."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
            for f in [pool.submit(self.write, tables[spec.table], spec) for spec in feeds]:
                f.result()

    # -- changes -------------------------------------------------------------

    def note_changes(self, loads: list[tuple[FeedSpec, DataFrame]]) -> None:
        """Write down which hours of which series stored rows fall into, for tables derived from the feeds."""
        hours = [
            rows.select(
                F.lit(spec.table).alias("feed"), (F.col("period") if spec.periodic else F.lit(None).cast("string")).alias("period"),
                "symbol", floor_time(spec.time_col, HOUR_MS).alias("ts"),
            )
            for spec, rows in loads
        ]
        reduce(DataFrame.union, hours).distinct().write.parquet(f"{self.root}/_changes/{uuid.uuid4().hex}")

    def pending_changes(self, reader: str = "matrix") -> list[str]:
        """Folders of noted changes that a derived table has not yet taken over."""
        return [c for c in self.fs.children(f"{self.root}/_changes")
                if self.fs.exists(f"{c}/_SUCCESS") and not self.fs.exists(f"{c}/{PUBLISHED}_{reader}")]

    def changed_hours(self, noted: list[str]) -> DataFrame:
        """(feed, period, symbol, ts) of the hours that noted changes touched; funding has no period."""
        return self.spark.read.schema("feed string, period string, symbol string, ts long").parquet(*noted)

    def settle_changes(self, noted: list[str], reader: str = "matrix") -> None:
        """Mark noted changes as carried over into a derived table."""
        for folder in noted:
            self.fs.touch(f"{folder}/{PUBLISHED}_{reader}")

    # -- state ---------------------------------------------------------------

    def state(self) -> DataFrame:
        """All appended watermark rows (empty when no load has run)."""
        try:
            return self.spark.read.schema(WATERMARKS_SCHEMA).parquet(self.state_path)
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.spark.createDataFrame([], WATERMARKS_SCHEMA)

    def append_state(self, rows: DataFrame) -> None:
        """Append watermark rows; earlier rows are never rewritten."""
        rows.select(*WATERMARKS_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.state_path)

    def compact_state(self) -> DataFrame:
        """Fold the state into one current row per series and return it.

        The rows go to a new folder, which takes the old one's place at the
        moment it is marked whole: a stop before that leaves the old state, and
        one after it the new. Superseded folders are no longer read. No load
        may append state meanwhile.
        """
        series = ["symbol", "endpoint", "period"]
        order = F.struct("update_time", "last_startTime", "update_time_UTC")
        current = self.state().groupBy(*series).agg(F.max(order).alias("row")).select(*series, "row.*")
        tried = [int(c.rsplit("-", 1)[1]) for c in self.fs.children(f"{self.root}/_state/compacted")]
        path = f"{self.root}/_state/compacted/watermarks-{max(tried, default=0) + 1}"
        current.select(*WATERMARKS_SCHEMA.fieldNames()).coalesce(1).write.parquet(path)
        self.fs.touch(f"{path}/{STAGED}")
        return self.state()

    # -- catalog -------------------------------------------------------------

    def register(self, views: dict[str, DataFrame] | None = None) -> DataFrame:
        """Make the seven feeds (and any extra named frames) queryable by SQL name.

        Returns ``(name, kind, row_count)`` per name, counted through SQL.
        """
        names = []
        for spec in FEEDS:
            self.scan(spec).createOrReplaceTempView(spec.table)
            names.append((spec.table, "table"))
        for name, df in (views or {}).items():
            df.createOrReplaceTempView(name)
            names.append((name, "view"))
        sql = " UNION ALL ".join(
            f"SELECT '{n}' AS name, '{k}' AS kind, count(*) AS row_count FROM {n}" for n, k in names
        )
        return self.spark.sql(sql)
