"""Read feeds and load state kept in the original single-file-per-series layout.

That layout stores each series as one Parquet file and each mark as one JSON
document::

    {root}/endpoint={endpoint}/symbol={symbol}/{symbol}-{endpoint}-period={period}.parquet
    {root}/_watermark/{symbol}-{endpoint}-period={period}.json

Funding files and marks carry the text ``None`` as their period. Files keep
upstream's column names (``fundingTime``, ``sumOpenInterest``, ...), so
columns are matched to the declared schema ignoring case. Several periods share
a symbol directory; the period is picked by file name, so series of other
periods never leak in. Use these readers to migrate into a :class:`~perpflow.sources.store.FeedStore`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, FeedSpec
from .tables import WATERMARKS_SCHEMA

# Period text in file names of series without a period.
NO_PERIOD = "None"

_SERIES = re.compile(r"/symbol=([^/]+)/[^/]*-period=([^/]+)\.parquet$")
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64()}


def _typed(column: pa.ChunkedArray, kind: pa.DataType) -> pa.ChunkedArray:
    """A column as the declared type, whatever the file has; text that is no number becomes NULL."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = pa.chunked_array([pa.array(pd.to_numeric(column.to_pandas(), errors="coerce"), from_pandas=True)])
    return column.cast(kind, safe=False)


def series_table(path: str, content: bytes, spec: FeedSpec) -> pa.Table:
    """The rows of one series file in stored column order; columns that the file lacks are NULL."""
    symbol, period = _SERIES.search(path).groups()
    found = pq.read_table(pa.BufferReader(content), partitioning=None)
    named = {name.lower(): i for i, name in reversed(list(enumerate(found.column_names)))}
    columns = {}
    for name, _, kind in spec.fields:
        kind = _ARROW_TYPES[kind]
        columns[name] = _typed(found.column(named[name]), kind) if name in named else pa.nulls(found.num_rows, kind)
    fixed = {"period": None if period == NO_PERIOD else period, "symbol": symbol}
    return pa.table(columns | {c: pa.array([fixed[c]] * found.num_rows, pa.string()) for c in spec.columns if c in fixed})


def scan_series_files(spark: SparkSession, root: str, spec: FeedSpec, label: str = "*") -> DataFrame:
    """One feed from the single-file layout, typed as the stored feed; ``label`` is the period in the file names.

    Every file was written with the types and columns that its own rows asked
    for: a series of whole prices has integers, and a value never sent has no
    column. No single schema reads them all, so each file is decoded on its own,
    one task for many files and never more than some of them in memory. ``symbol``
    and ``period`` come from the path. Returns an empty frame when the feed has
    no such files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = files.option("pathGlobFilter", f"*-{spec.endpoint}-period={label}.parquet")
    try:
        found = files.load(f"{root.rstrip('/')}/endpoint={spec.endpoint}").select("path", "content")
    except AnalysisException as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            return spark.createDataFrame([], spec.schema)
        raise

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from series_table(path.as_py(), content.as_py(), spec).to_batches(max_chunksize=65536)

    return found.mapInArrow(decoded, spec.schema)


def scan_collector_files(spark: SparkSession, root: str, spec: FeedSpec, period: str | None) -> DataFrame:
    """One feed at one period from the single-file layout; see :func:`scan_series_files`."""
    return scan_series_files(spark, root, spec, period if spec.periodic else NO_PERIOD)


def read_collector_marks(spark: SparkSession, root: str) -> DataFrame:
    """Mark documents of the single-file layout as watermark state rows (funding's period is NULL)."""
    path = f"{root.rstrip('/')}/_watermark"
    try:
        raw = spark.read.schema(WATERMARKS_SCHEMA).json(path)
    except AnalysisException as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            return spark.createDataFrame([], WATERMARKS_SCHEMA)
        raise
    return raw.withColumn(
        "period", F.when(F.col("period") == NO_PERIOD, F.lit(None).cast("string")).otherwise(F.col("period"))
    ).select(*WATERMARKS_SCHEMA.fieldNames())


def collector_tables(spark: SparkSession, root: str, period: str | None = None):
    """All seven feeds of the single-file layout, at one period or at all, for :meth:`FeedStore.bootstrap`."""
    from .tables import FeedTables

    return FeedTables({
        spec.table: scan_series_files(spark, root, spec, NO_PERIOD if not spec.periodic else period or "*") for spec in FEEDS
    })
