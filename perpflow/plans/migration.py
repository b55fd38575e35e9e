"""Take over a deployment that keeps one file per series, so that loads resume where it stopped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS
from ..operators.joins import join_on
from ..operators.marks import SERIES, current_marks
from ..sources.collector_layout import collector_tables, read_collector_marks
from ..sources.store import FeedStore

# The value summed up per feed, to compare what was imported with its source.
CHECKED_VALUE = {"klines": "close", "index_price_klines": "close", "funding_rate": "fundingrate",
                 "open_interest": "sumopeninterest"}


def import_series_files(spark: SparkSession, root: str, store: FeedStore) -> DataFrame:
    """Import every series file and mark document below ``root`` into a new store; the files stay as they are.

    The marks are written after all feeds, so an import that stops midway is
    simply run again. Returns :func:`series_report` of the store.
    """
    store.bootstrap(collector_tables(spark, root))
    store.append_state(read_collector_marks(spark, root))
    return series_report(store)


def series_report(store: FeedStore) -> DataFrame:
    """Per series with rows or a mark: rows, first and last time, a sum of values, and the mark."""
    feeds = []
    for spec in FEEDS:
        period = F.col("period") if spec.periodic else F.lit(None).cast("string")
        rows = store.scan(spec).select("symbol", F.lit(spec.endpoint).alias("endpoint"), period.alias("period"),
                                       F.col(spec.time_col).alias("time"), F.col(CHECKED_VALUE.get(spec.table, "longshortratio")).alias("value"))
        feeds.append(rows.groupBy(*SERIES).agg(F.count("*").alias("rows"), F.min("time").alias("first_time"),
                                               F.max("time").alias("last_time"), F.sum("value").alias("value_sum")))
    found = reduce(DataFrame.unionByName, feeds)
    marks = current_marks(store.state()).select(*SERIES, F.col("last_start_time").alias("mark"))
    series = found.select(*SERIES).union(marks.select(*SERIES)).distinct()
    out = join_on(join_on(series, found, SERIES, "left"), marks, SERIES, "left")
    return out.select(*SERIES, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_time", "last_time", "value_sum", "mark")
