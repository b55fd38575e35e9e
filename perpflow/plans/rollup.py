"""Candles kept rolled up to longer periods, redone only for the days that loads touched.

Every bucket of every level lies within one UTC day, so a day of one series is
the unit of work: all its levels are made anew from its stored candles in one
pass. Loads note the hours they store (see
:meth:`~perpflow.sources.store.FeedStore.note_changes`), and an update settles
those notes once the new days are in place. An update that stops midway is
finished, or done again, by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import KLINES, PERIOD_MS
from ..functions.timecols import DAY_MS, floor_time, period_ms, year_of
from ..sources.partitioned import PartitionedTable
from ..sources.store import FeedStore

LEVELS = ("15m", "1h", "4h", "1d")
SUMS = ["volume", "quote_volume", "num_trades", "taker_buy_base", "taker_buy_quote"]
COLUMNS = ["symbol", "source", "period", "open_time", "close_time", "candles", "open", "high", "low", "close", *SUMS]
YEAR = "year"

#: The name under which the roll-up settles noted changes.
READER = "rollup"


def rolled_up(klines: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Candles of every period rolled up to every longer level, partial buckets included.

    ``source`` is the period of the candles and ``period`` the level. Open is
    that of the earliest candle, close that of the latest; NULLs are skipped in
    every column. Candles of unknown periods give nothing.
    """
    steps = F.array(*[F.struct(F.lit(p).alias("level"), F.lit(PERIOD_MS[p]).alias("ms")) for p in levels])
    length, t = period_ms("period"), F.col("open_time")
    rows = klines.withColumn("step", F.explode(F.filter(steps, lambda step: step["ms"] > length)))
    start = (t - F.pmod(t, F.col("step.ms"))).alias("start")
    buckets = rows.groupBy("symbol", F.col("period").alias("source"), "step", start).agg(
        F.count(F.lit(1)).alias("candles"),
        F.min_by("open", F.when(F.col("open").isNotNull(), t)).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), t)).alias("close"),
        *[F.sum(c).alias(c) for c in SUMS],
    )
    close_time = (F.col("start") + F.col("step.ms") - 1).alias("close_time")
    return buckets.select(
        "symbol", "source", F.col("step.level").alias("period"), F.col("start").alias("open_time"), close_time, *COLUMNS[5:]
    )


def rollup_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored roll-up, split by source, symbol and year."""
    types = dict.fromkeys(COLUMNS[:3], T.StringType()) | dict.fromkeys([*COLUMNS[3:6], "num_trades"], T.LongType()) | {YEAR: T.IntegerType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in [*COLUMNS, YEAR]])
    return PartitionedTable(spark, path, schema, ["source", "symbol", YEAR], ["period", "open_time"])


def update_rollup(spark: SparkSession, store: FeedStore, path: str) -> DataFrame:
    """Bring the roll-up at ``path`` up to date with the stored candles and return it whole.

    The first update makes it from all candles. Later ones read the candles of
    the days that loads touched since, and rewrite only partitions with such
    days; without any, nothing is written.
    """
    table = rollup_table(spark, path)
    table.recover()
    noted = store.pending_changes(READER)
    if not store.fs.exists(table.path):
        table.replace(rolled_up(store.scan(KLINES)).withColumn(YEAR, year_of("open_time")))
    elif noted:
        hours = store.changed_hours(noted).where((F.col("feed") == KLINES.table) & period_ms("period").isNotNull())
        days = hours.select("symbol", F.col("period").alias("source"), floor_time("ts", DAY_MS).alias("day")).distinct()
        first = days.agg(F.min("day")).first()[0]
        if first is not None:
            _redo(table, store, days, first)
    store.settle_changes(noted, READER)
    return table.read().select(*COLUMNS)


def _redo(table: PartitionedTable, store: FeedStore, days: DataFrame, first: int) -> None:
    """Make the given (symbol, source, day) anew, none of which is before ``first``."""
    key = ["symbol", "source", "day"]
    candles = store.scan(KLINES).where(F.col("open_time") >= first).withColumn("source", F.col("period"))
    touched = candles.withColumn("day", floor_time("open_time", DAY_MS)).join(days, key, "left_semi").drop("source", "day")
    fresh = rolled_up(touched).withColumn(YEAR, year_of("open_time"))
    years = days.select("symbol", "source", year_of("day").alias(YEAR)).distinct()
    others = table.read().where(F.col(YEAR) >= year_of(F.lit(first))).join(years, ["symbol", "source", YEAR], "left_semi")
    others = others.withColumn("day", floor_time("open_time", DAY_MS)).join(days, key, "left_anti").drop("day")
    table.replace(fresh.unionByName(others))
