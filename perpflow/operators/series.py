"""Operators on time series keyed by ``(symbol, period, time)``.

Operators that look along a series (positions, previous rows) run within
``(series, 30-day bucket)`` and combine small per-bucket summaries, so a
series with most of the rows still spreads over many tasks. Keep-last
deduplication and resampling are aggregations with map-side combining, so
repeated deliveries shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import HOUR_MS, PERIOD_MS, FeedSpec
from ..functions.timecols import floor_time, period_ms
from .fill import FILL_BUCKET_MS
from .joins import mask_null_keys, unmask_null_keys

ARRIVAL = ["batch_id", "page_no", "pos", "page_id"]
_B = "_series_bucket"


def keep_last(df: DataFrame, keys: list[str], order: list[str] = ARRIVAL) -> DataFrame:
    """One whole row per key: the row greatest in ``order`` wins, values never mixed.

    Planned as a grouped ``max_by`` over a struct of the row, so copies of the
    same rows are combined on the map side before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*df.columns)


def closed_only(rows: DataFrame) -> DataFrame:
    """Drop candles still open when fetched: keep ``close_time <= fetched_ms``."""
    return rows.where(F.col("close_time") <= F.col("fetched_ms"))


def positions(df: DataFrame, time_col: str, series: list[str], out: str = "seq",
              bucket_ms: int = FILL_BUCKET_MS) -> DataFrame:
    """1-based position of each row in its series by ascending ``time_col``.

    Rows are numbered within time buckets and offset by the row counts of the
    earlier buckets of the series.
    """
    b = mask_null_keys(df, series).withColumn(_B, floor_time(time_col, bucket_ms))
    counts = b.groupBy(*series, _B).agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.partitionBy(*series).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*series, _B, F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_off"))
    iw = Window.partitionBy(*series, _B).orderBy(time_col)
    numbered = b.withColumn("_rn", F.row_number().over(iw))
    out_df = numbered.join(offsets, [*series, _B], "inner").withColumn(out, (F.col("_rn") + F.col("_off")).cast("bigint"))
    return unmask_null_keys(out_df.drop(_B, "_rn", "_off"), series)


def with_previous(df: DataFrame, time_col: str, series: list[str], out: str = "prev_time",
                  bucket_ms: int = FILL_BUCKET_MS) -> DataFrame:
    """Add the time of the previous row of the series (NULL for its first row)."""
    b = mask_null_keys(df, series).withColumn(_B, floor_time(time_col, bucket_ms))
    iw = Window.partitionBy(*series, _B).orderBy(time_col)
    inner = b.withColumn("_prev_in", F.lag(time_col).over(iw))
    last = b.groupBy(*series, _B).agg(F.max(time_col).alias("_last"))
    cw = Window.partitionBy(*series).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*series, _B, F.max("_last").over(cw).alias("_carry"))
    joined = inner.join(carry, [*series, _B], "inner")
    out_df = joined.withColumn(out, F.coalesce("_prev_in", "_carry")).drop(_B, "_prev_in", "_carry")
    return unmask_null_keys(out_df, series)


def paginate(df: DataFrame, time_col: str, series: list[str], limit: int) -> DataFrame:
    """Keyset paging manifest per series, as an upstream serving it from the start would.

    Page ``k`` holds positions ``k*limit+1`` to ``(k+1)*limit``; ``next_cursor``
    is the page's last time + 1. Paging ends at the first short page, so a
    series whose row count is a multiple of ``limit`` ends with an empty page.
    """
    pos = positions(df.select(*series, time_col), time_col, series)
    pages = pos.groupBy(*series, F.floor((F.col("seq") - 1) / limit).cast("int").alias("page_no")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")
    )
    pages = pages.withColumn("next_cursor", F.col("last_time") + 1)
    totals = pos.groupBy(*series).agg(F.count(F.lit(1)).alias("n"))
    empty = totals.where(F.col("n") % limit == 0).select(
        *series,
        (F.col("n") / limit).cast("int").alias("page_no"),
        F.lit(0).cast("bigint").alias("rows"),
        F.lit(None).cast("bigint").alias("first_time"),
        F.lit(None).cast("bigint").alias("last_time"),
        F.lit(None).cast("bigint").alias("next_cursor"),
    )
    return pages.unionByName(empty)


def newest(df: DataFrame, time_col: str, series: list[str], n: int, distinct_times: bool = False) -> DataFrame:
    """Rows among the ``n`` greatest times of each series.

    With ``distinct_times`` every copy of a kept time is kept. Spark plans the
    rank filter as a group limit that also runs before the shuffle, so at most
    ``n`` rows per series leave each map task.
    """
    w = Window.partitionBy(*series).orderBy(F.col(time_col).desc())
    rank = F.dense_rank() if distinct_times else F.row_number()
    return df.withColumn("_rank", rank.over(w)).where(F.col("_rank") <= n).drop("_rank")


def resample_candles(df: DataFrame, spec: FeedSpec, source: str, target: str) -> DataFrame:
    """Roll candles of ``source`` period up to ``target``, partial buckets included.

    Open of the earliest row, close of the latest, high the maximum, low the
    minimum; volumes and trade counts are sums. NULLs are skipped in each.
    """
    step = PERIOD_MS[target]
    src = df.where(F.col("period") == source).withColumn("_h", floor_time("open_time", step))
    t = F.col("open_time")
    aggs = [
        F.min_by("open", F.when(F.col("open").isNotNull(), t)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), t)).alias("close"),
    ]
    sums = [c for c in ("volume", "quote_volume", "num_trades", "taker_buy_base", "taker_buy_quote") if c in spec.data_cols]
    aggs += [F.sum(c).alias(c) for c in sums]
    out = src.groupBy("symbol", "_h").agg(*aggs)
    out = out.select(
        F.col("_h").alias("open_time"),
        "*",
        (F.col("_h") + F.lit(step - 1)).alias("close_time"),
        F.lit(target).alias("period"),
    )
    return out.select(*[F.col(c).cast(df.schema[c].dataType) for c in spec.columns])


def resample_snapshots(df: DataFrame, spec: FeedSpec, source: str, target: str) -> DataFrame:
    """Roll snapshot feeds up to ``target``: each bucket takes its earliest snapshot whole."""
    step = PERIOD_MS[target]
    src = df.where(F.col("period") == source).withColumn("_h", floor_time(spec.time_col, step))
    first = src.groupBy("symbol", "_h").agg(F.min_by(F.struct(*spec.value_cols), spec.time_col).alias("_row"))
    out = first.select(
        F.col("_h").alias(spec.time_col),
        *[F.col(f"_row.{c}").alias(c) for c in spec.value_cols],
        F.lit(target).alias("period"),
        "symbol",
    )
    return out.select(*spec.columns)


def resample_to_hour(df: DataFrame, spec: FeedSpec, source: str = "5m") -> DataFrame:
    """Roll a periodic feed up to ``1h`` rows with its resampling rule."""
    if spec.candle:
        return resample_candles(df, spec, source, "1h")
    return resample_snapshots(df, spec, source, "1h")


def coverage(df: DataFrame, spec: FeedSpec, feed: str | None = None) -> DataFrame:
    """Per stored series: rows, first and last time, and periods missing between them."""
    t = spec.time_col
    agg = df.groupBy("symbol", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.min(t).alias("first_time"), F.max(t).alias("last_time")
    )
    expected = ((F.col("last_time") - F.col("first_time")) / period_ms("period")).cast("bigint") + 1
    return agg.select(
        F.lit(feed or spec.table).alias("feed"), "symbol", "period", "rows", "first_time", "last_time",
        expected.alias("expected"), (expected - F.col("rows")).alias("missing"),
    )


def gaps(df: DataFrame, spec: FeedSpec, feed: str | None = None) -> DataFrame:
    """Every hole in a stored series: consecutive rows more than one step apart."""
    t = spec.time_col
    step = period_ms("period")
    prev = with_previous(df.select("symbol", "period", t), t, ["symbol", "period"])
    holes = prev.where(F.col(t) - F.col("prev_time") > step)
    return holes.select(
        F.lit(feed or spec.table).alias("feed"),
        "symbol",
        "period",
        (F.col("prev_time") + step).alias("gap_start"),
        (F.col(t) - step).alias("gap_end"),
        ((F.col(t) - F.col("prev_time")) / step - 1).cast("bigint").alias("missing_steps"),
    )


def hour_of(col: str) -> F.Column:
    """The hour an epoch-ms column falls in."""
    return floor_time(col, HOUR_MS)
