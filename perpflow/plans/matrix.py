"""The hourly feature matrix and the reports built on it.

One row per ``(symbol, ts)`` where ``ts`` is an hour present in the candles,
the index price, open interest and all three long/short ratio feeds. The
funding rate of the settlement in that hour is carried forward across the
hours between settlements.

Two plans compute the same matrix:

* ``method="aligned"`` (default): the seven hourly projections are unioned,
  hash-partitioned once by ``(symbol, 30-day bucket)``, aggregated to one row
  per hour and forward-filled inside that same partitioning. The whole matrix
  costs one shuffle of its inputs plus two small shuffles of per-bucket
  summaries, and a symbol with most of the rows still spreads over many tasks.
* ``method="joins"``: five inner joins and one left join on ``(symbol, ts)``,
  as the pairwise join operators compose, then the same fill.

Funding modes: ``"fill"`` carries only settlements whose hour survived the
joins; a settlement in a dropped hour is lost and the older rate carries on.
``"asof"`` uses every settlement at or before each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import (
    FUNDING_RATE,
    GLOBAL_LS_ACCOUNT_RATIO,
    HOUR_MS,
    INDEX_PRICE_KLINES,
    KLINES,
    OPEN_INTEREST,
    TOP_LS_ACCOUNT_RATIO,
    TOP_LS_POSITION_RATIO,
)
from ..functions.timecols import ceil_time, floor_time, year_of
from ..operators import features as fx
from ..operators.fill import BUCKET, FILL_BUCKET_MS, forward_fill, with_fill_bucket

MATRIX_COLUMNS = [
    "symbol",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "num_trades",
    "taker_ls_ratio",
    "basis_rate",
    "sumopeninterest",
    "global_ls_acc_ratio",
    "top_ls_acc_ratio",
    "top_ls_pos_ratio",
    "funding_rate",
]

def matrix_schema():
    """The 15 matrix columns and their types."""
    from pyspark.sql import types as T

    types = {"symbol": T.StringType(), "ts": T.LongType(), "num_trades": T.LongType()}
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in MATRIX_COLUMNS])


# Feeds of the inner joins, in join order (the short derivatives feeds first).
JOINED_FEEDS = (OPEN_INTEREST, GLOBAL_LS_ACCOUNT_RATIO, TOP_LS_ACCOUNT_RATIO, TOP_LS_POSITION_RATIO,
                INDEX_PRICE_KLINES)
_FEED_ID = {s.table: i for i, s in enumerate((KLINES, *JOINED_FEEDS, FUNDING_RATE))}
_KLINES_VALUES = [*fx.BAR_COLUMNS, "taker_ls_ratio"]


def _time_bounds(df: DataFrame, time_col: str, lo_raw: int | None, hi_raw: int | None) -> DataFrame:
    """Filter raw times so the floored hour lands in the window; pushed to the scan."""
    if lo_raw is not None:
        df = df.where(F.col(time_col) >= F.lit(lo_raw))
    if hi_raw is not None:
        df = df.where(F.col(time_col) < F.lit(hi_raw))
    return df


def tag_feed(df: DataFrame, spec, period: str | None = "1h", on_zero: str = "null", lo_raw=None, hi_raw=None,
             values: bool = True) -> DataFrame:
    """One feed's rows as matrix inputs: ``(symbol, ts, t, feed_id)`` plus that feed's values.

    Every feed maps to the same wide schema (other feeds' columns absent), so
    the seven can be unioned and aggregated per hour in one shuffle.
    """
    df = _time_bounds(fx.at_period(df, spec, period), spec.time_col, lo_raw, hi_raw)
    key = [F.col("symbol"), floor_time(spec.time_col, HOUR_MS).alias("ts"), F.col(spec.time_col).alias("t"),
           F.lit(_FEED_ID[spec.table]).alias("feed_id")]
    if spec is KLINES:
        vals = [F.col(c) for c in fx.BAR_COLUMNS] + [fx.taker_ls_ratio(on_zero).alias("taker_ls_ratio")]
        return df.select(*key, *(vals if values else []))
    src, name = fx.FEATURE_OF[spec.table]
    keep = values or spec is FUNDING_RATE
    return df.select(*key, *([F.col(src).alias(name)] if keep else []))


def tagged_schema_frame(df: DataFrame) -> DataFrame:
    """Fill in every matrix input column, so tagged rows of any feed share one schema."""
    for name in [*_KLINES_VALUES, *(fx.FEATURE_OF[s.table][1] for s in (*JOINED_FEEDS, FUNDING_RATE))]:
        if name not in df.columns:
            dtype = "bigint" if name == "num_trades" else "double"
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df.select("symbol", "ts", "t", "feed_id", *_KLINES_VALUES,
                     *(fx.FEATURE_OF[s.table][1] for s in (*JOINED_FEEDS, FUNDING_RATE)))


def _tagged_parts(tables, period: str | None, on_zero: str, lo_raw, hi_raw, values: bool = True) -> DataFrame:
    """Union of the seven hourly projections, each row tagged with its feed and raw time."""
    out = None
    for spec in (KLINES, *JOINED_FEEDS, FUNDING_RATE):
        part = tag_feed(tables[spec.table], spec, period, on_zero, lo_raw, hi_raw, values)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def hour_rows(tagged: DataFrame, values: bool = True) -> DataFrame:
    """One row per ``(symbol, ts)``: which feeds have it, and each feed's values.

    A feed's values come whole from its row with the greatest raw time in the
    hour; funding takes the latest settlement in the hour with a rate.
    """

    def of(feed: str):
        return F.col("feed_id") == _FEED_ID[feed]

    aggs = [F.bool_or(of(s.table)).alias(f"has_{s.table}") for s in (KLINES, *JOINED_FEEDS)]
    if values:
        aggs += [F.max_by(c, F.when(of("klines"), F.col("t"))).alias(c) for c in _KLINES_VALUES]
        for spec in JOINED_FEEDS:
            _, name = fx.FEATURE_OF[spec.table]
            aggs.append(F.max_by(name, F.when(of(spec.table), F.col("t"))).alias(name))
    aggs.append(
        F.max_by("raw_funding", F.when(of("funding_rate") & F.col("raw_funding").isNotNull(), F.col("t")))
        .alias("raw_funding")
    )
    aggs.append(F.count(F.when(of("funding_rate"), 1)).alias("settlements"))
    grouped = tagged.repartition("symbol", BUCKET).groupBy("symbol", BUCKET, "ts").agg(*aggs)
    all_six = F.col("has_klines")
    for spec in JOINED_FEEDS:
        all_six = all_six & F.col(f"has_{spec.table}")
    return grouped.withColumn("joined", all_six)


def _funding_by_hour(funding: DataFrame, lo_raw=None, hi_raw=None) -> DataFrame:
    """One settlement per ``(symbol, hour)``: the latest one with a rate."""
    f = _time_bounds(funding, "fundingtime", lo_raw, hi_raw)
    return f.groupBy("symbol", floor_time("fundingtime", HOUR_MS).alias("ts")).agg(
        F.max_by("fundingrate", F.when(F.col("fundingrate").isNotNull(), F.col("fundingtime"))).alias("raw_funding")
    )


def _joined_by_joins(tables, period: str | None, on_zero: str, lo_raw, hi_raw) -> DataFrame:
    """Inner joins of the six periodic feeds and the left join of funding on ``(symbol, ts)``.

    The feeds are joined by sorting. Compressed, a large one can look small
    enough to send to every executor, and unpacked, six of them together fill
    the driver's memory.
    """
    k = fx.hourly_klines(_time_bounds(tables.klines, "open_time", lo_raw, hi_raw), period, on_zero)
    out = k
    for spec in JOINED_FEEDS:
        df = _time_bounds(tables[spec.table], spec.time_col, lo_raw, hi_raw)
        out = out.join(fx.hourly_feature(df, spec, period).hint("merge"), ["symbol", "ts"], "inner")
    return out.join(_funding_by_hour(tables.funding_rate, lo_raw, hi_raw).hint("merge"), ["symbol", "ts"], "left")


def _carry_in_seed(tables, period, funding: str, lo_raw: int) -> DataFrame:
    """Per symbol, the funding rate the matrix carries into a window starting at ``lo_raw``."""
    if funding == "asof":
        f = tables.funding_rate.where((F.col("fundingtime") < F.lit(lo_raw)) & F.col("fundingrate").isNotNull())
        return f.groupBy("symbol").agg(F.max_by("fundingrate", "fundingtime").alias("seed"))
    hist = with_fill_bucket(_tagged_parts(tables, period, "null", None, lo_raw, values=False), "ts")
    hours = hour_rows(hist, values=False).where(F.col("joined") & F.col("raw_funding").isNotNull())
    return hours.groupBy("symbol").agg(F.max_by("raw_funding", "ts").alias("seed"))


def feature_matrix(
    tables,
    funding: str = "fill",
    method: str = "aligned",
    period: str | None = "1h",
    start_ms: int | None = None,
    end_ms: int | None = None,
    on_zero: str = "null",
    bucket_ms: int = FILL_BUCKET_MS,
) -> DataFrame:
    """The hourly feature matrix, 15 columns, no output order.

    ``tables`` holds the seven feeds (see :class:`~perpflow.sources.tables.FeedTables`).
    ``period`` picks the rows of the six periodic feeds (funding has none).
    ``start_ms``/``end_ms`` restrict the output to ``start_ms <= ts < end_ms``
    with values identical to the unbounded matrix: time filters reach every
    scan, and the funding rate carried in from before the window is computed
    from the join keys of the earlier history only.
    """
    if funding not in ("fill", "asof"):
        raise ValueError("funding must be 'fill' or 'asof'")
    lo_raw = ceil_time(start_ms) if start_ms is not None else None
    hi_raw = ceil_time(end_ms) if end_ms is not None else None
    seed = _carry_in_seed(tables, period, funding, lo_raw) if lo_raw is not None else None

    if method == "aligned":
        tagged = with_fill_bucket(_tagged_parts(tables, period, on_zero, lo_raw, hi_raw), "ts", bucket_ms)
        hours = hour_rows(tagged)
        if funding == "fill":
            filled = forward_fill(hours.where("joined"), "raw_funding", "funding_rate", "ts", seed=seed,
                                  bucket_ms=bucket_ms)
        else:
            filled = forward_fill(hours, "raw_funding", "funding_rate", "ts", seed=seed,
                                  bucket_ms=bucket_ms).where("joined")
    elif method == "joins":
        joined = _joined_by_joins(tables, period, on_zero, lo_raw, hi_raw)
        if funding == "fill":
            filled = forward_fill(joined, "raw_funding", "funding_rate", "ts", seed=seed, bucket_ms=bucket_ms)
        else:
            settle = _funding_by_hour(_time_bounds(tables.funding_rate, "fundingtime", lo_raw, hi_raw))
            rows = joined.drop("raw_funding").withColumn("raw_funding", F.lit(None).cast("double")) \
                .withColumn("_row", F.lit(True))
            both = rows.unionByName(settle.withColumn("_row", F.lit(False)), allowMissingColumns=True)
            filled = forward_fill(both, "raw_funding", "funding_rate", "ts", tiebreak=["_row"], seed=seed,
                                  bucket_ms=bucket_ms).where("_row")
    else:
        raise ValueError("method must be 'aligned' or 'joins'")
    return filled.withColumn("basis_rate", fx.basis_rate("close", "index_close", on_zero)).select(*MATRIX_COLUMNS)


def latest_features(matrix: DataFrame) -> DataFrame:
    """The newest matrix row of each symbol, as a model would score it."""
    values = [c for c in MATRIX_COLUMNS if c != "symbol"]
    latest = matrix.groupBy("symbol").agg(F.max_by(F.struct(*values), "ts").alias("row"))
    return latest.select("symbol", *[F.col(f"row.{c}").alias(c) for c in values])


def materialize(matrix: DataFrame, path: str) -> DataFrame:
    """Write the matrix as Parquet partitioned by symbol, replacing only the symbols written.

    Returns the rows read back from ``path``, in matrix column order.
    """
    # Tasks split by symbol and year, so a symbol with most of the rows is
    # written by several tasks (several files in its folder), not one.
    (
        matrix.repartition("symbol", year_of("ts"))
        .sortWithinPartitions("symbol", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .parquet(path)
    )
    return matrix.sparkSession.read.schema(matrix_schema()).parquet(path).select(*MATRIX_COLUMNS)


def join_loss(tables, period: str | None = "1h") -> DataFrame:
    """Per symbol, hourly candles surviving each successive inner join, and funding settlements lost.

    Computed from one aggregation over the join keys of all seven feeds, not
    from the joins themselves.
    """
    tagged = with_fill_bucket(_tagged_parts(tables, period, "null", None, None, values=False), "ts")
    hours = hour_rows(tagged, values=False)
    # Each step adds one feed to the inner joins: index, open interest, then the three ratios.
    steps = [
        ("index_price_klines", "after_index"),
        ("open_interest", "after_open_interest"),
        ("global_ls_account_ratio", "after_global"),
        ("top_ls_account_ratio", "after_top_account"),
        ("top_ls_position_ratio", "after_top_position"),
    ]
    step_names = [name for _, name in steps]
    cond = F.col("has_klines")
    aggs = [F.count(F.when(cond, 1)).alias("klines_hours")]
    for feed, name in steps:
        cond = cond & F.col(f"has_{feed}")
        aggs.append(F.count(F.when(cond, 1)).alias(name))
    aggs.append(F.sum("settlements").alias("settlements"))
    aggs.append(F.sum(F.when(~cond, F.col("settlements")).otherwise(0)).alias("settlements_lost"))
    out = hours.groupBy("symbol").agg(*aggs).where(F.col("klines_hours") > 0)
    return out.select("symbol", "klines_hours", *step_names,
                      F.col("settlements").cast("bigint").alias("settlements"),
                      F.col("settlements_lost").cast("bigint").alias("settlements_lost"))


def lost_settlements(tables, matrix: DataFrame) -> DataFrame:
    """Funding settlements inside a symbol's matrix span whose hour the joins dropped.

    ``carried_rate`` is the funding rate the matrix shows at the symbol's first
    hour after the settlement: the stale value the loss leaves in place.
    """
    m = matrix.select("symbol", "ts", "funding_rate")
    span = m.groupBy("symbol").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    f = tables.funding_rate.select("symbol", "fundingtime", floor_time("fundingtime", HOUR_MS).alias("ts"),
                                   "fundingrate")
    inside = (
        f.join(span, "symbol")
        .where((F.col("ts") >= F.col("first_ts")) & (F.col("ts") <= F.col("last_ts")))
        .join(m.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
        .drop("first_ts", "last_ts")
    )
    # Look forward to the next matrix hour: fill backwards in time over both kinds of rows.
    rows = m.select("symbol", "ts", F.struct(F.col("funding_rate").alias("rate")).alias("next_row"),
                    F.lit(None).cast("bigint").alias("fundingtime"), F.lit(None).cast("double").alias("fundingrate"))
    settle = inside.select("symbol", "ts", F.lit(None).cast("struct<rate:double>").alias("next_row"),
                           "fundingtime", "fundingrate")
    both = rows.unionByName(settle).withColumn("neg_ts", -F.col("ts"))
    filled = forward_fill(both, "next_row", "carried", "neg_ts")
    return filled.where(F.col("fundingtime").isNotNull()).select(
        "symbol", "fundingtime", "ts", "fundingrate", F.col("carried.rate").alias("carried_rate")
    )
