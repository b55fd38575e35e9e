"""Per-feed hourly projections, the two derived ratios, and the pairwise joins.

Every feed is floored to the hour and keyed by ``(symbol, ts)``. The candle
feed carries its bar and the taker ratio; each other feed contributes one
value. Each pairwise join attaches one feed's value to the hourly candles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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
    FeedSpec,
)
from ..functions.numbers import ratio, round_half_away
from ..functions.timecols import floor_time

# The feature kept from each non-candle feed, and its name in the matrix.
FEATURE_OF = {
    "index_price_klines": ("close", "index_close"),
    "open_interest": ("sumopeninterest", "sumopeninterest"),
    "global_ls_account_ratio": ("longshortratio", "global_ls_acc_ratio"),
    "top_ls_account_ratio": ("longshortratio", "top_ls_acc_ratio"),
    "top_ls_position_ratio": ("longshortratio", "top_ls_pos_ratio"),
    "funding_rate": ("fundingrate", "raw_funding"),
}

BAR_COLUMNS = ["open", "high", "low", "close", "volume", "num_trades"]


def taker_ls_ratio(on_zero: str = "null") -> Column:
    """Taker buy over taker sell volume, ``taker_buy_base / (volume - taker_buy_base)``, 4 places."""
    return round_half_away(ratio("taker_buy_base", F.col("volume") - F.col("taker_buy_base"), on_zero), 4)


def basis_rate(close: Column | str = "close", index_close: Column | str = "index_close", on_zero: str = "null") -> Column:
    """Premium of the contract close over the index close, ``(close - index) / index``, 6 places."""
    c = F.col(close) if isinstance(close, str) else close
    i = F.col(index_close) if isinstance(index_close, str) else index_close
    return round_half_away(ratio(c - i, i, on_zero), 6)


def at_period(df: DataFrame, spec: FeedSpec, period: str | None) -> DataFrame:
    """Rows of one period; funding and ``period=None`` pass through."""
    if period is None or not spec.periodic:
        return df
    return df.where(F.col("period") == period)


def hourly_klines(klines: DataFrame, period: str | None = "1h", on_zero: str = "null") -> DataFrame:
    """Candles keyed by ``(symbol, ts)`` with the bar and ``taker_ls_ratio``."""
    return at_period(klines, KLINES, period).select(
        "symbol",
        floor_time("open_time", HOUR_MS).alias("ts"),
        *BAR_COLUMNS,
        taker_ls_ratio(on_zero).alias("taker_ls_ratio"),
    )


def hourly_feature(df: DataFrame, spec: FeedSpec, period: str | None = "1h") -> DataFrame:
    """One non-candle feed keyed by ``(symbol, ts)`` with its single feature column."""
    src, name = FEATURE_OF[spec.table]
    return at_period(df, spec, period).select(
        "symbol", floor_time(spec.time_col, HOUR_MS).alias("ts"), F.col(src).alias(name)
    )


def feature_rows(tables, period: str | None = "1h") -> DataFrame:
    """Every input row of the matrix as ``(feed, symbol, ts, value)``, repeats kept.

    ``value`` is the candle close, the index close, open interest, each
    long/short ratio, or the funding rate.
    """
    parts = [
        at_period(tables.klines, KLINES, period).select(
            F.lit("klines").alias("feed"), "symbol", floor_time("open_time", HOUR_MS).alias("ts"),
            F.col("close").alias("value"),
        )
    ]
    for spec in (INDEX_PRICE_KLINES, OPEN_INTEREST, GLOBAL_LS_ACCOUNT_RATIO, TOP_LS_ACCOUNT_RATIO,
                 TOP_LS_POSITION_RATIO, FUNDING_RATE):
        src, _ = FEATURE_OF[spec.table]
        parts.append(
            at_period(tables[spec.table], spec, period).select(
                F.lit(spec.table).alias("feed"), "symbol", floor_time(spec.time_col, HOUR_MS).alias("ts"),
                F.col(src).alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _attach(klines: DataFrame, other: DataFrame, spec: FeedSpec, how: str) -> DataFrame:
    _, name = FEATURE_OF[spec.table]
    k = at_period(klines, KLINES, "1h").select(
        "symbol", floor_time("open_time", HOUR_MS).alias("ts"), "close"
    )
    return k.join(hourly_feature(other, spec, "1h"), ["symbol", "ts"], how).select("symbol", "ts", "close", name)


def join_index_price(klines: DataFrame, index: DataFrame) -> DataFrame:
    """Hourly candles with the index close; hours present in both only."""
    return _attach(klines, index, INDEX_PRICE_KLINES, "inner")


def join_open_interest(klines: DataFrame, oi: DataFrame) -> DataFrame:
    """Hourly candles with open interest; history clips to hours that have it."""
    return _attach(klines, oi, OPEN_INTEREST, "inner")


def join_global_ratio(klines: DataFrame, ratio_df: DataFrame) -> DataFrame:
    """Hourly candles with the all-accounts long/short ratio; hours in both only."""
    return _attach(klines, ratio_df, GLOBAL_LS_ACCOUNT_RATIO, "inner")


def join_top_account_ratio(klines: DataFrame, ratio_df: DataFrame) -> DataFrame:
    """Hourly candles with the top-trader account ratio; hours in both only."""
    return _attach(klines, ratio_df, TOP_LS_ACCOUNT_RATIO, "inner")


def join_top_position_ratio(klines: DataFrame, ratio_df: DataFrame) -> DataFrame:
    """Hourly candles with the top-trader position ratio; hours in both only."""
    return _attach(klines, ratio_df, TOP_LS_POSITION_RATIO, "inner")


def join_funding(klines: DataFrame, funding: DataFrame) -> DataFrame:
    """Every hourly candle with the funding rate settled in its hour, NULL between settlements.

    Of several settlements in one hour, the latest with a rate counts.
    """
    rated = F.when(F.col("fundingrate").isNotNull(), F.col("fundingtime"))
    latest = funding.groupBy("symbol", floor_time("fundingtime", HOUR_MS).alias("fundingtime")).agg(
        F.max_by("fundingrate", rated).alias("fundingrate")
    )
    return _attach(klines, latest, FUNDING_RATE, "left")


def candle_taker_ratio(klines: DataFrame, on_zero: str = "null") -> DataFrame:
    """Taker ratio of every candle, all periods."""
    return klines.select("symbol", "period", "open_time", taker_ls_ratio(on_zero).alias("taker_ls_ratio"))


def candle_basis_rate(klines: DataFrame, index: DataFrame, on_zero: str = "null") -> DataFrame:
    """Basis of every candle that has an index candle at the same symbol, period and open time."""
    k = klines.select("symbol", "period", "open_time", "close")
    i = index.select("symbol", "period", "open_time", F.col("close").alias("index_close"))
    return k.join(i, ["symbol", "period", "open_time"], "inner").select(
        "symbol", "period", "open_time", basis_rate("close", "index_close", on_zero).alias("basis_rate")
    )
