"""The seven market-data feeds: stored schemas, wire shapes and load settings.

A feed is one upstream endpoint stored as one table. Every stored table keys
its rows by ``(symbol, period, time)``; funding settles on its own clock and
has no period, so its key is ``(symbol, fundingtime)`` and its watermark rows
carry a NULL period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Start of the exchange's futures history (2019-09-05 UTC); first candle and
# funding loads begin here.
FUTURES_LAUNCH_MS = 1567641600000

# Rows per upstream page: candles, funding, derivatives.
CANDLE_PAGE_LIMIT = 1500
FUNDING_PAGE_LIMIT = 1000
DERIVATIVES_PAGE_LIMIT = 500

# How long upstream keeps derivatives history (30 days).
DERIVATIVES_RETENTION_MS = 2592000000

HOUR_MS = 3600000

# Candle periods and their length in milliseconds.
PERIOD_MS = {
    "5m": 300000,
    "15m": 900000,
    "1h": 3600000,
    "4h": 14400000,
    "1d": 86400000,
}

# A run whose period is not configured uses this one.
DEFAULT_PERIOD = "1h"

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class FeedSpec:
    """How one endpoint is decoded, keyed and stored.

    ``fields`` lists ``(column, wire_key, type)`` in stored column order; the
    wire key is an object key, or an array position written as text for the
    positional candle feeds.
    """

    table: str
    endpoint: str
    time_col: str
    fields: tuple[tuple[str, str, str], ...]
    periodic: bool
    candle: bool
    page_limit: int
    first_start: int | None

    @property
    def value_cols(self) -> list[str]:
        return [c for c, _, _ in self.fields if c != self.time_col]

    @property
    def data_cols(self) -> list[str]:
        return [c for c, _, _ in self.fields]

    @property
    def key_cols(self) -> list[str]:
        return ["symbol", "period", self.time_col] if self.periodic else ["symbol", self.time_col]

    @property
    def series_cols(self) -> list[str]:
        return ["symbol", "period"] if self.periodic else ["symbol"]

    @property
    def columns(self) -> list[str]:
        """Stored column order: data columns, then period (if any), then symbol."""
        return self.data_cols + (["period"] if self.periodic else []) + ["symbol"]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(c, _TYPES[t], True) for c, _, t in self.fields]
        if self.periodic:
            fields.append(T.StructField("period", T.StringType(), True))
        fields.append(T.StructField("symbol", T.StringType(), True))
        return T.StructType(fields)

    @property
    def is_derivative(self) -> bool:
        return self.first_start is None


_RATIO_FIELDS = (
    ("timestamp", "timestamp", "bigint"),
    ("longaccount", "longAccount", "double"),
    ("longshortratio", "longShortRatio", "double"),
    ("shortaccount", "shortAccount", "double"),
)

KLINES = FeedSpec(
    table="klines",
    endpoint="klines",
    time_col="open_time",
    fields=(
        ("open_time", "0", "bigint"),
        ("open", "1", "double"),
        ("high", "2", "double"),
        ("low", "3", "double"),
        ("close", "4", "double"),
        ("volume", "5", "double"),
        ("close_time", "6", "bigint"),
        ("quote_volume", "7", "double"),
        ("num_trades", "8", "bigint"),
        ("taker_buy_base", "9", "double"),
        ("taker_buy_quote", "10", "double"),
    ),
    periodic=True,
    candle=True,
    page_limit=CANDLE_PAGE_LIMIT,
    first_start=FUTURES_LAUNCH_MS,
)

INDEX_PRICE_KLINES = FeedSpec(
    table="index_price_klines",
    endpoint="indexPriceKlines",
    time_col="open_time",
    fields=(
        ("open_time", "0", "bigint"),
        ("open", "1", "double"),
        ("high", "2", "double"),
        ("low", "3", "double"),
        ("close", "4", "double"),
        ("close_time", "6", "bigint"),
    ),
    periodic=True,
    candle=True,
    page_limit=CANDLE_PAGE_LIMIT,
    first_start=FUTURES_LAUNCH_MS,
)

FUNDING_RATE = FeedSpec(
    table="funding_rate",
    endpoint="fundingRate",
    time_col="fundingtime",
    fields=(
        ("fundingtime", "fundingTime", "bigint"),
        ("fundingrate", "fundingRate", "double"),
        ("markprice", "markPrice", "double"),
    ),
    periodic=False,
    candle=False,
    page_limit=FUNDING_PAGE_LIMIT,
    first_start=FUTURES_LAUNCH_MS,
)

OPEN_INTEREST = FeedSpec(
    table="open_interest",
    endpoint="openInterestHist",
    time_col="timestamp",
    fields=(
        ("timestamp", "timestamp", "bigint"),
        ("sumopeninterest", "sumOpenInterest", "double"),
        ("sumopeninterestvalue", "sumOpenInterestValue", "double"),
        ("cmccirculatingsupply", "CMCCirculatingSupply", "double"),
    ),
    periodic=True,
    candle=False,
    page_limit=DERIVATIVES_PAGE_LIMIT,
    first_start=None,
)

GLOBAL_LS_ACCOUNT_RATIO = FeedSpec(
    table="global_ls_account_ratio",
    endpoint="globalLongShortAccountRatio",
    time_col="timestamp",
    fields=_RATIO_FIELDS,
    periodic=True,
    candle=False,
    page_limit=DERIVATIVES_PAGE_LIMIT,
    first_start=None,
)

TOP_LS_ACCOUNT_RATIO = FeedSpec(
    table="top_ls_account_ratio",
    endpoint="topLongShortAccountRatio",
    time_col="timestamp",
    fields=_RATIO_FIELDS,
    periodic=True,
    candle=False,
    page_limit=DERIVATIVES_PAGE_LIMIT,
    first_start=None,
)

TOP_LS_POSITION_RATIO = FeedSpec(
    table="top_ls_position_ratio",
    endpoint="topLongShortPositionRatio",
    time_col="timestamp",
    fields=_RATIO_FIELDS,
    periodic=True,
    candle=False,
    page_limit=DERIVATIVES_PAGE_LIMIT,
    first_start=None,
)

# The seven feeds in collector order: derivatives, funding, candles, index.
FEEDS: tuple[FeedSpec, ...] = (
    OPEN_INTEREST,
    GLOBAL_LS_ACCOUNT_RATIO,
    TOP_LS_ACCOUNT_RATIO,
    TOP_LS_POSITION_RATIO,
    FUNDING_RATE,
    KLINES,
    INDEX_PRICE_KLINES,
)

BY_TABLE = {f.table: f for f in FEEDS}
BY_ENDPOINT = {f.endpoint: f for f in FEEDS}

# Feeds with a period column, keyed by (symbol, period, time).
PERIODIC_FEEDS = tuple(f for f in FEEDS if f.periodic)
DERIVATIVE_FEEDS = tuple(f for f in FEEDS if f.is_derivative)
CANDLE_FEEDS = tuple(f for f in FEEDS if f.candle)


def feed(name: str) -> FeedSpec:
    """Look a feed up by table name or endpoint name."""
    if name in BY_TABLE:
        return BY_TABLE[name]
    if name in BY_ENDPOINT:
        return BY_ENDPOINT[name]
    raise KeyError(f"unknown feed {name!r}; known: {sorted(BY_TABLE)}")
