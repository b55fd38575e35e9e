"""What the stored history says about returns: which features foretell them, and which symbols share them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import HOUR_MS
from ..functions.timecols import floor_time
from ..operators.fill import FILL_BUCKET_MS
from .matrix import MATRIX_COLUMNS

FEATURES = MATRIX_COLUMNS[MATRIX_COLUMNS.index("volume"):]
HORIZONS = (1, 8, 24)

#: About so many symbols make up one side of a block of the correlation matrix.
TILE = 256


def finite(value: Column) -> Column:
    """The value, or NULL if it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def with_closes_at(rows: DataFrame, time: str, hours: dict[str, int], keep: list[str]) -> DataFrame:
    """(symbol, time, close, *keep) and, by name, the closes of the same symbol exactly so many hours later.

    Rows must be unique by symbol and time. Every close is sent to the times
    that look for it, so one shuffle serves all distances.
    """
    close = finite(F.col("close"))
    places = [F.struct(F.col(time).alias("at"), F.lit("own").alias("role"))]
    places += [F.struct((F.col(time) - n * HOUR_MS).alias("at"), F.lit(name).alias("role")) for name, n in hours.items()]
    sent = rows.select("symbol", close.alias("close"), *keep, F.explode(F.array(*places)).alias("place"))

    def of(role: str, column: str) -> Column:
        return F.max(F.when(F.col("place.role") == role, F.col(column)))

    met = sent.groupBy("symbol", F.col("place.at").alias(time)).agg(
        F.bool_or(F.col("place.role") == "own").alias("present"), of("own", "close").alias("close"),
        *[of("own", c).alias(c) for c in keep], *[of(name, "close").alias(name) for name in hours],
    )
    return met.where("present").drop("present")


def feature_signal(matrix: DataFrame, features: list[str] = FEATURES, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """How well each feature ranks the symbols of an hour by their return over the next hours.

    (feature, horizon_hours, hours, signal, spread): the mean and the standard
    deviation of the hourly rank correlations, over the hours where both the
    feature and the return differ between symbols. Ranks are kept as whole
    numbers, so a perfect order counts as exactly 1.
    """
    closes = with_closes_at(matrix, "ts", {f"close_{h}": h for h in horizons}, features)
    cases = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(h).alias("horizon_hours"), finite(F.col(f).cast("double")).alias("value"),
                 F.when(F.col("close") != 0, F.col(f"close_{h}") / F.col("close")).alias("later_return"))
        for f in features for h in horizons
    ])
    # An hour's rows meet before they are multiplied; ranks and sums then stay in the same task.
    rows = closes.repartition("ts").select("ts", F.inline(cases)).where("value is not null and later_return is not null")
    case = ["feature", "horizon_hours"]

    def twice_rank(column: str) -> Column:
        """The lowest plus the highest rank among equal values."""
        by_value = Window.partitionBy("ts", *case).orderBy(column)
        return F.rank().over(by_value) + F.count(F.lit(1)).over(by_value)

    ranked = rows.select("ts", *case, twice_rank("value").alias("x"), twice_rank("later_return").alias("y"))
    n, total = F.count(F.lit(1)), F.sum("x")

    def joint(a: str, b: str) -> Column:
        return n * F.sum(F.col(a) * F.col(b)) - total * total  # both kinds of ranks have the same total

    hourly = ranked.groupBy("ts", *case).agg(joint("x", "x").alias("xx"), joint("y", "y").alias("yy"), joint("x", "y").alias("xy"))
    correlation = F.col("xy") / F.sqrt(F.col("xx").cast("double") * F.col("yy"))
    found = hourly.where("xx > 0 and yy > 0").groupBy(*case).agg(
        F.count(F.lit(1)).alias("hours"), F.round(F.avg(correlation), 6).alias("signal"), F.round(F.stddev_samp(correlation), 6).alias("spread")
    )
    every = matrix.sparkSession.createDataFrame([(f, h) for f in features for h in horizons], "feature string, horizon_hours int")
    return every.join(found, case, "left").select(*case, F.coalesce("hours", F.lit(0)).cast("long").alias("hours"), "signal", "spread")


PAIR_SUMS = "a string, b string, n long, sa double, sb double, saa double, sbb double, sab double, low_a double, high_a double, low_b double, high_b double"


def pair_sums(parts: pd.DataFrame) -> pd.DataFrame:
    """Sums over the common times of every two symbols in one block of returns.

    The block holds the times of one month and the symbols of one or two
    tiles, so its matrices are small.
    """
    low, high = parts["low"].iloc[0], parts["high"].iloc[0]
    times, at = np.unique(parts["open_time"], return_inverse=True)
    sides = []
    for tile in (low, high):
        mine = (parts["tile"] == tile).to_numpy()
        names, column = np.unique(parts["symbol"][mine].to_numpy(dtype=object), return_inverse=True)
        values = np.full((len(times), len(names)), np.nan)
        values[at[mine], column] = parts["change"][mine]
        sides.append((names, values))
    (a, x), (b, y) = sides
    in_x, in_y = ~np.isnan(x), ~np.isnan(y)
    x0, y0, mx, my = np.where(in_x, x, 0.0), np.where(in_y, y, 0.0), in_x.astype(float), in_y.astype(float)
    sums = {"n": mx.T @ my, "sa": x0.T @ my, "sb": mx.T @ y0, "saa": (x0 * x0).T @ my, "sbb": mx.T @ (y0 * y0), "sab": x0.T @ y0}

    def extremes(own: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest value of each own column over the times that it shares with each other column."""
        least = [np.where(there & ~np.isnan(c)[:, None], c[:, None], np.inf).min(axis=0, initial=np.inf) for c in own.T]
        most = [np.where(there & ~np.isnan(c)[:, None], c[:, None], -np.inf).max(axis=0, initial=-np.inf) for c in own.T]
        shape = own.shape[1], there.shape[1]
        return np.array(least).reshape(shape), np.array(most).reshape(shape)

    sums["low_a"], sums["high_a"] = extremes(x, in_y)
    low_b, high_b = extremes(y, in_x)
    sums["low_b"], sums["high_b"] = low_b.T, high_b.T
    shared = sums["n"] > 0
    if low == high:
        shared &= np.triu(np.ones_like(shared), 1)
    i, j = np.nonzero(shared)
    out = pd.DataFrame({"a": a[i], "b": b[j]} | {name: values[i, j] for name, values in sums.items()})
    return out.astype({"n": "int64"})


def return_correlations(klines: DataFrame, tile: int = TILE) -> DataFrame:
    """(symbol_a, symbol_b, hours, correlation) of the hourly returns of every two symbols over their common hours.

    Worked out in blocks of symbols and months as products of small matrices,
    whose sums are then added up; pairs are never listed hour by hour.
    ``correlation`` is NULL where one symbol's returns are all equal.
    """
    closes = with_closes_at(klines.where("period = '1h'"), "open_time", {"before": -1}, [])
    returns = closes.where("close is not null and before != 0").select(
        "symbol", "open_time", (F.col("close") / F.col("before") - 1).alias("change")
    ).where(finite(F.col("change")).isNotNull())
    symbols = klines.where("period = '1h'").agg(F.count_distinct("symbol")).first()[0]
    tiles = max(1, -(-symbols // tile))
    placed = returns.withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(tiles)).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    blocks = placed.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other")
    # Candles off the full hour meet only those equally far off it, which bounds the times in a block.
    block = [floor_time("open_time", FILL_BUCKET_MS).alias("month"), F.pmod("open_time", F.lit(HOUR_MS)).alias("offset")]
    parts = blocks.groupBy("low", "high", *block).applyInPandas(pair_sums, PAIR_SUMS)
    added = parts.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        *[F.min(c).alias(c) for c in ("low_a", "low_b")], *[F.max(c).alias(c) for c in ("high_a", "high_b")],
    ).where("n >= 2")
    spread_a, spread_b = (F.col(f"s{s}{s}") - F.col(f"s{s}") * F.col(f"s{s}") / F.col("n") for s in "ab")
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread_a > 0) & (spread_b > 0)
    together = F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")
    return added.select(
        F.least("a", "b").alias("symbol_a"), F.greatest("a", "b").alias("symbol_b"), F.col("n").alias("hours"),
        F.when(varies, F.round(together / F.sqrt(spread_a) / F.sqrt(spread_b), 6)).alias("correlation"),
    )
