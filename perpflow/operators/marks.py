"""Per-series load state: current marks, resume filters and request plans.

A watermark row records the time of the last stored row of a series when it
was written. State is append-only: the row with the greatest ``update_time``
(ties: greatest ``last_startTime``) is current. Series are
``(symbol, endpoint, period)``; funding has a NULL period, and NULL matches
NULL in every comparison here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import DEFAULT_PERIOD, FEEDS, FeedSpec
from ..functions.text import split_symbols
from ..functions.timecols import iso_utc

SERIES = ["symbol", "endpoint", "period"]


def series_match(left: str, right: str, cols: list[str] = SERIES) -> list[Column]:
    """Null-safe equality on series columns between two aliased frames."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def current_marks(state: DataFrame) -> DataFrame:
    """The current watermark of every series that has state rows.

    Columns: ``symbol, endpoint, period, last_start_time, update_time,
    update_time_utc``. Exact repeated rows change nothing.
    """
    chosen = state.groupBy(*SERIES).agg(
        F.max_by(
            F.struct("last_startTime", "update_time", "update_time_UTC"),
            F.struct("update_time", "last_startTime"),
        ).alias("m")
    )
    return chosen.select(
        *SERIES,
        F.col("m.last_startTime").alias("last_start_time"),
        F.col("m.update_time").alias("update_time"),
        F.col("m.update_time_UTC").alias("update_time_utc"),
    )


def mark_of(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Attach each row's series mark as ``mark`` (NULL when the series has no state)."""
    m = marks.select(*SERIES, F.col("last_start_time").alias("mark"))
    joined = rows.alias("r").join(m.alias("m"), series_match("r", "m"), "left")
    return joined.select("r.*", "m.mark")


def after_mark(rows: DataFrame, time_col: str = "time") -> DataFrame:
    """Rows newer than their series' mark; all rows of series without one. Needs ``mark``."""
    return rows.where(F.col("mark").isNull() | (F.col(time_col) > F.col("mark")))


def first_load_window(rows: DataFrame, spec: FeedSpec, time_col: str = "time") -> DataFrame:
    """Bound a first load: candles and funding from the futures launch, derivatives to their newest page.

    A derivatives series keeps every row whose time is among its
    ``page_limit`` greatest distinct times.
    """
    if spec.first_start is not None:
        return rows.where(F.col(time_col) >= F.lit(spec.first_start))
    from .series import newest

    return newest(rows, time_col, ["symbol", "endpoint", "period"], spec.page_limit, distinct_times=True)


def first_load_windows(rows: DataFrame) -> DataFrame:
    """:func:`first_load_window` for rows of all feeds together, told apart by ``endpoint``.

    All feeds with a first start share it, and all others their page limit, so
    two branches do for the seven.
    """
    out = None
    for kind in {(s.first_start, s.page_limit if s.first_start is None else None): s for s in FEEDS}.values():
        alike = [s.endpoint for s in FEEDS if s.first_start == kind.first_start and (s.first_start is not None or s.page_limit == kind.page_limit)]
        part = first_load_window(rows.where(F.col("endpoint").isin(*alike)), kind)
        out = part if out is None else out.unionByName(part)
    return out


def advance(loaded_max: DataFrame, marks: DataFrame) -> DataFrame:
    """New mark per series: the greater of the old mark and the greatest loaded time.

    ``loaded_max`` has ``(symbol, endpoint, period, loaded_max)``. One row per
    series with a mark or a loaded row; failed or empty loads keep the old mark.
    """
    old = marks.select(*SERIES, F.col("last_start_time").alias("old_mark"))
    j = loaded_max.alias("l").join(old.alias("o"), series_match("l", "o"), "full")
    out = j.select(
        *[F.coalesce(F.col(f"l.{c}"), F.col(f"o.{c}")).alias(c) for c in SERIES],
        F.col("o.old_mark").alias("old_mark"),
        F.greatest(F.col("o.old_mark"), F.col("l.loaded_max")).alias("new_mark"),
    )
    return out.withColumn("advanced", ~F.col("new_mark").eqNullSafe(F.col("old_mark")))


def state_rows(advanced: DataFrame, now_ms: int) -> DataFrame:
    """State rows to append for series whose mark moved, stamped with ``now_ms``."""
    return advanced.where("advanced").select(
        "symbol",
        "period",
        "endpoint",
        F.col("new_mark").alias("last_startTime"),
        F.lit(now_ms).cast("bigint").alias("update_time"),
        F.lit(iso_utc(now_ms)).alias("update_time_UTC"),
    )


def feed_structs() -> Column:
    """The seven feeds as a literal array of ``(endpoint, periodic, first_start, page_limit)``."""
    return F.array(
        *[
            F.struct(
                F.lit(s.endpoint).alias("endpoint"),
                F.lit(s.periodic).alias("periodic"),
                F.lit(s.first_start).cast(T.LongType()).alias("first_start"),
                F.lit(s.page_limit).cast(T.IntegerType()).alias("page_limit"),
            )
            for s in FEEDS
        ]
    )


def run_series(runs: DataFrame) -> DataFrame:
    """Each configured symbol of each run paired with the seven feeds.

    Columns: ``batch_id, symbol, endpoint, period, first_start, page_limit``;
    a run without a period uses the default, and funding has a NULL period.
    The pairing is a row-local explode over the literal feed list, no join.
    """
    sym = runs.select(
        "batch_id",
        F.explode(split_symbols("symbols")).alias("symbol"),
        F.coalesce(F.col("period"), F.lit(DEFAULT_PERIOD)).alias("run_period"),
    )
    paired = sym.select("*", F.explode(feed_structs()).alias("f")).select(
        "batch_id", "symbol", "run_period", "f.*"
    )
    return paired.select(
        "batch_id",
        "symbol",
        "endpoint",
        F.when(F.col("periodic"), F.col("run_period")).alias("period"),
        "first_start",
        "page_limit",
    )


def plan_requests(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """The request each run implies per symbol and feed from the current marks.

    ``mode`` is ``incremental`` when the series has a mark, else ``first_run``.
    ``start_time`` is the mark + 1; a first run starts at the futures launch
    for candles and funding, and asks derivatives for their newest page (NULL).
    """
    plan = run_series(runs)
    m = marks.select(*SERIES, F.col("last_start_time").alias("mark"))
    j = plan.alias("p").join(m.alias("m"), series_match("p", "m"), "left")
    return j.select(
        "p.batch_id",
        "p.symbol",
        "p.endpoint",
        "p.period",
        F.when(F.col("m.mark").isNotNull(), F.lit("incremental")).otherwise(F.lit("first_run")).alias("mode"),
        F.coalesce(F.col("m.mark") + 1, F.col("p.first_start")).alias("start_time"),
        F.col("p.page_limit").cast("int").alias("page_limit"),
    )
