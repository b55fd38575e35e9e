"""Health reports over the stored feeds, the load state and the landed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import DERIVATIVE_FEEDS, DERIVATIVES_RETENTION_MS, FEEDS, KLINES, PERIODIC_FEEDS
from ..feeds import HOUR_MS
from ..functions.timecols import elapsed_ms, floor_time
from ..operators import marks as mk
from ..operators import series as sr
from ..sources import pages as pg

SERIES = mk.SERIES


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_coverage(tables) -> DataFrame:
    """Per stored series of the six periodic feeds: rows, first/last time, expected and missing periods."""
    return _union([sr.coverage(tables[s.table], s) for s in PERIODIC_FEEDS])


def series_gaps(tables) -> DataFrame:
    """Every hole between consecutive rows of every stored periodic series."""
    return _union([sr.gaps(tables[s.table], s) for s in PERIODIC_FEEDS])


def series_freshness(marks: DataFrame, now_ms: int) -> DataFrame:
    """How far each current mark trails ``now_ms``; derivatives beyond upstream retention are unrecoverable."""
    lag = F.lit(now_ms) - F.col("last_start_time")
    deriv = F.col("endpoint").isin(*[s.endpoint for s in DERIVATIVE_FEEDS])
    return marks.select(
        *SERIES,
        F.col("last_start_time").alias("mark"),
        lag.alias("lag_ms"),
        (deriv & (lag > F.lit(DERIVATIVES_RETENTION_MS))).alias("unrecoverable"),
    )


def stored_series_max(tables) -> DataFrame:
    """Greatest stored time per series of all seven feeds, keyed like watermarks."""
    frames = []
    for spec in FEEDS:
        period = F.col("period") if spec.periodic else F.lit(None).cast("string")
        frames.append(
            tables[spec.table].groupBy("symbol", period.alias("period")).agg(
                F.max(spec.time_col).alias("stored_max")
            ).select("symbol", F.lit(spec.endpoint).alias("endpoint"), "period", "stored_max")
        )
    return _union(frames)


def watermark_audit(tables, marks: DataFrame) -> DataFrame:
    """Each series' mark against its stored data: current, behind, ahead, or missing either side."""
    stored = stored_series_max(tables)
    m = marks.select(*SERIES, F.col("last_start_time").alias("mark"))
    j = stored.alias("s").join(m.alias("m"), mk.series_match("s", "m"), "full")
    state = (
        F.when(F.col("mark").isNull(), F.lit("missing_mark"))
        .when(F.col("stored_max").isNull(), F.lit("missing_data"))
        .when(F.col("mark") < F.col("stored_max"), F.lit("behind"))
        .when(F.col("mark") > F.col("stored_max"), F.lit("ahead"))
        .otherwise(F.lit("current"))
    )
    return j.select(
        *[F.coalesce(F.col(f"s.{c}"), F.col(f"m.{c}")).alias(c) for c in SERIES],
        "stored_max", "mark",
    ).withColumn("state", state)


def conflicting_redeliveries(pages: DataFrame) -> DataFrame:
    """Closed candles delivered by two or more pages with differing values, and which page wins."""
    rows = pg.good_rows(pg.decode_feed(pages, KLINES), pages, KLINES)
    rows = sr.closed_only(rows)
    values = KLINES.value_cols
    agg = rows.groupBy("symbol", "period", "open_time").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("page_id").alias("n_pages"),
        F.count_distinct(F.struct(*values)).alias("versions"),
        F.max_by("page_id", F.struct(*sr.ARRIVAL)).alias("winner_page_id"),
    )
    return agg.where((F.col("n_pages") >= 2) & (F.col("versions") >= 2)).select(
        "symbol", "period", "open_time", "deliveries", "versions", "winner_page_id"
    )


# Width of the start-time buckets of the band join: one minute, in microseconds.
_BUCKET_US = 60 * 1000000


def late_batches(runs: DataFrame) -> DataFrame:
    """Runs overtaken by a run that started later but landed (and got its batch id) earlier.

    A run ``r'`` overtakes ``r`` when ``r'.batch_id < r.batch_id`` and
    ``r'.started_at > r.started_at``. Batch ids follow landing order, so an
    overtaking run started inside ``r``'s own start-to-landing window: the
    count is a band join on start time in one-minute buckets, so the pairs
    compared are about the runs in flight at the same time, never all pairs.
    """
    r = runs.select(
        "batch_id", "started_at", "landed_at",
        F.unix_micros("started_at").alias("s_us"), F.unix_micros("landed_at").alias("l_us"),
    )
    lo = F.floor(F.col("s_us") / _BUCKET_US).cast("bigint")
    hi = F.floor(F.greatest(F.col("l_us"), F.col("s_us")) / _BUCKET_US).cast("bigint")
    probes = r.select("batch_id", "s_us", "l_us", F.explode(F.sequence(lo, hi)).alias("bucket"))
    others = r.select(
        F.col("batch_id").alias("o_batch"), F.col("s_us").alias("o_s"),
        F.floor(F.col("s_us") / _BUCKET_US).cast("bigint").alias("bucket"),
    )
    hits = probes.join(others, "bucket").where(
        (F.col("o_batch") < F.col("batch_id")) & (F.col("o_s") > F.col("s_us"))
    )
    counts = hits.groupBy("batch_id").agg(F.count_distinct("o_batch").alias("overtaken_by"))
    return runs.join(counts, "batch_id").select(
        "batch_id", "started_at", "overtaken_by", elapsed_ms("landed_at", "started_at").alias("delay_ms")
    )


# Funding settles up to this many milliseconds after the hour; later is unusual.
USUAL_DRIFT_MS = 5


def funding_drift(funding: DataFrame) -> DataFrame:
    """Per symbol: how late settlements land after their hour, and how many exceed the usual drift."""
    drift = F.col("fundingtime") - floor_time("fundingtime", HOUR_MS)
    return funding.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("settlements"),
        F.min("fundingtime").alias("first_time"),
        F.max("fundingtime").alias("last_time"),
        F.min(drift).alias("min_drift_ms"),
        F.max(drift).alias("max_drift_ms"),
        F.avg(drift).alias("mean_drift_ms"),
        F.count(F.when(drift > USUAL_DRIFT_MS, 1)).alias("late_settlements"),
    )


def matrix_quality(matrix: DataFrame) -> DataFrame:
    """Per symbol: matrix rows and span, hours missing inside the span, and NULL features."""
    span_hours = ((F.max("ts") - F.min("ts")) / HOUR_MS).cast("bigint") + 1
    return matrix.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (span_hours - F.count(F.lit(1))).alias("missing_hours"),
        F.count(F.when(F.col("taker_ls_ratio").isNull(), 1)).alias("null_taker_ls_ratio"),
        F.count(F.when(F.col("basis_rate").isNull(), 1)).alias("null_basis_rate"),
        F.count(F.when(F.col("funding_rate").isNull(), 1)).alias("null_funding_rate"),
    )
