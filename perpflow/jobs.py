"""Runnable jobs over a folder of tables, one function per job.

Each job takes a ``SparkSession`` and the folder holding the landed and
stored tables as flat Parquet files (``feed_pages.parquet``,
``collector_runs.parquet``, ``watermarks.parquet`` and one file per feed), and
returns a DataFrame. Jobs that write put their tables in a fresh folder under
the session's checkpoint folder (see :mod:`perpflow.runtime`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .feeds import (
    DERIVATIVE_FEEDS,
    FEEDS,
    FUNDING_RATE,
    GLOBAL_LS_ACCOUNT_RATIO,
    HOUR_MS,
    INDEX_PRICE_KLINES,
    KLINES,
    OPEN_INTEREST,
    TOP_LS_ACCOUNT_RATIO,
    TOP_LS_POSITION_RATIO,
)
from .functions.timecols import floor_time
from .operators import features as fx
from .operators import marks as mk
from .operators import series as sr
from .operators.fill import forward_fill
from .operators.joins import join_on
from .plans import audit, catalog, fetches, matrix, refresh, repair, rollup, signals
from .plans import ingest as ing
from .plans.runlog import RunLog
from .runtime import run_dir
from .sources import pages as pg
from .sources import tables as src
from .sources.store import FeedStore
from .sources.tables import FeedTables
from .streaming.loads import start_ingest_stream
from .streaming.matrix import compact_inputs, kept_report, read_result, start_matrix_stream


def _feeds(spark: SparkSession, folder: str) -> FeedTables:
    return src.read_feed_tables(spark, folder)


# Window of the bounded matrix: 2024-03-01 to 2024-06-01 UTC.
BOUNDED_START_MS = 1709251200000
BOUNDED_END_MS = 1717200000000


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly feature matrix per symbol from the seven stored feeds."""
    return matrix.feature_matrix(_feeds(spark, folder))


def feature_matrix_joins(spark: SparkSession, folder: str) -> DataFrame:
    """The same matrix planned as a chain of pairwise joins."""
    return matrix.feature_matrix(_feeds(spark, folder), method="joins")


def feature_matrix_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Feature matrix whose funding rate is the latest settlement at or before each hour."""
    return matrix.feature_matrix(_feeds(spark, folder), funding="asof")


def feature_matrix_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Feature matrix rows of March to May 2024, valued exactly as in the full matrix."""
    return matrix.feature_matrix(_feeds(spark, folder), start_ms=BOUNDED_START_MS, end_ms=BOUNDED_END_MS)


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Newest feature row of each symbol."""
    return matrix.latest_features(matrix.feature_matrix(_feeds(spark, folder)))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row of the matrix as (feed, symbol, hour, value)."""
    return fx.feature_rows(_feeds(spark, folder))


def taker_ls_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Taker buy/sell ratio of every stored candle."""
    return fx.candle_taker_ratio(src.read_feed_table(spark, folder, KLINES))


def basis_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Premium of the contract close over the index close per candle."""
    t = _feeds(spark, folder)
    return fx.candle_basis_rate(t.klines, t.index_price_klines)


def join_index_price(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles with the index close; hours present in both feeds only."""
    t = _feeds(spark, folder)
    return fx.join_index_price(t.klines, t.index_price_klines)


def join_open_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles with open interest; history clips to hours that have it."""
    t = _feeds(spark, folder)
    return fx.join_open_interest(t.klines, t.open_interest)


def join_global_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles with the all-accounts long/short ratio; hours in both only."""
    t = _feeds(spark, folder)
    return fx.join_global_ratio(t.klines, t.global_ls_account_ratio)


def join_top_account_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles with the top-trader account long/short ratio; hours in both only."""
    t = _feeds(spark, folder)
    return fx.join_top_account_ratio(t.klines, t.top_ls_account_ratio)


def join_top_position_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles with the top-trader position long/short ratio; hours in both only."""
    t = _feeds(spark, folder)
    return fx.join_top_position_ratio(t.klines, t.top_ls_position_ratio)


def join_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly candle with the funding settled in its hour, NULL between settlements."""
    t = _feeds(spark, folder)
    return fx.join_funding(t.klines, t.funding_rate)


def feature_join_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, hours surviving each inner join, and funding settlements lost."""
    return matrix.join_loss(_feeds(spark, folder))


def funding_settlements_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Settlements inside a symbol's matrix span whose hour the joins dropped."""
    t = _feeds(spark, folder)
    return matrix.lost_settlements(t, matrix.feature_matrix(t))


# -- decoding and screening ------------------------------------------------------------


def _decoded(spark: SparkSession, folder: str, spec) -> DataFrame:
    rows = pg.decode_feed(src.read_pages(spark, folder), spec)
    return rows.select(*pg.decoded_columns(spec))


def decode_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed candle rows of every good klines page."""
    return _decoded(spark, folder, KLINES)


def decode_index_price_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed index candle rows of every good indexPriceKlines page."""
    return _decoded(spark, folder, INDEX_PRICE_KLINES)


def decode_funding_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed settlement rows of every good fundingRate page."""
    return _decoded(spark, folder, FUNDING_RATE)


def decode_open_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed open interest rows of every good openInterestHist page."""
    return _decoded(spark, folder, OPEN_INTEREST)


def decode_global_ls_account_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Typed all-account long/short rows."""
    return _decoded(spark, folder, GLOBAL_LS_ACCOUNT_RATIO)


def decode_top_ls_account_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Typed top-trader account long/short rows."""
    return _decoded(spark, folder, TOP_LS_ACCOUNT_RATIO)


def decode_top_ls_position_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Typed top-trader position long/short rows."""
    return _decoded(spark, folder, TOP_LS_POSITION_RATIO)


def screen_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per series-batch: pages, whether a bad page voided it, and the first bad page."""
    return pg.screen_pages(src.read_pages(spark, folder))


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page that must not be loaded, with the reason, written to its own table."""
    out = f"{run_dir(spark, 'quarantine')}/quarantined_pages"
    pg.quarantine_pages(src.read_pages(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Per series-batch and wire field, the type its values coerce to, all or nothing."""
    return pg.infer_field_types(src.read_pages(spark, folder))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """One candle per series and open time among repeated deliveries: the last arrival wins."""
    rows = pg.decode_feed(src.read_pages(spark, folder), KLINES)
    kept = sr.keep_last(rows.select(*KLINES.columns, *sr.ARRIVAL), KLINES.key_cols)
    return kept.select("symbol", "period", "open_time", "page_id", *KLINES.value_cols)


def closed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded candles and index candles that had closed when fetched."""
    pages = src.read_pages(spark, folder)
    frames = []
    for spec in (KLINES, INDEX_PRICE_KLINES):
        rows = sr.closed_only(pg.decode_feed(pages, spec))
        frames.append(rows.select("page_id", "pos", F.lit(spec.endpoint).alias("endpoint"), "symbol", "period",
                                  "open_time", "close_time"))
    return frames[0].unionByName(frames[1])


def append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles and newly decoded candles in one bag, tagged with their origin."""
    stored = src.read_feed_table(spark, folder, KLINES).select(
        *KLINES.columns, F.lit("stored").alias("source"),
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("int").alias("pos"),
    )
    pages = pg.decode_feed(src.read_pages(spark, folder), KLINES).select(
        *KLINES.columns, F.lit("page").alias("source"), "page_id", "pos"
    )
    return stored.unionByName(pages)


# -- load state --------------------------------------------------------------------------

# Fixed clock of the state jobs: 2024-07-01 00:00 UTC.
STATE_NOW_MS = 1719792000000


def read_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Current mark of every series from the appended state rows."""
    return mk.current_marks(src.read_watermark_rows(spark, folder))


def _decoded_times(pages: DataFrame) -> DataFrame:
    """(page_id, pos, series, time) of every decoded element, copies of a page once."""
    rows = pg.element_times(pages).where("pos is not null")
    return rows.select("page_id", "pos", *mk.SERIES, "time").dropDuplicates(["page_id", "pos"])


def after_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows newer than their own series' current mark."""
    rows = _decoded_times(src.read_pages(spark, folder))
    marks = mk.current_marks(src.read_watermark_rows(spark, folder))
    return mk.after_mark(mk.mark_of(rows, marks)).select(
        "page_id", "pos", "symbol", "endpoint", "period", "time", "mark"
    )


def backfill_window(spark: SparkSession, folder: str) -> DataFrame:
    """First-load rows of series without state: launch-bounded candles and funding, newest derivatives."""
    state = src.read_watermark_rows(spark, folder).select(*mk.SERIES).distinct()
    rows = _decoded_times(src.read_pages(spark, folder))
    fresh = rows.alias("r").join(state.alias("m"), mk.series_match("r", "m"), "left_anti")
    return mk.first_load_windows(fresh)


def _loadable_max(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """The greatest time that a load would take for each series: of whole fetches, closed, and above the mark."""
    delivered = pg.element_times(pages).groupBy(*pg.SERIES_BATCH).agg(
        F.bool_and("good").alias("good"), F.max(F.when(F.col("closed"), F.col("time"))).alias("time")
    )
    newest = delivered.where("good and time is not null").groupBy(*mk.SERIES).agg(F.max("time").alias("time"))
    return mk.after_mark(mk.mark_of(newest, marks)).select(*mk.SERIES, F.col("time").alias("loaded_max"))


def advance_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' new mark after a load: the greatest loaded time, never moving back."""
    marks = mk.current_marks(src.read_watermark_rows(spark, folder))
    return mk.advance(_loadable_max(src.read_pages(spark, folder), marks), marks)


def write_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new state rows of a load and return the resulting current marks."""
    state_rows = src.read_watermark_rows(spark, folder)
    marks = mk.current_marks(state_rows)
    moved = mk.state_rows(mk.advance(_loadable_max(src.read_pages(spark, folder), marks), marks), STATE_NOW_MS)
    store = FeedStore(spark, f"{run_dir(spark, 'state')}/store")
    store.append_state(state_rows)
    store.append_state(moved)
    return mk.current_marks(store.state())


def plan_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The request every run implies per symbol and feed from current marks."""
    marks = mk.current_marks(src.read_watermark_rows(spark, folder))
    return mk.plan_requests(src.read_runs(spark, folder), marks)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, symbol and feed: what the run's own fetch delivered."""
    return ing.fetch_report(src.read_runs(spark, folder), src.read_pages(spark, folder))


def series_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each series' mark trails 2024-07-01, flagging unrecoverable derivatives gaps."""
    return audit.series_freshness(mk.current_marks(src.read_watermark_rows(spark, folder)), STATE_NOW_MS)


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' mark against its stored data."""
    return audit.watermark_audit(_feeds(spark, folder), mk.current_marks(src.read_watermark_rows(spark, folder)))


# Streamed jobs land their input in so many rounds, with a restart of the stream after each.
ROUNDS = 4

# -- loads -------------------------------------------------------------------------------


def _store(spark: SparkSession, folder: str, label: str, feeds=FEEDS) -> tuple[FeedStore, str]:
    """A fresh store seeded with the folder's stored feeds and state rows, and a work folder."""
    root = run_dir(spark, label)
    store = FeedStore(spark, f"{root}/store")
    store.bootstrap(src.read_feed_tables(spark, folder), feeds)
    store.append_state(src.read_watermark_rows(spark, folder))
    return store, f"{root}/work"


def _ingest_one(spark: SparkSession, folder: str, spec) -> DataFrame:
    store, work = _store(spark, folder, f"ingest-{spec.table}", (spec,))
    ing.ingest(spark, store, src.read_pages(spark, folder), work, (spec,))
    return store.scan(spec)


def ingest_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed klines pages; returns the whole table after the load."""
    return _ingest_one(spark, folder, KLINES)


def ingest_index_price_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed index candle pages; returns the whole table after the load."""
    return _ingest_one(spark, folder, INDEX_PRICE_KLINES)


def ingest_funding_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed funding pages; returns the whole table after the load."""
    return _ingest_one(spark, folder, FUNDING_RATE)


def ingest_open_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed open interest pages; returns the whole table after the load."""
    return _ingest_one(spark, folder, OPEN_INTEREST)


def ingest_global_ls_account_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed all-account ratio pages; returns the table after the load."""
    return _ingest_one(spark, folder, GLOBAL_LS_ACCOUNT_RATIO)


def ingest_top_ls_account_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed top-account ratio pages; returns the table after the load."""
    return _ingest_one(spark, folder, TOP_LS_ACCOUNT_RATIO)


def ingest_top_ls_position_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of landed top-position ratio pages; returns the table after the load."""
    return _ingest_one(spark, folder, TOP_LS_POSITION_RATIO)


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """One collector run over all landed pages: all seven feeds, one summary row per series."""
    store, work = _store(spark, folder, "ingest-run")
    loads = ing.ingest(spark, store, src.read_pages(spark, folder), work)
    pages = src.read_pages(spark, folder)
    parsed = ing.read_parsed(spark, f"{work}/parsed", ing.parse_pages(pages).schema)
    return ing.summarize(store, src.read_runs(spark, folder), parsed, loads)


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job: load every landed page into the seven feeds, then rebuild the feature matrix."""
    store, work = _store(spark, folder, "refresh")
    ing.ingest(spark, store, src.read_pages(spark, folder), work)
    return matrix.feature_matrix(FeedTables({s.table: store.scan(s) for s in FEEDS}))


def replay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Landed runs applied one at a time in batch order; returns klines after the last step."""
    store, work = _store(spark, folder, "replay", (KLINES,))
    ing.ingest(spark, store, src.read_pages(spark, folder), work, (KLINES,), replay=True)
    return store.scan(KLINES)


def resume_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """A klines load stopped after its data write, rerun: ends like one clean load."""
    store, work = _store(spark, folder, "resume", (KLINES,))
    pages = src.read_pages(spark, folder)
    ing.ingest(spark, store, pages, f"{work}/first", (KLINES,), write_marks=False)
    ing.ingest(spark, store, pages, f"{work}/second", (KLINES,))
    return store.scan(KLINES)


def upsert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge screened, closed, last-arriving candles into the stored table; new rows win whole."""
    store, work = _store(spark, folder, "upsert", (KLINES,))
    parsed = ing.stage_parsed(ing.parse_pages(src.read_pages(spark, folder)), f"{work}/parsed")
    rows = ing.candidates(parsed, KLINES)
    new = sr.keep_last(rows.select(*KLINES.columns, *sr.ARRIVAL), KLINES.key_cols)
    store.upsert(KLINES, new.select(*KLINES.columns))
    return store.scan(KLINES)


def _landed(spark: SparkSession, folder: str, landing: str) -> Iterator[None]:
    """Land the saved responses in rounds: whole runs together, in the order of their ids."""
    pages = src.read_pages(spark, folder)
    shares = [i / ROUNDS for i in range(1, ROUNDS)]
    cuts = pages.agg(F.percentile_approx("batch_id", shares)).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = pages if low is None else pages.where(F.col("batch_id") > low)
        part = part if high is None else part.where(F.col("batch_id") <= high)
        part.write.mode("append").parquet(landing)
        yield


def _streamed(spark: SparkSession, folder: str, label: str, runs: DataFrame | None = None) -> FeedStore:
    """A store loaded by the recurring stream, which is stopped and restarted after every round."""
    store, work = _store(spark, folder, label)
    for _ in _landed(spark, folder, f"{work}/landing"):
        start_ingest_stream(spark, f"{work}/landing", store, f"{work}/checkpoint", runs=runs).awaitTermination()
    return store


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Saved responses streamed into the feeds over several restarts; returns klines at the end."""
    return _streamed(spark, folder, "ingest-stream").scan(KLINES)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """What every run of the streamed load did to each of its series."""
    runs = src.read_runs(spark, folder)
    log = RunLog(_streamed(spark, folder, "run-log", runs))
    log.close(runs)
    return log.read()


def _matrix_streamed(spark: SparkSession, folder: str, root: str) -> Iterator[int]:
    """Stream rows of all feeds in mixed order into a matrix below ``root``; yields after every round, the stream stopped."""
    tables = _feeds(spark, folder)
    for r in range(ROUNDS):
        for spec in FEEDS:
            rows = tables[spec.table]
            rows.where(F.pmod(F.xxhash64("symbol", spec.time_col), F.lit(ROUNDS)) == r).write.mode("append").parquet(f"{root}/landing/{spec.table}")
        start_matrix_stream(spark, f"{root}/landing", f"{root}/inputs", f"{root}/result", f"{root}/checkpoint").awaitTermination()
        yield r


def feature_matrix_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix kept current while rows of all feeds arrive in mixed order, over several restarts."""
    root = run_dir(spark, "matrix-stream")
    for _ in _matrix_streamed(spark, folder, root):
        pass
    return read_result(spark, f"{root}/result")


def compact_matrix_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that the streamed matrix keeps, folded into one base per symbol midway and at the end."""
    root = run_dir(spark, "matrix-compact")
    for r in _matrix_streamed(spark, folder, root):
        if r in (ROUNDS // 2 - 1, ROUNDS - 1):
            compact_inputs(spark, f"{root}/inputs")
    return kept_report(spark, f"{root}/inputs", f"{root}/result")


def _replayed(spark: SparkSession, folder: str, label: str) -> tuple[FeedStore, DataFrame, str]:
    """A store with every landed run applied in turn, the parsed pages, and a work folder."""
    store, work = _store(spark, folder, label)
    pages = src.read_pages(spark, folder)
    ing.ingest(spark, store, pages, f"{work}/load", replay=True)
    return store, ing.read_parsed(spark, f"{work}/load/parsed", ing.parse_pages(pages).schema), f"{work}/repair"


def recover_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of late runs that the run-by-run load left behind, stored after it."""
    return repair.recover_late_rows(*_replayed(spark, folder, "recover-late"))


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows brought up to their newest delivery after the load; klines, with those it replaced marked."""
    store, parsed, work = _replayed(spark, folder, "corrections")
    fixed = repair.apply_corrections(store, parsed, work)["klines"].select(*KLINES.key_cols, F.lit(True).alias("fixed"))
    rows = join_on(store.scan(KLINES), fixed, KLINES.key_cols, "left")
    return rows.select(*KLINES.columns, F.coalesce("fixed", F.lit(False)).alias("corrected"))


def feature_matrix_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """A stored matrix brought up to date after a load, each row with what became of it."""
    store, work = _store(spark, folder, "matrix-update")
    path = f"{work}/matrix"
    refresh.write_matrix(matrix.feature_matrix(_feeds(spark, folder)), path)
    ing.ingest(spark, store, src.read_pages(spark, folder), f"{work}/load")
    changes = refresh.update_matrix(spark, store, path, f"{work}/update")
    return refresh.with_changes(read_result(spark, path), changes)


def rollup_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Candles kept rolled up to 15m, 1h, 4h and 1d, brought up to date after a load."""
    store, work = _store(spark, folder, "rollup", (KLINES,))
    rollup.update_rollup(spark, store, f"{work}/rollup")
    ing.ingest(spark, store, src.read_pages(spark, folder), f"{work}/load", (KLINES,))
    return rollup.update_rollup(spark, store, f"{work}/rollup")


# -- store operations ---------------------------------------------------------------------

# Symbols read by the enumerated scan: one present, one that never traded.
SCAN_SYMBOLS = ["QZXUSDT", "ABSENTUSDT"]


def write_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write klines partitioned by period and symbol, rewrite one symbol, and read the folder back."""
    klines = src.read_feed_table(spark, folder, KLINES)
    store = FeedStore(spark, f"{run_dir(spark, 'write-feed')}/store")
    store.write(klines, KLINES)
    store.write(klines.where(F.col("symbol") == "QZXUSDT"), KLINES)
    return store.scan(KLINES)


def scan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of the stored klines at the 15m period only."""
    store, _ = _store(spark, folder, "scan-feed", (KLINES,))
    return store.scan(KLINES, period="15m")


def scan_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Stored klines of an enumerated symbol list, reading only those symbols' folders."""
    store, _ = _store(spark, folder, "scan-symbols", (KLINES,))
    return store.scan_symbols(KLINES, SCAN_SYMBOLS)


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The seven stored feeds and the feature matrix made queryable by SQL name, with row counts."""
    store, _ = _store(spark, folder, "register")
    stored = FeedTables({s.table: store.scan(s) for s in FEEDS})
    return store.register({"feature_matrix": matrix.feature_matrix(stored)})


def publish_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds and the matrix defined in the catalog, then a load, then what a new session finds by name."""
    store, work = _store(spark, folder, "catalog")
    database = f"perpflow_{uuid.uuid4().hex[:12]}"
    catalog.publish_catalog(store, database)
    ing.ingest(spark, store, src.read_pages(spark, folder), f"{work}/load")
    catalog.catalog_report(spark.newSession(), database).write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def compact_state(spark: SparkSession, folder: str) -> DataFrame:
    """The load state folded into one current row per series."""
    store = FeedStore(spark, f"{run_dir(spark, 'compact')}/store")
    store.append_state(src.read_watermark_rows(spark, folder))
    return store.compact_state()


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stored klines written sorted by series and time; each row's position in its series."""
    store, _ = _store(spark, folder, "sort-series", (KLINES,))
    rows = store.scan(KLINES).select("symbol", "period", "open_time")
    return sr.positions(rows, "open_time", ["symbol", "period"])


def materialize_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Feature matrix written as Parquet partitioned by symbol, read back."""
    out = f"{run_dir(spark, 'matrix')}/feature_matrix"
    return matrix.materialize(matrix.feature_matrix(_feeds(spark, folder)), out)


# -- series operators ---------------------------------------------------------------------

# Rows per page of the candle paging manifest.
PAGE_LIMIT = 1500
# Newest rows kept per derivatives series.
CAP_ROWS = 500


def paginate(spark: SparkSession, folder: str) -> DataFrame:
    """Keyset paging manifest of each stored candle series, 1500 rows per page."""
    return sr.paginate(src.read_feed_table(spark, folder, KLINES), "open_time", ["symbol", "period"], PAGE_LIMIT)


def cap_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 500 rows of each stored derivatives series."""
    t = _feeds(spark, folder)
    frames = [
        sr.newest(t[s.table].select("symbol", "period", "timestamp"), "timestamp", ["symbol", "period"], CAP_ROWS)
        .select(F.lit(s.table).alias("feed"), "symbol", "period", "timestamp")
        for s in DERIVATIVE_FEEDS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resample_klines(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute candles rolled up to hourly candles."""
    return sr.resample_candles(src.read_feed_table(spark, folder, KLINES), KLINES, "5m", "1h")


def resample_index_price_klines(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute index candles rolled up to hourly index candles."""
    return sr.resample_candles(src.read_feed_table(spark, folder, INDEX_PRICE_KLINES), INDEX_PRICE_KLINES, "5m", "1h")


_SNAPSHOT_COLUMNS = ["sumopeninterest", "sumopeninterestvalue", "cmccirculatingsupply", "longaccount",
                     "longshortratio", "shortaccount"]


def resample_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute open interest and long/short snapshots rolled up to hourly snapshots."""
    t = _feeds(spark, folder)
    frames = []
    for s in DERIVATIVE_FEEDS:
        r = sr.resample_snapshots(t[s.table], s, "5m", "1h")
        frames.append(r.select(F.lit(s.table).alias("feed"), "symbol", "period", "timestamp",
                               *[F.col(c) if c in s.value_cols else F.lit(None).cast("double").alias(c)
                                 for c in _SNAPSHOT_COLUMNS]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feature_matrix_from_subhour(spark: SparkSession, folder: str) -> DataFrame:
    """Feature matrix from 5-minute feeds, each rolled up to hourly rows first."""
    t = _feeds(spark, folder)
    hourly = t.map(lambda s, df: sr.resample_to_hour(df, s, "5m") if s.periodic else df)
    return matrix.feature_matrix(hourly, period="1h")


def floor_to_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Funding settlement times aligned to their hour, with the drift."""
    f = src.read_feed_table(spark, folder, FUNDING_RATE)
    ts = floor_time("fundingtime", HOUR_MS)
    return f.select("symbol", "fundingtime", ts.alias("ts"), (F.col("fundingtime") - ts).alias("drift_ms"))


def forward_fill_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles with their settled funding rate carried forward per symbol."""
    t = _feeds(spark, folder)
    joined = fx.join_funding(t.klines, t.funding_rate)
    return forward_fill(joined, "raw_funding", "funding_rate", "ts").select("symbol", "ts", "raw_funding", "funding_rate")


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series: rows, span and missing periods."""
    return audit.feed_coverage(_feeds(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every hole in every stored periodic series."""
    return audit.series_gaps(_feeds(spark, folder))


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Closed candles delivered more than once with different values."""
    return audit.conflicting_redeliveries(src.read_pages(spark, folder))


def page_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches that failed for a passing reason, and the later fetch that made up for each."""
    return fetches.retry_report(src.read_pages(spark, folder))


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Paged fetches with the pages missing from them and the time lost."""
    return fetches.chain_audit(src.read_pages(spark, folder))


def feature_signal(spark: SparkSession, folder: str) -> DataFrame:
    """How well each matrix feature ranks symbols by their return 1, 8 and 24 hours later."""
    return signals.feature_signal(matrix.feature_matrix(_feeds(spark, folder)))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the hourly returns of every two symbols move together."""
    return signals.return_correlations(src.read_feed_table(spark, folder, KLINES))


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that landed after a run that started later."""
    return audit.late_batches(src.read_runs(spark, folder))


def funding_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how late funding settlements land after the hour."""
    return audit.funding_drift(src.read_feed_table(spark, folder, FUNDING_RATE))


def matrix_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, matrix rows, span, missing hours and NULL features."""
    return audit.matrix_quality(matrix.feature_matrix(_feeds(spark, folder)))
