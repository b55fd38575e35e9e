"""Edge cases of each operator on small frames built here.

All symbols, prices, pages and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perpflow.feeds import (
    FEEDS,
    FUNDING_RATE,
    GLOBAL_LS_ACCOUNT_RATIO,
    INDEX_PRICE_KLINES,
    KLINES,
    OPEN_INTEREST,
    TOP_LS_ACCOUNT_RATIO,
    TOP_LS_POSITION_RATIO,
)
from perpflow.functions.timecols import floor_time
from perpflow.operators import features as fx
from perpflow.operators import marks as mk
from perpflow.operators import series as sr
from perpflow.operators.fill import forward_fill, forward_fill_plain
from perpflow.plans import ingest as ing
from perpflow.plans import matrix
from perpflow.sources import pages as pg
from perpflow.sources.store import FeedStore
from perpflow.sources.tables import PAGES_SCHEMA, WATERMARKS_SCHEMA, FeedTables

T = 1704067200000
H = 3600000


def _page(page_id, symbol, endpoint, period, body, status=200, batch_id=1, page_no=0, fetched_ms=T + 100 * H):
    fetched = dt.datetime.fromtimestamp(fetched_ms / 1000, tz=dt.timezone.utc)
    return (page_id, batch_id, symbol, endpoint, period, page_no, status, fetched, body)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def _candle(t, close="105.0", close_time=None, volume="10.0", buy="6.0"):
    ct = close_time if close_time is not None else t + H - 1
    return f'[{t},"100.0","110.0","95.0","{close}","{volume}",{ct},"1030.0",7,"{buy}","618.0","0"]'


# -- scalar rules --------------------------------------------------------------------------


def test_floor_truncates_drift(spark):
    df = spark.createDataFrame([(T + 3,), (T + H - 1,), (T - 1,)], "t bigint")
    got = [r[0] for r in df.select(floor_time("t")).collect()]
    assert got == [T, T, T - H]


def test_taker_ratio_zero_denominators_and_rounding_tie(spark):
    df = spark.createDataFrame([(5.0, 5.0), (0.0, 0.0), (857.0, 57.0)], "volume double, taker_buy_base double")
    null_mode = [r[0] for r in df.select(fx.taker_ls_ratio()).collect()]
    assert null_mode == [None, None, 0.0712]
    ieee = [r[0] for r in df.select(fx.taker_ls_ratio("ieee")).collect()]
    assert ieee[0] == float("inf") and ieee[1] != ieee[1]


def test_symbol_list_is_split_trimmed_and_paired_with_seven_feeds(spark):
    runs = spark.createDataFrame([(1, " AAA, ,BBB,", None)], "batch_id bigint, symbols string, period string")
    plan = mk.run_series(runs).collect()
    assert len(plan) == 14
    assert {r.symbol for r in plan} == {"AAA", "BBB"}
    assert {r.period for r in plan if r.endpoint == "fundingRate"} == {None}
    assert {r.period for r in plan if r.endpoint != "fundingRate"} == {"1h"}


# -- fill ------------------------------------------------------------------------------------


def test_forward_fill_carries_across_buckets(spark):
    rows = [("A", i, v) for i, v in enumerate([None, 0.1, None, 0.0, None])] + [("B", i, None) for i in range(3)]
    df = spark.createDataFrame(rows, "symbol string, ts bigint, raw double")
    got = forward_fill(df, "raw", "filled", "ts", bucket_ms=2).orderBy("symbol", "ts").collect()
    assert [r.filled for r in got if r.symbol == "A"] == [None, 0.1, 0.1, 0.0, 0.0]
    assert [r.filled for r in got if r.symbol == "B"] == [None, None, None]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.floats(-1, 1, allow_nan=False)), min_size=1, max_size=40),
    bucket=st.integers(1, 7),
)
def test_bucketed_fill_equals_single_window(spark, values, bucket):
    rows = [("S" + str(i % 3), i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, ts bigint, raw double")
    a = {(r.symbol, r.ts): r.f for r in forward_fill(df, "raw", "f", "ts", bucket_ms=bucket).collect()}
    b = {(r.symbol, r.ts): r.f for r in forward_fill_plain(df, "raw", "f", "ts").collect()}
    assert a == b


# -- matrix ------------------------------------------------------------------------------------


def _tables(spark, hours, oi_hours, funding):
    """Seven tiny feeds for one symbol: candles at ``hours``, open interest only at ``oi_hours``."""

    def frame(spec, rows):
        return spark.createDataFrame(rows, spec.schema)

    k = [(T + h * H, 1.0, 2.0, 0.5, 1.5, 10.0, T + h * H + H - 1, 15.0, 3, 4.0, 6.0, "1h", "AAA") for h in hours]
    i = [(T + h * H, 1.0, 2.0, 0.5, 1.4, T + h * H + H - 1, "1h", "AAA") for h in hours]
    oi = [(T + h * H, 5.0, 7.5, None, "1h", "AAA") for h in oi_hours]
    r = [(T + h * H, 0.6, 1.5, 0.4, "1h", "AAA") for h in hours]
    f = [(T + h * H + 3, rate, None, "AAA") for h, rate in funding]
    return FeedTables({
        KLINES.table: frame(KLINES, k),
        INDEX_PRICE_KLINES.table: frame(INDEX_PRICE_KLINES, i),
        OPEN_INTEREST.table: frame(OPEN_INTEREST, oi),
        GLOBAL_LS_ACCOUNT_RATIO.table: frame(GLOBAL_LS_ACCOUNT_RATIO, r),
        TOP_LS_ACCOUNT_RATIO.table: frame(TOP_LS_ACCOUNT_RATIO, r),
        TOP_LS_POSITION_RATIO.table: frame(TOP_LS_POSITION_RATIO, r),
        FUNDING_RATE.table: frame(FUNDING_RATE, f),
    })


@pytest.mark.parametrize("method", ["aligned", "joins"])
def test_settlement_in_dropped_hour_is_lost_unless_asof(spark, method):
    hours = list(range(10))
    tables = _tables(spark, hours, [h for h in hours if h != 8], [(0, 0.1), (8, 0.2)])
    fill = {r.ts: r.funding_rate for r in matrix.feature_matrix(tables, method=method).collect()}
    assert T + 8 * H not in fill
    assert fill[T + 9 * H] == 0.1
    asof = {r.ts: r.funding_rate for r in matrix.feature_matrix(tables, funding="asof", method=method).collect()}
    assert asof[T + 9 * H] == 0.2


def test_bounded_matrix_carries_funding_from_before_the_window(spark):
    tables = _tables(spark, list(range(10)), list(range(10)), [(1, 0.3)])
    full = {r.ts: r.asDict() for r in matrix.feature_matrix(tables).collect()}
    part = {r.ts: r.asDict() for r in matrix.feature_matrix(tables, start_ms=T + 4 * H, end_ms=T + 7 * H).collect()}
    assert sorted(part) == [T + 4 * H, T + 5 * H, T + 6 * H]
    assert all(part[t] == full[t] for t in part)
    assert part[T + 4 * H]["funding_rate"] == 0.3


def test_subhour_rows_roll_up_to_one_row(spark):
    k = [(T + q * 900000, 1.0 + q, 3.0, 0.5, 1.5 + q, 1.0, T + q * 900000 + 899999, 1.0, 1, 0.5, 0.5, "15m", "AAA")
         for q in range(4)]
    df = spark.createDataFrame(k, KLINES.schema)
    out = sr.resample_to_hour(df, KLINES, "15m").collect()
    assert len(out) == 1
    row = out[0]
    assert (row.open, row.close, row.volume, row.num_trades, row.close_time) == (1.0, 4.5, 4.0, 4, T + H - 1)
    snaps = spark.createDataFrame([(T + q * 900000, 0.1 * q, 1.0, 0.5, "15m", "AAA") for q in range(4)],
                                  GLOBAL_LS_ACCOUNT_RATIO.schema)
    first = sr.resample_to_hour(snaps, GLOBAL_LS_ACCOUNT_RATIO, "15m").collect()
    assert len(first) == 1 and first[0].longaccount == 0.0


# -- pages -------------------------------------------------------------------------------------


def test_decode_keeps_missing_and_bad_values_null(spark):
    body = ('[{"fundingTime":1704067200003,"fundingRate":"0.0001","markPrice":""},'
            '{"fundingTime":1704096000001,"fundingRate":"x"}]')
    rows = pg.decode_feed(_pages(spark, [_page(1, "AAA", "fundingRate", None, body)]), FUNDING_RATE).orderBy("pos")
    got = [(r.fundingtime, r.fundingrate, r.markprice) for r in rows.collect()]
    assert got == [(1704067200003, 0.0001, None), (1704096000001, None, None)]


def test_screen_reports_first_bad_page_and_error_text(spark):
    pages = _pages(spark, [
        _page(1, "AAA", "klines", "1h", "[" + _candle(T) + "]", page_no=0),
        _page(2, "AAA", "klines", "1h", '{"code":-1003,"msg":"slow down"}', status=429, page_no=1),
        _page(3, "AAA", "klines", "1h", "<html>bad gateway</html>", status=502, page_no=2),
        _page(4, "BBB", "klines", "1h", '[[1704067200000,"1"', page_no=0),
        _page(5, "CCC", "klines", "1h", '{"code":-1100}', status=400, page_no=0),
        _page(6, "DDD", "klines", "1h", "[" + _candle(T) + "]", page_no=0),
    ])
    got = {r.symbol: r for r in pg.screen_pages(pages).collect()}
    assert (got["AAA"].failed, got["AAA"].bad_page_no, got["AAA"].status, got["AAA"].error) == (True, 1, 429, "slow down")
    assert got["AAA"].pages == 3
    assert (got["BBB"].failed, got["BBB"].error) == (True, "invalid body")
    assert got["CCC"].error == "no message"
    assert (got["DDD"].failed, got["DDD"].bad_page_no) == (False, None)
    reasons = {r.page_id: r.reason for r in pg.quarantine_pages(pages).collect()}
    assert reasons == {1: "voided", 2: "http_error", 3: "http_error", 4: "invalid_body", 5: "http_error"}


def test_failed_series_batch_yields_nothing_and_other_series_load(spark):
    pages = _pages(spark, [
        _page(1, "AAA", "klines", "1h", "[" + _candle(T) + "]", page_no=0),
        _page(2, "AAA", "klines", "1h", '{"msg":"busy"}', status=429, page_no=1),
        _page(3, "BBB", "klines", "1h", "[" + _candle(T) + "]", page_no=0),
        _page(4, "CCC", "klines", "1h", "[]", page_no=0),
    ])
    rows = ing.candidates(ing.parse_pages(pages), KLINES).collect()
    assert {r.symbol for r in rows} == {"BBB"}


def test_open_candles_are_dropped_and_close_at_fetch_time_is_kept(spark):
    now = T + 10 * H
    body = "[" + _candle(T + 9 * H, close_time=now) + "," + _candle(T + 10 * H, close_time=now + 1) + "]"
    pages = _pages(spark, [_page(1, "AAA", "klines", "1h", body, fetched_ms=now)])
    rows = ing.candidates(ing.parse_pages(pages), KLINES).collect()
    assert [r.open_time for r in rows] == [T + 9 * H]


def test_later_page_wins_a_repeated_time(spark):
    pages = _pages(spark, [
        _page(1, "AAA", "klines", "1h", "[" + _candle(T, close="1.0") + "]", page_no=0),
        _page(2, "AAA", "klines", "1h", "[" + _candle(T, close="2.0") + "]", page_no=1),
        _page(2, "AAA", "klines", "1h", "[" + _candle(T, close="2.0") + "]", page_no=1),
    ])
    rows = pg.decode_feed(pages, KLINES)
    kept = sr.keep_last(rows.select(*KLINES.columns, *sr.ARRIVAL), KLINES.key_cols).collect()
    assert [(r.close, r.page_id) for r in kept] == [(2.0, 2)]


def test_field_types_are_all_or_nothing(spark):
    body = ('[{"a":"1","b":"1.5","c":"1"},{"a":"2","b":"","c":"x"}]')
    pages = _pages(spark, [_page(1, "AAA", "openInterestHist", "1h", body)])
    got = {r.field: (r.inferred, r["values"]) for r in pg.infer_field_types(pages).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 1), "c": ("string", 2)}


# -- marks -------------------------------------------------------------------------------------


def _state(spark, rows):
    return spark.createDataFrame(rows, WATERMARKS_SCHEMA)


def test_resume_drops_the_row_at_the_mark_and_null_period_matches(spark):
    state = _state(spark, [
        ("AAA", "1h", "klines", T, 5, "x"),
        ("AAA", None, "fundingRate", T, 5, "x"),
        ("AAA", None, "fundingRate", T - H, 9, "x"),
        ("AAA", None, "fundingRate", T + H, 9, "x"),
    ])
    marks = mk.current_marks(state)
    got = {(r.endpoint): r.last_start_time for r in marks.collect()}
    assert got == {"klines": T, "fundingRate": T + H}
    rows = spark.createDataFrame(
        [("AAA", "klines", "1h", T), ("AAA", "klines", "1h", T + 1), ("AAA", "fundingRate", None, T + 2 * H)],
        "symbol string, endpoint string, period string, time bigint",
    )
    kept = mk.after_mark(mk.mark_of(rows, marks)).collect()
    assert sorted((r.endpoint, r.time) for r in kept) == [("fundingRate", T + 2 * H), ("klines", T + 1)]


def test_new_mark_is_the_greatest_time_and_never_moves_back(spark):
    loaded = spark.createDataFrame([("AAA", "klines", "1h", T + H)], "symbol string, endpoint string, period string, "
                                                                    "loaded_max bigint")
    marks = mk.current_marks(_state(spark, [
        ("AAA", "1h", "klines", T, 1, "x"),
        ("BBB", "1h", "klines", T + 5 * H, 1, "x"),
    ]))
    got = {r.symbol: (r.old_mark, r.new_mark, r.advanced) for r in mk.advance(loaded, marks).collect()}
    assert got == {"AAA": (T, T + H, True), "BBB": (T + 5 * H, T + 5 * H, False)}


def test_first_load_keeps_the_newest_500_derivative_times(spark):
    rows = spark.createDataFrame([("AAA", "openInterestHist", "1h", T + i * H) for i in range(501)],
                                 "symbol string, endpoint string, period string, time bigint")
    kept = mk.first_load_window(rows, OPEN_INTEREST)
    assert kept.count() == 500 and kept.agg(F.min("time")).first()[0] == T + H


def test_paging_manifest(spark):
    df = spark.createDataFrame([("AAA", "1h", T + i * H) for i in range(5)], "symbol string, period string, t bigint")
    got = sorted((r.page_no, r.rows, r.next_cursor) for r in sr.paginate(df, "t", ["symbol", "period"], 2).collect())
    assert got == [(0, 2, T + H + 1), (1, 2, T + 3 * H + 1), (2, 1, T + 4 * H + 1)]
    even = spark.createDataFrame([("AAA", "1h", T + i * H) for i in range(4)], "symbol string, period string, t bigint")
    last = max(sr.paginate(even, "t", ["symbol", "period"], 2).collect(), key=lambda r: r.page_no)
    assert (last.page_no, last.rows, last.next_cursor) == (2, 0, None)


def test_positions_span_buckets(spark):
    df = spark.createDataFrame([("AAA", "1h", t) for t in (50, 3, 7, 12, 1)], "symbol string, period string, t bigint")
    got = sorted((r.t, r.seq) for r in sr.positions(df, "t", ["symbol", "period"], bucket_ms=5).collect())
    assert got == [(1, 1), (3, 2), (7, 3), (12, 4), (50, 5)]


# -- store -------------------------------------------------------------------------------------


def test_upsert_new_row_wins_whole_and_repeat_changes_nothing(spark, scratch):
    store = FeedStore(spark, scratch)
    spec = FUNDING_RATE
    store.write(spark.createDataFrame([(T, 0.1, 1.0, "AAA"), (T + 8 * H, 0.2, 2.0, "AAA")], spec.schema), spec)
    new = spark.createDataFrame([(T + 8 * H, None, None, "AAA"), (T + 16 * H, 0.3, 3.0, "AAA")], spec.schema)
    for _ in range(2):
        store.upsert(spec, new)
        got = sorted(tuple(r) for r in store.scan(spec).collect())
        assert got == [(T, 0.1, 1.0, "AAA"), (T + 8 * H, None, None, "AAA"), (T + 16 * H, 0.3, 3.0, "AAA")]


def test_interrupted_publish_is_finished_by_recover(spark, scratch):
    store = FeedStore(spark, scratch)
    spec = FUNDING_RATE
    store.write(spark.createDataFrame([(T, 0.1, 1.0, "AAA")], spec.schema), spec)
    stage = f"{store.staging_path(spec)}/interrupted"
    store.write(spark.createDataFrame([(T, 0.5, 1.0, "AAA"), (T + H, 0.6, 1.0, "AAA")], spec.schema), spec, stage)
    assert store.pending_stages(spec)
    assert store.recover(spec) == 1
    assert sorted(r.fundingrate for r in store.scan(spec).collect()) == [0.5, 0.6]
    assert store.recover(spec) == 0


def test_load_twice_changes_nothing_and_marks_follow_data(spark, scratch):
    store = FeedStore(spark, scratch)
    pages = _pages(spark, [
        _page(1, "AAA", "klines", "1h", "[" + _candle(T + H) + "," + _candle(T) + "]"),
        _page(2, "AAA", "fundingRate", None, '[{"fundingTime":1704067200003,"fundingRate":"0.0001","markPrice":"1"}]'),
    ])
    for run in range(2):
        ing.ingest(spark, store, pages, f"{scratch}/work{run}", FEEDS)
        assert store.scan(KLINES).count() == 2
    marks = {r.endpoint: r.last_start_time for r in mk.current_marks(store.state()).collect()}
    assert marks == {"klines": T + H, "fundingRate": 1704067200003}
    assert store.state().count() == 2


def test_text_columns_coerce_all_or_nothing(spark):
    from perpflow.operators.coerce import coerce_columns

    df = spark.createDataFrame([("1", "1.5", "1"), ("2", "", "x")], "a string, b string, c string")
    out = coerce_columns(df, ["a", "b", "c"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "string"]
    assert [tuple(r) for r in out.collect()] == [(1, 1.5, "1"), (2, None, "x")]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 2), st.integers(0, 9)),
                     min_size=1, max_size=30))
def test_keep_last_takes_the_latest_arrival_whole(spark, rows):
    data = [("S", "1h", t, b, p, i, float(v), i) for i, (t, b, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "symbol string, period string, open_time bigint, batch_id bigint, "
                                     "page_no bigint, pos bigint, close double, page_id bigint")
    got = {r.open_time: (r.close, r.page_id) for r in sr.keep_last(df, ["symbol", "period", "open_time"]).collect()}
    want = {}
    for row in sorted(data, key=lambda r: (r[3], r[4], r[5], r[7])):
        want[row[2]] = (row[6], row[7])
    assert got == want


def test_gaps_span_bucket_edges(spark):
    df = spark.createDataFrame([("AAA", "1h", T + h * H) for h in (0, 1, 5, 6, 30)],
                               "symbol string, period string, open_time bigint")
    prev = sr.with_previous(df, "open_time", ["symbol", "period"], bucket_ms=2 * H).collect()
    got = sorted((r.open_time, r.prev_time) for r in prev)
    assert got == [(T, None), (T + H, T), (T + 5 * H, T + H), (T + 6 * H, T + 5 * H), (T + 30 * H, T + 6 * H)]


@pytest.mark.parametrize("cut_hours_before_end", [1, 100, 400])
def test_later_rows_never_change_earlier_matrix_rows(spark, cut_hours_before_end):
    from perpflow.sources.tables import read_feed_tables

    from .conftest import data_folder

    full_tables = read_feed_tables(spark, data_folder("sf0.001"))
    end = full_tables.klines.agg(F.max("open_time")).first()[0]
    cut = end - cut_hours_before_end * H
    early = full_tables.map(lambda spec, df: df.where(F.col(spec.time_col) < cut))
    full = {(r.symbol, r.ts): tuple(r) for r in matrix.feature_matrix(full_tables).where(F.col("ts") < cut).collect()}
    part = {(r.symbol, r.ts): tuple(r) for r in matrix.feature_matrix(early).where(F.col("ts") < cut).collect()}
    assert part == full


def test_daily_refresh_rerun_writes_nothing_and_keeps_the_matrix(spark, scratch):
    from perpflow.sources.tables import read_feed_tables, read_pages, read_watermark_rows

    from .conftest import data_folder

    folder = data_folder("sf0.001")
    store = FeedStore(spark, f"{scratch}/store")
    store.bootstrap(read_feed_tables(spark, folder))
    store.append_state(read_watermark_rows(spark, folder))
    pages = read_pages(spark, folder)

    def refreshed(run):
        ing.ingest(spark, store, pages, f"{scratch}/work{run}")
        stored = FeedTables({s.table: store.scan(s) for s in FEEDS})
        return sorted(tuple(r) for r in matrix.feature_matrix(stored).collect()), store.state().count()

    first, state_rows = refreshed(0)
    again, state_rows_again = refreshed(1)
    assert again == first and state_rows_again == state_rows


def test_repeated_upserts_into_a_null_period_series_keep_every_row(spark, scratch):
    store = FeedStore(spark, scratch)

    def candles(hours, close):
        rows = [(T + h * H, 1.0, 2.0, 0.5, close, 1.0, T + h * H + H - 1, 1.0, 1, 0.5, 0.5, None, "AAA") for h in hours]
        return spark.createDataFrame(rows, KLINES.schema)

    store.upsert(KLINES, candles([0, 1], 1.0))
    store.upsert(KLINES, candles([1, 2], 2.0))
    got = sorted((r.open_time, r.close, r.period) for r in store.scan(KLINES).collect())
    assert got == [(T, 1.0, None), (T + H, 2.0, None), (T + 2 * H, 2.0, None)]


def test_number_text_edge_cases_in_type_inference(spark):
    body = ('[{"a":"+3","b":"1e-5","c":"9223372036854775808","d":"-0.5","e":".5","f":"1.2.3"},'
            '{"a":"-4","b":"2","c":"1","d":"7","e":"5.","f":"1"}]')
    pages = _pages(spark, [_page(1, "AAA", "openInterestHist", "1h", body)])
    got = {r.field: r.inferred for r in pg.infer_field_types(pages).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "double", "d": "double", "e": "double", "f": "string"}
