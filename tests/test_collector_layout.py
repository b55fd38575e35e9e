"""Reading feeds and marks kept in the single-file-per-series layout.

The files below are written here with made-up values.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from perpflow.feeds import FUNDING_RATE, KLINES, OPEN_INTEREST
from perpflow.plans.migration import import_series_files
from perpflow.sources.collector_layout import read_collector_marks, scan_collector_files, scan_series_files
from perpflow.sources.store import FeedStore

T = 1704067200000
H = 3600000


def _write(root, endpoint, symbol, period, table):
    d = os.path.join(root, f"endpoint={endpoint}", f"symbol={symbol}")
    os.makedirs(d, exist_ok=True)
    pq.write_table(table, os.path.join(d, f"{symbol}-{endpoint}-period={period}.parquet"))


def _candles(times, close):
    n = len(times)
    return pa.table({
        "open_time": times, "open": [1.0] * n, "high": [2.0] * n, "low": [0.5] * n, "close": [close] * n,
        "volume": [3.0] * n, "close_time": [t + H - 1 for t in times], "quote_volume": [4.0] * n,
        "num_trades": [5] * n, "taker_buy_base": [1.0] * n, "taker_buy_quote": [2.0] * n,
    })


def test_one_period_is_read_and_symbol_comes_from_the_path(spark, scratch):
    _write(scratch, "klines", "AAA", "1h", _candles([T, T + H], 10.0))
    _write(scratch, "klines", "AAA", "5m", _candles([T, T + 300000], 99.0))
    _write(scratch, "klines", "BBB", "1h", _candles([T], 20.0))
    got = sorted((r.symbol, r.period, r.open_time, r.close) for r in scan_collector_files(spark, scratch, KLINES, "1h").collect())
    assert got == [("AAA", "1h", T, 10.0), ("AAA", "1h", T + H, 10.0), ("BBB", "1h", T, 20.0)]
    assert scan_collector_files(spark, scratch, KLINES, "4h").count() == 0


def test_upstream_column_names_map_to_stored_columns(spark, scratch):
    funding = pa.table({"symbol": ["AAA"], "fundingTime": [T + 3], "fundingRate": [0.0001], "markPrice": [100.5]})
    _write(scratch, "fundingRate", "AAA", "None", funding)
    rows = scan_collector_files(spark, scratch, FUNDING_RATE, None).collect()
    assert [(r.fundingtime, r.fundingrate, r.markprice, r.symbol) for r in rows] == [(T + 3, 0.0001, 100.5, "AAA")]


def test_marks_are_read_with_null_funding_period(spark, scratch):
    d = os.path.join(scratch, "_watermark")
    os.makedirs(d)
    docs = [
        {"symbol": "AAA", "period": "1h", "endpoint": "klines", "last_startTime": T, "update_time": 1,
         "update_time_UTC": "2024-01-01T00:00:00+00:00"},
        {"symbol": "AAA", "period": "None", "endpoint": "fundingRate", "last_startTime": T + 3, "update_time": 1,
         "update_time_UTC": "2024-01-01T00:00:00+00:00"},
    ]
    for doc in docs:
        with open(os.path.join(d, f"{doc['symbol']}-{doc['endpoint']}-period={doc['period']}.json"), "w") as fh:
            json.dump(doc, fh)
    got = {r.endpoint: (r.period, r.last_startTime) for r in read_collector_marks(spark, scratch).collect()}
    assert got == {"klines": ("1h", T), "fundingRate": (None, T + 3)}


def test_migration_into_the_store_keeps_every_row(spark, scratch):
    from perpflow.feeds import KLINES
    from perpflow.operators import marks as mk
    from perpflow.sources.collector_layout import collector_tables
    from perpflow.sources.store import FeedStore

    src = os.path.join(scratch, "old")
    _write(src, "klines", "AAA", "1h", _candles([T, T + H, T + 2 * H], 10.0))
    _write(src, "klines", "BBB", "1h", _candles([T], 20.0))
    d = os.path.join(src, "_watermark")
    os.makedirs(d)
    with open(os.path.join(d, "AAA-klines-period=1h.json"), "w") as fh:
        json.dump({"symbol": "AAA", "period": "1h", "endpoint": "klines", "last_startTime": T + 2 * H,
                   "update_time": 1, "update_time_UTC": "2024-01-01T00:00:00+00:00"}, fh)
    store = FeedStore(spark, os.path.join(scratch, "store"))
    tables = collector_tables(spark, src, "1h")
    store.bootstrap(tables, (KLINES,))
    store.append_state(read_collector_marks(spark, src))
    got = sorted((r.symbol, r.open_time) for r in store.scan(KLINES).collect())
    assert got == [("AAA", T), ("AAA", T + H), ("AAA", T + 2 * H), ("BBB", T)]
    marks = {(r.symbol, r.endpoint): r.last_start_time for r in mk.current_marks(store.state()).collect()}
    assert marks == {("AAA", "klines"): T + 2 * H}


def test_files_with_differing_columns_and_types_are_read_alike(spark, scratch):
    whole = pa.table({"symbol": ["AAA"] * 2, "timestamp": [T, T + H], "sumOpenInterest": [5, 6], "sumOpenInterestValue": ["7.5", ""]})
    parts = pa.table({"symbol": ["BBB"], "timestamp": [T], "sumOpenInterest": [5.5], "CMCCirculatingSupply": [9]})
    _write(scratch, "openInterestHist", "AAA", "1h", whole)
    _write(scratch, "openInterestHist", "BBB", "5m", parts)
    _write(scratch, "openInterestHist", "001", "1h", parts.slice(0, 0))
    rows = scan_series_files(spark, scratch, OPEN_INTEREST)
    assert rows.schema == OPEN_INTEREST.schema
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(T, 5.0, 7.5, None, "1h", "AAA"), (T, 5.5, None, 9.0, "5m", "BBB"), (T + H, 6.0, None, None, "1h", "AAA")]


def test_import_reports_rows_and_marks_of_every_series(spark, scratch):
    _write(scratch, "klines", "AAA", "1h", _candles([T, T + H], 10.5))
    marks = os.path.join(scratch, "_watermark")
    os.makedirs(marks)
    with open(os.path.join(marks, "BBB-fundingRate-period=None.json"), "w") as out:
        json.dump({"symbol": "BBB", "period": None, "endpoint": "fundingRate", "last_startTime": 9, "update_time": 1,
                   "update_time_UTC": "x"}, out)
    store = FeedStore(spark, f"{scratch}/store")
    for _ in range(2):
        got = {tuple(r) for r in import_series_files(spark, scratch, store).collect()}
        assert got == {("AAA", "klines", "1h", 2, T, T + H, 21.0, None), ("BBB", "fundingRate", None, 0, None, None, None, 9)}
