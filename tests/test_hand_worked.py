"""Small tables worked out by hand: the feature matrix, funding joins, page bodies, and interrupted loads."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from pyspark.sql import DataFrame

from perpflow.feeds import FEEDS
from perpflow.operators import features as fx
from perpflow.plans import ingest, matrix
from perpflow.sources import pages as pg
from perpflow.sources.store import FeedStore
from perpflow.sources.tables import FeedTables
from perpflow.streaming import matrix as stream

HOUR = 3_600_000
FEED_BY_TABLE = {f.table: f for f in FEEDS}


def rows_of(spark, table, rows):
    """Rows of a stored feed; columns that a row does not name are 1, or the hourly period."""
    schema = FEED_BY_TABLE[table].schema
    fill = {"symbol": "A", "period": "1h"}
    return spark.createDataFrame(
        [tuple(row.get(f.name, fill.get(f.name, 1.0 if f.dataType.simpleString() == "double" else 1)) for f in schema) for row in rows], schema
    )


def candle(hour, **more):
    return {"open_time": hour * HOUR, "close_time": (hour + 1) * HOUR - 1, "close": 11.0, "volume": 10.0, "taker_buy_base": 6.0} | more


@pytest.fixture(scope="module")
def tables(spark):
    hours = range(4)
    snapshots = [{"timestamp": h * HOUR} for h in hours]
    feeds = {
        "klines": [candle(0), candle(1), candle(2, taker_buy_base=10.0), candle(3)],
        "index_price_klines": [candle(h, close=0.0 if h == 3 else 10.0) for h in hours],
        "funding_rate": [
            {"fundingtime": 2, "fundingrate": 0.1}, {"fundingtime": 900, "fundingrate": 0.2}, {"fundingtime": HOUR + 1, "fundingrate": 0.3},
        ],
        "open_interest": [s for s in snapshots if s["timestamp"] != HOUR],
        **{name: snapshots for name in ("global_ls_account_ratio", "top_ls_account_ratio", "top_ls_position_ratio")},
    }
    return FeedTables({name: rows_of(spark, name, rows) for name, rows in feeds.items()})


@pytest.mark.parametrize("method", ["joins", None])
def test_matrix_drops_hours_guards_ratios_and_carries_funding(tables, method):
    out = matrix.feature_matrix(tables, **({"method": method} if method else {})).orderBy("ts").collect()
    # hour 1 has no open interest, so its settlement is lost and 0.2 is carried on
    assert [r["ts"] // HOUR for r in out] == [0, 2, 3]
    assert [r["funding_rate"] for r in out] == [0.2, 0.2, 0.2]
    assert [r["taker_ls_ratio"] for r in out] == [1.5, None, 1.5]
    assert [r["basis_rate"] for r in out] == [pytest.approx(0.1), pytest.approx(0.1), None]


def test_latest_settlement_of_an_hour_is_joined_once(tables):
    out = fx.join_funding(tables.klines, tables.funding_rate).orderBy("ts").collect()
    assert [r[3] for r in out] == [0.2, 0.3, None, None]


PAGE = "page_id long, batch_id long, symbol string, endpoint string, period string, page_no int, status int, fetched_at timestamp, body string"


def page(spark, *bodies, endpoint="klines"):
    """Pages with bodies made up for the test."""
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, "A", endpoint, "1h", i, 200, at, b) for i, b in enumerate(bodies)], PAGE)


def test_text_after_the_array_makes_a_bad_page(spark):
    found = page(spark, "[[1]]", "[[1]] trailing", "[]", "", "[[1]").select(pg.is_good_page().alias("good")).collect()
    assert [r["good"] for r in found] == [True, False, True, False, False]


def test_odd_elements_and_numbers_become_null(spark):
    body = '[[1,"1.5d","NaN","2.5"],7,[2,"1e1","3","4"]]'
    out = pg.decode_feed(page(spark, body), FEED_BY_TABLE["klines"]).orderBy("pos").collect()
    assert [(r["open_time"], r["open"], r["high"], r["low"]) for r in out] == [(1, None, None, 2.5), (None, None, None, None), (2, 10.0, 3.0, 4.0)]


def test_load_without_pages_changes_nothing(spark, scratch):
    store = FeedStore(spark, f"{scratch}/store")
    store.write(rows_of(spark, "klines", [candle(0)]), FEED_BY_TABLE["klines"])
    ingest.ingest(spark, store, page(spark, "[]").limit(0), f"{scratch}/work")
    assert store.scan(FEED_BY_TABLE["klines"]).count() == 1 and store.state().count() == 0


def test_interrupted_publish_never_undoes_a_later_upsert(spark, scratch, monkeypatch):
    store, spec = FeedStore(spark, f"{scratch}/store"), FEED_BY_TABLE["klines"]
    store.write(rows_of(spark, "klines", [candle(0, close=0.1)]), spec)
    with monkeypatch.context() as stopped:
        stopped.setattr(FeedStore, "publish", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.upsert(spec, rows_of(spark, "klines", [candle(0, close=0.5)]))
    assert len(store.pending_stages(spec)) == 1
    store.upsert(spec, rows_of(spark, "klines", [candle(0, close=0.9), candle(1, close=0.7)]))
    store.recover(spec)
    assert [r["close"] for r in store.scan(spec).orderBy("open_time").collect()] == [0.9, 0.7]


def test_interrupted_matrix_publish_is_finished_before_the_batch_runs_again(spark, tables, scratch, monkeypatch):
    inputs, result = f"{scratch}/inputs", f"{scratch}/result"
    tagged = [matrix.tagged_schema_frame(matrix.tag_feed(tables[f.table], f)) for f in FEEDS]
    rows = functools.reduce(DataFrame.unionByName, tagged)
    first, second = rows.where(f"ts < {2 * HOUR}"), rows.where(f"ts >= {2 * HOUR}")
    stream.refresh_symbols(spark, inputs, result, first, 0)

    def stopped(spark, stage, path):
        """Leaves the partition without its first hour."""
        part = spark.read.parquet(stage).where("ts > 0")
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol", "year").parquet(path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(stream, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            stream.refresh_symbols(spark, inputs, result, second, 1)
    stream.refresh_symbols(spark, inputs, result, second, 1)
    out = stream.read_result(spark, result).orderBy("ts").collect()
    assert [(r["ts"] // HOUR, r["funding_rate"]) for r in out] == [(0, 0.2), (2, 0.2), (3, 0.2)]
