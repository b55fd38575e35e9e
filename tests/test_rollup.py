"""The kept roll-up equals one made afresh, and is rewritten only where a load stored candles."""

from __future__ import annotations

from pathlib import Path

import pytest

from perpflow import jobs
from perpflow.feeds import KLINES
from perpflow.plans import rollup
from perpflow.sources.partitioned import PartitionedTable
from perpflow.sources.store import FeedStore

from .compare import assert_same_rows, duck
from .conftest import data_folder

DAY, FIVE = 86_400_000, 300_000

# A roll-up made afresh from a table of candles.
FRESH = """
WITH lengths(name, ms) AS (VALUES ('5m', 300000), ('15m', 900000), ('1h', 3600000), ('4h', 14400000), ('1d', 86400000))
SELECT k.symbol, k.period AS source, l.name AS period, k.open_time // l.ms * l.ms AS open_time, k.open_time // l.ms * l.ms + l.ms - 1 AS close_time,
       count(*) AS candles, arg_min(open, k.open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, k.open_time) AS close, sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       sum(num_trades)::BIGINT AS num_trades, sum(taker_buy_base) AS taker_buy_base, sum(taker_buy_quote) AS taker_buy_quote
FROM klines k JOIN lengths s ON s.name = k.period JOIN lengths l ON l.ms > s.ms
GROUP BY k.symbol, k.period, l.name, l.ms, k.open_time // l.ms * l.ms
"""


def candles(spark, symbol, times, close, period="5m"):
    """Candles made up for the test."""
    value = {c: close for c in KLINES.value_cols} | {"num_trades": 1, "period": period, "symbol": symbol}
    rows = [value | {"open_time": t, "close_time": t + FIVE - 1} for t in times]
    return spark.createDataFrame([tuple(r[c] for c in KLINES.columns) for r in rows], KLINES.schema)


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_after_a_load_equals_a_fresh_one(spark, scratch, scale):
    if not Path(data_folder(scale)).is_dir():
        pytest.skip("no such tables")
    jobs.ingest_klines(spark, data_folder(scale)).toPandas().to_parquet(f"{scratch}/klines.parquet")
    assert_same_rows(jobs.rollup_levels(spark, data_folder(scale)), duck(scratch, FRESH))


@pytest.mark.parametrize("stopped", [False, True])
def test_only_touched_days_are_redone(spark, scratch, monkeypatch, stopped):
    store, path = FeedStore(spark, f"{scratch}/store"), f"{scratch}/rollup"
    times = [d * DAY + i * FIVE for d in (0, 1, 400) for i in range(20)]
    store.write(candles(spark, "AAA", times, 1.0).union(candles(spark, "BBB", times, 1.0)), KLINES)
    rollup.update_rollup(spark, store, path)
    before = files(path)
    assert rollup.update_rollup(spark, store, path).count() == 2 * 3 * (7 + 2 + 1 + 1) and files(path) == before

    late = candles(spark, "AAA", [DAY + 20 * FIVE], 9.0)
    store.upsert(KLINES, late)
    store.note_changes([(KLINES, late)])
    if stopped:
        with monkeypatch.context() as patched:
            patched.setattr(PartitionedTable, "_publish", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                rollup.update_rollup(spark, store, path)
    now = rollup.update_rollup(spark, store, path)
    assert sorted(now.collect()) == sorted(rollup.rolled_up(store.scan(KLINES)).collect())
    assert {(r.period, r.candles) for r in now.where("close = 9").collect()} == {("15m", 3), ("1h", 9), ("4h", 21), ("1d", 21)}
    kept = {p for p, at in files(path).items() if before.get(p) == at}
    assert len(kept) == 3 and not any("symbol=AAA/year=1970" in p for p in kept)
