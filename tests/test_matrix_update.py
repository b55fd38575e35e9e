"""A stored matrix after loads: equal to a fresh one, rewritten only where needed, and safe to stop."""

from __future__ import annotations

from pathlib import Path

import pytest

from perpflow.feeds import FEEDS, FUNDING_RATE, KLINES
from perpflow.plans import matrix, refresh
from perpflow.sources.store import FeedStore
from perpflow.sources.tables import FeedTables
from perpflow.streaming import matrix as stream

HOUR, YEAR = 3_600_000, 8784 * 3_600_000


def rows_of(spec, hours, symbol, **values):
    """Rows made up for the test: the hour's number in every value."""
    def value(name, hour):
        return values.get(name, float(hour % 100 + 1) if name != "num_trades" else hour)

    out = []
    for hour in hours:
        row = {c: value(c, hour) for c in spec.value_cols} | {spec.time_col: hour * HOUR, "symbol": symbol, "period": "1h"}
        row |= {"close_time": (hour + 1) * HOUR - 1} if spec.candle else {}
        out.append(tuple(row[c] for c in spec.columns))
    return out


@pytest.fixture
def store(spark, scratch):
    store = FeedStore(spark, f"{scratch}/store")
    for spec in FEEDS:
        hours = range(0, 40, 8) if spec is FUNDING_RATE else range(40)
        rows = rows_of(spec, hours, "AAA") + rows_of(spec, hours, "BBB") + rows_of(spec, [8784 + h for h in hours], "AAA")
        store.write(spark.createDataFrame(rows, spec.schema), spec)
    return store


def fresh(store):
    tables = FeedTables({s.table: store.scan(s) for s in FEEDS})
    return sorted(matrix.feature_matrix(tables).collect(), key=str)


def change(spark, store, spec, hours, **values):
    rows = spark.createDataFrame(rows_of(spec, hours, "AAA", **values), spec.schema)
    store.upsert(spec, rows)
    store.note_changes([(spec, rows)])


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_changes_spread_only_until_the_next_settlement(spark, scratch, store):
    path = f"{scratch}/matrix"
    refresh.write_matrix(matrix.feature_matrix(FeedTables({s.table: store.scan(s) for s in FEEDS})), path)
    before = files(path)
    change(spark, store, FUNDING_RATE, [16], fundingrate=0.5)
    change(spark, store, KLINES, [3, 40], close=3.5)
    found = refresh.update_matrix(spark, store, path, f"{scratch}/work").collect()
    assert sorted(stream.read_result(spark, path).collect(), key=str) == fresh(store)
    # hour 3 has a new close, hours 16 to 23 a new rate; hour 40 is in one feed only and joins nothing
    assert {(r.symbol, r.ts // HOUR, r.change) for r in found} == {("AAA", h, "changed") for h in (3, *range(16, 24))}
    kept = {p for p, at in files(path).items() if before.get(p) == at}
    assert len(kept) == 2 and all("symbol=BBB" in p or "year=1971" in p for p in kept)

    after = files(path)
    assert refresh.update_matrix(spark, store, path, f"{scratch}/again").count() == 0 and files(path) == after


@pytest.mark.parametrize("stopped_at", ["write_matrix", "publish"])
def test_stopped_update_is_made_up_for(spark, scratch, monkeypatch, store, stopped_at):
    path = f"{scratch}/matrix"
    refresh.write_matrix(matrix.feature_matrix(FeedTables({s.table: store.scan(s) for s in FEEDS})), path)
    change(spark, store, FUNDING_RATE, [0], fundingrate=None)
    with monkeypatch.context() as patched:
        patched.setattr(refresh, stopped_at, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh.update_matrix(spark, store, path, f"{scratch}/one")
    refresh.update_matrix(spark, store, path, f"{scratch}/two")
    assert sorted(stream.read_result(spark, path).collect(), key=str) == fresh(store)
    assert store.pending_changes() == []
