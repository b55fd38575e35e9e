"""Catalog entries that later sessions read, and load state folded without losing a mark."""

from __future__ import annotations

import pytest

from perpflow import jobs
from perpflow.operators.marks import current_marks
from perpflow.sources import tables as src
from perpflow.sources.store import FeedStore

from .compare import assert_same_rows
from .conftest import data_folder


def test_new_session_finds_the_loaded_tables_and_the_same_matrix(spark, monkeypatch):
    folder, seen = data_folder("sf0.001"), {}
    report = jobs.catalog.catalog_report

    def look(session, database):
        seen["matrix"] = session.table(f"{database}.feature_matrix").toPandas()
        return report(session, database)

    monkeypatch.setattr(jobs.catalog, "catalog_report", look)
    found = jobs.publish_catalog(spark, folder).collect()
    assert {(r["name"], r["kind"]) for r in found} == {(s.table, "table") for s in jobs.FEEDS} | {("feature_matrix", "view")}
    assert_same_rows(jobs.refresh_features(spark, folder), seen["matrix"])


def test_state_is_the_same_before_during_and_after_compaction(spark, scratch, monkeypatch):
    rows = src.read_watermark_rows(spark, data_folder("odd"))
    store = FeedStore(spark, scratch)
    store.append_state(rows)
    marks = sorted(current_marks(rows).collect(), key=str)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(store.fs), "touch", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.compact_state()
    assert store.state().count() == rows.count() > len(marks)
    for _ in range(2):
        assert store.compact_state().count() == len(marks)
        assert sorted(current_marks(store.state()).collect(), key=str) == marks
    store.append_state(rows.limit(1).selectExpr("symbol", "period", "endpoint", "last_startTime + 1 last_startTime", "update_time + 99999999999 update_time", "update_time_UTC"))
    assert store.state().count() == len(marks) + 1 and sorted(current_marks(store.state()).collect(), key=str) != marks
