"""Loads that stop while a partition of a feed is being replaced lose no stored row."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest

from perpflow.feeds import KLINES
from perpflow.operators.marks import current_marks
from perpflow.plans import ingest
from perpflow.sources.store import FeedStore
from perpflow.sources.tables import PAGES_SCHEMA

HOUR = 3_600_000


def candles(spark, hours, close):
    rows = [(h * HOUR, 1.0, 2.0, 0.5, close, 1.0, (h + 1) * HOUR - 1, 1.0, 1, 0.5, 0.5, "1h", "AAA") for h in hours]
    return spark.createDataFrame(rows, KLINES.schema)


def pages(spark, batch, hours):
    """One page of candles, made up for the test."""
    body = ",".join(f'[{h * HOUR},"1","2","0.5","7","1",{(h + 1) * HOUR - 1},"1",1,"0.5","0.5","0"]' for h in hours)
    row = (batch, batch, "AAA", "klines", "1h", 0, 200, dt.datetime(2024, 1, 1), f"[{body}]")
    return spark.createDataFrame([row], PAGES_SCHEMA)


def stop_after_removing_the_old_partition(self, spec, stage):
    """What a stopped partition overwrite leaves: the old rows are gone and the new ones are not there yet."""
    for part in Path(self.path(spec)).rglob("year=*"):
        shutil.rmtree(part)
    raise KeyboardInterrupt


def closes(store):
    return [(r.open_time // HOUR, r.close) for r in store.scan(KLINES).orderBy("open_time").collect()]


def test_staged_copy_that_was_not_finished_is_ignored(spark, scratch):
    store = FeedStore(spark, scratch)
    store.write(candles(spark, [0, 1], 3.0), KLINES)
    candles(spark, [0], 9.0).write.partitionBy("period", "symbol").parquet(f"{store.staging_path(KLINES)}/partly")
    assert store.recover(KLINES) == 0 and closes(store) == [(0, 3.0), (1, 3.0)]


def test_rows_without_a_symbol_survive_an_upsert(spark, scratch):
    from pyspark.sql import functions as F

    store = FeedStore(spark, scratch)
    lost = candles(spark, [0, 1], 3.0).withColumn("symbol", F.lit(None).cast("string"))
    store.write(lost, KLINES)
    store.upsert(KLINES, lost.where(f"open_time = {HOUR}").withColumn("close", F.lit(5.0)))
    assert closes(store) == [(0, 3.0), (1, 5.0)]
