"""Tables of many symbols are opened, staged and folded without a task, a file or ever more memory for each."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from perpflow.feeds import FUNDING_RATE
from perpflow.plans import catalog, matrix
from perpflow.sources.partitioned import PartitionedTable
from perpflow.sources.store import FeedStore
from perpflow.streaming import matrix as stream

SYMBOLS = 70


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(h, 0.1, 1.0, f"S{s}") for s in range(SYMBOLS) for h in (0, 1)], FUNDING_RATE.schema)


def tasks_of(spark, action, over_stages=sum) -> int:
    """How many tasks Spark starts for an action, in all or, with ``max``, in its largest stage."""
    group, context = uuid.uuid4().hex, spark.sparkContext
    context.setJobGroup(group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    return over_stages(status.getStageInfo(s).numTasks for s in stages)


def test_opening_a_feed_takes_fewer_tasks_than_it_has_symbols(spark, scratch, rows):
    store = FeedStore(spark, scratch)
    store.write(rows, FUNDING_RATE)
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    assert 0 < tasks_of(spark, lambda: store.scan(FUNDING_RATE)) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(key) == before


def test_catalog_tables_are_opened_in_fewer_tasks_than_they_have_symbols(spark, scratch, rows):
    store, database = FeedStore(spark, scratch), f"many_{uuid.uuid4().hex[:12]}"
    store.write(rows, FUNDING_RATE)
    few = 4 * spark.sparkContext.defaultParallelism
    assert 0 < tasks_of(spark, lambda: catalog.publish_catalog(store, database), max) <= few
    assert 0 < tasks_of(spark, lambda: catalog.catalog_report(spark.newSession(), database), max) <= few


def test_staged_rows_are_not_split_by_symbol(spark, scratch, rows, monkeypatch):
    store, kept = FeedStore(spark, scratch), []
    monkeypatch.setattr(type(store.fs), "remove_own", lambda fs, path: kept.append(path))
    store.upsert(FUNDING_RATE, rows)
    assert len(kept) == 1 and not [p for p in Path(kept[0]).iterdir() if p.is_dir()]
    assert store.scan(FUNDING_RATE).count() == 2 * SYMBOLS


def test_staged_rollups_are_not_split_by_symbol(spark, scratch, rows, monkeypatch):
    table, kept = PartitionedTable(spark, f"{scratch}/table", FUNDING_RATE.schema, ["symbol"], ["fundingtime"]), []
    monkeypatch.setattr(type(table.fs), "remove_own", lambda fs, path: kept.append(path))
    table.replace(rows)
    assert len(kept) == 1 and not [p for p in Path(kept[0]).iterdir() if p.is_dir()]
    assert table.read().count() == 2 * SYMBOLS


def test_kept_rows_are_folded_in_shares_of_bounded_size(spark, scratch, rows, monkeypatch):
    tagged = matrix.tagged_schema_frame(matrix.tag_feed(rows, FUNDING_RATE)).withColumn("epoch", F.lit(0).cast("bigint"))
    tagged.write.partitionBy("symbol", "epoch").parquet(f"{scratch}/inputs")
    monkeypatch.setattr(stream, "FOLD_ROWS", 20)
    stream.compact_inputs(spark, f"{scratch}/inputs")
    folded = stream.inputs_folder(spark, f"{scratch}/inputs").removeprefix("file:")
    assert len({p.name.split("-")[1] for p in Path(folded).rglob("part-*.parquet")}) > 2
    assert stream.read_inputs(spark, f"{scratch}/inputs").count() == tagged.count()
