"""Physical plans: no Python UDFs, no unpartitioned windows, filters reach the scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from perpflow import jobs
from perpflow.operators.marks import current_marks
from perpflow.sources.tables import read_pages, read_watermark_rows

from .conftest import data_folder

# Jobs that only read, so their plans can be inspected without running them.
READ_ONLY = [
    "feature_matrix", "feature_matrix_joins", "feature_matrix_asof", "feature_matrix_bounded",
    "feature_matrix_from_subhour", "latest_features", "select_features", "taker_ls_ratio", "basis_rate",
    "join_index_price", "join_funding", "forward_fill_funding", "floor_to_hour", "feature_join_loss",
    "funding_settlements_lost", "decode_klines", "decode_funding_rate", "screen_pages", "coerce_numeric",
    "dedup_keep_last", "closed_bars", "append_batches", "read_watermarks", "after_watermark",
    "backfill_window", "advance_watermarks", "plan_ingest", "run_summary", "series_freshness",
    "watermark_audit", "paginate", "cap_per_series", "resample_klines", "resample_derivatives",
    "feed_coverage", "series_gaps", "conflicting_redeliveries", "late_batches", "funding_drift", "matrix_quality",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_and_every_window_partitioned(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, line
        if "WindowGroupLimit [" in line:
            assert "WindowGroupLimit [], " not in line, line


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_symbol_filter_reaches_every_matrix_scan(spark):
    df = jobs.feature_matrix(spark, data_folder("sf0.001")).where(F.col("symbol") == "QZXUSDT")
    scans = _scans(_plan(df))
    assert scans and all("EqualTo(symbol,QZXUSDT)" in s for s in scans), scans


def test_bounded_matrix_pushes_time_bounds_to_its_window_scans(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.feature_matrix_bounded(spark, data_folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    bounded = [p for p in pushed if "LessThan(" in p and "GreaterThanOrEqual(" in p]
    assert len(bounded) >= 7, pushed


def test_matrix_reads_only_the_columns_it_uses(spark):
    plan = _plan(jobs.feature_matrix(spark, data_folder("sf0.001")))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "quote_volume" not in schema and "markprice" not in schema and "cmccirculatingsupply" not in schema


def test_results_do_not_depend_on_shuffle_partitions(spark):
    folder = data_folder("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.feature_matrix(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in jobs.feature_matrix(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name", ["after_watermark", "advance_watermarks", "run_summary", "backfill_window"])
def test_page_bodies_are_read_once_for_all_feeds(spark, name):
    scans = [s for s in _scans(_plan(getattr(jobs, name)(spark, data_folder("sf0.001")))) if "body" in s]
    assert len(scans) <= (2 if name == "backfill_window" else 1), scans


def _reads_above_elements(df) -> list[str]:
    """Steps that read bodies after a page's elements have become rows, so once per element and not per page."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    exploded = max(i for i, line in enumerate(plan) if "Generate posexplode" in line)
    return [line for line in plan[:exploded] if "body#" in line]


def test_run_summary_reads_each_body_once_per_page(spark):
    assert not _reads_above_elements(jobs.run_summary(spark, data_folder("sf0.001")))


def test_new_marks_read_each_body_once_per_page(spark):
    pages, state = (read(spark, data_folder("sf0.001")) for read in (read_pages, read_watermark_rows))
    assert not _reads_above_elements(jobs._loadable_max(pages, current_marks(state)))


def test_advance_watermarks_reads_each_body_once_per_page(spark):
    assert not _reads_above_elements(jobs.advance_watermarks(spark, data_folder("sf0.001")))


def test_join_chain_sends_no_feed_to_every_executor(spark):
    plan = _plan(jobs.feature_matrix_joins(spark, data_folder("sf0.001")))
    by_hour = [line for line in plan.splitlines() if re.search(r"Join \[symbol#\d+, ts#", line)]
    assert len(by_hour) >= 6 and all("SortMergeJoin" in line for line in by_hour), by_hour
