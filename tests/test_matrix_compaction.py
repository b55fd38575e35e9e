"""Folding the streamed matrix's kept rows changes neither the rows nor the matrix."""

from __future__ import annotations

from pathlib import Path

import pytest

from perpflow import jobs
from perpflow.feeds import FEEDS
from perpflow.plans import matrix as mx
from perpflow.sources.store import FileSystem
from perpflow.sources.tables import read_feed_tables
from perpflow.streaming import matrix as stream

from .compare import assert_same_rows
from .conftest import data_folder


def test_matrix_stays_right_when_inputs_are_folded_midway(spark, scratch, monkeypatch):
    folder = data_folder("sf0.001")
    inputs, result = f"{scratch}/inputs", f"{scratch}/result"
    tables = read_feed_tables(spark, folder)
    for r in jobs._matrix_streamed(spark, folder, scratch):
        if r == 0:
            with monkeypatch.context() as patched:
                patched.setattr(FileSystem, "touch", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
                with pytest.raises(KeyboardInterrupt):
                    stream.compact_inputs(spark, inputs)  # stops before the new folder counts
        if r == 1:
            # the last micro-batch runs again after the rows were folded, as it does after a stop before its commit
            again = stream.read_inputs(spark, inputs).where("epoch = 1").drop("epoch")
            stream.compact_inputs(spark, inputs)
            stream.refresh_symbols(spark, inputs, result, again, 1)
    stream.compact_inputs(spark, inputs)
    base = stream.inputs_folder(spark, inputs)
    stream.compact_inputs(spark, inputs)
    assert stream.inputs_folder(spark, inputs) == base
    assert all(len(list(symbol.iterdir())) == 1 for symbol in Path(base.removeprefix("file:")).glob("symbol=*"))

    assert_same_rows(stream.read_result(spark, result), mx.feature_matrix(tables).toPandas())
    want = {}
    for spec in FEEDS:
        rows = tables[spec.table].where("period = '1h'") if spec.periodic else tables[spec.table]
        for row in rows.groupBy("symbol").count().collect():
            want[row.symbol] = want.get(row.symbol, 0) + row["count"]
    report = stream.kept_report(spark, inputs, result).collect()
    assert {r.symbol: r.input_rows for r in report} == want
    assert sum(r.matrix_rows for r in report) == stream.read_result(spark, result).count()
