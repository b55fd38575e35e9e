"""Fetch reports on small made-up pages: missing pages, and the fetch that makes up for a failure."""

from __future__ import annotations

import datetime as dt

import pytest

from perpflow.plans import fetches
from perpflow.sources.tables import PAGES_SCHEMA

AT = dt.datetime(2024, 1, 1)


def funding(run, numbers, size=1000):
    """Pages of a funding fetch; each has full size but the one numbered 9."""
    def body(no):
        return "[" + ",".join(f'{{"fundingTime":{no * 1000 + i}}}' for i in range(3 if no == 9 else size)) + "]"

    return [(run * 100 + no, run, "AAA", "fundingRate", None, no, 200, AT, body(no)) for no in numbers]


def test_missing_pages_and_the_span_lost_with_them(spark):
    rows = funding(1, range(10)) + funding(2, [0, 1, 3, 6, 9]) + funding(3, [1, 2]) + funding(4, [9]) + funding(5, [0]) * 2
    rows += funding(6, [0]) + [(700, 6, "AAA", "fundingRate", None, 1, 500, AT, "")]
    got = {r.batch_id: tuple(r)[4:] for r in fetches.chain_audit(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()}
    assert got == {
        1: (10, 0, True, None, None),
        2: (5, 5, False, 2000, 8999),
        3: (2, 2, False, None, None),
        4: (1, 9, False, None, 8999),
        5: (1, 1, False, 1000, None),
    }


@pytest.mark.parametrize("endpoint, days, recovered", [("openInterestHist", 30, True), ("openInterestHist", 30.001, False), ("klines", 90, True)])
def test_a_later_fetch_recovers_a_failure_while_upstream_keeps_the_rows(spark, endpoint, days, recovered):
    def page(run, at, status=200, body="[]"):
        return run, run, "AAA", endpoint, None, 0, status, at, body

    later = AT + dt.timedelta(days=days)
    rows = [page(1, AT, 503), page(2, AT), page(5, later), page(4, later), page(3, later, 400), page(6, later + dt.timedelta(days=1))]
    got = fetches.retry_report(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert [(r.batch_id, r.failures, r.recovered, r.recovered_by) for r in got] == [(1, 1, recovered, 4 if recovered else None)]
    assert got[0].recovery_ms == (days * 86_400_000 if recovered else None)
