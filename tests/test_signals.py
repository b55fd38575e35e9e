"""Feature signals and return correlations against plain calculations on small made-up histories."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from perpflow.feeds import HOUR_MS, KLINES
from perpflow.plans import signals


def test_feature_signal_equals_ranking_hour_by_hour(spark):
    rng = random.Random(3)
    odd = [None, math.nan, math.inf, 0.0]
    rows = [
        (s, t * HOUR_MS, rng.choice(odd) if rng.random() < 0.1 else rng.choice([1.0, 2.0, 3.0, 5.0]), rng.choice([*odd, 1.0, 2.0, 4.0]), rng.randrange(3))
        for s in "abcdefg" for t in range(40) if rng.random() < 0.9
    ]
    matrix = spark.createDataFrame(rows, "symbol string, ts long, close double, volume double, num_trades long")
    got = {(r.feature, r.horizon_hours): r for r in signals.feature_signal(matrix, ["volume", "num_trades"], (1, 8, 100)).collect()}

    def usable(v):
        return v is not None and math.isfinite(v)

    close = {(s, t): c for s, t, c, _, _ in rows}
    for (feature, column), horizon in itertools.product((("volume", 3), ("num_trades", 4)), (1, 8, 100)):
        found = []
        for hour in sorted({r[1] for r in rows}):
            pairs = [
                (r[column], close[r[0], hour + horizon * HOUR_MS] / r[2]) for r in rows
                if r[1] == hour and usable(r[column]) and usable(r[2]) and r[2] != 0 and usable(close.get((r[0], hour + horizon * HOUR_MS)))
            ]
            ranks = pd.DataFrame(pairs, columns=["x", "y"], dtype=float).rank()
            if len(ranks) and ranks.x.nunique() > 1 and ranks.y.nunique() > 1:
                found.append(np.corrcoef(ranks.x, ranks.y)[0, 1])
        row = got.pop((feature, horizon))
        assert row.hours == len(found)
        assert row.signal == (pytest.approx(np.mean(found), abs=1e-6) if found else None)
        assert row.spread == (pytest.approx(np.std(found, ddof=1), abs=1e-6) if len(found) > 1 else None)
    assert not got


@pytest.mark.parametrize("tile", [2, 256])
def test_correlations_do_not_depend_on_the_blocks(spark, tile):
    rng = random.Random(5)
    closes = {}
    for s in ["a", "B", "c", "D", "é", "flat", "short"]:
        for t in range(0, 2000, 7 if s == "short" else 1):
            if rng.random() < 0.95:
                closes[s, t * HOUR_MS + (5 if t > 1900 else 0)] = 2.5 if s == "flat" else rng.choice([None, math.nan, 0.0]) if rng.random() < 0.02 else rng.uniform(1, 3)
    value = dict.fromkeys(KLINES.value_cols, 1.0) | {"close_time": 0, "num_trades": 0, "period": "1h"}
    rows = [value | {"symbol": s, "open_time": t, "close": c} for (s, t), c in closes.items()]
    table = spark.createDataFrame([tuple(r[c] for c in KLINES.columns) for r in rows], KLINES.schema)
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in signals.return_correlations(table, tile).collect()}

    returns = {}
    for (s, t), c in closes.items():
        p = closes.get((s, t - HOUR_MS))
        if c is not None and p and math.isfinite(c) and math.isfinite(p):
            returns.setdefault(s, {})[t] = c / p
    want = {}
    for a, b in itertools.combinations(sorted(returns), 2):
        both = sorted(returns[a].keys() & returns[b].keys())
        x, y = [returns[a][t] for t in both], [returns[b][t] for t in both]
        if len(both) > 1:
            want[a, b] = (len(both), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6) if len(set(x)) > 1 and len(set(y)) > 1 else None)
    assert got == want
