"""Hard negatives against brute force on small invented vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from perpflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def brute_force(rows):
    known = {
        i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, _ in rows
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = []
    for anchor, (label, a) in known.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, (other, b) in known.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(window)]
    return sorted(out)


def test_negatives_equal_brute_force_over_many_tiles(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(i, [draw.choice([0.0, 0.25, 0.5, 0.37, -0.1]) for _ in range(7)], i % 3, "x") for i in range(150)]
    rows += [(150, None, 1, None), (155, [1.0, float("nan")], 1, None), (160, [None, 1.0], 1, None), (165, [0.5] * 7, None, None)]
    rows += [(170, [], 1, None), (175, [0.5, 0.5], 1, None), (180, [3.0e4] + [0.0] * 6, 2, None), (185, [float("inf")], 0, None)]
    want = brute_force(rows)
    for sizes in ((1024, 4096), (8, 30)):
        monkeypatch.setattr(hn, "ANCHORS", sizes[0])
        monkeypatch.setattr(hn, "CANDIDATES", sizes[1])
        found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
        assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 200


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, i / 10], i % 2, None) for i in range(10)]
    once, twice = (sorted(hn.hard_negatives(spark.createDataFrame(r, SCHEMA), F.col("vec_id") == 0).collect()) for r in (rows, rows + rows))
    assert once == twice


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 67, 133), (40, 64, 33), (3, 0, 2)])
@pytest.mark.parametrize("largest", [300, 2**29])
def test_strassen_is_exact(shape, largest):
    draw = np.random.default_rng(1)
    a = draw.integers(-largest, largest, shape[:2])
    b = draw.integers(-largest, largest, shape[1:])
    assert (hn.multiply(a, b) == a @ b).all()


def test_no_vectors_have_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
