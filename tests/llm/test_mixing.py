"""Entropy balancing: targets are met, rates solve the stated problem, and bounds hold."""

from __future__ import annotations

import math
import random

import pytest

from perpflow.llm import mixing


@pytest.fixture(scope="module")
def mixed_rows(spark):
    """Texts made up for the test: five sources of very different sizes, one without a name, some texts empty."""
    rng = random.Random(11)
    rows = []
    for source, count in (("a", 900), ("b", 300), ("c", 500), ("d", 20), (None, 200)):
        for _ in range(count):
            rows.append((len(rows), "w " * rng.choice([0, 3, 20, 50, 51, 80, rng.randrange(400)]), source))
    rows.append((len(rows), "w " * 30_000, "a"))
    rows.append((len(rows), None, "b"))
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_taken_words_come_near_the_targets(mixed_rows):
    out = mixing.mix(mixed_rows).join(mixed_rows.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in out)
    assert len(out) == mixed_rows.count() and all(0 <= r["copies"] <= 3 for r in out)
    targets = {}
    for source in ("a", "b", "c", "d", None):
        mine = [r for r in out if r["source"] == source]
        targets[source] = mine[0]["target"]
        assert mine[0]["source_size"] == sum(r["size"] for r in mine)
        assert sum(r["copies"] * r["size"] for r in mine) == pytest.approx(targets[source], rel=0.01)
    assert sum(targets.values()) == pytest.approx(total)
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, mixing.mix(mixed_rows.repartition(3)).join(mixed_rows.select("doc_id", "source"), "doc_id").collect()), key=str)


def test_rates_are_tilted_by_size_until_the_target_is_met(spark):
    sizes = {"less": {1: 40, 10: 30, 1000: 2}, "more": {1: 40, 10: 30, 1000: 2}, "all": {5: 3, 7: 1}, "same": {4: 2}}
    want = {"less": 400.0, "more": 5000.0, "all": 66.0, "same": 8.0}
    histogram = spark.createDataFrame([(s, size, n) for s, of in sizes.items() for size, n in of.items()], "source string, size long, docs long")
    sources = spark.createDataFrame([(s, sum(k * n for k, n in of.items()), want[s]) for s, of in sizes.items()], "source string, tokens long, target double")
    found = mixing.tilts(histogram, sources, 3).collect()
    for row in found:
        reached = sum(n * size * min(3.0, math.exp(row["dual"] * size)) for size, n in sizes[row["source"]].items())
        assert reached == pytest.approx(row["target"], rel=1e-5)
    assert {r["source"] for r in found if r["dual"] < 0} == {"less"}
