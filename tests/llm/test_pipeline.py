"""The corpus pipeline on a small invented corpus, and the mix against its targets."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

from perpflow.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STOPS = ["the", "of", "and", "to", "in", "is"]


def prose(draw, n):
    return " ".join(draw.choice(STOPS) if i % 4 == 0 else "".join(draw.choices("abdeilmnorstu", k=draw.randrange(3, 9))) for i in range(n))


def test_every_stage_takes_effect(spark, scratch):
    draw = random.Random(6)
    good = [(i, prose(draw, 120) + "\nSubscribe to the letter of the day in town", "en", f"s{i % 2}", 1) for i in range(40)]
    # copies of the first document would differ from it, since only the first one keeps the recurring line
    copies = [(100 + i, good[i + 1][1], "en", "s1", 1) for i in range(5)]
    junk = [(200, "# $ % " * 50, "en", "s0", 1), (201, "short", "en", "s0", 1), (202, None, None, None, None), (203, "", "en", "s1", 0)]
    spark.createDataFrame(good + copies + junk, SCHEMA).write.parquet(f"{scratch}/documents.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], docs.schema)
        assert name == "encoding" or docs.columns == SCHEMA.replace(",", "").split()[::2]
    ids = {name: sorted(r["doc_id"] for r in rows) for name, rows in kept.items()}
    assert ids["quality_rules"] == [*range(40), *range(100, 105)]
    assert sum("Subscribe" in r["text"] for r in kept["line_dedup"]) == 1
    assert ids["near_duplicates"] == [*range(40)]
    assert max(Counter(ids["source_mix"]).values()) > 1 and ids["encoding"] == ids["source_mix"]

    result = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in result) == ids["encoding"]


def test_taken_words_come_near_each_target(spark):
    draw = random.Random(8)
    rows = [(i, prose(draw, draw.randrange(1, 60)), "en", draw.choice(["a", "b", "b", "c", None]), 1) for i in range(400)]
    out = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {i: s for i, _, _, s, _ in rows}
    taken, target, size = Counter(), {}, Counter()
    for r in out:
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
        target[source[r["doc_id"]]] = r["target"]
        size[source[r["doc_id"]]] += r["size"]
    assert set(taken) == {"a", "b", "c", None} and sum(target.values()) == pytest.approx(sum(size.values()))
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    level = {s: target[s] / weights[s] for s in target if target[s] < 3 * size[s] - 1e-6}
    assert max(level.values()) - min(level.values()) < 1e-6 * max(level.values())
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
