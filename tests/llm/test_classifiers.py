"""The two classifiers: the string kernel by brute force, altered insults, and quality on held-out texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from perpflow.llm import quality_classifier, toxicity

WORDS = ["river", "table", "garden", "letter", "summer", "window", "a", "the", "of", "stone", "music", "paper", "light"]


def prose(draw, n):
    words = [draw.choice(WORDS) for _ in range(n)]
    return " ".join(w + draw.choice(["", "", "", ",", "."]) for w in words)


def test_kernel_equals_brute_force():
    """All pairs of equal subsequences, each weighed by the decay to the lengths that both span."""
    def slow(a, b):
        picks = [[(c, "".join(x[i] for i in c)) for c in combinations(range(len(x)), toxicity.ORDER)] for x in (a, b)]
        return sum(toxicity.DECAY ** (i[-1] - i[0] + j[-1] - j[0] + 2) for i, s in picks[0] for j, t in picks[1] if s == t)

    pairs = [("^idiot", "^idiot"), ("^idi.ot", "^idiot"), ("^abcabc", "^bcab"), ("^ab", "^ab"), ("aaaa", "aaaaa"), ("x", "^idiot")]
    left, right = (toxicity._codes([p[side] for p in pairs]) for side in (0, 1))
    assert toxicity.kernel(left, right) == pytest.approx([slow(a, b) for a, b in pairs], rel=1e-5)


def test_insults_are_found_with_characters_put_in(spark):
    draw = random.Random(2)
    insults = ["grolbexin", "zumpfkator", "quixwarble"]  # made up for the test
    rows = [(i, f"{prose(draw, 20)} {insults[i % 3]} {prose(draw, 5)}", 1) for i in range(60)]
    rows += [(i, prose(draw, 30), 0) for i in range(60, 240)] + [(240, None, 0), (None, "x", 1), (241, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    altered = [f(w) for w in insults for f in (str, lambda w: w[:4] + "." + w[4:], lambda w: w[:3] + "-" + w[3:5] + "." + w[5:], lambda w: w[:5] + "x" + w[5:], " ".join)]
    asked = [(i, f"the river {word} of stone") for i, word in enumerate(altered)] + [(100 + i, prose(draw, 40)) for i in range(20)] + [(200, None)]
    out = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert all(out[i] >= 0.5 for i in range(len(altered))), out
    assert all(s < 0.5 for i, s in out.items() if i >= 100)


def test_quality_is_learnt_from_trusted_and_unlabelled_texts(spark):
    draw = random.Random(4)

    def junk():
        return " ".join(draw.choice(["$$$", "buy", "buy", "###", "100%", "&&", "now"]) for _ in range(40))

    rows = [(i, junk() if i % 5 == 0 else prose(draw, draw.randrange(20, 80)), "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, x string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(700, None), (None, 1)], "doc_id long, quality int")
    out = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    right = np.mean([(out[i] >= 0.7) == (i % 5 > 0) for i in range(200, 600)])
    assert right > 0.95 and len(out) == 602 and all(0 <= s <= 1 for s in out.values())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (quality_classifier, toxicity):
        model = module.train(docs, none)
        assert [r["score"] for r in module.score(docs, model).collect()] == [0.5, 0.5]
        assert module.score(docs.limit(0), model).count() == 0
