"""Collocations against brute force on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from perpflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def brute_force(rows, best, least):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {
            q[i:i + size] for q, b in frequent.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
            if 100 * b >= 80 * frequent[q[i:i + size]]
        }
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["Äh", "the", "of", "\x00", "it's", "A", "b", "Cé", "d", "e1", "f", "g", "x"]
    out = []
    for i in range(60):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(200))
        out.append((i, text + " New York City hall" * (i % 4), draw.choice(["en", "de", None]), "x", None))
    return [*out, (60, None, "en", None, None), (61, "", "fr", None, None), (61, "", "fr", None, None), out[0]]


@pytest.mark.parametrize("best", [5, 40, 2000])
def test_collocations_equal_brute_force(spark, rows, best):
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), best=best, least=8).collect()
    want = brute_force(rows, best, 8)
    assert sorted(tuple(r) for r in found) == want and len(want) >= 15


def test_texts_in_parts_and_crowded_filters_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 97)
    monkeypatch.setattr(phrases.Filter.__init__, "__defaults__", (6,))
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), best=30, least=8).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, 30, 8)


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
