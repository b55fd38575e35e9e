"""Text operators on small invented documents, odd rows included, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest

from perpflow.llm import encoding, licence_scan, line_dedup, mixing, passages, quality_rules, simhash, toxicity, winnowing

random.seed(7)
WORDS = [f"w{i}" for i in range(300)]
PASSAGE = " ".join(random.choices(WORDS, k=30))


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


ROWS = [(i, f"{prose(40)} {PASSAGE if i % 3 == 0 else ''}\nthe of and to", "en", f"s{i % 4}", 1, "clash") for i in range(12)]
ROWS += [(12, ROWS[0][1], "en", None, None, None), (13, None, None, "s1", 0, None), (14, "", "en", "s1", 0, None), (14, "", "en", "s1", 0, None)]
ROWS += [(None, "a lone text", None, None, None, None), (15, "Released under the MIT License.\n" + prose(3000), "en", "s2", 9, "x")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_passages_equal_brute_force(docs):
    seen, want = set(), {}
    for key, text in sorted({(r[0] if r[0] is not None else -1, r[1] or "") for r in ROWS}):
        words = text.split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[key] = " ".join(w for i, w in enumerate(words) if i not in gone)
    out = passages.drop_repeats(docs).collect()
    assert len(out) == len(ROWS)
    assert all(r["kept"] == want[-1 if r["doc_id"] is None else r["doc_id"]] for r in out)


def test_simhash_components_equal_brute_force(docs):
    out = simhash.near_duplicates(docs).collect()
    prints = {r["fp"] for r in out}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    for r in out:
        assert r["component_id"] == min((x["doc_id"] for x in out if x["fp"] in group[r["fp"]] and x["doc_id"] is not None), default=None)


def test_large_table_entries_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED", 1)
    distinct = spark.createDataFrame([(x,) for x in (0, 3, 15, 255, -1)], "fp long")
    linked = {(r["a"], r["b"]) for r in simhash.links(distinct).collect()}
    assert linked == {(0, 3), (3, 15)}


def test_winnowing_finds_shared_passages_and_successors(docs):
    assert set(winnowing.winnow("x" * 9 + PASSAGE).hashes) & set(winnowing.winnow(PASSAGE + "end").hashes)
    out = {r["doc_id"]: r for r in winnowing.fingerprint_stability(docs).collect()}
    changed = winnowing.edited(ROWS[3][1], ROWS[4][1])
    assert out[3]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
    assert out[0]["fingerprint"] == out[12]["fingerprint"] and out[13]["fingerprint"] == ""


def test_mix_meets_targets_within_its_bounds(docs):
    out = mixing.mix(docs).collect()
    assert len(out) == len(ROWS) and all(0 <= r["copies"] <= 3 for r in out)
    assert mixing.mixed(docs).columns == docs.columns


def test_quality_rules_count_repeats(spark):
    table = spark.createDataFrame([(1, "a b c d e x a b c d e\nq\nq"), (2, None)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in quality_rules.quality_report(table).collect()}
    assert (out[1]["n_words"], out[1]["n_repeat_words"], out[1]["n_dup_lines"]) == (13, 10, 1)
    assert out[2]["base_failed"] and not out[2]["kept"]


def test_stop_words_count_in_any_case_and_beside_punctuation(spark):
    table = spark.createDataFrame([(1, "The cat, «DE» (die), and: isn't theirs.")], "doc_id long, text string")
    assert quality_rules.quality_report(table).first()["n_stop_words"] == 4


def test_recurring_lines_stay_in_the_first_document(docs):
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert out[0] == ROWS[0][1] and "the of and to" not in out[1] and out[13] is None


def test_lines_that_differ_in_a_name_share_a_template(spark):
    names = ["Anna", "Tom", "Mia", "Ben", "Eva", "Jon", "Lea", "Max"]
    letters = str.maketrans("0123456789", "abcdefghij")  # numbers would match one another
    rows = [(i, f"{prose(9).translate(letters)}\nPosted by {name} in News\nIt was {prose(6).translate(letters)}") for i, name in enumerate(names)]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: text if i == 0 else "\n".join(text.split("\n")[::2]) for i, text in rows}


def test_licence_is_found(docs):
    assert [(r["doc_id"], r["licence"]) for r in licence_scan.scan(docs).collect()] == [(15, "MIT")]


def test_every_common_notice_line_is_found(spark):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    }
    table = spark.createDataFrame([(i, f"{prose(20)}\n{line}\n{prose(5)}") for i, line in enumerate(notices.values())], "doc_id long, text string")
    assert [r["licence"] for r in licence_scan.scan(table).orderBy("doc_id").collect()] == list(notices)


def test_chunked_encoding_equals_whole_encoding(docs, monkeypatch):
    whole = {(r["doc_id"], tuple(r["ids"])) for r in encoding.encode(docs, encoding.default_model()).collect()}
    monkeypatch.setattr(encoding, "CHUNK", 100)
    parts = encoding.encode(docs, encoding.default_model()).collect()
    assert len(parts) == len(ROWS) and {(r["doc_id"], tuple(r["ids"])) for r in parts} == whole and all(r["exact"] for r in parts)


def test_empty_table_gives_empty_results(docs):
    none = docs.limit(0)
    for operator in (passages.drop_repeats, simhash.near_duplicates, winnowing.fingerprint_stability, mixing.mix, line_dedup.drop_recurring_lines):
        assert operator(none).count() == 0


def test_many_insults_weigh_more_than_one_chance_resemblance(spark):
    # made-up insults, all beginning alike; every third clean text has one such word by chance
    insults = [f"grolbexin{end}" for end in ("an", "ou", "ti", "mes", "lor")]
    rows = [(i, f"{prose(30)} {' '.join(insults[i % 2:i % 2 + 4])}", 1) for i in range(40)]
    rows += [(i, f"{prose(30)} {insults[i % 5] if i % 3 == 0 else ''}", 0) for i in range(40, 160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "w1 w2 " + " ".join(insults[:4])), (2, "w1 w2 " + insults[0]), (3, "w1 w2")], "doc_id long, text string")
    out = {r["doc_id"]: r["score"] for r in toxicity.score(asked, model).collect()}
    assert out[1] >= 0.5 > out[2] and out[3] < 0.5
