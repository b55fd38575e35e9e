"""Heuristic quality rules: a threshold table compiled into one projection.

Every measure of a text is a built-in Spark expression, so the filter is one
pass over the texts without shuffles or user functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.texts import SPACE, packed, read_documents, saved, unpacked, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Punctuation around a word.
OUTER = r"^\p{P}+|\p{P}+$"

#: Function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for as was with be by on are this or an at from not "
    "der die das und in den von zu mit sich des auf für ist im dem ein eine als auch es an "
    "le la les de des et en un une du que est pour dans qui par sur au avec "
    "el los las del y a por con no su para al lo una se"
).split()


class Rule(NamedTuple):
    """A text passes when the measure lies in [least, most]; an open side is None."""

    measure: str
    least: float | None
    most: float | None


#: The base limits: too few words, or too much text inside repeated five-word windows.
BASE_RULES = (Rule("n_words", 10, None), Rule("repeat_percent", None, 20))

#: The further limits. Ratios are shares of words, characters or lines.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.03, None),
    Rule("dup_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def passes(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """One boolean expression that holds when every rule does."""
    checks = [measures[r.measure] >= r.least for r in rules if r.least is not None]
    checks += [measures[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(Column.__and__, checks, F.lit(True))


def measured(rows: DataFrame, text: Column) -> DataFrame:
    """Add the column ``m``: a struct of the counts the rules use.

    Repeated windows are found by sorting the hashes of a text's windows, and
    only for texts in which some hash occurs twice.
    """
    kept = rows.columns
    rows = rows.withColumn("words", words_of(text)).withColumn(
        "lines", F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    n, lines = F.size("words"), F.size("lines")

    def matching(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda x: x.rlike(pattern))).cast("long")

    rows = rows.select(
        *kept,
        F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            (lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: F.regexp_replace(F.lower(w), OUTER, "").isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            lines.cast("long").alias("n_lines"),
            matching(r"^\s*[-*•]\s").alias("n_bullet_lines"),
            matching(r"(\.\.\.|…)\s*$").alias("n_ellipsis_lines"),
        ).alias("counts"),
        F.when(n >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
        )).alias("windows"),
    )
    rows = rows.select(*kept, "counts", F.when(
        F.size(F.array_intersect("windows", "windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).alias("sorted"))

    def twice(x: Column, k: Column) -> Column:
        """Whether a neighbour in hash order has the same hash."""
        return (F.get("sorted", k + 1)["h"] == x["h"]) | ((k > 0) & (F.get("sorted", F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))

    rows = rows.select(*kept, "counts", F.sort_array(F.transform(
        F.filter("sorted", lambda x, k: F.coalesce(twice(x, k), F.lit(False))), lambda x: x["i"]
    )).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return rows.select(*kept, F.struct("counts.*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).alias("m"))


def judged(rows: DataFrame, text: Column, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``m`` (the counts), ``base_failed`` and ``kept`` to every row.

    A NULL text counts as an empty one, which has too few words and fails.
    """
    rows = measured(rows, text)
    m = {f: F.col("m")[f] for f in rows.schema["m"].dataType.names}

    def ratio(part: str, whole: str) -> Column:
        return F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0)

    m |= {
        "repeat_percent": 100 * ratio("n_repeat_words", "n_words"),
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }
    base_ok = passes(base, m)
    return rows.withColumns({"base_failed": ~base_ok, "kept": base_ok & passes(rules, m)})


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether the base limits reject it, and whether it is kept.

    One row per input row, repeated and NULL ids included.
    """
    rows = judged(docs.select("doc_id", "text"), F.col("text"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = [name for name in rows.schema["m"].dataType.names if name not in first]
    return rows.select("doc_id", *[f"m.{name}" for name in first], "base_failed", "kept", *[f"m.{name}" for name in more])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, that every rule lets through.

    The verdicts are written first: Spark would otherwise move the filter
    below the projections and compute every measure again inside it.
    """
    return unpacked(saved(judged(packed(docs), F.col("row.text")).select("row", "kept"), "quality").where("kept"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report of the ``documents`` table."""
    return quality_report(read_documents(spark, folder))
