"""Dropping lines made from templates that recur across documents.

As a log parser does, lines are sorted into a tree of fixed depth: by their
number of words, then by their leading words. Numbers are variable fields and
match one another. Within a branch, a position at which documents spread over
many words is a variable field too, so "Posted by Anna in News" and "Posted by
Tom in News" have the same template. How lines are ordered plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.texts import packed, read_documents, saved, unpacked

#: A template recurs if so many documents have it.
DOCUMENTS = 6

#: Leading words that make up the upper levels of the tree.
DEPTH = 2

#: A position is variable if its documents spread over more words than this, as if they did so evenly.
SPREAD = 3

#: A template with variable words has so many fixed ones at least, and more fixed than variable ones.
FIXED = 3


def templates(docs: DataFrame) -> DataFrame:
    """(id, body, at, branch, leaf, words) for each line that is not blank: hashes of its branch and of all its words.

    ``words`` is NULL for lines too short to have a variable word.
    """
    lines = docs.select("id", "body", F.posexplode(F.split(F.regexp_replace("text", "[0-9]+", "0"), "\n", -1)).alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).where("line <> ''")
    words = lines.select("id", "body", "at", F.split("line", r"\s+").alias("words"))
    path = [F.size("words"), *[F.get("words", F.lit(i)) for i in range(DEPTH)]]
    return words.select(
        "id", "body", "at", F.xxhash64(*path).alias("branch"), F.xxhash64(*path, "words").alias("leaf"),
        F.when(F.size("words") > FIXED, F.col("words")).alias("words"),
    )


def generalised(found: DataFrame, documents: int) -> DataFrame:
    """(leaf, template): the leaves whose lines differ only in variable words from those of other leaves."""
    long = found.where("words is not null")
    counts = long.groupBy("branch", "leaf").agg(F.count_distinct("id").alias("n"))
    counts = saved(counts, "line-leaves")
    # a branch of one leaf has nothing to merge, and one of too few documents no template that recurs
    busy = counts.groupBy("branch").agg(F.sum("n").alias("all"), F.count("*").alias("leaves")).where((F.col("all") >= documents) & (F.col("leaves") > SPREAD))
    busy = saved(busy.select("branch"), "line-busy")  # its size is known then, and if small it is broadcast
    wanted = counts.join(busy, "branch")
    texts = long.join(busy, "branch").groupBy("leaf").agg(F.first("words").alias("words"))
    leaves = saved(wanted.join(texts, "leaf"), "line-branches")
    at = leaves.select("branch", "n", F.posexplode("words").alias("place", "word")).groupBy("branch", "place", "word").agg(F.sum("n").cast("double").alias("n"))
    even = F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))
    spread = at.groupBy("branch", "place").agg(even.alias("even"))
    variable = spread.groupBy("branch").agg(F.collect_set(F.when(F.col("even") > SPREAD, F.col("place"))).alias("variable"), F.count("*").alias("size"))
    fixed = F.col("size") - F.size("variable")
    variable = variable.where((F.size("variable") > 0) & (fixed >= FIXED) & (fixed > F.size("variable"))).select("branch", "variable")
    marked = F.transform("words", lambda word, i: F.when(~F.array_contains("variable", i), word))
    merged = leaves.join(variable, "branch").select("leaf", "n", F.xxhash64("branch", F.to_json(F.struct(marked.alias("w")))).alias("template"))
    recurs = merged.groupBy("template").agg(F.sum("n").alias("n"), F.count("*").alias("leaves")).where((F.col("n") >= documents) & (F.col("leaves") > 1))
    return merged.join(recurs.select("template"), "template").select("leaf", "template")


def recurring(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """(id, body, drop): the places of lines that a text shares with ``documents`` - 1 others or more, one of them before it."""
    found = saved(templates(docs), "line-templates")
    merged = saved(generalised(found, documents), "line-merged")
    found = found.select("id", "body", "at", "leaf").join(merged, "leaf", "left").withColumn("template", F.coalesce("template", "leaf"))
    common = found.groupBy("template").agg(F.count_distinct("id").alias("n"), F.min("id").alias("first")).where(F.col("n") >= documents)
    later = found.join(common.select("template", "first"), "template").where("id > first")
    return later.groupBy("id", "body").agg(F.sort_array(F.collect_set("at")).alias("drop"))


def _cleaned(docs: DataFrame, documents: int) -> DataFrame:
    """Rows (row, text) with the recurring lines gone from ``text``."""
    rows = packed(docs).select(
        "row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64("row.text").alias("body")
    )
    drops = recurring(rows.select("id", "body", F.col("row.text").alias("text")), documents)
    joined = rows.join(drops, ["id", "body"], "left").withColumn("lines", F.when(F.col("drop").isNotNull(), F.split("row.text", "\n", -1)))
    # what stays are the stretches between one dropped line and the next
    kept = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), "drop"), F.concat("drop", F.array(F.size("lines"))),
        lambda before, after: F.slice("lines", before + 2, after - before - 1),
    ))
    return joined.select("row", F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` without lines whose template recurs, ``n_chars`` brought up to date.

    The document with the smallest id keeps its lines. Every row stays, also
    one that loses all its lines; a NULL text stays NULL. Rows that repeat an
    id count as copies of one document, and so do rows without an id.
    """
    return unpacked(_cleaned(docs, documents), text=F.col("text"), n_chars=F.length("text"))


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without recurring lines, and how many characters each document lost."""
    rows = _cleaned(read_documents(spark, folder), DOCUMENTS)
    return rows.select("row.doc_id", "text", (F.length("row.text") - F.length("text")).alias("removed_chars"))
