"""Finding licence notices and texts by their likeness to templates.

A passage is compared with a template by the Dice coefficient of their word
pairs: twice the shared pairs over all pairs. A coefficient bounds how far two
sizes can differ, so only templates of a fitting size are considered, and an
inverted index of the templates' pairs yields the shared ones.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.texts import read_documents

LEAST = 0.8

#: Notices and short licence texts by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
)


#: Words that tell little about a text.
COMMON = frozenset("a an and any are as at be by for in is it may not of on or that the this to under with work you".split())


def pairs(text: Column) -> Column:
    """The distinct pairs of successive words of a text, in lower case and without punctuation."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_distinct(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit("")))))


def telling_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every passage like one of the templates, given by their pairs, has at least one.

    Such a passage has ``size * least / (2 - least)`` of a template's pairs or
    more. Words are added until fewer pairs than that are left without one.
    """
    told: set[str] = set()
    for found in templates:
        words = sorted({w for pair in found for w in pair.split()}, key=lambda w: (w in COMMON, -len(w), w))
        needed = ceil(len(found) * least / (2 - least) - 1e-9)
        while sum(told.isdisjoint(pair.split()) for pair in found) >= needed:
            told.add(next(w for w in words if w not in told))
    return sorted(told)


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """(doc_id, licence, dice, passage) for every passage like a template, by its best coefficient per licence.

    Passages are the lines of a text, the blocks between its blank lines, and
    the whole text. Documents without a match, and NULL texts, have no rows.
    """
    known = docs.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, words string")
    known = known.select("template", "licence", pairs(F.col("words")).alias("pairs")).withColumn("size", F.size("pairs"))
    bigrams = [r["pairs"] for r in known.select("pairs").collect()]
    sizes = sorted(set(map(len, bigrams)))
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(telling_words(bigrams, least))})(?![\p{{L}}\p{{N}}])"
    text = F.regexp_replace("text", r"\r\n?", "\n")
    passages = docs.where(F.lower("text").rlike(telling)).select("doc_id", F.explode(F.array_distinct(F.concat(
        F.split(text, "\n"), F.split(text, r"\n[ \t]*\n"), F.array(text)
    ))).alias("passage")).where(r"passage rlike '[^\\s]'")
    # a passage of a size that no template allows is left out before its pairs are formed: words are one more than
    # pairs at most, and a pair takes up four characters or more
    passages = passages.where(F.length("passage") >= 2 * min(sizes) * least / (2 - least)).withColumn("pairs", pairs(F.col("passage"))).withColumn("n", F.size("pairs"))
    fits = [F.col("n").between(size * least / (2 - least), size * (2 - least) / least) for size in sizes]
    numbered = passages.where(reduce(Column.__or__, fits)).select("doc_id", "passage", "n", F.explode("pairs").alias("pair"))
    index = known.select("template", "licence", "size", F.explode("pairs").alias("pair"))
    near = F.col("n").between(F.col("size") * least / (2 - least), F.col("size") * (2 - least) / least)
    shared = numbered.join(F.broadcast(index), "pair").where(near).groupBy("doc_id", "passage", "template", "licence", "n", "size").agg(F.count("*").alias("shared"))
    matches = shared.withColumn("dice", 2 * F.col("shared") / (F.col("n") + F.col("size"))).where(F.col("dice") >= least)
    best = matches.groupBy("doc_id", "licence").agg(F.max(F.struct("dice", "passage")).alias("best"))
    return best.select("doc_id", "licence", "best.dice", "best.passage")


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the ``documents`` table."""
    return scan(read_documents(spark, folder))
