"""Collocations: the phrases of each language whose words occur together far more than apart.

A phrase of ``a`` occurrences is cut in two parts of ``l`` and ``r``
occurrences. Its score, ``SCALE * a / (l + r)`` rounded down, is that of its
lowest-scoring cut, and the best phrases of each language are wanted.

Phrases grow word by word, best first. What continues a phrase occurs no more
often than the phrase itself, while its first word stays as frequent as it is,
so a phrase's own count bounds the score of everything that begins with it. The
same holds from the right for what ends with it. All frequent pairs of words
are counted; longer phrases are only counted where such a bound reaches the
language's *floor*. The floor begins at the score of a good many of the best
pairs and is lowered until enough phrases at or above it survive. Whatever was
not counted then lies below the last phrase that is returned, ties included.

Counting passes read whole texts. They find the phrases worth counting in
filters of fixed size, which may let further phrases through but never hold
one back, so results do not depend on the filters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.llm.texts import read_documents, saved

#: Phrases of 2 to this many words.
LONGEST = 4
#: Occurrences that a phrase needs.
LEAST = 30
#: Phrases returned for each language.
BEST = 2000
#: Score of a phrase whose parts never occur without each other, times two.
SCALE = 2_000_000
#: A phrase gives way to a longer one that has this share of its occurrences, in percent.
COVERED = 80

#: Size of a filter of phrases, in bits, whatever the corpus.
FILTER_BITS = 24
#: Bytes of text that are counted together.
BLOCK = 8 << 20

_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_BETWEEN = re.compile(rb"[ \t.,;:!?\n-\r]")
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def tokens(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a dot wherever a piece ends."""
    return text.translate(_BREAKS).lower().replace(b".", b" . ").split()


def blocks(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``BLOCK`` bytes that end where a word does."""
    start = 0
    while (cut := _BETWEEN.search(text, start + BLOCK)) is not None:
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """A hash for every phrase, given the hashes of its first words, of its second words, and so on."""
    mixed = sum(w * weight for w, weight in zip(words, _WEIGHTS))
    return mixed ^ (mixed >> np.uint64(29))


def hash_of(lang: str, phrase: str) -> int:
    """The hash of one phrase of a language, as a signed number."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    words = [np.array([xxhash.xxh64_intdigest(w.encode(), seed)], np.uint64) for w in phrase.split(" ")]
    return int(phrase_hashes(words).view(np.int64)[0])


class Filter:
    """A fixed number of bits in which the phrases of a table have left their marks."""

    def __init__(self, phrases: DataFrame, bits: int = FILTER_BITS):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = [hash_of(x, p) for x, p in zip(b.column("lang").to_pylist(), b.column("phrase").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["hash"])

        place = F.col("hash").bitwiseAND((1 << bits) - 1)
        marks = phrases.select("lang", "phrase").mapInArrow(run, "hash long").groupBy(F.shiftright(place, 5).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(hash & 31 as int))")).alias("bits")
        ).toArrow()
        self.mask = np.uint64((1 << bits) - 1)
        self.words = np.zeros(1 << (bits - 5), np.uint32)
        self.words[marks["at"].to_numpy()] = marks["bits"].to_numpy().astype(np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.mask
        return (self.words[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _grouped(columns: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each different combination, and how often it occurs; values are below ``size``."""
    key, width = columns[0].astype(np.int64), size
    for column in columns[1:]:
        if width > (1 << 62) // size:
            values, key = np.unique(key, return_inverse=True)
            width = len(values)
        key, width = key * size + column, width * size
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def count_block(lang: str, words: list[bytes], length: int, wanted) -> tuple[list[str], np.ndarray]:
    """The phrases of ``length`` words that ``wanted`` asks for, and how often each occurs.

    ``wanted`` gets the hashes of all phrases' first and last ``length - 1``
    words and tells which phrases to count; None counts all.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names, ids = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    inside = ids != (names.index(b".") if b"." in names else -1)
    starts = max(0, len(ids) - length + 1)
    whole = reduce(np.logical_and, [inside[i:i + starts] for i in range(length)])
    at = np.flatnonzero(whole)
    if wanted is not None and len(at):
        seed = xxhash.xxh64_intdigest(lang.encode())
        hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in names], np.uint64)[ids]
        columns = [hashes[at + i] for i in range(length)]
        at = at[wanted(phrase_hashes(columns[:-1]), phrase_hashes(columns[1:]))]
    if not len(at):
        return [], np.empty(0, np.int64)
    first, counts = _grouped([ids[at + i] for i in range(length)], len(names))
    found = [ids[at[first] + i].tolist() for i in range(length)]
    return [b" ".join([names[i] for i in row]).decode("utf-8", "replace") for row in zip(*found)], counts


def count_phrases(texts: DataFrame, length: int, wanted=None, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n) of all phrases of ``length`` words that occur ``least`` times or more, among those wanted."""

    def counted(lang: str, words: list[bytes]) -> pa.RecordBatch:
        phrases, counts = count_block(lang, words, length, wanted)
        columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                if len(text) > BLOCK:
                    before: list[bytes] = []
                    for part in blocks(text):
                        words = before + tokens(part)
                        yield counted(lang, words)
                        before = words[len(words) - length + 1:] if length > 1 else []
                    continue
                waiting[lang].append(text)
                size += len(text)
                if size > BLOCK:
                    for key in list(waiting):
                        yield counted(key, tokens(b".".join(waiting.pop(key))))
                    size = 0
        for key in list(waiting):
            yield counted(key, tokens(b".".join(waiting.pop(key))))

    rows = texts.mapInArrow(run, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _words(phrase: str, count: Column | int) -> Column:
    """The first words of a phrase, or its last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count if isinstance(count, Column) else F.lit(count))


def _score(a: Column, apart: Column) -> Column:
    """``SCALE * a / apart`` rounded down, exactly, although the product may pass 64 bits."""
    return F.call_function("div", a.cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(7,0)"), apart.cast("decimal(20,0)"))


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with l, r and score of their lowest-scoring cut; those with a part that is not known are left out."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "n", F.size(words).alias("size"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _words("phrase", F.col("cut"))).withColumn("right", _words("phrase", F.col("cut") - F.col("size")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", _score(F.col("n"), F.col("l") + F.col("r")))
    lowest = cuts.groupBy("lang", "phrase", "n", "size").agg(F.count("*").alias("cuts"), F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.where("cuts = size - 1").select("lang", "phrase", "n", "low.l", "low.r", "low.score")


def reaching(phrases: DataFrame, words: DataFrame, floors: DataFrame, last: bool) -> DataFrame:
    """Phrases that something of the floor's score may begin with (or end with, if ``last``)."""
    outer = words.select("lang", F.col("phrase").alias("outer"), F.col("n").alias("apart"))
    bound = _score(F.col("n"), F.col("apart") + F.col("n"))
    return phrases.withColumn("outer", _words("phrase", -1 if last else 1)).join(outer, ["lang", "outer"]).join(floors, "lang").where(bound >= F.col("floor")).select("lang", "phrase", "n")


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``best`` phrases; n counts its words.

    A NULL lang counts as ``und``, a NULL text as empty. Equal scores rank by
    occurrences, then by the phrase. Repeated rows count as often as they
    occur. Languages without a frequent phrase have no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    all_words = saved(count_phrases(texts, 1, least=1), "words")
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("words"))
    words = saved(all_words.where(F.col("n") >= least), "frequent-words")
    frequent = Filter(words)
    pairs = saved(count_phrases(texts, 2, lambda first, last: frequent(first) & frequent(last), least), "word-pairs")
    known = words.union(pairs)
    scored_pairs = saved(scored(pairs, known), "scored-pairs")

    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    settled, reach, open_langs = [], 2 * best, scored_pairs.select("lang").distinct()
    while True:
        # the floor of a language with fewer pairs than that is 0, which lets every phrase pass
        top = scored_pairs.join(open_langs, "lang", "left_semi").withColumn("place", place).where(F.col("place") <= reach)
        floors = saved(top.groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("floor")), "floors")
        found = saved(survivors(texts, words, pairs, scored_pairs, floors, least), "phrases")
        state = found.groupBy("lang").agg(F.count("*").alias("found")).join(floors, "lang", "right")
        done = saved(state.select("lang", ((F.col("floor") == 0) | (F.coalesce("found", F.lit(0)) >= best)).alias("done")), "settled")
        settled.append(found.join(done.where("done"), "lang", "left_semi"))
        open_langs = done.where("not done").select("lang")
        if open_langs.isEmpty():
            break
        reach *= 4
    ranked = reduce(DataFrame.union, settled).withColumn("rank", place).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")


def survivors(texts: DataFrame, words: DataFrame, pairs: DataFrame, scored_pairs: DataFrame, floors: DataFrame, least: int) -> DataFrame:
    """All phrases that score their language's floor or more and do not give way to a longer one."""
    counted, good = pairs, scored_pairs.join(floors, "lang").where("score >= floor").drop("floor")
    known, kept = words.union(pairs), []
    for length in range(3, LONGEST + 1):
        begins, ends = Filter(reaching(counted, words, floors, last=False)), Filter(reaching(counted, words, floors, last=True))
        chosen = Filter(good)
        # while longer phrases follow, one good end is enough: a part of a good phrase may have only that
        both = length == LONGEST

        def wanted(first, last, begins=begins, ends=ends, chosen=chosen, both=both):
            growing = begins(first) & ends(last) if both else begins(first) | ends(last)
            return growing | chosen(first) | chosen(last)

        longer = saved(count_phrases(texts, length, wanted, least), "longer-phrases")
        kept.append(not_covered(good, longer))
        known = known.union(longer)
        counted, good = longer, saved(scored(longer, known).join(floors, "lang").where("score >= floor").drop("floor"), "scored-phrases")
    return reduce(DataFrame.union, [*kept, good])


def not_covered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` without those that nearly always occur inside one of the phrases that are a word longer.

    Phrases longer still need no look: what they contain of this length occurs as often at least.
    """
    size = F.size(F.split("phrase", " "))
    inner = F.array(_words("phrase", size - 1), _words("phrase", 1 - size))
    covering = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    joined = phrases.join(covering, ["lang", "phrase"], "left")
    return joined.where(F.col("inside").isNull() | (100 * F.col("inside") < COVERED * F.col("n"))).drop("inside")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of the ``documents`` table."""
    return collocations(read_documents(spark, folder))
