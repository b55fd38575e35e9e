"""Removing passages that occur earlier in the corpus, word for word.

Documents are parsed in the manner of relative Lempel-Ziv: factors, the
longest runs of words found earlier in the corpus, are laid over each text,
and those long enough are duplicate spans. The reference is the whole corpus,
indexed in blocks:

1. Anchors. Of the word runs inside every window of words, the one with the
   least hash is the window's anchor. Equal windows have equal anchors, so
   only windows whose anchor occurs more than once can be repeated.
2. Blocks. Each block of documents is indexed by its windows. Within a block
   all repeats but the first are settled; the first of each goes to the index
   over all blocks, which settles it against the others.
3. Factors. Successive repeated windows of a document make up a factor, whose
   words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.llm.texts import map_batches, read_documents
from perpflow.llm.winnowing import chosen, sliding_least

WORDS = 20
ANCHOR_WORDS = 10

#: Size of the filter of repeated anchors, in bits. Its size is fixed, whatever the corpus; in a corpus with
#: many more repeated anchors than bits it passes more windows on, and the result stays the same.
FILTER_BITS = 27

#: Windows per block at most, unless one document has more.
BLOCK_WINDOWS = 2_000_000

_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_BYTES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of an odd number and of its inverse, modulo 2^64, as many as have been needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 1 << 16, 2 * len(self.up))
            steps = np.ones(n, np.uint64)
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps[1:] = factor
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = Powers(0xC2B2AE3D27D4EB4F), Powers(0x9E3779B185EBCA87)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of a text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    sums = _sums(_BYTES[data] * up[:len(data)])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` successive words."""
    count = max(0, len(words) - size + 1)
    up, down = _WORD_POWERS.upto(len(words) + 1)
    sums = _sums(words * up[:len(words)])
    return _mixed((sums[size:size + count] - sums[:count]) * down[:count])


def repeated_anchors(docs: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for the hash of every anchor that the corpus has more than once."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch.column("text").to_pylist():
            words = word_hashes(text)
            if len(words) >= WORDS:
                runs = run_hashes(words, ANCHOR_WORDS)
                found.append(runs[chosen(runs, WORDS - ANCHOR_WORDS + 1)])
        anchors, counts = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts > 1)], ["anchor", "again"])

    anchors = map_batches(docs.select("text"), run, "anchor long, again boolean")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("again").alias("again")).where("n > 1 or again")
    place = F.col("anchor").bitwiseAND((1 << bits) - 1)
    words = repeated.groupBy(F.shiftright(place, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(anchor & 31 as int))")).alias("bits")
    ).toArrow()
    out = np.zeros(1 << (bits - 5), np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out


def _block(ids: list[int], hashes: list[np.ndarray], starts: list[np.ndarray]) -> pa.RecordBatch:
    """Settles the windows of one block: the first of equal ones stays open, the others are repeats."""
    key = np.repeat(np.array(ids, np.int64), [len(s) for s in starts])
    h, at = np.concatenate(hashes), np.concatenate(starts)
    order = np.lexsort((at, key, h))
    h, key, at = h[order], key[order], at[order]
    new = np.diff(h, prepend=~h[:1]) != 0
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    later = (key != key[first]) | (at != at[first])
    # repeats of a document that follow one another become one row
    k, s = key[later], at[later]
    by = np.lexsort((s, k))
    k, s = k[by], s[by]
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(k) != 0) | (np.diff(s) > 1)))[:len(k)])
    lasts = np.concatenate((begins[1:], [len(k)]))[:len(begins)] - 1
    n, m = int(new.sum()), len(begins)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((h[new].view(np.int64), _mixed(k[begins].view(np.uint64) + s[begins].astype(np.uint64)).view(np.int64)))),
        pa.array(np.concatenate((key[new], k[begins]))),
        pa.array(np.concatenate((at[new], s[begins])).astype(np.int32)),
        pa.array(np.concatenate((np.zeros(n, np.int32), (s[lasts] - s[begins] + 1).astype(np.int32)))),
    ], ["hash", "key", "start", "repeats"])


def repeated_windows(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """(key, start, repeats): runs of successive windows of a document that occur earlier in the corpus."""
    anchors = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mask, held = anchors.value, np.uint64((1 << bits) - 1), 0
        ids, hashes, starts = [], [], []
        for whole in batches:
            for begin in range(0, whole.num_rows, 512):
                batch = whole.slice(begin, 512)
                for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    words = word_hashes(text)
                    if len(words) < WORDS:
                        continue
                    anchor = sliding_least(run_hashes(words, ANCHOR_WORDS), WORDS - ANCHOR_WORDS + 1) & mask
                    at = np.flatnonzero(known[anchor >> np.uint64(5)] >> (anchor & np.uint64(31)).astype(np.uint32) & np.uint32(1))
                    if not len(at):
                        continue
                    ids.append(key)
                    hashes.append(run_hashes(words, WORDS)[at])
                    starts.append(at)
                    held += len(at)
                    if held >= BLOCK_WINDOWS:
                        yield _block(ids, hashes, starts)
                        ids, hashes, starts, held = [], [], [], 0
        if ids:
            yield _block(ids, hashes, starts)

    windows = docs.select("key", "text").mapInArrow(run, "hash long, key long, start int, repeats int")
    rank = F.rank().over(Window.partitionBy("hash").orderBy("key", "start"))
    return windows.withColumn("rank", rank).where("repeats > 0 or rank > 1").select(
        "key", "start", F.greatest("repeats", F.lit(1)).alias("repeats")
    )


def drop_repeats(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per row: the words left of each text, joined by one space.

    A word goes if a window of ``WORDS`` words around it also starts earlier:
    in a document with a smaller id, or earlier in its own. Rows without an id
    count as one document before all others; rows that repeat an id are taken
    for copies of one document. A NULL text has no words.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), "doc_id", F.col("text").cast("string").alias("text"))
    factors = repeated_windows(keyed, bits).groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("repeats").alias("repeats")
    )

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, starts, repeats in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "repeats"))):
            words = (text or "").encode("utf-8", "replace").split()
            total = len(words)
            if starts:
                depth = np.zeros(total + 1, np.int32)
                begins = np.minimum(starts, total)
                np.add.at(depth, begins, 1)
                np.subtract.at(depth, np.minimum(np.add(starts, repeats) + WORDS - 1, total), 1)
                words = [w for w, d in zip(words, np.cumsum(depth).tolist()) if d == 0]
            out.append((total, total - len(words), b" ".join(words).decode("utf-8")))
        n_words, n_removed, kept = zip(*out)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )

    joined = keyed.join(factors, "key", "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "starts", "repeats")
    return map_batches(joined, run, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of the ``documents`` table, each kept text by its digest."""
    return drop_repeats(read_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
