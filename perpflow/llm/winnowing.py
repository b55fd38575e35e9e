"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and from every window of
``WINDOW`` successive hashes the least is chosen, the rightmost if several are
equal. Two texts that share a passage of ``GRAM + WINDOW - 1`` characters or
more therefore share a chosen hash, and its positions tell where.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.texts import map_batches, read_documents

GRAM = 16
WINDOW = 33

_BASE = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Fingerprint(NamedTuple):
    """Chosen hashes in text order, with the character position of each gram."""

    hashes: np.ndarray
    positions: np.ndarray

    def encoded(self) -> str:
        """Base64 of five bytes per choice: the upper half of the hash, and the distance from the choice before."""
        out = np.empty((len(self.hashes), 5), np.uint8)
        out[:, :4] = (self.hashes >> np.uint64(32)).astype("<u4").view(np.uint8).reshape(-1, 4)
        out[:, 4] = np.diff(self.positions, prepend=0)
        return base64.b64encode(out.tobytes()).decode("ascii")

    def likeness(self, other: Fingerprint) -> float:
        """Shared part of the two sets of hashes (Jaccard); 1 for two empty fingerprints."""
        mine, theirs = np.unique(self.hashes), np.unique(other.hashes)
        shared = len(np.intersect1d(mine, theirs, assume_unique=True))
        union = len(mine) + len(theirs) - shared
        return shared / union if union else 1.0


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """Rolling hash of every run of ``gram`` characters; of the whole text if it is shorter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return codes
    gram = min(gram, len(codes))
    # hash of the first `size` characters from each position, doubled in size step by step
    hashes, size, factor = codes + np.uint64(1), 1, _BASE
    for bit in bin(gram)[3:]:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = size * 2, factor * factor & _ALL
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + codes[size:] + np.uint64(1)
            size, factor = size + 1, factor * _BASE & _ALL
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that some window of successive hashes chooses: its least, the rightmost of equal ones."""
    if not len(hashes):
        return np.empty(0, np.int64)
    window = min(window, len(hashes))
    least = sliding_least(hashes, window)
    # a window chooses its newest hash if that is the least; else what the window before chose, unless that
    # was its first hash and has dropped out, in which case the window is searched
    newest = np.nonzero(hashes[window - 1:] == least)[0] + window - 1
    dropped = np.concatenate(([0], np.nonzero(hashes[:len(least) - 1] == least[:-1])[0] + 1))
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[dropped]
    searched = dropped + window - 1 - views[:, ::-1].argmin(axis=1)
    return np.unique(np.concatenate((newest, searched)))


def sliding_least(hashes: np.ndarray, window: int) -> np.ndarray:
    """The least of every window of successive hashes."""
    least, size = hashes, 1
    while size < window:
        step = min(size, window - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    return least


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> Fingerprint:
    """The fingerprint of one text; empty for an empty or NULL text."""
    hashes = gram_hashes(text or "", gram)
    positions = chosen(hashes, window)
    return Fingerprint(hashes[positions], positions)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, hashes, positions) of every row: the whole fingerprint, for matching passages across documents."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [winnow(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([f.hashes.view(np.int64) for f in found], pa.list_(pa.int64())),
            pa.array([f.positions for f in found], pa.list_(pa.int64())),
        ], ["doc_id", "hashes", "positions"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, hashes array<long>, positions array<long>")


def _bucket(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    edges = F.array(*[F.lit(b).cast("long") for b in bounds]).cast("array<long>")
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(edges, at + step - 1) <= key, at + step).otherwise(at),
    ) if bounds else F.lit(0)


def with_successor(docs: DataFrame) -> DataFrame:
    """Rows (bucket, ahead, key, doc_id, text), dealt so that a task streams neighbours in order of doc_id.

    A bucket holds a range of ids, and after them, marked ``ahead``, the first
    row of the next bucket that has any (after the last: of the first). Each
    text is shuffled once; only the bounds and the first id of each bucket are
    known to the driver. Rows without an id come first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "key", F.coalesce("doc_id", F.lit(-(1 << 63)))
    )
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("key")
    bounds = sorted({int(b) for b in ids.approxQuantile("key", [i / count for i in range(1, count)], 0.25 / count)})
    rows = rows.withColumn("bucket", _bucket(F.col("key"), bounds))
    firsts = {r["bucket"]: r["first"] for r in rows.groupBy("bucket").agg(F.min("key").alias("first")).collect()}
    if not firsts:
        return rows.select("bucket", F.lit(False).alias("ahead"), "key", "doc_id", "text")
    used = sorted(firsts)
    before = {b: used[i - 1] for i, b in enumerate(used)}
    first = F.array(*[F.lit(firsts.get(b)).cast("long") for b in range(used[-1] + 1)])
    previous = F.array(*[F.lit(before.get(b)).cast("int") for b in range(used[-1] + 1)])
    own = F.struct(F.col("bucket"), F.lit(False).alias("ahead"))
    extra = F.struct(F.get(previous, F.col("bucket")).alias("bucket"), F.lit(True).alias("ahead"))
    places = F.when(F.get(first, F.col("bucket")) == F.col("key"), F.array(own, extra)).otherwise(F.array(own))
    return rows.withColumn("place", F.explode(places)).select("place.*", "key", "doc_id", "text").repartition(
        count, "bucket"
    ).sortWithinPartitions("bucket", "ahead", "key", "text")


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many leading characters of the following one, or all of them."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited form of it, and states how alike they are.

    The edited form ends in the beginning of the next document, in order of
    doc_id (see :func:`edited`). One row per input row; NULL texts count as
    empty ones, whose fingerprints are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # (bucket, doc_id, text, fingerprint) that waits for its successor
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                out = []
                for row in whole.slice(start, 512).to_pylist():
                    if last is not None and last[3] is None:
                        if row["bucket"] == last[0]:
                            continue
                        last = None
                    text = row["text"] or ""
                    mark = winnow(text)
                    if last is not None:
                        changed = edited(last[2], text)
                        other = winnow(changed)
                        out.append((
                            last[1], len(last[2]), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                            last[3].encoded(), other.encoded(), last[3].likeness(other), last[3].likeness(mark),
                        ))
                    last = (row["bucket"], row["doc_id"], text, None if row["ahead"] else mark)
                columns = list(zip(*out)) or [()] * 7
                yield pa.RecordBatch.from_arrays([
                    pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), *[pa.array(c, pa.string()) for c in columns[2:5]],
                    pa.array(columns[5], pa.float64()), pa.array(columns[6], pa.float64()),
                ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_successor(docs).mapInArrow(run, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    ))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and how well they withstand an edit."""
    return fingerprint_stability(read_documents(spark, folder))
