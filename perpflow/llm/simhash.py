"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint. Distinct fingerprints within a radius are
linked, and linked groups are resolved to one component per document.

Covering hashing: every bit position gets a random nonzero vector of
``radius + 1`` bits, and each nonzero vector v gives one mask, made of the
positions whose vector has an odd inner product with v. Two fingerprints that
differ in at most ``radius`` positions agree under at least one mask, so every
such pair meets in some table.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.components import components
from perpflow.llm.texts import map_batches, packed, read_documents, saved, unpacked

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2

#: Table entries with more members than this are linked through midpoints instead of pair by pair.
PAIRED = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as a signed 64-bit number.

    A-Z is lower-cased and words are joined by one space. A bit is set if more
    than half of the shingle hashes have it. A text without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], dtype=np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row (doc_id, fp) per row of ``docs``; a NULL text counts as an empty one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = pa.array([fingerprint(t) for t in batch.column("text").to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fp"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), run, "doc_id long, fp long")


def covering_masks(radius: int = RADIUS, seed: int = 42) -> list[int]:
    """The 2^(radius+1) - 1 masks, as signed 64-bit numbers."""
    draw = random.Random(seed)
    vectors = [draw.randrange(1, 2 ** (radius + 1)) for _ in range(BITS)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & m).bit_count() % 2) for m in range(1, 2 ** (radius + 1))]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits of one another.

    Small table entries are compared pair by pair. In large ones every
    fingerprint is sent to the points half the radius away: two fingerprints
    are within an even radius if and only if they share such a midpoint, and
    few fingerprints can surround one midpoint. So no group is ever paired
    off, and no link is lost. Linked fingerprints may be connected by a path
    instead of an edge of their own.
    """
    if radius != 2:
        raise ValueError("midpoints are laid out for a radius of 2 bits")
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    tables = distinct.select("fp", F.posexplode(masks).alias("table", "mask")).select(
        "fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = tables.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(tables.join(sizes, ["table", "key"]), "simhash-tables")
    small = met.where(F.col("n") <= PAIRED)
    pairs = small.select("table", "key", F.col("fp").alias("a")).join(
        small.select("table", "key", F.col("fp").alias("b")), ["table", "key"]
    ).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
    flips = F.array(*[F.lit(x) for x in [0, *[1 << i for i in range(BITS - 1)], -(1 << (BITS - 1))]])
    around = met.where(F.col("n") > PAIRED).select("fp").distinct().select(
        F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("midpoint"), "fp"
    )
    stars = around.groupBy("midpoint").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select(
        F.array_min("fps").alias("a"), F.explode("fps").alias("b")
    ).where("a < b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id it is linked to, directly or through others.

    Documents without words share the fingerprint zero and link like any
    others. Rows with a NULL doc_id are returned, but never name a component
    unless all its members lack an id; repeated rows stay.
    """
    prints = saved(fingerprints(docs), "simhash-prints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = components(links(distinct))
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def hexadecimal(fp: Column) -> Column:
    """16 lowercase digits of a signed 64-bit number."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest doc_id.

    Rows without an id are kept, since nothing tells which of them to prefer,
    and so are all rows that repeat a chosen id.
    """
    found = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("chosen")).distinct()
    rows = packed(docs)
    first = rows.where("row.doc_id is not null").join(found, F.col("row.doc_id") == F.col("chosen"), "left_semi")
    return unpacked(first).union(unpacked(rows.where("row.doc_id is null")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_documents(spark, folder)).select(
        "doc_id", hexadecimal(F.col("fp")).alias("fingerprint"), "component_id"
    )
