"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Vectors are scaled and rounded down to whole numbers, so scores are exact and
ties are real. Anchors and candidates are dealt into blocks, every block of
anchors meets every block of candidates in one group, and each group multiplies
its two tiles by Strassen's recursion: seven products of half the size instead
of eight. What a group keeps for an anchor, its best positives or the best
candidates in the windows below them, is merged by taking the best again.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.llm.texts import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these shares of the positive, in percent.
WINDOW = (50, 95)

#: Rows of a tile.
ANCHORS = 1024
CANDIDATES = 4096
#: Tiles with a side of this or less are multiplied directly.
DIRECT = 32
#: Longest vector, after scaling, whose products surely fit in 64 bits.
LONGEST = 2.0**31


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, by Strassen's recursion; odd sides are padded with a zero.

    Sums wrap around at 64 bits, so the product is exact wherever it fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner
        # whole numbers below 2^53 are exact in floating point, where products are fastest
        return np.rint(a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if largest < 2.0**53 else a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return multiply(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    out = np.empty((rows, columns), np.int64)
    upper_left, upper_right, lower_left, lower_right = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    part = multiply(a11 + a22, b11 + b22)
    upper_left[:], lower_right[:] = part, part
    part = multiply(a21 + a22, b11)
    lower_left[:] = part
    lower_right -= part
    part = multiply(a11, b12 - b22)
    upper_right[:] = part
    lower_right += part
    part = multiply(a22, b21 - b11)
    upper_left += part
    lower_left += part
    part = multiply(a11 + a12, b22)
    upper_left -= part
    upper_right += part
    lower_right += multiply(a21 - a11, b11 + b12)
    upper_left += multiply(a12 - a22, b21 + b22)
    return out


def tile(table: pa.Table) -> np.ndarray:
    """The vectors of a table as the rows of a matrix; short ones are filled up with zeros."""
    vectors = table.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def scores(anchors: pa.Table, candidates: pa.Table) -> np.ndarray:
    """The inner product of every anchor with every candidate."""
    a, b = tile(anchors), tile(candidates)
    inner = min(a.shape[1], b.shape[1])
    return multiply(a[:, :inner], np.ascontiguousarray(b[:, :inner].T))


def best(found: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of the ``n`` highest allowed scores of each row; the first of equal ones counts."""
    least = np.iinfo(np.int64).min
    left = np.where(allowed, found, least)
    every, rows, columns = np.arange(len(left)), [], []
    for _ in range(n if left.shape[1] else 0):
        at = left.argmax(axis=1)
        some = left[every, at] > least
        rows.append(every[some])
        columns.append(at[some])
        left[every, at] = least
    return np.concatenate([*rows, every[:0]]), np.concatenate([*columns, every[:0]])


def prepared(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) in whole numbers, one row for each vec_id.

    Rows with a NULL id, label, vector or component, with a component that is
    not finite, or so long that products could pass 64 bits, take no part. Of
    rows that share an id, the one with the least label and vector counts.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LONGEST))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), parts.alias("vector"))
    once = whole.where(length < LONGEST**2).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return once.select("vec_id", "row.label", "row.vector")


def met(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], fn, schema: str) -> DataFrame:
    """``fn`` on every block of anchors with every block of candidates, both ordered by vec_id."""
    def dealt(rows: DataFrame, mine: int, name: str, others: int, other: str) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        # renamed to themselves, the columns of both sides can be told apart though they come from one table
        return rows.toDF(*rows.columns).select("*", F.pmod(F.xxhash64("vec_id"), F.lit(mine)).alias(name), F.explode(every).alias(other))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return fn(left.sort_by("vec_id"), right.sort_by("vec_id"))

    a, b = dealt(anchors, blocks[0], "i", blocks[1], "j"), dealt(candidates, blocks[1], "j", blocks[0], "i")
    return a.groupBy("i", "j").cogroup(b.groupBy("i", "j")).applyInArrow(run, schema)


def merged(found: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
    """The best ``n`` rows of each key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(other))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (vec_id, label, embedding).

    ``anchor`` tells, from vec_id, which rows to find negatives for. An
    anchor's positives are the other rows of its label that score highest with
    it. For each of them come the rows of other labels that score highest
    within the window; of equal scores the smaller vec_id comes first. See
    :func:`prepared` for the rows that take no part. Anchors without positives
    and positives without negatives have no rows.
    """
    whole = saved(prepared(rows), "vectors")
    anchors = whole.where(anchor)
    blocks = max(1, ceil(anchors.count() / ANCHORS)), max(1, ceil(whole.count() / CANDIDATES))
    low, high = window

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        found = scores(left, right)
        at, to = best(found, same_label(left, right) & (ids[:, None] != others), positives)
        return pa.table({"anchor_id": ids[at], "positive_id": others[to], "positive_score": found[at, to]})

    pairs = met(anchors, whole, blocks, near, "anchor_id long, positive_id long, positive_score long")
    # the windows of an anchor travel with it
    windows = saved(merged(pairs, ["anchor_id"], "positive_score", "positive_id", positives), "positives").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives")
    )

    def within(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        found, other_label = scores(left, right), ~same_label(left, right)
        given = left.column("positives").to_pylist()
        out = []
        for place in range(max(map(len, given), default=0)):
            has = np.array([i for i, p in enumerate(given) if len(p) > place], np.int64)
            positive = np.array([given[i][place]["positive_id"] for i in has], np.int64)
            score = [given[i][place]["positive_score"] for i in has]
            least = np.array([-(-low * s // 100) for s in score], np.int64)[:, None]
            most = np.array([high * s // 100 for s in score], np.int64)[:, None]
            part = found[has]
            at, to = best(part, other_label[has] & (part >= least) & (part <= most), negatives)
            out.append((ids[has][at], positive[at], others[to], np.array(score, np.int64)[at], part[at, to]))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table({name: np.concatenate([o[i] for o in out] or [ids[:0]]) for i, name in enumerate(names)})

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = met(anchors.join(windows, "vec_id"), whole, blocks, within, schema)
    return merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def same_label(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Which rows of two tables share a label."""
    labels = pa.chunked_array([*left.column("label").chunks, *right.column("label").chunks], pa.string()).combine_chunks().dictionary_encode()
    codes = labels.indices.to_numpy()
    return codes[:left.num_rows, None] == codes[left.num_rows:]
