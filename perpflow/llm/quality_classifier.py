"""A quality classifier learnt from trusted texts and unlabelled ones.

Positive-unlabelled learning: no text needs to be marked as bad. The risk on
bad texts is that on unlabelled texts less the part that good texts have in
it; where an overfitted model would drive the difference below zero, it counts
as zero (the non-negative risk).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.labelled import fold, read_labels, sample_of, texts_of
from perpflow.llm.texts import map_batches, read_documents

HIDDEN = 12
STEPS = 400
RATE = 0.02
DECAY = 1e-3

#: The estimated share of good texts is lowered by this factor. Too high a share would leave some bad texts without
#: any risk; one that is a little too low only lowers the scores of good texts to about this factor.
CAUTION = 0.96

_KINDS = {
    "symbol": b"#*$%&|<>=+~^_{}[]\\/@", "digit": b"0123456789", "stop": b".!?", "pause": b",;:", "line": b"\n",
    "upper": bytes(range(65, 91)), "quote": b"\"'()",
}
_KIND_TABLE = np.array([[b in chars for b in range(256)] for chars in _KINDS.values()], np.float64)


def measures(text: str | None) -> list[float]:
    """Figures of one whole text: its length, its kinds of characters, and how much it repeats itself."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256)
    kinds = _KIND_TABLE @ counts / max(1, len(data))
    lines = [x for x in data.split(b"\n") if x.strip()]
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(words)), len(data) / n, *np.sqrt(kinds),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        np.log(n / max(1, distinct)), pairs / max(1, n - 1),
        len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
    ]


class Model(NamedTuple):
    """One hidden layer over standardised measures."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def hidden(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.tanh(np.column_stack((z, np.ones(len(z)))) @ self.inner)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance that a text is good."""
        h = np.column_stack((self.hidden(x), np.ones(len(x))))
        return 1 / (1 + np.exp(-np.clip(h @ self.outer, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk with logistic loss; ``prior`` is the share of good texts among unlabelled ones."""
    everything = np.vstack((good, unlabelled))
    draw = np.random.default_rng(10)
    d = everything.shape[1]
    model = Model(everything.mean(0), everything.std(0) + 1e-6, draw.normal(0, d ** -0.5, (d + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    z = np.column_stack((np.clip((everything - model.centre) / model.scale, -8, 8), np.ones(len(everything))))
    p, u = max(1, len(good)), max(1, len(unlabelled))
    is_good = np.arange(len(everything)) < len(good)
    inner, outer = model.inner, model.outer
    moments = [np.zeros_like(inner), np.zeros_like(outer)], [np.zeros_like(inner), np.zeros_like(outer)]
    for step in range(1, STEPS + 1):
        h = np.column_stack((np.tanh(z @ inner), np.ones(len(z))))
        g = np.clip(h @ outer, -30, 30)
        s = 1 / (1 + np.exp(-g))
        as_bad = np.logaddexp(0, g)
        bad_risk = as_bad[~is_good].sum() / u - prior * as_bad[is_good].sum() / p
        slope = np.where(is_good, prior * (s - 1) / p, 0.0)
        bad_slope = np.where(is_good, -prior * s / p, s / u)
        slope = slope + bad_slope if bad_risk >= 0 else -bad_slope
        grads = [z.T @ (np.outer(slope, outer[:-1]) * (1 - h[:, :-1] ** 2)) + DECAY * inner, h.T @ slope + DECAY * outer]
        for value, grad, m, v in zip((inner, outer), grads, *moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad ** 2 - v)
            value -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model._replace(inner=inner, outer=outer)


def _measured(texts: DataFrame) -> np.ndarray:
    """The measures of a bounded sample."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[float(v) for v in measures(t)] for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    rows = map_batches(texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, x array<double>")
    found = rows.orderBy("doc_id").toArrow().column("x").to_pylist()
    return np.array(found).reshape(len(found), len(measures("")))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on trusted texts (``quality`` 1) and texts without a label.

    The share of good texts is estimated from the labels given. Without
    trusted or unlabelled texts, every text scores that share, or one half.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    good = _measured(texts_of(docs, sample_of(known.where("quality = 1").select("doc_id").distinct())))
    others = _measured(texts_of(docs, sample_of(docs.select("doc_id").join(known, "doc_id", "left_anti").distinct())))
    prior = 0.5 if prior is None else CAUTION * max(prior, 0.01)
    if not len(good) or not len(others):
        d = len(measures(""))
        return Model(np.zeros(d), np.ones(d), np.zeros((d + 1, HIDDEN)), np.append(np.zeros(HIDDEN), np.log(prior / (1 - prior))))
    return fit(good, others, prior)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row; a NULL text scores as an empty one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.score(np.array([measures(t) for t in batch.column("text").to_pylist()]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text in ``documents``; a quarter of the labels is held out for testing."""
    docs, held_out = read_documents(spark, folder), fold(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out), read_labels(spark, folder).where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
