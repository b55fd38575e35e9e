"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel counts the subsequences of ``ORDER`` characters that two strings
share, each weighed by ``DECAY`` to the length it spans. An insult with
characters put in between ("id-i.ot") still shares most of them. The machine
works on Nystrom features: the kernels between a text's words and a few
landmark strings, summed over the words, so that many insults count for more
than one chance resemblance, and made independent by the kernel among the
landmarks.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.labelled import fold, read_labels, sample_of, texts_of
from perpflow.llm.texts import map_batches, read_documents, saved

ORDER = 3
DECAY = 0.5
LANDMARKS = 40

#: Kernels are raised to this power, so that the faint ones of a long text's many words add up to little.
POWER = 6

#: What is left of a landmark's kernel with itself if a character is put in. For tolerant landmarks, this counts as all.
ENOUGH = 0.65

#: A landmark is tolerant if no more than this share of harmless texts has a word that only tolerance takes for it.
MISTAKEN = 0.002

#: Harmless texts in which that is counted.
HARMLESS = 2_000

#: A landmark begins words in this many times as large a share of toxic texts as of others, at least.
ODDS = 2

#: And in this share of the toxic texts, at least.
SUPPORT = 0.01

#: A sentence of a toxic text is toxic itself if its words come this near to a landmark.
WITNESS = 0.9

#: Kernels below this count as none.
FAINT = 0.05

#: Marks the rows of single sentences in training.
SENTENCE = 2

#: Kernels of so many words are remembered while texts are scored.
REMEMBERED = 200_000

#: Landmark strings are word beginnings of these lengths, with ``^`` for the start of the word.
SHORTEST, LONGEST = 4, 9

#: Longer words are cut into overlapping pieces, so that all of them is read.
PIECE = 24

_SPACED = re.compile(r"(?<!\S)(?:[^\W\d_][\s.\-_*]+){2,}[^\W\d_](?!\w)")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")
_PARTED = re.compile(r"\w[.\-_*]+\w")
_GAPS = re.compile(r"[\s.\-_*]+")


def words_in(text: str | None) -> set[str]:
    """The distinct words of a text in lower case; letters set apart, and the parts of a word, are also joined."""
    text = (text or "").lower()
    words = set(text.split())
    return words.union(_GAPS.sub("", spaced) for spaced in _SPACED.findall(text)).union(_GAPS.sub("", w) for w in words if _PARTED.search(w))


def pieces(word: str) -> list[str]:
    """A word as the kernel reads it: without outer punctuation, marked at its start, and cut if it is long."""
    word = "^" + word.strip(".,;:!?\"'()[]")
    return [word[i:i + PIECE] for i in range(0, max(1, len(word) - PIECE // 2), PIECE // 2)]


def _codes(items: list[str]) -> np.ndarray:
    """Characters as numbers, one string per row, filled up with zeros."""
    width = max(map(len, items), default=1)
    return np.array([x.ljust(width, "\0") for x in items], f"<U{width}").view("<u4").reshape(len(items), width)


def _letters(codes: np.ndarray) -> np.ndarray:
    """The set of characters of each string as bits; different characters may share one."""
    bits = np.where(codes > 0, np.uint64(1) << (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The kernel of each row of ``left`` with the same row of ``right``, both as character codes."""
    n, width = right.shape
    # below[i][:, j]: weight of the shared subsequences of i characters in what was read of left and right[:j]
    below = [np.ones((n, width + 1), np.float32)] + [np.zeros((n, width + 1), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(n, np.float32)
    for at in range(left.shape[1]):
        code = left[:, at:at + 1]
        same = (code == right) & (code > 0)
        total += DECAY ** 2 * (below[ORDER - 1][:, :-1] * same).sum(axis=1)
        for i in range(ORDER - 1, 0, -1):
            fresh = DECAY ** 2 * below[i - 1][:, :-1] * same
            for j in range(1, width):
                fresh[:, j] += DECAY * fresh[:, j - 1]
            below[i][:, 1:] = DECAY * below[i][:, 1:] + fresh
    return total


def kernels(words: list[str], landmarks: list[str], enough: np.ndarray) -> np.ndarray:
    """Kernel of every word with every landmark, as a share of ``enough`` of the landmark's kernel with itself, at most 1.

    It is raised to a power, which leaves it a kernel and makes a near match count far more than a shared part.
    """
    left, right = _codes(words), _codes(landmarks)
    own = kernel(right, right)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    shared = np.bitwise_count(_letters(left)[:, None] & _letters(right)[None, :])
    # a word that lacks most letters of a landmark shares few subsequences with it; that counts as none
    near = shared >= np.bitwise_count(_letters(right))[None, :] - 1
    w, z = np.nonzero(near)
    for start in range(0, len(w), 1 << 16):
        part = slice(start, start + (1 << 16))
        pair = left[w[part]]
        pair = pair[:, :np.count_nonzero(pair.any(axis=0))]
        out[w[part], z[part]] = np.minimum(kernel(pair, right[z[part]]) / own[z[part]] / enough[z[part]], 1) ** POWER
    out[out < FAINT] = 0
    return out


class Model(NamedTuple):
    """Landmarks and their tolerance, the map that makes their kernels independent, and the fitted plane and slope."""

    landmarks: list[str]
    enough: np.ndarray
    whiten: np.ndarray
    plane: np.ndarray
    slope: tuple[float, float]

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """The chance that texts with these likenesses to the landmarks are toxic."""
        features = np.column_stack((pooled @ self.whiten, np.ones(len(pooled)))) if len(self.landmarks) else np.ones((len(pooled), 1))
        return 1 / (1 + np.exp(-np.clip(self.slope[0] * (features @ self.plane) + self.slope[1], -30, 30)))


def likeness(texts: list[str | None], landmarks: list[str], enough: np.ndarray, known: dict[str, np.ndarray | None]) -> np.ndarray:
    """For each text and landmark, the kernels of the text's distinct words, summed, as log(1 + sum).

    ``known`` remembers the kernels of words between calls, None for none.
    """
    out = np.zeros((len(texts), len(landmarks)), np.float32)
    if not landmarks:
        return out
    if len(known) > REMEMBERED:
        known.clear()
    found = [words_in(t) for t in texts]
    new = list(set().union(*found).difference(known))
    parts = sorted(((i, piece) for i, word in enumerate(new) for piece in pieces(word)), key=lambda x: len(x[1]))
    if parts:
        values = kernels([piece for _, piece in parts], landmarks, enough)
        rows = np.zeros((len(new), len(landmarks)), np.float32)
        np.maximum.at(rows, [i for i, _ in parts], values)
        known.update(dict.fromkeys(new))
        for i in np.flatnonzero(rows.any(axis=1)):
            known[new[i]] = rows[i]
    for i, words in enumerate(found):
        for row in filter(lambda r: r is not None, map(known.__getitem__, words)):
            out[i] += row
    return np.log1p(out)


def beginnings(text: str | None) -> set[str]:
    """The beginnings of a text's words that may become landmarks."""
    return {w[:n] for word in words_in(text) for w in pieces(word) for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}


def spread(parts: list[str], odds: np.ndarray, has: np.ndarray, count: int) -> list[str]:
    """``count`` of the word beginnings, the best first; ``has`` tells which toxic text (row) has which of them.

    A text counts for less with each chosen beginning that it has, so texts
    whose insults are rare get landmarks too. None begins another.
    """
    chosen: list[str] = []
    covered, free = np.zeros(len(has), np.float32), np.ones(len(parts), bool)
    while len(chosen) < count and free.any():
        best = int(np.where(free, (1 / (1 + covered)) @ has * odds, -1).argmax())
        chosen.append(parts[best])
        covered += has[:, best]
        free &= [not (p.startswith(parts[best]) or parts[best].startswith(p)) for p in parts]
    return chosen


def find_landmarks(texts: DataFrame, count: int = LANDMARKS) -> list[str]:
    """Word beginnings that set toxic texts apart from others, in a bounded sample (doc_id, text, toxic)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            seen[toxic].update(beginnings(text))
        keys = list(seen[0] | seen[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *[pa.array([seen[t][k] for k in keys], pa.int64()) for t in (1, 0)]], ["part", "bad", "good"]
        )

    totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    bad, good = (totals[0] or 0), (totals[1] or 0)
    if not bad or not good:
        return []
    parts = map_batches(texts, run, "part string, bad long, good long").groupBy("part").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") / bad + 1e-3) / (F.col("good") / good + 1e-3))
    ranked = parts.where(F.col("bad") >= max(2, SUPPORT * bad)).withColumn("odds", odds).where(F.col("odds") > float(np.log(ODDS)))
    best = ranked.orderBy(F.desc(F.col("bad") * F.col("odds")), F.length("part").desc(), "part").limit(50 * count).select("part", "odds").collect()
    place = {row["part"]: i for i, row in enumerate(best)}

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sorted(place[p] for p in beginnings(text) & place.keys()) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "found"])

    toxic = texts.where("toxic = 1").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = map_batches(toxic, find, "doc_id long, found array<int>").orderBy("doc_id", "found").toArrow()["found"]
    has = np.zeros((len(rows), len(best)), np.float32)
    for i, found in enumerate(rows):
        has[i, found.as_py()] = 1
    return spread(list(place), np.array([row["odds"] for row in best]), has, count)


def tolerance(texts: DataFrame, landmarks: list[str]) -> np.ndarray:
    """For each landmark, the share of its kernel that counts as all: ``ENOUGH`` if harmless words seldom reach it, else 1.

    Insults unlike ordinary words can thus be found with a character put in,
    while those that ordinary words resemble must match as they are.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [{piece for word in words_in(text) for piece in pieces(word)} for text in batch.column("text").to_pylist()]
        parts = list(set().union(*texts))
        share = kernels(parts, landmarks, np.ones(len(landmarks), np.float32))
        alike = (share >= ENOUGH ** POWER) & (share < 1)
        taken = {parts[i]: set(np.flatnonzero(alike[i]).tolist()) for i in np.flatnonzero(alike.any(axis=1))}
        found = [sorted(set().union(*(taken[piece] for piece in text & taken.keys()))) for text in texts]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["found"])

    enough = np.ones(len(landmarks), np.float32)
    if landmarks:
        harmless = sample_of(texts.where("toxic = 0").select("doc_id", "text"), HARMLESS)
        found = map_batches(harmless.repartition(8, "doc_id").select("text"), run, "found array<int>").toArrow()["found"].to_pylist()
        mistaken = np.bincount([i for row in found for i in row], minlength=len(landmarks))
        enough[mistaken <= MISTAKEN * len(found)] = ENOUGH
    return enough


def fit(landmarks: list[str], enough: np.ndarray, pooled: np.ndarray, toxic: np.ndarray) -> Model:
    """The plane by Newton steps on the squared hinge loss, and the slope that turns distances into chances."""
    if landmarks:
        gram = kernels(landmarks, landmarks, enough).astype(np.float64)
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        whiten = vectors / np.sqrt(np.maximum(values, 0.05))
        x = np.column_stack((pooled @ whiten, np.ones(len(pooled))))
    else:
        whiten, x = np.zeros((0, 0)), np.ones((len(pooled), 1))
    y = np.where(toxic > 0, 1.0, -1.0)
    plane, ridge = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(50):
        open_ = y * (x @ plane) < 1
        new = np.linalg.solve(x[open_].T @ x[open_] + ridge, x[open_].T @ y[open_])
        if np.allclose(new, plane):
            break
        plane = (plane + new) / 2
    whole = toxic != SENTENCE  # chances are those of whole texts
    distance = np.column_stack((x[whole] @ plane, np.ones(whole.sum())))
    slope, goal = np.zeros(2), (toxic[whole] > 0) * (1 - 2e-2) + 1e-2
    weight = np.where(toxic[whole] > 0, 3.0, 1.0)  # to miss a toxic text is worse than to suspect another
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(distance @ slope, -30, 30)))
        curve = (distance * (weight * p * (1 - p))[:, None]).T @ distance + 1e-3 * np.eye(2)
        slope = slope - np.linalg.solve(curve, distance.T @ (weight * (p - goal)) + 1e-3 * slope)
    return Model(landmarks, enough, whiten, plane, (float(slope[0]), float(slope[1])))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of labelled texts; without any, every text scores one half.

    A text that is not toxic has no toxic sentence, so it is learnt whole. Of a
    toxic one, each sentence that bears a landmark is learnt as well, so that a
    single insult is enough.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = saved(texts_of(docs, sample_of(known)), "toxicity")
    landmarks = find_landmarks(texts)
    enough = tolerance(texts, landmarks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts, toxic = (batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))
        known: dict[str, np.ndarray | None] = {}
        rows = [(i, t, x) for i, t, x in zip(ids, toxic, likeness(texts, landmarks, enough, known).tolist())]
        for i, text, _ in filter(lambda row: row[2], zip(ids, texts, toxic)):
            seen = likeness(_SENTENCE.split(text or ""), landmarks, enough, known)
            rows += [(i, SENTENCE, x) for x in np.unique(seen[(seen > np.log1p(WITNESS)).any(axis=1)], axis=0).tolist()]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.list_(pa.float32()))], ["doc_id", "toxic", "x"]
        )

    rows = map_batches(texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "toxic"), run, "doc_id long, toxic int, x array<float>")
    table = rows.orderBy("doc_id", "x").toArrow()
    if not table.num_rows:
        return Model([], np.zeros(0), np.zeros((0, 0)), np.zeros(1), (0.0, 0.0))
    return fit(landmarks, enough, np.array(table["x"].to_pylist(), np.float64).reshape(table.num_rows, len(landmarks)), table["toxic"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row; a NULL text scores as an empty one."""

    known: dict[str, np.ndarray | None] = {}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.score(likeness(batch.column("text").to_pylist(), model.landmarks, model.enough, known))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text in ``documents``; a fifth of the labels is held out for testing."""
    docs, held_out = read_documents(spark, folder), fold(F.col("doc_id"), 5) == 0
    model = train(docs.where(~held_out), read_labels(spark, folder).where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
