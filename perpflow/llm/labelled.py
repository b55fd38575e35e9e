"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents that a classifier is fitted on at most, for each kind of row it asks for.
SAMPLE = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def sample_of(rows: DataFrame, size: int = SAMPLE) -> DataFrame:
    """``size`` rows at most, picked by a hash of their doc_id, so that reruns agree."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of a bounded sample (doc_id, ...) with their texts; the sample is small enough to broadcast."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/labels.parquet")
