"""SentencePiece encoding and decoding of whole texts, giant ones in parallel chunks.

Chunks are cut before a space that follows another character. No piece of a
model that keeps spaces at the start of words reaches across such a cut, so
the chunks' pieces put together are those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.texts import map_batches, read_documents

MODEL = "piece_bpe_32k.model"

#: Texts of more characters are encoded in chunks of about this size.
CHUNK = 50_000

_CUT = re.compile("(?<=[^ ▁]) ")
_RESULT = "doc_id long, n_chars long, ids array<int>, exact boolean"


@cache
def _processor(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """The text in parts of ``size`` characters or a little more; all parts but the first begin with a space."""
    out, start = [], 0
    while cut := _CUT.search(text, start + size):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def encode_parts(model: sentencepiece.SentencePieceProcessor, parts: list[str], inner: list[bool]) -> tuple[list[list[int]], list[bool]]:
    """Ids of each part, and whether they decode to it. An inner part's first space is the one the model adds."""
    plain = [part[1:] if later else part for part, later in zip(parts, inner)]
    ids = model.encode(plain, num_threads=1)
    return ids, [a == b for a, b in zip(model.decode(ids, num_threads=1), plain)] if ids else []


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_chars, ids, exact) for every row; a NULL text has no ids.

    ``exact`` tells whether decoding gives the text back; it does not for a
    text with the character U+2581, which stands for a space in the model.
    """
    spark = docs.sparkSession
    name = os.path.basename(model_path)
    spark.sparkContext.addFile(model_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        ids, exact = encode_parts(_processor(name), texts, [False] * len(texts))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(exact)],
            ["doc_id", "n_chars", "ids", "exact"],
        )

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(*key, at, part) for *key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "copies", "text"))) for at, part in enumerate(chunks(text))]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], ["doc_id", "body", "copies", "at", "part"])

    def inner(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = batch.column("part").to_pylist()
        ids, exact = encode_parts(_processor(name), parts, [at > 0 for at in batch.column("at").to_pylist()])
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "body", "copies", "at")), pa.array(map(len, parts), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(exact)],
            ["doc_id", "body", "copies", "at", "n", "ids", "exact"],
        )

    giant = F.length("text") > CHUNK
    texts = rows.where(giant).groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("body", F.xxhash64("text"))
    parts = map_batches(texts, split, "doc_id long, body long, copies long, at int, part string").repartition("doc_id", "at")
    encoded = map_batches(parts, inner, "doc_id long, body long, copies long, at int, n long, ids array<int>, exact boolean")
    joined = encoded.groupBy("doc_id", "body", "copies").agg(
        F.sum("n").alias("n_chars"), F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"), F.bool_and("exact").alias("exact")
    ).select("doc_id", "n_chars", F.flatten("parts.ids").alias("ids"), "exact", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return map_batches(rows.where(~giant), whole, _RESULT).union(joined.drop("copy"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from rows (doc_id, ids)."""
    name = os.path.basename(model_path)
    encoded.sparkSession.sparkContext.addFile(model_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _processor(name).decode(batch.column("ids").to_pylist(), num_threads=1)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, text string")


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as piece ids."""
    return encode(read_documents(spark, folder), default_model())
