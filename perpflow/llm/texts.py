"""Shared pieces of the text operators: word patterns, packed rows, Arrow maps, global order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.runtime import run_dir

#: Words are maximal runs of anything but these characters.
SPACE = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text, in order; no words for a NULL or blank text."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE + "+")).otherwise(F.array().cast("array<string>"))


def packed(docs: DataFrame) -> DataFrame:
    """Each row whole in one column ``row``, so that added columns never clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))


def unpacked(rows: DataFrame, **replaced: Column) -> DataFrame:
    """The columns packed in ``row`` again, some of them replaced if they exist."""
    fields = rows.schema["row"].dataType.fields
    return rows.select(*[
        replaced[f.name].cast(f.dataType).alias(f.name) if f.name in replaced else F.col("row").getField(f.name).alias(f.name)
        for f in fields
    ])


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``fn`` over every Arrow batch, in at most 512 rows at a time so that long texts fit in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                out = fn(batch.slice(start, 512))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps never recompute it."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, within: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 in the given order, however large the group.

    Rows are range-partitioned, numbered inside their partition, and shifted
    by the counts of the partitions before it. ``order`` should break ties, so
    that a large group spreads over partitions.
    """
    keys = [F.col(k) for k in within]
    parts = saved(df.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id()), "ranked")
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("part", *within).agg(F.count("*").alias("n"))
    shifts = counts.select("part", *within, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    local = parts.withColumn("local", F.row_number().over(Window.partitionBy("part", *keys).orderBy(*order)))
    same = local["part"] == shifts["part"]
    for key in within:
        same &= local[key].eqNullSafe(shifts[key])
    return local.join(shifts, same).select(
        *[local[c] for c in df.columns], (local["local"] + shifts["shift"]).alias(name)
    )
