"""A feature matrix kept current while the seven feed tables grow.

Each feed is read as a file stream of appended rows. Every row is tagged as a
matrix input (see :func:`perpflow.plans.matrix.tag_feed`) and the seven
streams are unioned into one query. Each micro-batch:

1. writes its tagged rows to an input table partitioned by symbol and
   micro-batch, so a re-run micro-batch replaces its own rows instead of
   adding copies;
2. finds, per symbol it touched, the earliest hour it touched: no hour
   before it can change, because joins are per hour and the fill only looks
   back;
3. recomputes the matrix of those symbols from that hour on, seeded with the
   funding rate the result already shows just before it, so late funding or
   a late feed row corrects every later hour;
4. rewrites only the touched ``(symbol, year)`` partitions of the result,
   staged first because they are computed from the result itself. A publish
   that was interrupted is finished from its stage before the next
   computation reads the result, so a re-run micro-batch never starts from
   half-written partitions.

:func:`compact_inputs` folds the micro-batches' rows into one base per symbol
while the stream is stopped; later micro-batches are added beside the base.

The result table is updated in place, and after every feed has fully
streamed it equals the batch matrix over the final tables, whatever the
arrival order and micro-batch split. Restarting on the same checkpoint
resumes without duplicates. Work per micro-batch grows with the span it
touches, not with the symbols' whole history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..feeds import FEEDS, FUNDING_RATE
from ..functions.timecols import year_of
from ..operators.fill import FILL_BUCKET_MS, forward_fill, with_fill_bucket
from ..operators import features as fx
from ..plans import matrix as mx
from ..sources.store import PUBLISHED, STAGED, FileSystem, few_listing_tasks, is_missing, replace_partitions

EPOCH = "epoch"
# Rows that one task folds, so that the memory it takes stays the same however many there are.
FOLD_ROWS = 100_000
# The number that folded rows are kept under; micro-batches count from 0.
BASE = -1
YEAR = "year"


def _tagged_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    out = None
    for spec in FEEDS:
        reader = spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        tagged = mx.tagged_schema_frame(mx.tag_feed(reader.parquet(f"{landing}/{spec.table}"), spec))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _result_schema(spark: SparkSession) -> T.StructType:
    fields = [f for f in mx.matrix_schema().fields] + [T.StructField(YEAR, T.IntegerType())]
    return T.StructType(fields)


def _read_result(spark: SparkSession, result_path: str) -> DataFrame | None:
    try:
        with few_listing_tasks(spark):
            return spark.read.schema(_result_schema(spark)).parquet(result_path)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return None


def publish(spark: SparkSession, stage: str, result_path: str) -> None:
    """Replace the partitions of the result that a complete stage holds, then mark the stage."""
    replace_partitions(spark.read.schema(_result_schema(spark)).parquet(stage), ["symbol", YEAR], ["ts"], result_path)
    FileSystem(spark).touch(f"{stage}/{PUBLISHED}")


def recover(spark: SparkSession, result_path: str) -> None:
    """Finish publishes that were interrupted; stages that were not written completely are ignored."""
    fs = FileSystem(spark)
    for stage in fs.children(f"{result_path}_staging"):
        if fs.exists(f"{stage}/_SUCCESS") and not fs.exists(f"{stage}/{PUBLISHED}"):
            publish(spark, stage, result_path)


def inputs_folder(spark: SparkSession, inputs_path: str) -> str:
    """Where the kept rows are: ``inputs_path``, or the latest folder that a compaction has completed."""
    fs = FileSystem(spark)
    whole = [c for c in fs.children(f"{inputs_path}_folded") if fs.exists(f"{c}/{STAGED}")]
    return max(whole, key=lambda c: int(c.rsplit("-", 1)[1])) if whole else inputs_path


def read_inputs(spark: SparkSession, inputs_path: str) -> DataFrame:
    """The kept rows of all feeds, with the micro-batch that brought them, or ``BASE``."""
    tagged = mx.tagged_schema_frame(mx.tag_feed(spark.createDataFrame([], FUNDING_RATE.schema), FUNDING_RATE)).schema
    schema = T.StructType([*tagged.fields, T.StructField(EPOCH, T.LongType())])
    try:
        with few_listing_tasks(spark):
            return spark.read.schema(schema).parquet(inputs_folder(spark, inputs_path)).select(*schema.fieldNames())
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return spark.createDataFrame([], schema)


def compact_inputs(spark: SparkSession, inputs_path: str) -> None:
    """Fold the rows kept from all micro-batches into one base per symbol, each row once.

    Run it while the stream is stopped; the stream then goes on from its
    checkpoint. The base is written to a new folder, which takes the old one's
    place at the moment it is marked whole, so a stop midway loses no row.
    Superseded folders are no longer read. Without new micro-batches since the
    last compaction nothing is written.
    """
    kept = read_inputs(spark, inputs_path)
    if kept.where(F.col(EPOCH) != BASE).isEmpty():
        return
    # A micro-batch that was run again after a compaction has brought its rows twice.
    tasks = kept.count() // FOLD_ROWS + 1
    rows = kept.drop(EPOCH).withColumn(YEAR, year_of("ts")).repartition(tasks, "symbol", YEAR).dropDuplicates().drop(YEAR)
    fs = FileSystem(spark)
    tried = [int(c.rsplit("-", 1)[1]) for c in fs.children(f"{inputs_path}_folded")]
    folder = f"{inputs_path}_folded/inputs-{max(tried, default=0) + 1}"
    rows.withColumn(EPOCH, F.lit(BASE).cast("bigint")).write.partitionBy("symbol", EPOCH).parquet(folder)
    fs.touch(f"{folder}/{STAGED}")


def kept_report(spark: SparkSession, inputs_path: str, result_path: str) -> DataFrame:
    """(symbol, input_rows, matrix_rows, last_ts): what is kept for each symbol, and what the matrix holds of it."""
    kept = read_inputs(spark, inputs_path).groupBy("symbol").agg(F.count(F.lit(1)).alias("input_rows"))
    result = _read_result(spark, result_path)
    if result is None:
        result = spark.createDataFrame([], mx.matrix_schema())
    rows = result.groupBy("symbol").agg(F.count(F.lit(1)).alias("matrix_rows"), F.max("ts").alias("last_ts"))
    return kept.join(rows, "symbol", "left").select("symbol", "input_rows", F.coalesce("matrix_rows", F.lit(0)).cast("long").alias("matrix_rows"), "last_ts")


def refresh_symbols(spark: SparkSession, inputs_path: str, result_path: str, batch: DataFrame, epoch_id: int) -> None:
    """Store one micro-batch of tagged rows and rewrite the matrix hours it can change."""
    recover(spark, result_path)
    (
        batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        .repartition("symbol", year_of("ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol", EPOCH)
        .parquet(inputs_folder(spark, inputs_path))
    )
    inputs = read_inputs(spark, inputs_path)
    mine = inputs.where(F.col(EPOCH) == epoch_id)
    start = mine.groupBy("symbol").agg(F.min("ts").alias("from_ts"))
    if start.isEmpty():
        return
    rows = inputs.drop(EPOCH).join(start, "symbol").where(F.col("ts") >= F.col("from_ts")).drop("from_ts")

    old = _read_result(spark, result_path)
    seed = None
    keep = None
    if old is not None:
        before = old.join(start, "symbol").where(F.col("ts") < F.col("from_ts"))
        seed = before.groupBy("symbol").agg(F.max_by("funding_rate", "ts").alias("seed"))
        # Rows of rewritten years that come before the recomputed span stay as they are.
        keep = before.where(F.col(YEAR) >= year_of("from_ts")).drop("from_ts").select(*mx.MATRIX_COLUMNS)

    hours = mx.hour_rows(with_fill_bucket(rows, "ts", FILL_BUCKET_MS))
    filled = forward_fill(hours.where("joined"), "raw_funding", "funding_rate", "ts", seed=seed)
    fresh = filled.withColumn("basis_rate", fx.basis_rate()).select(*mx.MATRIX_COLUMNS)
    merged = fresh if keep is None else fresh.unionByName(keep)

    # Staged first: the new partitions are computed from the result table itself.
    stage = f"{result_path}_staging/epoch-{epoch_id}-{uuid.uuid4().hex[:8]}"
    merged.withColumn(YEAR, year_of("ts")).write.parquet(stage)
    publish(spark, stage, result_path)
    FileSystem(spark).remove_own(stage)


def start_matrix_stream(
    spark: SparkSession,
    landing: str,
    inputs_path: str,
    result_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the matrix at ``result_path`` from feed files under ``landing/{table}``."""
    stream = _tagged_stream(spark, landing, files_per_batch)
    writer = (
        stream.writeStream.foreachBatch(lambda df, epoch: refresh_symbols(spark, inputs_path, result_path, df, epoch))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The maintained matrix, in matrix column order."""
    with few_listing_tasks(spark):
        return spark.read.schema(_result_schema(spark)).parquet(result_path).select(*mx.MATRIX_COLUMNS)
