"""A stored feature matrix brought up to date after loads, redoing only what they touched.

Every load notes the hours its rows fall into before it moves its marks (see
:meth:`~perpflow.sources.store.FeedStore.note_changes`). An update joins just
those hours again. From the first of them on, a symbol's funding rate is
carried forward once more, since a changed settlement reaches every hour up to
the next one; hours whose rate stays the same are not rewritten unless they
share a partition with one that changes.

The new partitions are staged before they replace the old ones, and noted
changes count as settled only after that. An update that stops midway is
finished, or done again, by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, FUNDING_RATE, HOUR_MS
from ..functions.timecols import floor_time, year_of
from ..operators import features as fx
from ..operators.fill import forward_fill, with_fill_bucket
from ..sources.store import FeedStore, few_listing_tasks
from ..streaming.matrix import YEAR, publish, recover
from . import matrix as mx

VALUES = [c for c in mx.MATRIX_COLUMNS if c not in ("symbol", "ts")]


def write_matrix(matrix: DataFrame, path: str, split: bool = True) -> None:
    """Write a matrix by symbol and year, the form that updates work on, or unsplit, to be published from there."""
    rows = matrix.withColumn(YEAR, year_of("ts"))
    if not split:
        rows.write.parquet(path)
        return
    (
        rows.repartition("symbol", YEAR)
        .sortWithinPartitions("symbol", YEAR, "ts")
        .write.mode("errorifexists")
        .partitionBy("symbol", YEAR)
        .parquet(path)
    )


def rejoined(store: FeedStore, hours: DataFrame, first_hour: int) -> DataFrame:
    """Matrix rows of the given (symbol, ts), with ``raw_funding`` but no carried rate."""
    rows = None
    for spec in FEEDS:
        part = mx.tagged_schema_frame(mx.tag_feed(store.scan(spec), spec, lo_raw=first_hour))
        rows = part if rows is None else rows.unionByName(part)
    touched = rows.join(hours, ["symbol", "ts"], "left_semi")
    joined = mx.hour_rows(with_fill_bucket(touched, "ts")).where("joined")
    return joined.withColumn("basis_rate", fx.basis_rate()).select("symbol", "ts", *[c for c in VALUES if c != "funding_rate"], "raw_funding")


def settled_rates(store: FeedStore, first_hour: int) -> DataFrame:
    """The latest rate settled in each (symbol, ts)."""
    funding = store.scan(FUNDING_RATE).where(F.col("fundingtime") >= first_hour).where("fundingrate is not null")
    return funding.groupBy("symbol", floor_time("fundingtime", HOUR_MS).alias("ts")).agg(
        F.max_by("fundingrate", "fundingtime").alias("raw_funding")
    )


def update_matrix(spark: SparkSession, store: FeedStore, path: str, work: str) -> DataFrame:
    """Carry every noted change over into the matrix at ``path``.

    Returns (symbol, ts, change) for the rows that were ``added`` or
    ``changed``. Without noted changes nothing is written.
    """
    recover(spark, path)
    noted = store.pending_changes()
    none = spark.createDataFrame([], "symbol string, ts long, change string")
    if not noted:
        return none
    # only rows of period 1h belong to the matrix, and funding, which has no period
    hours = store.changed_hours(noted).where(F.coalesce("period", F.lit("1h")) == "1h").select("symbol", "ts").distinct()
    first_hour = hours.agg(F.min("ts")).first()[0]
    if first_hour is None:
        store.settle_changes(noted)
        return none

    start = hours.groupBy("symbol").agg(F.min("ts").alias("from_ts"))
    with few_listing_tasks(spark):
        old = spark.read.schema(mx.matrix_schema()).parquet(path).select(*mx.MATRIX_COLUMNS)
    mine = old.join(start, "symbol")
    seed = mine.where("ts < from_ts").groupBy("symbol").agg(F.max_by("funding_rate", "ts").alias("seed"))
    later = mine.where(F.col("ts") >= F.lit(first_hour)).where("ts >= from_ts").drop("from_ts", "funding_rate")
    kept = later.join(hours, ["symbol", "ts"], "left_anti").join(settled_rates(store, first_hour), ["symbol", "ts"], "left")
    fresh = rejoined(store, hours, first_hour).unionByName(kept)
    filled = forward_fill(fresh, "raw_funding", "funding_rate", "ts", seed=seed).select(*mx.MATRIX_COLUMNS)

    before = old.where(F.col("ts") >= F.lit(first_hour)).select("symbol", "ts", F.struct(*VALUES).alias("before"))
    now = F.struct(*VALUES)
    change = F.when(F.col("before").isNull(), "added").when(~now.eqNullSafe(F.col("before")), "changed")
    compared = filled.join(before, ["symbol", "ts"], "left").withColumn("change", change).drop("before")
    compared.write.parquet(f"{work}/compared")
    compared = spark.read.schema(compared.schema).parquet(f"{work}/compared").withColumn(YEAR, year_of("ts"))

    # a partition with a changed row is replaced whole, together with its rows from before the first touched hour
    changed = compared.where("change is not null").select("symbol", "ts", "change")
    parts = changed.select("symbol", year_of("ts").alias(YEAR)).distinct()
    earlier = mine.where("ts < from_ts").withColumn(YEAR, year_of("ts")).where(F.col(YEAR) >= year_of(F.lit(first_hour)))
    merged = compared.select(*mx.MATRIX_COLUMNS, YEAR).union(earlier.select(*mx.MATRIX_COLUMNS, YEAR)).join(parts, ["symbol", YEAR], "left_semi")
    stage = f"{path}_staging/{uuid.uuid4().hex}"
    write_matrix(merged.select(*mx.MATRIX_COLUMNS), stage, False)
    publish(spark, stage, path)
    store.settle_changes(noted)
    store.fs.remove_own(stage)
    return changed


def with_changes(matrix: DataFrame, changes: DataFrame) -> DataFrame:
    """Every matrix row with what the update did to it: ``added``, ``changed`` or ``kept``."""
    return matrix.join(changes, ["symbol", "ts"], "left").select(*mx.MATRIX_COLUMNS, F.coalesce("change", F.lit("kept")).alias("change"))
