"""Forward fill that stays parallel when one symbol holds most of the rows.

A plain ``last(x, ignorenulls) OVER (PARTITION BY symbol ORDER BY ts)`` puts
each symbol in one task. Here the window runs within ``(symbol, time
bucket)`` instead, and each bucket's first rows take the last value of the
buckets before it from a small per-bucket summary. The result equals the
plain window: the value at a row is the latest non-NULL value at or before
it, with no age limit, and rows before the first value stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import floor_time

# Width of the time buckets a fill runs in: 30 days of epoch milliseconds.
FILL_BUCKET_MS = 30 * 86400000

BUCKET = "fill_bucket"


def with_fill_bucket(df: DataFrame, order: str, bucket_ms: int = FILL_BUCKET_MS) -> DataFrame:
    """Add the bucket column a bucketed fill partitions on."""
    return df.withColumn(BUCKET, floor_time(order, bucket_ms))


def forward_fill(
    df: DataFrame,
    value: str,
    out: str,
    order: str,
    partition: list[str] | tuple[str, ...] = ("symbol",),
    tiebreak: list[str] | tuple[str, ...] = (),
    bucket_ms: int = FILL_BUCKET_MS,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Carry the last non-NULL ``value`` forward per ``partition`` in ``order``.

    Partition keys must not be NULL (feed symbols never are): the carry joins
    are plain equi-joins on the window's own partitioning, so the filled rows
    are never shuffled again. ``tiebreak`` columns order rows that share an
    ``order`` value. ``seed``
    optionally gives ``(*partition, seed)``: a value carried in from before the
    first row, used when no earlier row in ``df`` has one. The output has the
    input columns plus ``out`` (and keeps ``fill_bucket`` if the input had it).
    """
    partition = list(partition)
    had_bucket = BUCKET in df.columns
    base = df if had_bucket else with_fill_bucket(df, order, bucket_ms)
    keys = partition + [BUCKET]
    sort_cols = [order, *tiebreak]

    inner_w = Window.partitionBy(*keys).orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = base.withColumn("_fill_in", F.last(value, ignorenulls=True).over(inner_w))

    # A scalar ordering keeps the summary a hash aggregate; structs need a sort.
    order_key = F.struct(*sort_cols) if tiebreak else F.col(order)
    last_key: Column = F.when(F.col(value).isNotNull(), order_key)
    summary = inner.groupBy(*keys).agg(F.max_by(value, last_key).alias("_bucket_last"))
    carry_w = Window.partitionBy(*partition).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, F.last("_bucket_last", ignorenulls=True).over(carry_w).alias("_carry"))
    if seed is not None:
        seeds = seed.select(*partition, F.col("seed").alias("_seed"))
        carry = carry.join(seeds, partition, "left").select(*keys, F.coalesce("_carry", "_seed").alias("_carry"))

    filled = inner.join(carry, keys, "left").withColumn(out, F.coalesce("_fill_in", "_carry"))
    drop = ["_fill_in", "_carry"] + ([] if had_bucket else [BUCKET])
    return filled.drop(*drop)


def forward_fill_plain(df: DataFrame, value: str, out: str, order: str, partition=("symbol",)) -> DataFrame:
    """The single-window fill, one task per partition key; for small inputs and checks."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
