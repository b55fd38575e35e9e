"""Equi-joins on key columns where NULL matches NULL.

Landed rows can carry a NULL period (funding always does), and a plain
``join(other, cols)`` would never match those keys, so a merge would keep
both versions or lose the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with NULL-safe equality; key columns appear once, taken from the left."""
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols]
    out = lft.join(rgt, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.select("_l.*", *[F.col(f"_r.{c}") for c in right.columns if c not in cols])


# Stands in for NULL in string key columns while a series is windowed and
# joined, so partitioning and joins use plain equality on the same columns.
NULL_KEY = "\u0000"


def mask_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL in the listed string key columns with :data:`NULL_KEY`."""
    for c in cols:
        if dict(df.dtypes).get(c) == "string":
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(NULL_KEY)))
    return df


def unmask_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn :data:`NULL_KEY` back into NULL."""
    for c in cols:
        if dict(df.dtypes).get(c) == "string":
            df = df.withColumn(c, F.when(F.col(c) != F.lit(NULL_KEY), F.col(c)))
    return df
