"""Turn text columns numeric, all or nothing per column.

A column becomes BIGINT when every non-empty value is a 64-bit integer,
DOUBLE when every one is a decimal number, and otherwise stays text. Empty
strings become NULL in converted columns. The decision takes one aggregate
over the data (one flag pair per column, so the result is a single small
row), then one projection applies every cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_decimal_text, is_integer_text


def numeric_types(df: DataFrame, cols: list[str]) -> dict[str, str]:
    """The type each listed text column coerces to: ``bigint``, ``double`` or ``string``."""
    aggs = []
    for c in cols:
        counted = F.col(c).isNotNull() & (F.col(c) != "")
        aggs.append(F.coalesce(F.bool_and(F.when(counted, is_integer_text(c))), F.lit(False)).alias(f"{c}__int"))
        aggs.append(F.coalesce(F.bool_and(F.when(counted, is_decimal_text(c))), F.lit(False)).alias(f"{c}__num"))
        aggs.append(F.count(F.when(counted, 1)).alias(f"{c}__n"))
    flags = df.agg(*aggs).first()
    out = {}
    for c in cols:
        if flags[f"{c}__n"] == 0:
            out[c] = "string"
        elif flags[f"{c}__int"]:
            out[c] = "bigint"
        elif flags[f"{c}__num"]:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def coerce_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` with each listed text column cast to the type all its values allow."""
    types = numeric_types(df, cols)
    select = []
    for name in df.columns:
        t = types.get(name)
        if t in ("bigint", "double"):
            select.append(F.when(F.col(name) != "", F.col(name).try_cast(t)).cast(t).alias(name))
        else:
            select.append(F.col(name))
    return df.select(*select)
