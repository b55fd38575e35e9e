"""Compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every Parquet table of ``folder`` registered as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return int(v.tz_convert("UTC").value if v.tzinfo else v.value)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 9) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Spark output equals the expected rows as a bag, doubles to 1e-9 relative."""
    got = spark_df.toPandas()
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for c in got.columns:
        if pd.api.types.is_datetime64_any_dtype(got[c]) and got[c].dt.tz is None:
            got[c] = got[c].dt.tz_localize(zone)
    columns = columns or list(spark_df.columns)
    assert list(got.columns) == columns, f"columns {list(got.columns)} != {columns}"
    assert list(expected.columns) == columns, f"expected columns {list(expected.columns)} != {columns}"
    g = sorted(_rows(got, columns), key=_key)
    e = sorted(_rows(expected, columns), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n got      {a}\n expected {b}")
