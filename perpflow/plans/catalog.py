"""The feeds and the feature matrix as lasting catalog entries that any session can query by name.

Tables are declared over their folders without a list of partitions. A session
that reads one finds the partitions in the folder as it then is, so symbols of
later loads appear without a refresh or a repair of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FEEDS, FUNDING_RATE, KLINES
from ..operators.features import BAR_COLUMNS, FEATURE_OF
from ..operators.fill import FILL_BUCKET_MS
from ..sources.store import FeedStore, few_listing_tasks

MATRIX = "feature_matrix"


def _hour(time: str) -> str:
    return f"{time} - pmod({time}, 3600000)"


def matrix_sql(database: str) -> str:
    """The feature matrix as a query over the tables of a database, with the funding rate carried forward.

    As in :mod:`~perpflow.operators.fill`, the rate is carried within spans of
    a symbol first and between them afterwards, so that no task has to take a
    symbol's whole history.
    """
    bars = ", ".join(BAR_COLUMNS)
    joins, features = [], []
    for spec in FEEDS:
        if spec not in (KLINES, FUNDING_RATE):
            column, name = FEATURE_OF[spec.table]
            joins.append(f"JOIN (SELECT symbol, {_hour(spec.time_col)} AS ts, {column} AS {name} FROM {database}.{spec.table} WHERE period = '1h') USING (symbol, ts)")
            features.append(name)
    return f"""
WITH settled AS (
  SELECT symbol, {_hour('fundingtime')} AS ts, max_by(fundingrate, fundingtime) AS settled_rate
  FROM {database}.funding_rate WHERE fundingrate IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT *, ts - pmod(ts, {FILL_BUCKET_MS}) AS span FROM (
    SELECT symbol, {_hour('open_time')} AS ts, {bars},
      round(try_divide(taker_buy_base, volume - taker_buy_base) * 10000D) / 10000D AS taker_ls_ratio
    FROM {database}.klines WHERE period = '1h'
  ) {' '.join(joins)} LEFT JOIN settled USING (symbol, ts)
), spans AS (
  SELECT symbol, span, last(span_rate, true) OVER (PARTITION BY symbol ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
  FROM (SELECT symbol, span, max_by(settled_rate, ts) FILTER (WHERE settled_rate IS NOT NULL) AS span_rate FROM hours GROUP BY ALL)
)
SELECT symbol, ts, {bars}, taker_ls_ratio,
  round(try_divide(close - index_close, index_close) * 1000000D) / 1000000D AS basis_rate,
  {', '.join(name for name in ('sumopeninterest', 'global_ls_acc_ratio', 'top_ls_acc_ratio', 'top_ls_pos_ratio') if name in features)},
  coalesce(last(settled_rate, true) OVER (PARTITION BY symbol, span ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), carried) AS funding_rate
FROM hours JOIN spans USING (symbol, span)"""


def publish_catalog(store: FeedStore, database: str) -> None:
    """Define the seven feed tables and the matrix view in ``database``, which is created if missing.

    Run it once. With a metastore the definitions outlive the application;
    entries that exist already are left alone.
    """
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/_catalog/{database}'")
    with few_listing_tasks(spark):
        for spec in FEEDS:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{spec.table} ({columns}) USING parquet LOCATION '{store.path(spec)}'")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{MATRIX} AS {matrix_sql(database)}")


def catalog_report(session: SparkSession, database: str) -> DataFrame:
    """What a session finds under each name: (name, kind, symbol, row_count, last_time)."""
    times = {spec.table: spec.time_col for spec in FEEDS} | {MATRIX: "ts"}
    found = [(t.name, "view" if t.tableType == "VIEW" else "table") for t in session.catalog.listTables(database) if t.name in times and not t.isTemporary]
    with few_listing_tasks(session):
        return session.sql(" UNION ALL ".join(
            f"SELECT '{name}' AS name, '{kind}' AS kind, symbol, count(*) AS row_count, max({times[name]}) AS last_time FROM {database}.{name} GROUP BY symbol"
            for name, kind in found
        ))
