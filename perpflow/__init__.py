"""perpflow: futures market-data loading and hourly features on Spark.

Saved exchange API responses are decoded, screened and loaded incrementally
into partitioned Parquet feed tables with per-series watermarks and
last-arrival-wins upserts; the stored feeds are joined into an hourly feature
matrix per symbol. Everything runs as DataFrame, SQL and Structured Streaming
jobs.
"""

__version__ = "0.1.0"
