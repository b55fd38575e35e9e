"""Derived tables whose partitions are replaced whole, and completed if a write stops midway."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .store import PUBLISHED, FileSystem, few_listing_tasks, is_missing, replace_partitions


class PartitionedTable:
    """A Parquet table at ``path``, split by ``parts`` and sorted by ``order`` within each partition."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, parts: list[str], order: list[str]):
        self.spark, self.path, self.schema, self.parts, self.order = spark, path.rstrip("/"), schema, parts, order
        self.fs = FileSystem(spark)

    def read(self, path: str | None = None) -> DataFrame:
        """The rows of the table, none if it was never written."""
        try:
            with few_listing_tasks(self.spark):
                return self.spark.read.schema(self.schema).parquet(path or self.path).select(*self.schema.fieldNames())
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.spark.createDataFrame([], self.schema)

    def _publish(self, stage: str) -> None:
        replace_partitions(self.read(stage), self.parts, self.order, self.path)
        self.fs.touch(f"{stage}/{PUBLISHED}")

    def recover(self) -> None:
        """Finish replacements that were interrupted. Call it before reading rows to compute new ones from."""
        for stage in self.fs.children(f"{self.path}_staging"):
            if self.fs.exists(f"{stage}/_WHOLE") and not self.fs.exists(f"{stage}/{PUBLISHED}"):
                self._publish(stage)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of every partition they fall into; other partitions are not touched.

        The rows may be computed from the table itself: they are staged whole
        before the first partition changes.
        """
        stage = f"{self.path}_staging/{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(stage)
        self.fs.touch(f"{stage}/_WHOLE")
        self._publish(stage)
        self.fs.remove_own(stage)
