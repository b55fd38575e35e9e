"""Where jobs put the tables they write.

Jobs that write (loads, materialized matrices, staging) put their output in
the shared folder the cluster names in ``spark.checkpoint.dir``, under a
fresh subfolder per run, so every executor sees the same files and a lost
executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When it is unset and Spark runs in local mode, a fresh local folder is set
    as the checkpoint folder; on a cluster an unset folder is an error, since
    a machine-local folder would not be shared by the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return str(base).rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="perpflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/perpflow/{label}-{uuid.uuid4().hex[:12]}"
