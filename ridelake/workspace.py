"""Shared working storage: where jobs stage tables, checkpoints and materialised results.

On a cluster this must be a folder every executor sees (HDFS, S3, ...). The root is the
session's ``spark.checkpoint.dir``; nothing here ever falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for staging, "
            "stream checkpoints and materialised results"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/ridelake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder and cut its lineage.

    Used where a small result is read several times (checked, counted, then written),
    so the expensive input scan runs once, and a lost executor recomputes from the
    checkpoint instead of from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
