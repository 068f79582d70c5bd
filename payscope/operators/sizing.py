"""Lineage cuts: tables written once under the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a temporary folder. On a cluster the folder
    must be set, since executors share no temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not folder and not sc.master.split("[")[0] == "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not folder:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payscope-"))
        folder = sc.getCheckpointDir()
    return folder


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage, for inputs read several times.

    The rows are written as a Parquet table in a fresh folder under the
    session's shared checkpoint folder and read back, so a lost executor never
    forces the upstream plan to rerun and later reads get column pruning.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, name: str, metrics: dict) -> tuple[DataFrame, dict]:
    """:func:`materialize` that also returns aggregate ``metrics``, observed while the rows are written."""
    observed = Observation(f"{name}-{uuid.uuid4().hex}")
    kept = materialize(df.observe(observed, *[e.alias(k) for k, e in metrics.items()]), name)
    return kept, dict(observed.get)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for an intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
