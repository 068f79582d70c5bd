"""Session settings the jobs rely on, and where jobs write their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from payscope.operators.sizing import checkpoint_dir

STATE_CONF = {
    # Streaming state (deduplication fingerprints, per-key aggregates) lives in
    # RocksDB on local disk with changelog checkpoints, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Small write buffers, as an executor has one or two for every partition's state.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.stateStore.rocksdb.maxWriteBufferNumber": "2",
    # Counting the rows would look up each key once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""Where streams keep their state; the streaming jobs apply these themselves."""

RECOMMENDED_CONF = {
    # Timestamps are local wall-clock times without a zone; keep every
    # conversion zone-free.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_CONF,
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "payscope") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder the jobs write their tables under.

    ``payscope.output.dir`` if set, else ``payscope-output`` in the shared
    checkpoint folder as it was configured. Spark works in a folder of its own
    below that one, with a new name for each session; tables and stream
    checkpoints must not lie there, or the next session would start anew.
    """
    root = spark.conf.get("payscope.output.dir", None)
    if root:
        return root.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = configured or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return folder.rstrip("/") + "/payscope-output"


def job_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output folder of job ``name`` for the tables of ``data_dir``.

    Outputs of different data folders never mix: the folder carries a short
    digest of the data folder's path.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"
