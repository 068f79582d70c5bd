"""Payment sessions kept current from the payment stream.

A late attempt can extend a session, or bridge two into one. So the stream only
keeps the attempts: each one is appended to a table, by Spark's own file sink.
Sessions are grouped from that table by the batch operator when they are read,
which drops whole-row repeats and splits a busy customer's timeline over time
buckets. The stream itself needs no state, however many attempts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.sessions import SESSION_GAP_SECONDS, sessionize
from payscope.session import job_root
from payscope.sources.schemas import PAYMENTS_SCHEMA
from payscope.streaming.jobs import payment_glob, payment_stream, take_available


def keep_attempts(stream: DataFrame, root: str) -> None:
    """Append every new attempt of a known customer that ``stream`` has available, then stop.

    After a restart Spark goes on where it stopped, and its file sink makes
    sure that readers see each attempt once.
    """
    attempts = stream.where(F.col("customer_id").isNotNull())
    take_available(stream.sparkSession, attempts.writeStream.format("parquet").option("path", f"{root}/attempts"), f"{root}/checkpoint")


def session_table(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of all attempts kept under ``root`` so far, whole-row repeats counted once."""
    return sessionize(spark.read.schema(PAYMENTS_SCHEMA).parquet(f"{root}/attempts"), gap_seconds, distinct=True).select(
        "customer_id", "session_start", "session_end", "attempts", "successful", "amount"
    )


def payment_sessions_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the new payment files of ``data_dir`` and return the sessions of all attempts."""
    root = job_root(spark, data_dir, "streams/payment_attempts")
    keep_attempts(payment_stream(spark, payment_glob(data_dir)), root)
    return session_table(spark, root)
