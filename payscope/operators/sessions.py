"""Sessions of payment attempts separated by a gap of inactivity.

A session starts at a customer's first attempt and at every attempt more than
``gap`` after the previous one. Finding "the previous attempt" needs the
customer's attempts in time order; instead of one window over all of a
customer's rows (one task for a customer with a huge share of the rows), the
work is split into fixed time buckets:

1. Attempts are reduced to one row per customer and timestamp.
2. Inside each (customer, bucket) window: the previous attempt, whether the
   attempt starts a session, and the latest session start so far.
3. Per bucket: first and last attempt and latest internal start; a window over
   the customer's buckets (one row per busy bucket) carries the session in
   effect into each bucket and decides whether its first attempt starts one.
4. Each attempt's session start is its bucket-internal start, else the one
   carried in; sessions are then plain aggregates.

Attempts without a timestamp fall in their own bucket, ordered before every
real one, and form one session per customer with no start or end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import epoch_micros, is_success

SESSION_GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600
PARTS_PER_INPUT_PART = 8
"""Partitions that attempts are dealt out to, for each one they are read in."""
NO_TIME_BUCKET = -(2**63)
"""Bucket of attempts without a timestamp; it sorts before every real bucket."""


def sessionize(
    rows: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
    distinct: bool = False,
) -> DataFrame:
    """One row per session: customer, start, end, attempts, successful, successful amount.

    With ``distinct=True`` whole-row repeats are removed first. Rows are
    hash-partitioned once by customer and time bucket; removing repeats, the
    per-timestamp reduction, the in-bucket window and the bucket summary all
    reuse that partitioning. The number of partitions follows the input's, so
    that a task needs no more memory when there are more attempts.
    """
    keyed = rows.withColumn("_b", time_bucket(bucket_seconds))
    keyed = keyed.repartition(PARTS_PER_INPUT_PART * max(rows.rdd.getNumPartitions(), 1), "customer_id", "_b")
    if distinct:
        keyed = keyed.distinct()
    per_ts = keyed.groupBy("customer_id", "_b", "transaction_date").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count(F.when(is_success(), F.lit(1))).alias("_ok"),
        F.sum(F.when(is_success(), F.col("final_price").cast("long"))).alias("_amount"),
    )
    return sessions_of_points(per_ts, gap_seconds)


def time_bucket(bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """Number of the fixed time bucket ``transaction_date`` falls in (``NO_TIME_BUCKET`` without one)."""
    bucket = F.floor(epoch_micros("transaction_date") / F.lit(bucket_seconds * 1_000_000))
    return F.coalesce(bucket, F.lit(NO_TIME_BUCKET).cast("long"))


def attempt_points(rows: DataFrame) -> DataFrame:
    """Attempts reduced to one row per customer and timestamp: attempts, successful, successful amount."""
    return rows.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count(F.when(is_success(), F.lit(1))).alias("_ok"),
        F.sum(F.when(is_success(), F.col("final_price").cast("long"))).alias("_amount"),
    )


def sessionize_points(
    points: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Sessions of partial :func:`attempt_points` rows; one timestamp may appear several times."""
    keyed = points.withColumn("_b", time_bucket(bucket_seconds)).repartition("customer_id", "_b")
    per_ts = keyed.groupBy("customer_id", "_b", "transaction_date").agg(
        F.sum("_attempts").alias("_attempts"), F.sum("_ok").alias("_ok"), F.sum("_amount").alias("_amount")
    )
    return sessions_of_points(per_ts, gap_seconds)


def sessions_of_points(per_ts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of rows with one row per customer, bucket ``_b`` and timestamp (steps 2 to 4)."""
    gap = F.lit(gap_seconds * 1_000_000)
    per_ts = per_ts.withColumn("_t", epoch_micros("transaction_date"))
    in_bucket = Window.partitionBy("customer_id", "_b").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    per_ts = per_ts.withColumn("_inner_start", F.when(prev.isNotNull() & (F.col("_t") - prev > gap), F.col("_t")))
    per_ts = per_ts.withColumn(
        "_run_start", F.max("_inner_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )

    buckets = per_ts.groupBy("customer_id", "_b").agg(
        F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"), F.max("_inner_start").alias("_blast")
    )
    over_buckets = Window.partitionBy("customer_id").orderBy("_b")
    prev_max = F.lag("_bmax").over(over_buckets)
    buckets = buckets.withColumn(
        "_first_starts", prev_max.isNull() | (F.col("_bmin") - prev_max > gap)
    ).withColumn(
        "_last_start", F.coalesce(F.col("_blast"), F.when(F.col("_first_starts"), F.col("_bmin")))
    )
    carried = F.max("_last_start").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        "customer_id",
        "_b",
        F.when(F.col("_first_starts"), F.col("_bmin")).otherwise(carried).alias("_entry_start"),
    )

    labelled = per_ts.join(buckets, ["customer_id", "_b"]).withColumn(
        "_start", F.coalesce(F.col("_run_start"), F.col("_entry_start"))
    )
    return labelled.groupBy("customer_id", "_start").agg(
        F.min("transaction_date").alias("session_start"),
        F.max("transaction_date").alias("session_end"),
        F.sum("_attempts").cast("long").alias("attempts"),
        F.sum("_ok").cast("long").alias("successful"),
        F.sum("_amount").alias("amount"),
    ).drop("_start")
