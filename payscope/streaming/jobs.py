"""Streaming jobs over payment attempts arriving as files.

Each job reads the payment files as a stream and keeps its aggregate in Spark's
checkpointed state store. The current table is read from that saved state, so it
costs as much as there are keys, however many batches there were. A restart goes
on where the stream stopped. Nothing is dropped for lateness: there is no
watermark, and the state is one row per key (customer, hour or window and
method), so it stays bounded by the number of keys.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payscope import AS_OF
from payscope.functions.expressions import is_success
from payscope.session import STATE_CONF, job_root
from payscope.sources.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from payscope.sources.tables import PERIOD_TABLES, read_tables

HOUR = "1 hour"
TEN_MINUTES = "10 minutes"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

ANY_AGE = "36500d"
"""How late a file may arrive, by its modification time."""


BATCH_BYTES = 10**9
"""Size of the files that one micro-batch takes in, at most, unless a single file is larger."""


WINDOW_PARTITIONS = 16
"""Most partitions for state kept by time window: there are few windows, however many payments fall into them."""


def payment_stream(spark: SparkSession, paths: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Payment attempts of the files matching ``paths`` as a stream, read under the declared schema.

    Every micro-batch saves the state of all partitions, so files are taken
    together up to a size: the number of batches then follows the amount of data,
    not the number of files.

    Files are taken by modification time. One that is much older than those
    already read is read all the same; by default Spark would skip it.
    """
    return (
        spark.readStream.schema(PAYMENTS_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", ANY_AGE)
        .parquet(paths)
    )


def row_fingerprint(cols: Sequence[str] = PAYMENT_COLUMNS) -> list[Column]:
    """Two independent 64-bit hashes of a whole row plus its NULL pattern.

    Deduplication state then holds 16 bytes per distinct row instead of the
    row itself; NULL positions are hashed explicitly because the hash skips
    NULL values.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [
        F.xxhash64(F.lit("payscope-a"), nulls, *[F.col(c) for c in cols]).alias("_h1"),
        F.xxhash64(F.lit("payscope-b"), nulls, *[F.col(c) for c in cols]).alias("_h2"),
    ]


def distinct_stream(stream: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """``columns`` of the stream without whole-row repeats, however late the copy arrives."""
    return stream.select(*columns, *row_fingerprint()).dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")


def customer_metrics_updates(stream: DataFrame, products: DataFrame) -> DataFrame:
    """Running per-customer latest purchase, order count and spend of distinct successful rows."""
    # Filtered first: rows that never count need no place in the deduplication state.
    known = stream.where(is_success() & F.col("customer_id").isNotNull())
    rows = distinct_stream(known, ["customer_id", "order_id", "product_id", "transaction_date", "final_price"])
    cat = products.select(F.col("product_number").alias("product_id"))
    rows = rows.join(cat, "product_id")
    return rows.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count("order_id").alias("frequency"),
        F.sum(F.col("final_price").cast("long")).alias("monetary"),
    )


def hourly_orders_updates(stream: DataFrame, products: DataFrame) -> DataFrame:
    """Running successful orders and revenue per event-time hour."""
    cat = products.select(F.col("product_number").alias("product_id"))
    rows = stream.where(is_success()).join(cat, "product_id")
    return rows.groupBy(F.window("transaction_date", HOUR).start.alias("window_start")).agg(
        F.count("order_id").alias("orders"),
        F.sum(F.col("final_price").cast("long")).alias("revenue"),
    )


def failure_rate_updates(stream: DataFrame, methods: DataFrame) -> DataFrame:
    """Running attempts and failures per ten-minute event-time window and payment method."""
    meth = methods.select(F.col("method_id").alias("payment_id"), "name")
    rows = stream.join(meth, "payment_id")
    return rows.groupBy(F.window("transaction_date", TEN_MINUTES).start.alias("window_start"), "name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~is_success(), F.lit(1))).alias("failed"),
    )


def take_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run ``writer`` on everything available with its progress kept under ``checkpoint``, then stop."""
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_available(updates: DataFrame, checkpoint: str, max_partitions: int | None = None) -> None:
    """Take everything available into the aggregate kept under ``checkpoint``, then stop.

    Every batch opens and saves the state of each partition, and every reader opens
    it again, however few keys it has. ``max_partitions`` limits their number where
    keys are few. State that was begun with another number keeps it.
    """
    spark = updates.sparkSession
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    if max_partitions:
        spark.conf.set(SHUFFLE_PARTITIONS, min(max_partitions, int(usual)))
    try:
        take_available(spark, updates.writeStream.outputMode("update").format("noop"), checkpoint)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def saved_state(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The aggregate kept under ``checkpoint``, one row per key.

    ``keys`` and ``values`` name its columns with their types, in the query's order.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key").cast(f"struct<{keys}>"), F.col("value").cast(f"struct<{values}>")).select("key.*", "value.*")


def _checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{job_root(spark, data_dir, f'streams/{name}')}/checkpoint"


def payment_glob(data_dir: str) -> str:
    """Glob matching the yearly payment tables of ``data_dir``, each named with or without ``.parquet``."""
    names = sorted(PERIOD_TABLES.values())
    return os.path.join(data_dir, "{" + ",".join(f"{n}{end}" for n in names for end in (".parquet", "")) + "}")


# ---------------------------------------------------------------- jobs


def customer_metrics_stream_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Maintain per-customer RFM metrics from the payment stream; write and return the current table."""
    checkpoint = _checkpoint(spark, data_dir, "customer_metrics")
    run_available(customer_metrics_updates(payment_stream(spark, payment_glob(data_dir)), read_tables(spark, data_dir).products), checkpoint)
    table = f"{job_root(spark, data_dir, 'streams/customer_metrics')}/table"
    saved_state(
        spark, checkpoint, "customer_id: bigint", "last_purchase: timestamp_ntz, frequency: bigint, monetary: bigint"
    ).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase").cast("date")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def hourly_orders_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain successful orders and revenue per event-time hour; return the current table."""
    checkpoint = _checkpoint(spark, data_dir, "hourly_orders")
    updates = hourly_orders_updates(payment_stream(spark, payment_glob(data_dir)), read_tables(spark, data_dir).products)
    run_available(updates, checkpoint, WINDOW_PARTITIONS)
    return saved_state(spark, checkpoint, "window_start: timestamp_ntz", "orders: bigint, revenue: bigint")


def failure_rate_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain attempts and failures per ten-minute window and method; return the current table."""
    checkpoint = _checkpoint(spark, data_dir, "failure_rate")
    updates = failure_rate_updates(payment_stream(spark, payment_glob(data_dir)), read_tables(spark, data_dir).methods)
    run_available(updates, checkpoint, WINDOW_PARTITIONS)
    state = saved_state(spark, checkpoint, "window_start: timestamp_ntz, name: string", "attempts: bigint, failed: bigint")
    return state.withColumn("failure_rate", (F.col("failed") / F.col("attempts")).cast("double"))


# ------------------------------------------------- reference SQL (DuckDB)

HOURLY_ORDERS_STREAM_SQL = """
SELECT date_trunc('hour', s.transaction_date) AS window_start, CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(final_price) AS BIGINT) AS revenue
FROM (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18) s
JOIN products p ON s.product_id = p.product_number
WHERE s.message_id = 1
GROUP BY window_start
"""

FAILURE_RATE_STREAM_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, s.transaction_date) AS window_start, pm.name,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(CASE WHEN message_id <> 1 THEN 1 END) AS BIGINT) AS failed,
       CAST(count(CASE WHEN message_id <> 1 THEN 1 END) AS DOUBLE) / count(*) AS failure_rate
FROM (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18) s
JOIN paying_methods pm ON s.payment_id = pm.method_id
GROUP BY window_start, pm.name
"""
