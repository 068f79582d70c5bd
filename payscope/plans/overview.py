"""Reports over all customers: monthly revenue, timing, promotions, channels, methods, orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.expressions import is_promoted, is_success, month_label, percent_sql, percent_text, weekday_name
from payscope.operators.payments import join_methods, stack_periods
from payscope.operators.sessions import sessionize
from payscope.operators.shares import share_of_total
from payscope.sources.schemas import PAYMENT_COLUMNS
from payscope.plans.segment_slices import all_customer_rows, slice_sql
from payscope.sources.tables import read_tables


def monthly_revenue(rows: DataFrame) -> DataFrame:
    """Orders, distinct paying customers and revenue per calendar month."""
    return (
        rows.groupBy(month_label().alias("month"))
        .agg(
            F.count("order_id").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum(F.col("final_price").cast("long")).alias("revenue"),
        )
        .orderBy("month")
    )


def payment_success_rate_by_method(attempts: DataFrame) -> DataFrame:
    """Attempts, successes and success rate per payment-method name (retries count)."""
    out = attempts.groupBy("name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(is_success(), F.lit(1))).alias("successes"),
    )
    return out.withColumn("success_rate", percent_text("successes", "attempts")).orderBy(F.desc("attempts"), "name")


def weekday_hour_orders(rows: DataFrame) -> DataFrame:
    """Orders per weekday and hour of day, as a share of all orders."""
    keyed = rows.select(
        weekday_name().alias("weekday"), F.hour("transaction_date").cast("int").alias("hour"), "order_id"
    )
    return share_of_total(keyed, ["weekday", "hour"], F.count("order_id"), "num_order", None).orderBy(
        F.desc("num_order"), "weekday", "hour"
    )


def promotion_performance(rows: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per promotion code (exact text)."""
    return (
        rows.where(is_promoted())
        .groupBy("promotion_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum(F.col("final_price").cast("long")).alias("revenue"),
        )
        .orderBy(F.desc("orders"), "promotion_id")
    )


def channel_mix_by_month(rows: DataFrame) -> DataFrame:
    """Orders per month and channel with each channel's share within the month."""
    keyed = rows.select(month_label().alias("month"), "online_offline", "order_id")
    return share_of_total(
        keyed, ["month", "online_offline"], F.count("order_id"), "num_order", None, "pct", within=["month"]
    ).orderBy("month", F.desc("num_order"), "online_offline")


def order_attempt_outcomes(rows: DataFrame) -> DataFrame:
    """Per order: attempts, failed attempts, whether it succeeded, first and last attempt.

    Whole-row repeats are removed first. The rows are hash-partitioned by
    ``order_id`` once; removing repeats and both aggregation steps then reuse
    that partitioning, so the plan has a single shuffle. Customers per order
    are counted from a per-(order, customer) step instead of a distinct
    aggregate.
    """
    keyed = rows.select(*PAYMENT_COLUMNS).where(F.col("order_id").isNotNull()).repartition("order_id").distinct()
    per_customer = keyed.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count(F.when(~is_success(), F.lit(1))).alias("_failed"),
        F.max(is_success()).alias("_ok"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )
    return per_customer.groupBy("order_id").agg(
        F.sum("_attempts").cast("long").alias("attempts"),
        F.sum("_failed").cast("long").alias("failed_attempts"),
        F.coalesce(F.max("_ok"), F.lit(False)).alias("succeeded"),
        F.min("_first").alias("first_attempt"),
        F.max("_last").alias("last_attempt"),
        F.count("customer_id").alias("customers"),
    )


def payment_sessions(rows: DataFrame) -> DataFrame:
    """Sessions of each customer's attempts, split by more than 30 minutes of inactivity.

    Attempts without a timestamp make one session per customer with no start or end.

    Whole-row repeats are removed inside the sessionization, on the same
    partitioning its first steps use.
    """
    return sessionize(rows.where(F.col("customer_id").isNotNull()), distinct=True).select(
        "customer_id", "session_start", "session_end", "attempts", "successful", "amount"
    )


# ---------------------------------------------------------------- jobs


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(all_customer_rows(spark, data_dir))


def payment_success_rate_by_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return payment_success_rate_by_method(join_methods(stack_periods(*t.periods), t.methods))


def weekday_hour_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_orders(all_customer_rows(spark, data_dir))


def promotion_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_performance(all_customer_rows(spark, data_dir))


def channel_mix_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_mix_by_month(all_customer_rows(spark, data_dir))


def order_attempt_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_attempt_outcomes(stack_periods(*read_tables(spark, data_dir).periods))


# ------------------------------------------------- reference SQL (DuckDB)

MONTHLY_REVENUE_SQL = slice_sql(None) + """
SELECT strftime(transaction_date, '%Y-%m') AS month, CAST(count(order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(final_price) AS BIGINT) AS revenue
FROM d GROUP BY month
"""

PAYMENT_SUCCESS_RATE_BY_METHOD_SQL = slice_sql(None, outcome="all", products=False, methods=True) + f"""
SELECT name, CAST(count(*) AS BIGINT) AS attempts, CAST(count(CASE WHEN message_id = 1 THEN 1 END) AS BIGINT) AS successes,
       {percent_sql("count(CASE WHEN message_id = 1 THEN 1 END)", "count(*)")} AS success_rate
FROM d GROUP BY name
"""

WEEKDAY_HOUR_ORDERS_SQL = slice_sql(None) + f"""
SELECT dayname(transaction_date) AS weekday, CAST(hour(transaction_date) AS INTEGER) AS hour,
       CAST(count(order_id) AS BIGINT) AS num_order,
       {percent_sql("count(order_id)", "sum(count(order_id)) OVER ()")} AS percent
FROM d GROUP BY weekday, hour
"""

PROMOTION_PERFORMANCE_SQL = slice_sql(None) + """
SELECT promotion_id, CAST(count(order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(final_price) AS BIGINT) AS revenue
FROM d WHERE promotion_id <> '0' GROUP BY promotion_id
"""

CHANNEL_MIX_BY_MONTH_SQL = slice_sql(None) + f"""
SELECT strftime(transaction_date, '%Y-%m') AS month, online_offline, CAST(count(order_id) AS BIGINT) AS num_order,
       {percent_sql("count(order_id)", "sum(count(order_id)) OVER (PARTITION BY strftime(transaction_date, '%Y-%m'))")} AS pct
FROM d GROUP BY month, online_offline
"""

ORDER_ATTEMPT_OUTCOMES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(CASE WHEN message_id <> 1 THEN 1 END) AS BIGINT) AS failed_attempts,
       coalesce(bool_or(message_id = 1), false) AS succeeded,
       min(transaction_date) AS first_attempt, max(transaction_date) AS last_attempt,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT * FROM payment_history_17 UNION SELECT * FROM payment_history_18)
WHERE order_id IS NOT NULL GROUP BY order_id
"""



def payment_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_sessions(stack_periods(*read_tables(spark, data_dir).periods))


PAYMENT_SESSIONS_SQL = """
WITH r AS (
    SELECT * FROM (SELECT * FROM payment_history_17 UNION SELECT * FROM payment_history_18)
    WHERE customer_id IS NOT NULL
),
o AS (
    SELECT *, CASE WHEN transaction_date IS NULL THEN 0
                   WHEN lag(transaction_date) OVER w IS NULL
                     OR transaction_date - lag(transaction_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM r WINDOW w AS (PARTITION BY customer_id, transaction_date IS NULL ORDER BY transaction_date)
),
s AS (
    SELECT *, sum(st) OVER (PARTITION BY customer_id, transaction_date IS NULL ORDER BY transaction_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM o
)
SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(CASE WHEN message_id = 1 THEN 1 END) AS BIGINT) AS successful,
       CAST(sum(CASE WHEN message_id = 1 THEN final_price END) AS BIGINT) AS amount
FROM s GROUP BY customer_id, sid
"""
