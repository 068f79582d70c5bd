"""Cohort reports: retention, channel mix, revenue and acquisition by first-purchase month.

A customer's cohort is the calendar month of their first purchase among the
rows a report reads; ``month_n`` counts calendar-month boundaries since then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import percent_sql, percent_text
from payscope.operators.cohorts import cohort_retention, cohort_retention_counts, customer_months, month_label_of_index
from payscope.operators.payments import label_segments
from payscope.plans.segment_slices import all_customer_rows, labelled_sql, segment_slice, slice_sql
from payscope.plans.segment_table import BEST, LOST_BAD, segment_table

CHANNELS = [("Online", "num_onl", "pct_order_onl"), ("Offline", "num_off", "pct_order_off"),
            ("Not payment", "num_not_payment", "pct_order_not_payment")]
"""Channel values counted by the channel mix, with their count and share columns."""


def cohort_retention_vs_peak(rows: DataFrame) -> DataFrame:
    """Retention measured against the cohort's largest monthly count (month 0's)."""
    c = cohort_retention_counts(rows)
    peak = F.max("retained_customers").over(Window.partitionBy("_first"))
    return (
        c.withColumn("max_retained_by_fmonth", peak)
        .select(
            F.col("cohort_month").alias("first_month"),
            "month_n",
            "retained_customers",
            "max_retained_by_fmonth",
            percent_text("retained_customers", "max_retained_by_fmonth").alias("percent"),
        )
        .orderBy("first_month", "month_n", F.desc("retained_customers"))
    )


def cohort_channel_mix(rows: DataFrame) -> DataFrame:
    """Rows per cohort and month for each channel, each as a share of the three."""
    measures = [
        F.count(F.when(F.col("online_offline") == F.lit(value), F.lit(1))).alias(name) for value, name, _ in CHANNELS
    ]
    cm = customer_months(rows, measures)
    out = cm.groupBy("_first", "month_n").agg(*[F.sum(name).cast("long").alias(name) for _, name, _ in CHANNELS])
    total = sum((F.col(name) for _, name, _ in CHANNELS), F.lit(0))
    return out.select(
        month_label_of_index("_first").alias("first_month"),
        "month_n",
        *[name for _, name, _ in CHANNELS],
        *[percent_text(name, total).alias(pct) for _, name, pct in CHANNELS],
    ).orderBy("first_month", "month_n")


def cohort_revenue(rows: DataFrame) -> DataFrame:
    """Orders, revenue and revenue per active customer per cohort and month."""
    cm = customer_months(
        rows,
        [F.count("order_id").alias("_orders"), F.sum(F.col("final_price").cast("long")).alias("_revenue")],
    )
    out = cm.groupBy("_first", "month_n").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.sum("_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("_customers"),
    )
    return out.select(
        month_label_of_index("_first").alias("cohort_month"),
        "month_n",
        "orders",
        "revenue",
        (F.col("revenue").cast("double") / F.col("_customers")).alias("revenue_per_customer"),
    ).orderBy("cohort_month", "month_n")


def new_customers_by_month(rows: DataFrame) -> DataFrame:
    """Customers per first-purchase month and the running total acquired."""
    firsts = customer_months(rows).where(F.col("month_n") == 0)
    per_month = firsts.groupBy("_first").agg(F.count(F.lit(1)).alias("new_customers"))
    # One row per month: the running total's window stays small.
    running = F.sum("new_customers").over(Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, 0))
    return per_month.select(
        month_label_of_index("_first").alias("month"),
        "new_customers",
        running.cast("long").alias("cumulative_customers"),
    ).orderBy("month")


# ---------------------------------------------------------------- jobs


def _known(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("customer_id").isNotNull())


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(segment_slice(spark, data_dir, BEST))


def cohort_retention_vs_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention_vs_peak(segment_slice(spark, data_dir, LOST_BAD, messages=True))


def cohort_channel_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_channel_mix(segment_slice(spark, data_dir, LOST_BAD, messages=True))


def cohort_retention_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(_known(all_customer_rows(spark, data_dir)))


def cohort_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_revenue(_known(all_customer_rows(spark, data_dir)))


def new_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_customers_by_month(_known(all_customer_rows(spark, data_dir)))


def cohort_retention_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = label_segments(all_customer_rows(spark, data_dir), segment_table(spark, data_dir))
    return cohort_retention(rows, keys=["segment"])


# ------------------------------------------------- reference SQL (DuckDB)

_COHORT_SQL = """,
cm AS (
    SELECT DISTINCT {keys} customer_id, year(transaction_date) * 12 + month(transaction_date) - 1 AS m FROM d
),
cf AS (SELECT *, min(m) OVER (PARTITION BY {keys} customer_id) AS f FROM cm),
counts AS (
    SELECT {keys} printf('%04d-%02d', f // 12, f % 12 + 1) AS cohort_month, CAST(m - f AS INTEGER) AS month_n,
           count(*) AS retained
    FROM cf GROUP BY ALL
),
sized AS (
    SELECT *, max(CASE WHEN month_n = 0 THEN retained END) OVER (PARTITION BY {keys} cohort_month) AS size,
           max(retained) OVER (PARTITION BY {keys} cohort_month) AS peak
    FROM counts
)
"""

COHORT_RETENTION_SQL = slice_sql(BEST) + _COHORT_SQL.format(keys="") + f"""
SELECT cohort_month, month_n, CAST(retained AS BIGINT) AS retained_customers, CAST(size AS BIGINT) AS cohort_size,
       {percent_sql("retained", "size")} AS retention_rate
FROM sized
"""

COHORT_RETENTION_ALL_SQL = (
    slice_sql(None, name="d0") + ", d AS (SELECT * FROM d0 WHERE customer_id IS NOT NULL)"
    + _COHORT_SQL.format(keys="")
    + f"""
SELECT cohort_month, month_n, CAST(retained AS BIGINT) AS retained_customers, CAST(size AS BIGINT) AS cohort_size,
       {percent_sql("retained", "size")} AS retention_rate
FROM sized
"""
)

COHORT_RETENTION_BY_SEGMENT_SQL = labelled_sql() + _COHORT_SQL.format(keys="segment,") + f"""
SELECT segment, cohort_month, month_n, CAST(retained AS BIGINT) AS retained_customers,
       CAST(size AS BIGINT) AS cohort_size, {percent_sql("retained", "size")} AS retention_rate
FROM sized
"""

COHORT_RETENTION_VS_PEAK_SQL = slice_sql(LOST_BAD, messages=True) + _COHORT_SQL.format(keys="") + f"""
SELECT cohort_month AS first_month, month_n, CAST(retained AS BIGINT) AS retained_customers,
       CAST(peak AS BIGINT) AS max_retained_by_fmonth, {percent_sql("retained", "peak")} AS percent
FROM sized
"""

COHORT_CHANNEL_MIX_SQL = slice_sql(LOST_BAD, messages=True) + f""",
rows_m AS (
    SELECT *, year(transaction_date) * 12 + month(transaction_date) - 1 AS m,
           min(year(transaction_date) * 12 + month(transaction_date) - 1) OVER (PARTITION BY customer_id) AS f
    FROM d
),
g AS (
    SELECT printf('%04d-%02d', f // 12, f % 12 + 1) AS first_month, CAST(m - f AS INTEGER) AS month_n,
           count(CASE WHEN online_offline = 'Online' THEN 1 END) AS a,
           count(CASE WHEN online_offline = 'Offline' THEN 1 END) AS b,
           count(CASE WHEN online_offline = 'Not payment' THEN 1 END) AS c
    FROM rows_m GROUP BY ALL
)
SELECT first_month, month_n, CAST(a AS BIGINT) AS num_onl, CAST(b AS BIGINT) AS num_off,
       CAST(c AS BIGINT) AS num_not_payment,
       {percent_sql("a", "a + b + c")} AS pct_order_onl,
       {percent_sql("b", "a + b + c")} AS pct_order_off,
       {percent_sql("c", "a + b + c")} AS pct_order_not_payment
FROM g
"""

COHORT_REVENUE_SQL = slice_sql(None, name="d0") + """,
d AS (SELECT * FROM d0 WHERE customer_id IS NOT NULL),
rows_m AS (
    SELECT *, year(transaction_date) * 12 + month(transaction_date) - 1 AS m,
           min(year(transaction_date) * 12 + month(transaction_date) - 1) OVER (PARTITION BY customer_id) AS f
    FROM d
)
SELECT printf('%04d-%02d', f // 12, f % 12 + 1) AS cohort_month, CAST(m - f AS INTEGER) AS month_n,
       CAST(count(order_id) AS BIGINT) AS orders, CAST(sum(final_price) AS BIGINT) AS revenue,
       CAST(sum(final_price) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer
FROM rows_m GROUP BY ALL
"""

NEW_CUSTOMERS_BY_MONTH_SQL = slice_sql(None, name="d0") + """,
d AS (SELECT * FROM d0 WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, strftime(min(transaction_date), '%Y-%m') AS month FROM d GROUP BY customer_id),
g AS (SELECT month, count(*) AS n FROM firsts GROUP BY month)
SELECT month, CAST(n AS BIGINT) AS new_customers,
       CAST(sum(n) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers
FROM g
"""
