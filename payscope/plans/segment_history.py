"""Segments at every month end, and how customers move between them.

The yearly segment table answers "who is in which segment on one date". These
jobs score the same rows (both yearly tables, whole-row repeats removed,
successful payments of catalogued products, known customer) as of every month
end of the data, so a report can chart segment sizes and migration over time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.monthly import month_end_metrics, score_by_month, segment_counts_by_month, segment_moves
from payscope.operators.scoring import scoring_input
from payscope.operators.sizing import materialize
from payscope.plans.segment_table import ranked_segments_sql
from payscope.sources.tables import read_tables


def monthly_segment_table(periods: list[DataFrame], products: DataFrame, last_month: date | None = None) -> DataFrame:
    """Per month end and customer, up to ``last_month`` or the last scored purchase: metrics, ranks, tiers, score and segment."""
    metrics = materialize(month_end_metrics(scoring_input(periods, products), last_month), "month-end-metrics")
    return materialize(score_by_month(metrics), "monthly-segments")


def _monthly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir)
    return monthly_segment_table(list(tables.periods), tables.products)


def monthly_segment_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment at every month end, with the month end's scored total."""
    return segment_counts_by_month(_monthly_segments(spark, data_dir)).select(
        "month_end", "segment", "customers", "total_customers"
    )


def segment_migrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month end by segment at the previous month end and at this one."""
    return segment_moves(_monthly_segments(spark, data_dir)).select(
        "month_end", "from_segment", "to_segment", "customers"
    )


EVERY_MONTH_END_SQL = """
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM (
        SELECT unnest(generate_series(
            CAST(date_trunc('month', min(transaction_date)) AS DATE),
            CAST(date_trunc('month', max(transaction_date)) AS DATE),
            INTERVAL 1 MONTH)) AS m
        FROM scoring_rows
    )
"""


def monthly_segments_sql(month_ends: str = EVERY_MONTH_END_SQL) -> str:
    """DuckDB CTEs ending in ``segments``: the segment table as of each of ``month_ends``."""
    return f"""
WITH scoring_rows AS (
    SELECT s.*
    FROM (SELECT * FROM payment_history_17 UNION SELECT * FROM payment_history_18) s
    JOIN products p ON s.product_id = p.product_number
    WHERE s.message_id = 1 AND s.customer_id IS NOT NULL AND s.transaction_date IS NOT NULL
),
month_ends AS ({month_ends}),
metrics AS (
    SELECT e.month_end, r.customer_id,
           CAST(date_diff('day', CAST(max(r.transaction_date) AS DATE), e.month_end) AS INTEGER) AS recency,
           CAST(count(r.order_id) AS BIGINT) AS frequency,
           CAST(sum(r.final_price) AS BIGINT) AS monetary
    FROM scoring_rows r JOIN month_ends e ON CAST(r.transaction_date AS DATE) <= e.month_end
    GROUP BY e.month_end, r.customer_id
),
""" + ranked_segments_sql(by="month_end")


MONTHLY_SEGMENTS_SQL = monthly_segments_sql()

MONTHLY_SEGMENT_SNAPSHOTS_SQL = MONTHLY_SEGMENTS_SQL + """
SELECT month_end, segment, count(*) AS customers,
       sum(count(*)) OVER (PARTITION BY month_end) AS total_customers
FROM segments GROUP BY month_end, segment
"""

SEGMENT_MIGRATIONS_SQL = MONTHLY_SEGMENTS_SQL + """
SELECT month_end, from_segment, to_segment, count(*) AS customers
FROM (
    SELECT month_end, lag(segment) OVER (PARTITION BY customer_id ORDER BY month_end) AS from_segment,
           segment AS to_segment
    FROM segments
)
GROUP BY month_end, from_segment, to_segment
"""
