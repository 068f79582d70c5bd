"""Order mix of a segment by product, time, channel, method and outcome.

Each report takes prepared payment rows (see ``segment_slices``) and returns
one row per group with its count, the total over all groups (or within a
status) and a percent share. Counts are of rows with a non-NULL ``order_id``
unless stated otherwise; retried orders count per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.expressions import percent_sql
from payscope.operators.shares import share_of_total
from payscope.plans.segment_slices import segment_slice, slice_sql
from payscope.plans.segment_table import BEST, LOST_BAD

MONTHS = list(range(1, 13))


def category_mix(rows: DataFrame) -> DataFrame:
    """Orders per product category and share of all orders."""
    return share_of_total(rows, ["category"], F.count("order_id"), "num_order", "total_order", "pct").orderBy(
        F.desc("num_order"), "category"
    )


def product_group_mix(rows: DataFrame) -> DataFrame:
    """Orders per product group and share of all orders."""
    return share_of_total(rows, ["product_group"], F.count("order_id"), "count", "total_order").orderBy(
        F.desc("count"), "product_group"
    )


def sub_category_mix(rows: DataFrame) -> DataFrame:
    """Orders per sub-category (text compared exactly) and share; no row limit."""
    return share_of_total(rows, ["sub_category"], F.count("order_id"), "count_sub", "total_order").orderBy(
        F.desc("count_sub"), "sub_category"
    )


def hourly_orders(rows: DataFrame) -> DataFrame:
    """Orders per hour of day (0-23, as stored) and share."""
    return share_of_total(
        rows.withColumn("hour", F.hour("transaction_date").cast("int")),
        ["hour"], F.count("order_id"), "num_order", "total_order",
    ).orderBy(F.desc("num_order"), "hour")


def payment_method_mix(rows: DataFrame) -> DataFrame:
    """Orders per payment-method name and share."""
    return share_of_total(rows, ["name"], F.count("order_id"), "num_order", "total_order").orderBy(
        F.desc("num_order"), "name"
    )


def payment_status_by_channel(rows: DataFrame, success_label: str = "Success", failed_label: str = "Faild") -> DataFrame:
    """Attempts per channel and status; the share is the channel's within the status.

    The status is ``success_label`` when the outcome description equals
    ``'Success'`` exactly and ``failed_label`` otherwise, NULL included. Only
    attempts with a non-NULL description are counted.
    """
    status = F.when(F.col("description") == F.lit("Success"), F.lit(success_label)).otherwise(F.lit(failed_label))
    return share_of_total(
        rows.withColumn("payment_status", status),
        ["online_offline", "payment_status"],
        F.count("description"),
        "count_status",
        None,
        within=["payment_status"],
    ).orderBy("payment_status", F.desc("count_status"), "online_offline")


def failure_reasons(rows: DataFrame) -> DataFrame:
    """Failed attempts per outcome description and share of all failed attempts."""
    return share_of_total(rows, ["description"], F.count("order_id"), "num_order", "total_order").orderBy(
        F.desc("num_order"), "description"
    )


def monthly_sub_category_pivot(rows: DataFrame) -> DataFrame:
    """Orders per sub-category and calendar month (years pooled) as columns ``1``..``12``.

    A month without rows is NULL; a month whose rows all lack an ``order_id`` is 0.
    """
    per_month = rows.groupBy("sub_category", F.month("transaction_date").alias("_month")).agg(
        F.count("order_id").alias("_n")
    )
    return (
        per_month.groupBy("sub_category")
        .agg(
            F.sum("_n").alias("total_order"),
            *[F.max(F.when(F.col("_month") == m, F.col("_n"))).alias(str(m)) for m in MONTHS],
        )
        .orderBy(F.desc("total_order"), "sub_category")
    )


# ---------------------------------------------------------------- jobs


def category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix(segment_slice(spark, data_dir, BEST))


def product_group_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_group_mix(segment_slice(spark, data_dir, BEST))


def sub_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sub_category_mix(segment_slice(spark, data_dir, BEST))


def hourly_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_orders(segment_slice(spark, data_dir, BEST))


def payment_method_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_mix(segment_slice(spark, data_dir, BEST, products=False, methods=True))


def payment_status_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_status_by_channel(segment_slice(spark, data_dir, LOST_BAD, outcome="all", messages=True))


def failure_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_reasons(segment_slice(spark, data_dir, LOST_BAD, outcome="failed", messages=True))


def monthly_sub_category_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sub_category_pivot(segment_slice(spark, data_dir, LOST_BAD, messages=True))


# ------------------------------------------------- reference SQL (DuckDB)


def _share_sql(source: str, key: str, measure: str, name: str, total: str | None, pct: str, within: str = "") -> str:
    over = f"OVER (PARTITION BY {within})" if within else "OVER ()"
    total_col = f"CAST(sum({measure}) {over} AS BIGINT) AS {total}, " if total else ""
    return (
        f"{source} SELECT {key}, CAST({measure} AS BIGINT) AS {name}, {total_col}"
        f"{percent_sql(measure, f'sum({measure}) {over}')} AS {pct} FROM d GROUP BY {key}"
    )


CATEGORY_MIX_SQL = _share_sql(slice_sql(BEST), "category", "count(order_id)", "num_order", "total_order", "pct")
PRODUCT_GROUP_MIX_SQL = _share_sql(slice_sql(BEST), "product_group", "count(order_id)", "count", "total_order", "percent")
SUB_CATEGORY_MIX_SQL = _share_sql(slice_sql(BEST), "sub_category", "count(order_id)", "count_sub", "total_order", "percent")
HOURLY_ORDERS_SQL = _share_sql(
    slice_sql(BEST, name="d0") + ", d AS (SELECT *, CAST(hour(transaction_date) AS INTEGER) AS hour FROM d0)",
    "hour", "count(order_id)", "num_order", "total_order", "percent",
)
PAYMENT_METHOD_MIX_SQL = _share_sql(
    slice_sql(BEST, products=False, methods=True), "name", "count(order_id)", "num_order", "total_order", "percent"
)
PAYMENT_STATUS_BY_CHANNEL_SQL = _share_sql(
    slice_sql(LOST_BAD, outcome="all", messages=True, name="d0")
    + ", d AS (SELECT *, CASE WHEN description = 'Success' THEN 'Success' ELSE 'Faild' END AS payment_status FROM d0)",
    "online_offline, payment_status", "count(description)", "count_status", None, "percent", within="payment_status",
)
FAILURE_REASONS_SQL = _share_sql(
    slice_sql(LOST_BAD, outcome="failed", messages=True), "description", "count(order_id)", "num_order", "total_order", "percent"
)
MONTHLY_SUB_CATEGORY_PIVOT_SQL = slice_sql(LOST_BAD, messages=True) + """,
pm AS (SELECT sub_category, month(transaction_date) AS mo, count(order_id) AS n FROM d GROUP BY sub_category, mo)
SELECT sub_category, CAST(sum(n) AS BIGINT) AS total_order,
""" + ",\n".join(f'CAST(max(CASE WHEN mo = {m} THEN n END) AS BIGINT) AS "{m}"' for m in MONTHS) + """
FROM pm GROUP BY sub_category
"""
