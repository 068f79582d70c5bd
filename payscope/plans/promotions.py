"""Promotion use and spend of a segment.

A promoted order has a ``promotion_id`` other than exactly ``'0'``; a normal
order has exactly ``'0'``. A NULL ``promotion_id`` is neither, so the parts
can sum to less than the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.expressions import is_normal, is_promoted, percent_sql, percent_text, round_half_up_2
from payscope.plans.segment_slices import segment_slice, slice_sql
from payscope.plans.segment_table import BEST, LOST_BAD


def _promo_counts() -> list:
    return [
        F.count(F.when(is_promoted(), F.col("order_id"))).alias("total_order_pro"),
        F.count(F.when(is_normal(), F.col("order_id"))).alias("total_order_normal"),
    ]


def _promo_shares(df: DataFrame) -> DataFrame:
    both = F.col("total_order_pro") + F.col("total_order_normal")
    return df.withColumn("percent_pro", percent_text("total_order_pro", both)).withColumn(
        "percent_normal", percent_text("total_order_normal", both)
    )


def promotion_share_by_customer(rows: DataFrame) -> DataFrame:
    """Per customer, promoted and normal order counts and each one's share of the two."""
    return _promo_shares(rows.groupBy("customer_id").agg(*_promo_counts()))


def promotion_share(rows: DataFrame) -> DataFrame:
    """The same for the whole segment: exactly one row, also on empty input."""
    return _promo_shares(rows.agg(*_promo_counts()))


def spend_summary(rows: DataFrame) -> DataFrame:
    """Customers, their total spend and spend per customer (two decimals, halves up).

    ``total_order`` counts customers. One row, or none for empty input.
    """
    per_customer = rows.groupBy("customer_id").agg(
        F.sum(F.col("final_price").cast("long")).alias("_spend"), F.count(F.lit(1)).alias("_rows")
    )
    total = per_customer.agg(
        F.count(F.lit(1)).alias("total_order"),
        F.sum("_spend").alias("total_price"),
    )
    return total.where(F.col("total_order") > 0).select(
        "total_order", "total_price", round_half_up_2("total_price", "total_order").alias("avg_price")
    )


def promotion_order_totals(rows: DataFrame) -> DataFrame:
    """All, promoted and normal order counts; one row, or none for empty input."""
    return (
        rows.agg(F.count("order_id").alias("total_order"), *_promo_counts(), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 0)
        .drop("_rows")
    )


def promotion_revenue_split(rows: DataFrame) -> DataFrame:
    """Spend with and without promotion and each one's share; always one row."""
    price = F.col("final_price").cast("long")
    out = rows.agg(
        F.sum(F.when(is_promoted(), price)).alias("total_price_promotion"),
        F.sum(F.when(is_normal(), price)).alias("total_price_normal"),
    )
    both = F.col("total_price_promotion") + F.col("total_price_normal")
    return out.withColumn("pct_promotion", percent_text("total_price_promotion", both)).withColumn(
        "pct_normal", percent_text("total_price_normal", both)
    )


# ---------------------------------------------------------------- jobs


def promotion_share_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_share_by_customer(segment_slice(spark, data_dir, BEST))


def promotion_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_share(segment_slice(spark, data_dir, BEST))


def spend_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_summary(segment_slice(spark, data_dir, LOST_BAD, messages=True))


def promotion_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_order_totals(segment_slice(spark, data_dir, LOST_BAD, messages=True))


def promotion_revenue_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_revenue_split(segment_slice(spark, data_dir, LOST_BAD, messages=True))


# ------------------------------------------------- reference SQL (DuckDB)

_PRO = "count(CASE WHEN promotion_id <> '0' THEN order_id END)"
_NOR = "count(CASE WHEN promotion_id = '0' THEN order_id END)"

PROMOTION_SHARE_BY_CUSTOMER_SQL = slice_sql(BEST) + f"""
SELECT customer_id, CAST({_PRO} AS BIGINT) AS total_order_pro, CAST({_NOR} AS BIGINT) AS total_order_normal,
       {percent_sql(_PRO, f"{_PRO} + {_NOR}")} AS percent_pro,
       {percent_sql(_NOR, f"{_PRO} + {_NOR}")} AS percent_normal
FROM d GROUP BY customer_id
"""

PROMOTION_SHARE_SQL = slice_sql(BEST) + f"""
SELECT CAST({_PRO} AS BIGINT) AS total_order_pro, CAST({_NOR} AS BIGINT) AS total_order_normal,
       {percent_sql(_PRO, f"{_PRO} + {_NOR}")} AS percent_pro,
       {percent_sql(_NOR, f"{_PRO} + {_NOR}")} AS percent_normal
FROM d
"""

SPEND_SUMMARY_SQL = slice_sql(LOST_BAD, messages=True) + """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_order,
       CAST(sum(final_price) AS BIGINT) AS total_price,
       CAST(sign(sum(final_price)) * ((200 * abs(CAST(sum(final_price) AS HUGEINT)) + count(DISTINCT customer_id))
            // (2 * count(DISTINCT customer_id))) AS DOUBLE) / 100 AS avg_price
FROM d HAVING count(*) > 0
"""

PROMOTION_ORDER_TOTALS_SQL = slice_sql(LOST_BAD, messages=True) + f"""
SELECT CAST(count(order_id) AS BIGINT) AS total_order,
       CAST({_PRO} AS BIGINT) AS total_order_pro, CAST({_NOR} AS BIGINT) AS total_order_normal
FROM d HAVING count(*) > 0
"""

_PPRO = "sum(CASE WHEN promotion_id <> '0' THEN final_price END)"
_PNOR = "sum(CASE WHEN promotion_id = '0' THEN final_price END)"

PROMOTION_REVENUE_SPLIT_SQL = slice_sql(LOST_BAD, messages=True) + f"""
SELECT CAST({_PPRO} AS BIGINT) AS total_price_promotion, CAST({_PNOR} AS BIGINT) AS total_price_normal,
       {percent_sql(_PPRO, f"{_PPRO} + {_PNOR}")} AS pct_promotion,
       {percent_sql(_PNOR, f"{_PPRO} + {_PNOR}")} AS pct_normal
FROM d
"""
