"""Reports split by segment, for all segments at once.

Payment rows are first reduced per customer and lookup key (a plain
aggregate that combines inside every task), and only these reduced rows are
joined to the per-customer segment labels. A customer with a huge number of
payments therefore contributes a handful of rows to the label join instead of
all of its payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.expressions import is_success, percent_sql, percent_text
from payscope.operators.payments import join_messages, join_methods, join_products, label_segments, stack_periods
from payscope.operators.shares import share_of_total
from payscope.plans.segment_slices import labelled_sql
from payscope.plans.segment_table import segment_table
from payscope.sources.tables import read_tables


def category_mix_by_segment(successful: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders per segment and category with each category's share within the segment."""
    per_key = successful.groupBy("customer_id", "product_id").agg(F.count("order_id").alias("_n"))
    rows = join_products(label_segments(per_key, segments), products)
    return share_of_total(rows, ["segment", "category"], F.sum("_n"), "num_order", "total_order", "pct",
                          within=["segment"]).orderBy("segment", F.desc("num_order"), "category")


def failure_rate_by_segment(attempts: DataFrame, products: DataFrame, messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Attempts, failed attempts and failure rate per segment (product and outcome known)."""
    per_key = attempts.groupBy("customer_id", "product_id", "message_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = join_messages(join_products(label_segments(per_key, segments), products), messages)
    out = rows.groupBy("segment").agg(
        F.sum("_n").cast("long").alias("attempts"),
        F.sum(F.when(~is_success(), F.col("_n")).otherwise(0)).cast("long").alias("failed"),
    )
    return out.withColumn("failure_rate", percent_text("failed", "attempts")).orderBy("segment")


def payment_method_mix_by_segment(successful: DataFrame, methods: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders per segment and payment method with each method's share within the segment."""
    per_key = successful.groupBy("customer_id", "payment_id").agg(F.count("order_id").alias("_n"))
    rows = join_methods(label_segments(per_key, segments), methods)
    return share_of_total(rows, ["segment", "name"], F.sum("_n"), "num_order", "total_order", "percent",
                          within=["segment"]).orderBy("segment", F.desc("num_order"), "name")


# ---------------------------------------------------------------- jobs


def category_mix_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    ok = stack_periods(*t.periods).where(is_success())
    return category_mix_by_segment(ok, t.products, segment_table(spark, data_dir))


def failure_rate_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return failure_rate_by_segment(stack_periods(*t.periods), t.products, t.messages, segment_table(spark, data_dir))


def payment_method_mix_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    ok = stack_periods(*t.periods).where(is_success())
    return payment_method_mix_by_segment(ok, t.methods, segment_table(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

CATEGORY_MIX_BY_SEGMENT_SQL = labelled_sql() + f"""
SELECT segment, category, CAST(count(order_id) AS BIGINT) AS num_order,
       CAST(sum(count(order_id)) OVER (PARTITION BY segment) AS BIGINT) AS total_order,
       {percent_sql("count(order_id)", "sum(count(order_id)) OVER (PARTITION BY segment)")} AS pct
FROM d GROUP BY segment, category
"""

FAILURE_RATE_BY_SEGMENT_SQL = labelled_sql(outcome="all", messages=True) + f"""
SELECT segment, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(CASE WHEN message_id <> 1 THEN 1 END) AS BIGINT) AS failed,
       {percent_sql("count(CASE WHEN message_id <> 1 THEN 1 END)", "count(*)")} AS failure_rate
FROM d GROUP BY segment
"""

PAYMENT_METHOD_MIX_BY_SEGMENT_SQL = labelled_sql(products=False, methods=True) + f"""
SELECT segment, name, CAST(count(order_id) AS BIGINT) AS num_order,
       CAST(sum(count(order_id)) OVER (PARTITION BY segment) AS BIGINT) AS total_order,
       {percent_sql("count(order_id)", "sum(count(order_id)) OVER (PARTITION BY segment)")} AS percent
FROM d GROUP BY segment, name
"""
