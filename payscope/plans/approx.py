"""Approximate dashboard figures from mergeable sketches and approximate percentiles.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg`` with 2^16
buckets: about 0.4% standard error, and exact for small groups, which stay in
the sketch's exact list mode). The sketches are plain aggregates, so they
combine inside every task and can be merged later with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope import AS_OF
from payscope.functions.expressions import month_label
from payscope.operators.cohorts import customer_months, month_label_of_index
from payscope.operators.scoring import rfm_metrics, scoring_input
from payscope.plans.segment_slices import all_customer_rows
from payscope.sources.tables import read_tables

HLL_LG_K = 16
TIER_QUANTILES = (0.25, 0.5, 0.75)
PERCENTILE_ACCURACY = 10_000


def _approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_distinct_customers_by_month(rows: DataFrame) -> DataFrame:
    """Estimated distinct paying customers per calendar month."""
    return (
        rows.select(month_label().alias("month"), "customer_id")
        .groupBy("month")
        .agg(_approx_distinct("customer_id").alias("approx_customers"))
        .orderBy("month")
    )


def approx_cohort_retention(rows: DataFrame) -> DataFrame:
    """Estimated retained customers per cohort and month, and the rate against month 0."""
    cm = customer_months(rows.where(F.col("customer_id").isNotNull()))
    # One row per customer and month: the plain count is exact, and cheaper than a sketch.
    est = cm.groupBy("_first", "month_n").agg(F.count("*").cast("double").alias("approx_retained"))
    base = F.max(F.when(F.col("month_n") == 0, F.col("approx_retained"))).over(Window.partitionBy("_first"))
    return est.select(
        month_label_of_index("_first").alias("cohort_month"),
        "month_n",
        "approx_retained",
        (F.col("approx_retained") / base).alias("approx_rate"),
    ).orderBy("cohort_month", "month_n")


def approx_rfm_tier_cuts(metrics: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate monetary values at the tier cuts, counted from the largest value down.

    Position ``q * (N - 1)`` in descending order is quantile ``1 - q`` ascending.
    """
    qs = list(TIER_QUANTILES)
    cuts = metrics.where(F.col("monetary").isNotNull()).agg(
        F.percentile_approx("monetary", [1.0 - q for q in qs], accuracy).alias("_cuts")
    )
    return cuts.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_cuts").alias("cut_value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.cut_value").cast("long").alias("cut_value"))


def approx_sub_category_orders(rows: DataFrame) -> DataFrame:
    """Order counts per sub-category for a quick product-mix overview.

    A row count is already a partial aggregate that combines in every task, so
    the count is exact; it is reported as a double like the other estimates.
    """
    return (
        rows.groupBy("sub_category")
        .agg(F.count("order_id").cast("double").alias("approx_orders"))
        .orderBy(F.desc("approx_orders"), "sub_category")
    )


# ---------------------------------------------------------------- jobs


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(all_customer_rows(spark, data_dir))


def approx_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cohort_retention(all_customer_rows(spark, data_dir))


def approx_rfm_tier_cuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return approx_rfm_tier_cuts(rfm_metrics(scoring_input(t.periods, t.products), AS_OF))


def approx_sub_category_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_sub_category_orders(all_customer_rows(spark, data_dir))
