"""First-purchase cohorts.

Rows are first reduced to one row per customer and calendar month (plus any
per-month measures). Only these reduced rows are windowed per customer, so a
customer with a huge number of payments still has at most one row per month
in any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import month_index, percent_text


def month_label_of_index(idx: Column | str) -> Column:
    """``'yyyy-MM'`` of a month index ``12 * year + month - 1``."""
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def customer_months(
    rows: DataFrame, measures: Sequence[Column] = (), keys: Sequence[str] = ()
) -> DataFrame:
    """One row per ``keys``, customer and month (``_m``), with optional measures,
    and the customer's first month (``_first``) and ``month_n`` added."""
    cm = rows.groupBy(*keys, "customer_id", month_index("transaction_date").alias("_m")).agg(
        F.count(F.lit(1)).alias("_rows"), *measures
    )
    first = F.min("_m").over(Window.partitionBy(*keys, "customer_id"))
    return cm.withColumn("_first", first).withColumn("month_n", (F.col("_m") - F.col("_first")).cast("int"))


def cohort_retention_counts(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct customers per cohort (``_first``) and ``month_n``, with month 0's count."""
    cm = customer_months(rows, keys=keys)
    counts = cm.groupBy(*keys, "_first", "month_n").agg(F.count(F.lit(1)).alias("retained_customers"))
    size = F.max(F.when(F.col("month_n") == 0, F.col("retained_customers"))).over(
        Window.partitionBy(*keys, "_first")
    )
    return counts.withColumn("cohort_size", size).withColumn("cohort_month", month_label_of_index("_first"))


def cohort_retention(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Retention per first-purchase cohort and months since the first purchase."""
    c = cohort_retention_counts(rows, keys)
    return c.select(
        *keys,
        "cohort_month",
        "month_n",
        "retained_customers",
        "cohort_size",
        percent_text("retained_customers", "cohort_size").alias("retention_rate"),
    ).orderBy(*keys, "cohort_month", "month_n")
