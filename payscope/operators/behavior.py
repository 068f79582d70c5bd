"""Per-customer purchase behaviour computed with aggregates, not per-customer sorts.

A customer's first or last row is the minimum of an order key packed in a
struct; the mean gap between consecutive purchases telescopes to the span
between the first and last purchase date. Both are ordinary aggregates that
combine partially in every task, so a customer with a very large share of the
rows needs no single task to hold them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import epoch_micros


def _key_fields(col: str, descending: bool, nulls_last: bool) -> list[Column]:
    c = F.col(col)
    flag = c.isNull() if nulls_last else c.isNotNull()
    if descending:
        if col == "transaction_date":
            value = -epoch_micros(c)
        else:
            value = -c
    else:
        value = c
    return [flag, value]


def extreme_row(
    rows: DataFrame,
    order: Sequence[tuple[str, bool, bool]],
    payload: Sequence[str],
    key: str = "customer_id",
    out: str = "row",
) -> DataFrame:
    """One row per ``key``: the ``payload`` of the row that sorts first by ``order``."""
    return rows.groupBy(key).agg(extreme(order, payload).alias(out))


def extreme(order: Sequence[tuple[str, bool, bool]], payload: Sequence[str]) -> Column:
    """Aggregate giving the ``payload`` of the row that sorts first by ``order``.

    ``order`` lists ``(column, descending, nulls_last)``; descending keys must be
    numeric or ``transaction_date``. Ties left after ``order`` are broken by the
    payload itself, so the result never depends on partitioning.
    """
    fields = []
    for i, (col, desc, nl) in enumerate(order):
        flag, value = _key_fields(col, desc, nl)
        fields += [flag.alias(f"k{i}f"), value.alias(f"k{i}v")]
    fields += [F.col(p).alias(p) for p in payload]
    return F.min(F.struct(*fields))


def purchase_span(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer: row count and the truncated mean day gap between consecutive rows.

    Consecutive gaps in date order sum to the days between the first and the
    last date, so the mean needs only the count and the two extremes.
    """
    d = F.col("transaction_date").cast("date")
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.datediff(F.max(d), F.min(d)).alias("_span"),
    )
    avg_day = F.when(F.col("purchases") > 1, F.floor(F.col("_span") / (F.col("purchases") - 1)))
    return agg.withColumn("avg_day", avg_day.cast("int")).drop("_span")


def longest_gap(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer with at least two rows: the longest day gap between consecutive rows.

    Rows are reduced to distinct purchase dates first, so the per-customer
    window holds at most one row per calendar day.
    """
    days = rows.groupBy(key, F.col("transaction_date").cast("date").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(key).orderBy("_d")
    gaps = days.withColumn("_gap", F.datediff("_d", F.lag("_d").over(w)))
    return gaps.groupBy(key).agg(
        F.sum("_n").alias("_rows"), F.max("_gap").alias("_maxgap")
    ).select(
        key,
        F.when(F.col("_rows") > 1, F.coalesce(F.col("_maxgap"), F.lit(0))).cast("int").alias("max_gap"),
    )
