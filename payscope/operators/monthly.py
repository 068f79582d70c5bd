"""RFM scoring at every month end, in one pass over the payments.

The yearly segment table scores customers once, as of one date. Scoring as of
each month end shows how customers move between segments over time. Running
the yearly scoring once per month would read the payments once per month;
here the rows are read once:

1. One row per customer and purchase month: latest purchase, orders, spend.
   A plain aggregate, so a customer holding a large share of the rows is
   combined inside each task before the shuffle.
2. Running totals over each customer's purchase months (at most one row per
   month of the data span per customer), each row then standing for every
   month end until the customer's next purchase month, or the data's last
   month. Recency is counted from each month end.
3. Ranks, tiers and segments as in the yearly scoring, with customers
   compared only against the other customers of the same month end.

Rows without a timestamp belong to no month and are left out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.ranking import better_counts
from payscope.operators.scoring import (
    METRIC_COLUMNS,
    RANKED_METRICS,
    RANK_COLUMNS,
    SEGMENT_RULES,
    TIER_COLUMNS,
    TIER_CUTS,
    rank_tier_columns,
    rfm_scores,
    rfm_segments,
)
from payscope.operators.sizing import materialize

MONTHLY_SEGMENT_COLUMNS = [
    "month_end",
    "customer_id",
    *METRIC_COLUMNS,
    *RANK_COLUMNS,
    *TIER_COLUMNS,
    "rfm_score",
    "segment",
]


def month_end_metrics(rows: DataFrame, last_month: date | None = None) -> DataFrame:
    """Per customer and month end, from the customer's first purchase month to
    ``last_month`` (by default the last month of ``rows``, and never before it):
    ``recency`` (days from the latest purchase date on or before the month end),
    ``frequency`` and ``monetary`` over the rows up to that month end."""
    dated = rows.where(F.col("transaction_date").isNotNull()).withColumn(
        "_m", F.trunc(F.col("transaction_date").cast("date"), "month")
    )
    # Written once: the data's last month is read from these rows, not from another pass over the payments.
    monthly = materialize(
        dated.groupBy("customer_id", "_m").agg(
            F.max("transaction_date").cast("date").alias("_last"),
            F.count("order_id").cast("long").alias("_orders"),
            F.sum(F.col("final_price").cast("long")).alias("_spend"),
        ),
        "customer-months",
    )
    last_month = F.lit(last_month or monthly.agg(F.max("_m")).first()[0]).cast("date")
    upto = Window.partitionBy("customer_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    following = Window.partitionBy("customer_id").orderBy("_m")
    running = monthly.select(
        "customer_id",
        "_m",
        F.coalesce(F.add_months(F.lead("_m").over(following), -1), last_month).alias("_until"),
        F.max("_last").over(upto).alias("_last"),
        F.sum("_orders").over(upto).alias("frequency"),
        F.sum("_spend").over(upto).alias("monetary"),
    )
    spread = running.withColumn("_month", F.explode(F.sequence("_m", "_until", F.expr("INTERVAL 1 MONTH"))))
    return spread.select(
        F.last_day("_month").alias("month_end"),
        "customer_id",
        F.datediff(F.last_day("_month"), "_last").cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )


def score_by_month(metrics: DataFrame, cuts: tuple[float, ...] = TIER_CUTS, rules=SEGMENT_RULES) -> DataFrame:
    """Segment table per month end from :func:`month_end_metrics` rows.

    ``metrics`` is read several times, so pass a materialized frame.
    """
    sizes = metrics.groupBy("month_end").agg(F.count(F.lit(1)).alias("_n"))
    counted = better_counts(metrics, RANKED_METRICS, by=["month_end"])
    tiers = counted.join(sizes, "month_end").select(*metrics.columns, *rank_tier_columns(F.col("_n"), cuts))
    return rfm_segments(rfm_scores(tiers), rules).select(*MONTHLY_SEGMENT_COLUMNS)


def segment_counts_by_month(segments: DataFrame) -> DataFrame:
    """Customers per month end and segment, with the month end's total."""
    counts = segments.groupBy("month_end", "segment").agg(F.count(F.lit(1)).alias("customers"))
    total = Window.partitionBy("month_end")
    return counts.withColumn("total_customers", F.sum("customers").over(total))


def segment_moves(segments: DataFrame) -> DataFrame:
    """Customers per month end by their segment at the previous month end and at this one.

    ``from_segment`` is NULL for customers scored for the first time. A
    customer has one row per month end, so the window over a customer's rows
    is bounded by the months of the data.
    """
    prev = Window.partitionBy("customer_id").orderBy("month_end")
    moves = segments.select(
        "month_end",
        F.lag("segment").over(prev).alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    return moves.groupBy("month_end", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
