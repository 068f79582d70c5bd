"""RFM scoring: per-customer metrics, exact ranks, quartile tiers, scores, segments."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.payments import enrich_payments, stack_periods
from payscope.operators.ranking import better_counts

# Segment rules, tried in this order; the first pattern matching the whole
# three-digit score wins. In a pattern, x stands for any tier digit 1-4.
SEGMENT_RULES = [
    ("111", "Best Customers"),
    ("[34][34]x", "Lost Bad Customers"),
    ("[34]2x", "Lost Customers"),
    ("21x", "Almost Lost"),
    ("11[234]", "Loyal Customers"),
    ("[12][123]1", "Big Spenders"),
    ("[12]4x", "New Customers"),
    ("[34]1x", "Hibernating"),
    ("[12][23][234]", "Potential Loyalists"),
]
UNKNOWN_SEGMENT = "unknown"

TIER_CUTS = (0.25, 0.5, 0.75)
"""A rank at or below the first cut is tier 1, at or below the second tier 2, and so on."""

METRIC_COLUMNS = ("recency", "frequency", "monetary")
RANK_COLUMNS = ("r_rank", "f_rank", "m_rank")
TIER_COLUMNS = ("r_tier", "f_tier", "m_tier")


def scoring_input(periods: list[DataFrame], products: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows scoring reads: periods stacked without whole-row repeats, successful,
    joined to the catalog, with a known customer, optionally filtered by ``where``."""
    rows = enrich_payments(stack_periods(*periods, distinct=True), products=products, outcome="success")
    rows = rows.where(F.col("customer_id").isNotNull())
    return rows.where(where) if where is not None else rows


def rfm_metrics(rows: DataFrame, as_of: str) -> DataFrame:
    """Per customer: ``recency`` (days from the latest purchase date to ``as_of``,
    negative if later), ``frequency`` (non-NULL ``order_id`` rows) and
    ``monetary`` (sum of ``final_price``, NULLs skipped).

    A plain aggregate, so each task combines its rows before the shuffle and
    a customer with a very large share of the rows costs no more than others.
    """
    return rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("transaction_date").cast("date"))
        .cast("int")
        .alias("recency"),
        F.count("order_id").cast("long").alias("frequency"),
        F.sum(F.col("final_price").cast("long")).alias("monetary"),
    )


RANKED_METRICS = {"r_better": ("recency", True), "f_better": ("frequency", False), "m_better": ("monetary", False)}
"""Per count of better customers: its metric, and whether smaller is better. A NULL monetary value is worst."""


def _rank(better: str, n: int | Column) -> Column:
    """``better / (n - 1)``, or 0 for a single customer; ``n`` may be a per-row column."""
    if isinstance(n, Column):
        return F.when(n > 1, (F.col(better) / (n - 1)).cast("double")).otherwise(F.lit(0.0))
    return (F.col(better) / F.lit(n - 1)).cast("double") if n > 1 else F.lit(0.0)


def _tier(better: str, n: int | Column, cuts: tuple[float, ...]) -> Column:
    """Tier from an exact comparison of ``better / (n - 1)`` with each cut."""
    span = (F.greatest(n - 1, F.lit(0)) if isinstance(n, Column) else F.lit(max(n - 1, 0))).cast("long")
    expr = None
    for i, cut in enumerate(cuts, start=1):
        frac = Fraction(str(cut))
        cond = F.col(better) * F.lit(frac.denominator) <= span * F.lit(frac.numerator)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cuts) + 1)).cast("int")


def rank_tier_columns(n: int | Column, cuts: tuple[float, ...] = TIER_CUTS) -> list[Column]:
    """Percent rank and tier columns from the ``*_better`` counts among ``n`` customers."""
    betters = ("r_better", "f_better", "m_better")
    return [
        *[_rank(b, n).alias(r) for b, r in zip(betters, RANK_COLUMNS)],
        *[_tier(b, n, cuts).alias(t) for b, t in zip(betters, TIER_COLUMNS)],
    ]


def rank_and_tier(metrics: DataFrame, cuts: tuple[float, ...] = TIER_CUTS, customers: int | None = None) -> DataFrame:
    """Add percent ranks (0 best, all 0 for a single customer) and tiers (1 best).

    ``metrics`` holds one row per customer; it is read several times, so pass
    a materialized frame. ``customers``, its number of rows, saves a pass.
    """
    n = metrics.count() if customers is None else customers
    return better_counts(metrics, RANKED_METRICS).select(*metrics.columns, *rank_tier_columns(n, cuts))


def rfm_scores(tiers: DataFrame) -> DataFrame:
    """Add ``rfm_score``: the R, F and M tier digits as three characters."""
    return tiers.withColumn(
        "rfm_score",
        F.concat(*[F.col(t).cast("string") for t in TIER_COLUMNS]),
    )


def _pattern_regex(pattern: str) -> str:
    return "^" + pattern.replace("x", "[1-4]") + "$"


def segment_of(score: Column | str = "rfm_score", rules=SEGMENT_RULES) -> Column:
    """Label of the first rule whose pattern matches the whole score, else ``unknown``."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for pattern, label in rules:
        cond = s.rlike(_pattern_regex(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_SEGMENT))


def rfm_segments(scores: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """Add ``segment`` from ``rfm_score`` by the ordered rules."""
    return scores.withColumn("segment", segment_of("rfm_score", rules))


SEGMENT_TABLE_COLUMNS = [
    "customer_id",
    *METRIC_COLUMNS,
    *RANK_COLUMNS,
    *TIER_COLUMNS,
    "rfm_score",
    "segment",
]


def score_customers(
    metrics: DataFrame, cuts: tuple[float, ...] = TIER_CUTS, rules=SEGMENT_RULES, customers: int | None = None
) -> DataFrame:
    """Full per-customer segment table from per-customer metrics."""
    return rfm_segments(rfm_scores(rank_and_tier(metrics, cuts, customers)), rules).select(*SEGMENT_TABLE_COLUMNS)
