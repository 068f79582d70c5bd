"""First, last and favourite purchases and purchase timing per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope import AS_OF
from payscope.functions.expressions import age_bucket, percent_sql, percent_text, weekday_name
from payscope.operators.behavior import extreme, extreme_row, longest_gap, purchase_span
from payscope.operators.shares import share_of_total
from payscope.plans.segment_slices import all_customer_rows, segment_slice, slice_sql
from payscope.plans.segment_table import BEST, LOST_BAD

# Order keys as (column, descending, nulls_last).
FIRST_ROW_ORDER = [("transaction_date", False, False), ("order_id", False, True), ("sub_category", False, False)]
LAST_ROW_ORDER = [("transaction_date", True, False), ("order_id", True, True), ("sub_category", False, False)]


def favorite_weekday(rows: DataFrame, keep_ranks: int = 4) -> DataFrame:
    """Customers whose most-ordered weekday is each weekday.

    Each customer's weekdays are ranked by order count, ties Monday first, and
    ranks 1 to ``keep_ranks`` are kept; a weekday kept only below rank 1 shows 0.
    ``count_order_by_day`` counts customers.
    """
    per_day = rows.groupBy(
        "customer_id",
        weekday_name().alias("weekday"),
        ((F.dayofweek("transaction_date") + 5) % 7).alias("_dow"),
    ).agg(F.count("order_id").alias("_n"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("_n"), "_dow")
    ranked = per_day.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= keep_ranks)
    return (
        ranked.groupBy("weekday", "_dow")
        .agg(F.count(F.when(F.col("_rank") == 1, F.lit(1))).alias("count_order_by_day"))
        .orderBy(F.desc("count_order_by_day"), "_dow")
        .select("weekday", "count_order_by_day")
    )


def purchase_interval_distribution(rows: DataFrame) -> DataFrame:
    """Customers per truncated mean day gap between consecutive purchases (NULL: one row)."""
    span = purchase_span(rows)
    return span.groupBy("avg_day").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "avg_day")


def first_purchase_mix(rows: DataFrame) -> DataFrame:
    """Customers per sub-category of their first purchase, with share of all customers.

    ``num_order`` counts customers.
    """
    first = extreme_row(rows, FIRST_ROW_ORDER, ["sub_category"]).select(F.col("row.sub_category").alias("sub_category"))
    return share_of_total(first, ["sub_category"], F.count(F.lit(1)), "num_order", "total_order").orderBy(
        F.desc("num_order"), "sub_category"
    )


def purchase_age_buckets(rows: DataFrame, as_of: str = AS_OF, anchor: str = "first") -> DataFrame:
    """Customers per 90-day bucket of days from their first (or last) purchase to ``as_of``.

    The bucket column is named ``segment``.
    """
    if anchor not in ("first", "last"):
        raise ValueError("anchor must be 'first' or 'last'")
    pick = F.min if anchor == "first" else F.max
    ages = rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), pick("transaction_date").cast("date")).alias("_age")
    )
    return share_of_total(
        ages.withColumn("segment", age_bucket("_age")), ["segment"], F.count(F.lit(1)), "num_customers", "total_customers"
    ).orderBy(F.desc("num_customers"), "segment")


def last_purchase_top(rows: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` sub-categories of customers' last purchases, by customers.

    Totals and shares are over all sub-categories, before the limit.
    """
    # Rows still tied after the order keys differ only in price: take the smallest.
    order = LAST_ROW_ORDER + [("final_price", False, True)]
    last = extreme_row(rows, order, ["sub_category", "final_price"]).select(
        F.col("row.sub_category").alias("sub_category"), F.col("row.final_price").alias("final_price")
    )
    per_sub = last.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum(F.col("final_price").cast("long")).alias("total_price_by_sub"),
    )
    everything = Window.partitionBy()
    out = per_sub.select(
        "sub_category",
        "num_customers",
        "total_price_by_sub",
        F.sum("total_price_by_sub").over(everything).cast("long").alias("total_price"),
        percent_text("num_customers", F.sum("num_customers").over(everything)).alias("percent_num_cus"),
        percent_text("total_price_by_sub", F.sum("total_price_by_sub").over(everything)).alias("percent_price"),
    )
    return out.orderBy(F.desc("num_customers"), F.col("sub_category").asc_nulls_first()).limit(n)


def customer_purchase_intervals(rows: DataFrame) -> DataFrame:
    """Per customer: purchases, truncated mean and longest day gap between consecutive ones."""
    return purchase_span(rows).join(longest_gap(rows), "customer_id", "left").select(
        "customer_id", "purchases", "avg_day", "max_gap"
    )


def customer_first_last_purchase(rows: DataFrame) -> DataFrame:
    """Per customer: time and sub-category of the first and of the latest purchase."""
    what = ["transaction_date", "sub_category"]
    # A join on the customer would drop the rows without one.
    both = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        extreme(FIRST_ROW_ORDER, what).alias("f"), extreme(LAST_ROW_ORDER, what).alias("l")
    )
    return both.select(
        "customer_id",
        F.col("f.transaction_date").alias("first_purchase"),
        F.col("f.sub_category").alias("first_sub_category"),
        F.col("l.transaction_date").alias("last_purchase"),
        F.col("l.sub_category").alias("last_sub_category"),
    )


# ---------------------------------------------------------------- jobs


def favorite_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favorite_weekday(segment_slice(spark, data_dir, BEST))


def purchase_interval_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_interval_distribution(segment_slice(spark, data_dir, BEST))


def first_purchase_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_purchase_mix(segment_slice(spark, data_dir, BEST))


def purchase_age_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_age_buckets(segment_slice(spark, data_dir, LOST_BAD), AS_OF, "first")


def last_purchase_age_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_age_buckets(segment_slice(spark, data_dir, LOST_BAD), AS_OF, "last")


def last_purchase_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_purchase_top(segment_slice(spark, data_dir, LOST_BAD))


def _known_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_customer_rows(spark, data_dir).where(F.col("customer_id").isNotNull())


def customer_purchase_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_purchase_intervals(_known_customer_rows(spark, data_dir))


def customer_first_last_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_first_last_purchase(_known_customer_rows(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

FAVORITE_WEEKDAY_SQL = slice_sql(BEST) + """,
per_day AS (
    SELECT customer_id, dayname(transaction_date) AS weekday, isodow(transaction_date) AS dow, count(order_id) AS n
    FROM d GROUP BY customer_id, weekday, dow
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, dow) AS rk FROM per_day)
SELECT weekday, CAST(count(CASE WHEN rk = 1 THEN 1 END) AS BIGINT) AS count_order_by_day
FROM ranked WHERE rk <= 4 GROUP BY weekday
"""

_GAPS_SQL = """,
gaps AS (
    SELECT customer_id,
           date_diff('day', CAST(lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS DATE),
                     CAST(transaction_date AS DATE)) AS gap
    FROM d
),
per_customer AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS purchases,
           CAST(CASE WHEN count(gap) > 0 THEN floor(sum(gap) / count(gap)) END AS INTEGER) AS avg_day,
           CAST(max(gap) AS INTEGER) AS max_gap
    FROM gaps GROUP BY customer_id
)
"""

PURCHASE_INTERVAL_DISTRIBUTION_SQL = slice_sql(BEST) + _GAPS_SQL + """
SELECT avg_day, CAST(count(*) AS BIGINT) AS count FROM per_customer GROUP BY avg_day
"""

CUSTOMER_PURCHASE_INTERVALS_SQL = (
    slice_sql(None, name="d0") + ", d AS (SELECT * FROM d0 WHERE customer_id IS NOT NULL)" + _GAPS_SQL
    + "SELECT customer_id, purchases, avg_day, max_gap FROM per_customer"
)

FIRST_PURCHASE_MIX_SQL = slice_sql(BEST) + f""",
firsts AS (
    SELECT sub_category, row_number() OVER (
        PARTITION BY customer_id ORDER BY transaction_date, order_id NULLS LAST, sub_category NULLS FIRST) AS rk
    FROM d
)
SELECT sub_category, CAST(count(*) AS BIGINT) AS num_order, CAST(sum(count(*)) OVER () AS BIGINT) AS total_order,
       {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS percent
FROM firsts WHERE rk = 1 GROUP BY sub_category
"""

CUSTOMER_FIRST_LAST_PURCHASE_SQL = slice_sql(None, name="d0") + """,
d AS (SELECT * FROM d0 WHERE customer_id IS NOT NULL),
o AS (
    SELECT customer_id, transaction_date, sub_category,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, order_id NULLS LAST, sub_category NULLS FIRST) AS fr,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, order_id DESC NULLS LAST, sub_category NULLS FIRST) AS lr
    FROM d
)
SELECT f.customer_id, f.transaction_date AS first_purchase, f.sub_category AS first_sub_category,
       l.transaction_date AS last_purchase, l.sub_category AS last_sub_category
FROM o f JOIN o l ON f.customer_id = l.customer_id AND f.fr = 1 AND l.lr = 1
"""


def _age_buckets_sql(pick: str) -> str:
    return slice_sql(LOST_BAD) + f""",
ages AS (
    SELECT customer_id, date_diff('day', CAST({pick}(transaction_date) AS DATE), DATE '{AS_OF}') AS age
    FROM d GROUP BY customer_id
),
b AS (
    SELECT CASE WHEN age <= 90 THEN '< 3 month' WHEN age <= 180 THEN '3 - 6 month'
                WHEN age <= 270 THEN '6 - 9 month' WHEN age <= 360 THEN '9 - 12 month'
                WHEN age <= 450 THEN '12 - 15 month' WHEN age <= 540 THEN '15 - 18 month'
                WHEN age <= 630 THEN '18 - 21 month' WHEN age <= 720 THEN '21 - 24 month'
                ELSE '> 2 year' END AS segment
    FROM ages
)
SELECT segment, CAST(count(*) AS BIGINT) AS num_customers, CAST(sum(count(*)) OVER () AS BIGINT) AS total_customers,
       {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS percent
FROM b GROUP BY segment
"""


PURCHASE_AGE_BUCKETS_SQL = _age_buckets_sql("min")
LAST_PURCHASE_AGE_BUCKETS_SQL = _age_buckets_sql("max")

LAST_PURCHASE_TOP_SQL = slice_sql(LOST_BAD) + f""",
lasts AS (
    SELECT sub_category, final_price, row_number() OVER (
        PARTITION BY customer_id ORDER BY transaction_date DESC, order_id DESC NULLS LAST, sub_category NULLS FIRST,
        final_price NULLS LAST) AS rk
    FROM d
),
g AS (
    SELECT sub_category, count(*) AS nc, sum(final_price) AS sp FROM lasts WHERE rk = 1 GROUP BY sub_category
),
t AS (
    SELECT sub_category, CAST(nc AS BIGINT) AS num_customers, CAST(sp AS BIGINT) AS total_price_by_sub,
           CAST(sum(sp) OVER () AS BIGINT) AS total_price,
           {percent_sql("nc", "sum(nc) OVER ()")} AS percent_num_cus,
           {percent_sql("sp", "sum(sp) OVER ()")} AS percent_price
    FROM g
)
SELECT * FROM t ORDER BY num_customers DESC, sub_category NULLS FIRST LIMIT 5
"""
