"""What segments pay for: revenue reconciled, products preferred, sales of the month after scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import is_success, month_label
from payscope.operators.payments import join_products, label_segments, stack_periods
from payscope.operators.sizing import materialize
from payscope.plans.segment_history import monthly_segment_table, monthly_segments_sql
from payscope.plans.segment_slices import ALL_ROWS_SQL, labelled_sql
from payscope.plans.segment_table import SCORED_CUSTOMERS_SQL, segment_table
from payscope.sources.schemas import PAYMENT_COLUMNS
from payscope.sources.tables import read_tables


def revenue_bridge(successful: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment, the steps from money paid over reported revenue to monetary value.

    Reports lose payments of unknown products and count a payment once per
    catalog row of its product; scoring then leaves out surplus copies of whole
    rows. Payments of nobody, or of customers that are not scored, have a NULL
    segment.
    """
    price = F.col("final_price").cast("long")
    copies = successful.groupBy(*PAYMENT_COLUMNS).agg(F.count("*").alias("n"))
    spent = copies.groupBy("customer_id", "product_id").agg(
        F.sum(price * F.col("n")).alias("spent"), F.sum(price * (F.col("n") - 1)).alias("surplus")
    )
    listed = products.groupBy(F.col("product_number").alias("product_id")).agg(F.count("*").alias("listings"))
    rows = spent.join(listed, "product_id", "left").join(segments.select("customer_id", "segment"), "customer_id", "left")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("long")
    sums = rows.groupBy("segment").agg(
        total(F.col("spent")).alias("paid"),
        total(F.when(F.col("listings").isNull(), F.col("spent"))).alias("unknown_products"),
        total(F.col("spent") * (F.col("listings") - 1)).alias("catalog_copies"),
        total(F.col("spent") * F.col("listings")).alias("report_revenue"),
        total(F.col("surplus") * F.col("listings")).alias("repeats"),
    )
    return sums.withColumn("monetary", F.col("report_revenue") - F.col("repeats")).orderBy("segment")


def segment_product_preference(successful: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders per segment and sub-category, their share, and how it compares with all segments' share."""
    per_key = successful.where("order_id is not null").groupBy("customer_id", "product_id").agg(F.count("*").alias("n"))
    orders = join_products(label_segments(per_key, segments), products).groupBy("segment", "sub_category").agg(
        F.sum("n").alias("orders")
    )
    # The windows see one row per segment and sub-category.
    within = lambda *by: F.sum("orders").over(Window.partitionBy(*by))
    return orders.select(
        "segment", "sub_category", "orders",
        (F.col("orders") / within("segment")).alias("share"),
        (within("sub_category") / within()).alias("overall_share"),
    ).withColumn("lift", F.col("share") / F.col("overall_share")).orderBy("segment", F.desc("lift"), "sub_category")


def segment_next_month_sales(periods: list[DataFrame], products: DataFrame) -> DataFrame:
    """Each month's buyers, orders and revenue by the segment that customers held when it began.

    Customers are scored from the payments before the month alone, so the
    figures show what a segment goes on to buy. Sales to nobody, or to customers
    not scored before, have a NULL segment.
    """
    sales = materialize(
        join_products(stack_periods(*periods).where(is_success()), products)
        .groupBy(F.trunc(F.col("transaction_date").cast("date"), "month").alias("month"), "customer_id")
        .agg(F.count("order_id").alias("orders"), F.sum(F.col("final_price").cast("long")).alias("revenue")),
        "monthly-sales",
    )
    last_month = sales.agg(F.max("month")).first()[0]
    held = monthly_segment_table(periods, products, last_month).select(
        F.date_add("month_end", 1).alias("month"), "customer_id", "segment"
    )
    bought = sales.join(held, ["month", "customer_id"], "left").select(
        "month", "segment", F.lit(0).alias("members"), F.col("customer_id").isNotNull().cast("int").alias("buyers"), "orders", "revenue"
    )
    members = held.join(sales.select("month").distinct(), "month", "left_semi").select(
        "month", "segment", F.lit(1).alias("members"), F.lit(0).alias("buyers"), F.lit(0).alias("orders"), F.lit(0).alias("revenue")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("members", "buyers", "orders", "revenue")]
    by_month = bought.unionByName(members).groupBy("month", "segment").agg(*sums)
    return by_month.withColumn("month", month_label("month")).orderBy("month", "segment")


# ---------------------------------------------------------------- jobs


def revenue_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return revenue_bridge(stack_periods(*t.periods).where(is_success()), t.products, segment_table(spark, data_dir))


def segment_product_preference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return segment_product_preference(stack_periods(*t.periods).where(is_success()), t.products, segment_table(spark, data_dir))


def segment_next_month_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return segment_next_month_sales(list(t.periods), t.products)


# ------------------------------------------------- reference SQL (DuckDB)

REVENUE_BRIDGE_SQL = SCORED_CUSTOMERS_SQL + f""",
listed AS (SELECT product_number, count(*) AS listings FROM products GROUP BY product_number),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(PAYMENT_COLUMNS)}) AS copy
    FROM ({ALL_ROWS_SQL}) WHERE message_id = 1
),
steps AS (
    SELECT g.segment,
           coalesce(sum(final_price), 0) AS paid,
           coalesce(sum(final_price) FILTER (WHERE listings IS NULL), 0) AS unknown_products,
           coalesce(sum(final_price * (listings - 1)), 0) AS catalog_copies,
           coalesce(sum(final_price * listings) FILTER (WHERE copy > 1), 0) AS repeats
    FROM numbered r
    LEFT JOIN listed ON product_id = product_number
    LEFT JOIN segments g ON r.customer_id = g.customer_id
    GROUP BY g.segment
)
SELECT segment, CAST(paid AS BIGINT) AS paid, CAST(unknown_products AS BIGINT) AS unknown_products,
       CAST(catalog_copies AS BIGINT) AS catalog_copies,
       CAST(paid - unknown_products + catalog_copies AS BIGINT) AS report_revenue,
       CAST(repeats AS BIGINT) AS repeats,
       CAST(paid - unknown_products + catalog_copies - repeats AS BIGINT) AS monetary
FROM steps
"""

SEGMENT_PRODUCT_PREFERENCE_SQL = labelled_sql() + """,
counted AS (SELECT segment, sub_category, count(*) AS orders FROM d WHERE order_id IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT segment, sub_category, orders,
           orders / sum(orders) OVER (PARTITION BY segment) AS share,
           sum(orders) OVER (PARTITION BY sub_category) / sum(orders) OVER () AS overall_share
    FROM counted
)
SELECT *, share / overall_share AS lift FROM shares
"""

SEGMENT_NEXT_MONTH_SALES_SQL = monthly_segments_sql(f"""
    SELECT DISTINCT CAST(date_trunc('month', s.transaction_date) AS DATE) - 1 AS month_end
    FROM ({ALL_ROWS_SQL}) s JOIN products p ON s.product_id = p.product_number WHERE s.message_id = 1
""") + f""",
sales AS (
    SELECT s.*, CAST(date_trunc('month', s.transaction_date) AS DATE) AS m
    FROM ({ALL_ROWS_SQL}) s JOIN products p ON s.product_id = p.product_number WHERE s.message_id = 1
),
bought AS (
    SELECT m, g.segment, count(DISTINCT r.customer_id) AS buyers, count(order_id) AS orders, sum(final_price) AS revenue
    FROM sales r LEFT JOIN segments g ON r.customer_id = g.customer_id AND g.month_end = r.m - 1
    GROUP BY m, g.segment
),
held AS (SELECT month_end + 1 AS m, segment, count(*) AS members FROM segments GROUP BY ALL)
SELECT strftime(coalesce(b.m, h.m), '%Y-%m') AS month, coalesce(b.segment, h.segment) AS segment,
       coalesce(members, 0) AS members, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM bought b FULL JOIN held h ON b.m = h.m AND b.segment = h.segment
"""
