"""Tables that campaigns select from: one profile per customer, and products to offer each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import is_promoted, is_success, safe_ratio
from payscope.operators.payments import join_products, stack_periods
from payscope.operators.sizing import materialize
from payscope.plans.segment_slices import ALL_ROWS_SQL
from payscope.plans.segment_table import SCORED_CUSTOMERS_SQL, segment_table
from payscope.session import job_root
from payscope.sources.tables import read_tables

OFFERS = 3
"""Offers per customer, at most."""


def customer_profiles(payments: DataFrame, products: DataFrame, methods: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per scored customer: segment, metrics, attempts, purchase dates, favourites, promotion use.

    Payments are first counted per customer, product, method, hour and outcome,
    so the busiest customer brings a bounded number of rows to the joins.
    Favourites are the values on most purchases, the smallest of equally frequent
    ones.
    """
    counted = materialize(
        payments.where("customer_id is not null")
        .groupBy("customer_id", "product_id", "payment_id", F.hour("transaction_date").alias("hour"), is_success().alias("success"))
        .agg(
            F.count("*").alias("n"), F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"),
            F.count_if(is_promoted()).alias("promoted"), F.count("promotion_id").alias("promotion_known"),
        ),
        "customer-habits",
    )
    attempts = counted.groupBy("customer_id").agg(
        F.sum("n").alias("attempts"), F.coalesce(F.sum(F.when(~F.col("success"), F.col("n"))), F.lit(0)).alias("failed")
    )
    bought = join_products(counted.where("success"), products)
    history = bought.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        safe_ratio(F.sum("promoted"), F.sum("promotion_known")).alias("promoted_share"),
    )
    named = bought.join(methods.select(F.col("method_id").alias("payment_id"), "name"), "payment_id", "left")
    out = segments.select("customer_id", "segment", "recency", "frequency", "monetary").join(attempts, "customer_id", "left")
    out = out.join(history, "customer_id", "left")
    for value, name in (("sub_category", "top_sub_category"), ("name", "top_method"), ("hour", "top_hour")):
        out = out.join(favourites(named, value, name), "customer_id", "left")
    return out.select(
        "customer_id", "segment", "recency", "frequency", "monetary", "attempts", "failed", "first_purchase",
        "last_purchase", "top_sub_category", "top_method", "top_hour", "promoted_share",
    )


def favourites(counted: DataFrame, value: str, name: str) -> DataFrame:
    """Each customer's most frequent ``value`` as ``name``, from rows counted in ``n``."""
    totals = counted.where(F.col(value).isNotNull()).groupBy("customer_id", value).agg(F.sum("n").alias("n"))
    return totals.groupBy("customer_id").agg(F.min(F.struct(-F.col("n"), value))[value].alias(name))


def product_offers(successful: DataFrame, products: DataFrame, offers: int = OFFERS) -> DataFrame:
    """Per customer, up to ``offers`` sub-categories never bought that buyers of theirs often buy.

    What suits a customer depends only on the set of sub-categories bought, so
    offers are worked out once per distinct set. Sets, and the pairs within one,
    are bounded by the catalog, however many customers share them. The offers are
    written out first: Spark then splits the customers of a common set over tasks.
    There can be nearly as many sets as customers, and their files are far smaller
    than the sets in memory. So only the rules, which the catalog bounds, are
    broadcast, and candidates carry a set's number instead of the set.
    """
    label = F.lower(F.trim("sub_category")).alias("label")
    bought = join_products(successful.where("customer_id is not null").select("customer_id", "product_id").distinct(), products)
    baskets = materialize(
        bought.where("sub_category is not null").groupBy("customer_id").agg(F.sort_array(F.collect_set(label)).alias("basket")), "baskets"
    )
    counted = baskets.groupBy("basket").agg(F.count("*").alias("buyers"))
    distinct = materialize(counted.withColumn("set", F.monotonically_increasing_id()), "distinct-baskets")

    each = distinct.select("set", "basket", "buyers", F.explode("basket").alias("because_of"))
    together = each.select("because_of", "buyers", F.explode("basket").alias("sub_category"))
    both = together.groupBy("because_of", "sub_category").agg(F.sum("buyers").alias("both"))
    alone = both.where("because_of = sub_category").select("because_of", F.col("both").alias("all"))
    rules = both.where("because_of <> sub_category").join(alone, "because_of").select(
        "because_of", "sub_category", (F.col("both") / F.col("all")).alias("confidence")
    )
    candidates = each.join(F.broadcast(rules), "because_of").where(~F.array_contains("basket", F.col("sub_category")))
    best = candidates.groupBy("set", "sub_category").agg(
        F.min(F.struct((-F.col("confidence")).alias("less"), "because_of")).alias("best")
    )
    order = Window.partitionBy("set").orderBy("best.less", "sub_category")
    first = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= offers)
    chosen = materialize(first.join(distinct.select("set", "basket").hint("merge"), "set").drop("set"), "offers")
    return baskets.join(chosen.hint("merge"), "basket").select(
        "customer_id", "position", "sub_category", "best.because_of", (-F.col("best.less")).alias("confidence")
    )


# ---------------------------------------------------------------- jobs


def customer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile table under the output folder and read it back."""
    t = read_tables(spark, data_dir)
    profiles = customer_profiles(stack_periods(*t.periods), t.products, t.methods, segment_table(spark, data_dir))
    path = job_root(spark, data_dir, "customer_profiles")
    profiles.write.mode("overwrite").parquet(path)
    return spark.read.schema(profiles.schema).parquet(path)


def product_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return product_offers(stack_periods(*t.periods).where(is_success()), t.products)


# ------------------------------------------------- reference SQL (DuckDB)


def _favourite_sql(value: str) -> str:
    return f"""(
    SELECT customer_id, {value} AS v FROM sales WHERE {value} IS NOT NULL GROUP BY customer_id, {value}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {value}) = 1
)"""


CUSTOMER_PROFILES_SQL = SCORED_CUSTOMERS_SQL + f""",
attempts AS (
    SELECT customer_id, count(*) AS attempts, count(*) FILTER (WHERE message_id <> 1) AS failed
    FROM ({ALL_ROWS_SQL}) GROUP BY customer_id
),
sales AS (
    SELECT s.*, p.sub_category, m.name, hour(s.transaction_date) AS h
    FROM ({ALL_ROWS_SQL}) s
    JOIN products p ON s.product_id = p.product_number
    LEFT JOIN paying_methods m ON s.payment_id = m.method_id
    WHERE s.message_id = 1
),
history AS (
    SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
           avg(CASE WHEN promotion_id <> '0' THEN 1.0 WHEN promotion_id = '0' THEN 0.0 END) AS promoted_share
    FROM sales GROUP BY customer_id
)
SELECT g.customer_id, segment, recency, frequency, monetary, attempts, failed, first_purchase, last_purchase,
       c.v AS top_sub_category, n.v AS top_method, CAST(h.v AS INTEGER) AS top_hour, promoted_share
FROM segments g
JOIN attempts USING (customer_id)
JOIN history USING (customer_id)
LEFT JOIN {_favourite_sql("sub_category")} c ON c.customer_id = g.customer_id
LEFT JOIN {_favourite_sql("name")} n ON n.customer_id = g.customer_id
LEFT JOIN {_favourite_sql("h")} h ON h.customer_id = g.customer_id
"""

PRODUCT_OFFERS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT s.customer_id, lower(trim(p.sub_category)) AS label
    FROM ({ALL_ROWS_SQL}) s JOIN products p ON s.product_id = p.product_number
    WHERE s.message_id = 1 AND s.customer_id IS NOT NULL AND p.sub_category IS NOT NULL
),
buyers AS (SELECT label, count(*) AS n FROM bought GROUP BY label),
rules AS (
    SELECT a.label AS a, b.label AS b, count(*) / any_value(n) AS confidence
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.label <> b.label
    JOIN buyers ON buyers.label = a.label
    GROUP BY a.label, b.label
),
candidates AS (
    SELECT customer_id, b, a, confidence
    FROM bought JOIN rules ON label = a
    WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = bought.customer_id AND o.label = b)
    QUALIFY row_number() OVER (PARTITION BY customer_id, b ORDER BY confidence DESC, a) = 1
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, b) AS INTEGER) AS position,
       b AS sub_category, a AS because_of, confidence
FROM candidates
QUALIFY position <= {OFFERS}
"""
