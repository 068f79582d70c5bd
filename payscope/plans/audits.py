"""Data-quality audits of the payment tables and lookups.

They count what the reports silently lose or double: repeated rows, unknown
products, rows outside their table's year, duplicate or missing lookup keys
and odd amounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import AS_OF
from payscope.functions.expressions import is_success, month_label
from payscope.operators.payments import stack_periods
from payscope.sources.schemas import PAYMENT_COLUMNS
from payscope.sources.tables import PERIOD_TABLES, read_tables


def tagged_periods(periods: dict[str, DataFrame]) -> DataFrame:
    """Stack named payment tables, adding their name as ``source``."""
    frames = [df.select(*PAYMENT_COLUMNS).withColumn("source", F.lit(name)) for name, df in periods.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_payment_audit(periods: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, surplus copies and distinct rows also in another table.

    One aggregation over all eight columns (NULL equal to NULL) counts each
    distinct row's copies per table, so no join between the tables is needed.
    """
    names = list(periods)
    per_row = tagged_periods(periods).groupBy(*PAYMENT_COLUMNS).agg(
        *[F.count(F.when(F.col("source") == n, F.lit(1))).alias(f"_n{i}") for i, n in enumerate(names)]
    )
    aggs = []
    for i, _ in enumerate(names):
        others = [F.col(f"_n{j}") > 0 for j in range(len(names)) if j != i]
        in_other = others[0] if len(others) == 1 else F.greatest(*others)
        aggs += [
            F.sum(f"_n{i}").alias(f"rows{i}"),
            F.count(F.when(F.col(f"_n{i}") > 0, F.lit(1))).alias(f"distinct{i}"),
            F.count(F.when((F.col(f"_n{i}") > 0) & in_other, F.lit(1))).alias(f"other{i}"),
        ]
    totals = per_row.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("source"),
            F.coalesce(F.col(f"rows{i}"), F.lit(0)).cast("long").alias("rows"),
            F.col(f"distinct{i}").cast("long").alias("distinct_rows"),
            (F.coalesce(F.col(f"rows{i}"), F.lit(0)) - F.col(f"distinct{i}")).cast("long").alias("surplus_copies"),
            F.col(f"other{i}").cast("long").alias("also_in_other"),
        )
        for i, n in enumerate(names)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def unknown_product_audit(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Attempts and successful amount per product id missing from the catalog (NULL included)."""
    keys = products.select(F.col("product_number").alias("product_id"))
    unknown = payments.join(keys, "product_id", "left_anti")
    return (
        unknown.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(is_success(), F.lit(1))).alias("successful"),
            F.sum(F.when(is_success(), F.col("final_price").cast("long"))).alias("successful_amount"),
        )
        .orderBy(F.desc("attempts"), "product_id")
    )


def period_boundary_audit(periods: dict[str, DataFrame], years: dict[str, int], as_of: str = AS_OF) -> DataFrame:
    """Rows dated outside their table's calendar year, per table and month."""
    # A time range per table, so that the scan skips the row groups inside the year.
    outside = {
        name: df.where(
            (F.col("transaction_date") < F.lit(datetime(years[name], 1, 1)).cast("timestamp_ntz"))
            | (F.col("transaction_date") >= F.lit(datetime(years[name] + 1, 1, 1)).cast("timestamp_ntz"))
        )
        for name, df in periods.items()
    }
    after = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    return (
        tagged_periods(outside)
        .groupBy("source", month_label().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("transaction_date") >= after, F.lit(1))).alias("after_as_of"),
            F.count(F.when(is_success(), F.lit(1))).alias("successful"),
        )
        .orderBy("source", "month")
    )


def lookup_key_audit(payments: DataFrame, products: DataFrame, messages: DataFrame, methods: DataFrame) -> DataFrame:
    """Lookup keys held twice, and payment key values their lookup lacks, with row counts."""
    lookups = [
        ("products", products, "product_number", "product_id"),
        ("payment_messages", messages, "message_id", "message_id"),
        ("paying_methods", methods, "method_id", "payment_id"),
    ]
    parts = []
    for name, table, key, used_as in lookups:
        dup = (
            table.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), "key_value", F.lit("duplicate").alias("problem"), "rows")
        )
        used = (
            payments.where(F.col(used_as).isNotNull())
            .groupBy(F.col(used_as).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        held = table.select(F.col(key).cast("long").alias("key_value")).distinct()
        missing = used.join(held, "key_value", "left_anti").select(
            F.lit(name).alias("lookup"), "key_value", F.lit("missing").alias("problem"), "rows"
        )
        parts += [dup, missing]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("lookup", "problem", "key_value")


def price_anomaly_audit(periods: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL, zero or negative amount per table and kind."""
    price = F.col("final_price")
    kind = F.when(price.isNull(), F.lit("null")).when(price == 0, F.lit("zero")).when(price < 0, F.lit("negative"))
    return (
        tagged_periods(periods)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("source", "kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(is_success(), F.lit(1))).alias("successful"),
            F.sum(price.cast("long")).alias("amount"),
        )
        .orderBy("source", "kind")
    )


# ---------------------------------------------------------------- jobs


def _named_periods(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = read_tables(spark, data_dir)
    return {name: t.period(year) for year, name in sorted(PERIOD_TABLES.items())}


def duplicate_payment_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_payment_audit(_named_periods(spark, data_dir))


def unknown_product_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return unknown_product_audit(stack_periods(*t.periods), t.products)


def period_boundary_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    years = {name: year for year, name in PERIOD_TABLES.items()}
    return period_boundary_audit(_named_periods(spark, data_dir), years)


def lookup_key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return lookup_key_audit(stack_periods(*t.periods), t.products, t.messages, t.methods)


def price_anomaly_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_anomaly_audit(_named_periods(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

_TAGGED = """
tagged AS (
    SELECT *, 'payment_history_17' AS source, 2017 AS yr FROM payment_history_17
    UNION ALL SELECT *, 'payment_history_18', 2018 FROM payment_history_18
)
"""

DUPLICATE_PAYMENT_AUDIT_SQL = """
WITH a AS (SELECT * FROM payment_history_17), b AS (SELECT * FROM payment_history_18),
da AS (SELECT DISTINCT * FROM a), db AS (SELECT DISTINCT * FROM b)
SELECT 'payment_history_17' AS source, CAST((SELECT count(*) FROM a) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM da) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM a) - (SELECT count(*) FROM da) AS BIGINT) AS surplus_copies,
       CAST((SELECT count(*) FROM (SELECT * FROM da INTERSECT SELECT * FROM db)) AS BIGINT) AS also_in_other
UNION ALL
SELECT 'payment_history_18', CAST((SELECT count(*) FROM b) AS BIGINT),
       CAST((SELECT count(*) FROM db) AS BIGINT),
       CAST((SELECT count(*) FROM b) - (SELECT count(*) FROM db) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT * FROM db INTERSECT SELECT * FROM da)) AS BIGINT)
"""

UNKNOWN_PRODUCT_AUDIT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(CASE WHEN message_id = 1 THEN 1 END) AS BIGINT) AS successful,
       CAST(sum(CASE WHEN message_id = 1 THEN final_price END) AS BIGINT) AS successful_amount
FROM (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18) s
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_number = s.product_id)
GROUP BY product_id
"""

PERIOD_BOUNDARY_AUDIT_SQL = "WITH" + _TAGGED + f"""
SELECT source, strftime(transaction_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN transaction_date >= DATE '{AS_OF}' + INTERVAL 1 DAY THEN 1 END) AS BIGINT) AS after_as_of,
       CAST(count(CASE WHEN message_id = 1 THEN 1 END) AS BIGINT) AS successful
FROM tagged WHERE year(transaction_date) <> yr GROUP BY source, month
"""

LOOKUP_KEY_AUDIT_SQL = """
WITH s AS (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18)
SELECT 'products' AS lookup, CAST(product_number AS BIGINT) AS key_value, 'duplicate' AS problem,
       CAST(count(*) AS BIGINT) AS rows
FROM products WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1
UNION ALL
SELECT 'payment_messages', CAST(message_id AS BIGINT), 'duplicate', CAST(count(*) AS BIGINT)
FROM payment_messages WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
UNION ALL
SELECT 'paying_methods', CAST(method_id AS BIGINT), 'duplicate', CAST(count(*) AS BIGINT)
FROM paying_methods WHERE method_id IS NOT NULL GROUP BY method_id HAVING count(*) > 1
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'missing', CAST(count(*) AS BIGINT) FROM s
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_number FROM products WHERE product_number IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'payment_messages', CAST(message_id AS BIGINT), 'missing', CAST(count(*) AS BIGINT) FROM s
WHERE message_id IS NOT NULL AND message_id NOT IN (SELECT message_id FROM payment_messages WHERE message_id IS NOT NULL)
GROUP BY message_id
UNION ALL
SELECT 'paying_methods', CAST(payment_id AS BIGINT), 'missing', CAST(count(*) AS BIGINT) FROM s
WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT method_id FROM paying_methods WHERE method_id IS NOT NULL)
GROUP BY payment_id
"""

PRICE_ANOMALY_AUDIT_SQL = "WITH" + _TAGGED + """
SELECT source, kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN message_id = 1 THEN 1 END) AS BIGINT) AS successful,
       CAST(sum(final_price) AS BIGINT) AS amount
FROM (SELECT *, CASE WHEN final_price IS NULL THEN 'null' WHEN final_price = 0 THEN 'zero'
                     WHEN final_price < 0 THEN 'negative' END AS kind FROM tagged)
WHERE kind IS NOT NULL GROUP BY source, kind
"""
