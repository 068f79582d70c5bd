"""The per-customer segment table: build, save, reuse and the scoring-stage jobs.

Scoring reads the stacked payment periods with whole-row repeats removed,
keeps successful payments of catalogued products, and computes per customer
recency, frequency and monetary value as of a date, exact tie-aware percent
ranks, quartile tiers, a three-digit score and a segment label.

The table is computed once per data folder and analysis date and reused by
all reports, instead of rescoring every customer for each report.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import AS_OF
from payscope.operators.payments import (
    enrich_payments,
    segment_members,
    segment_payments,
    stack_periods,
)
from payscope.operators.scoring import (
    SEGMENT_RULES,
    SEGMENT_TABLE_COLUMNS,
    TIER_CUTS,
    rfm_metrics,
    score_customers,
    scoring_input,
)
from payscope.operators.sizing import materialize_observed
from payscope.session import job_root
from payscope.sources.schemas import SEGMENTS_SCHEMA
from payscope.sources.tables import PERIOD_TABLES, input_stamp, read_tables, table_path

BEST = "Best Customers"
LOST_BAD = "Lost Bad Customers"


def build_segment_table(
    periods: list[DataFrame],
    products: DataFrame,
    as_of: str = AS_OF,
    where: Column | None = None,
) -> DataFrame:
    """Score every customer of ``periods`` as of ``as_of`` and label their segment.

    The per-customer metrics are materialized once: the three rankings and the
    final join each read them.
    """
    metrics, stats = materialize_observed(
        rfm_metrics(scoring_input(periods, products, where), as_of), "rfm-metrics", {"n": F.count(F.lit(1))}
    )
    return score_customers(metrics, customers=stats["n"])


def save_segment_table(segments: DataFrame, root: str, as_of: str) -> str:
    """Write the table under ``root/as_of=<date>``, replacing only that date."""
    (
        segments.select(*SEGMENT_TABLE_COLUMNS)
        .withColumn("as_of", F.lit(as_of))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(root)
    )
    return f"{root.rstrip('/')}/as_of={as_of}"


def load_segment_table(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Read the segment table saved for ``as_of``."""
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{root.rstrip('/')}/as_of={as_of}")


_MEMO: dict = {}

INPUT_RECORD = "as_of string, years string, files long, files_hash long"
"""What a saved table was made of: its dates, and the number and a hash of the input's files."""


def _fingerprint(spark: SparkSession, data_dir: str, years: tuple[int, ...]) -> tuple:
    names = [PERIOD_TABLES[y] for y in years] + ["products"]
    return input_stamp(spark, [table_path(data_dir, name) for name in names])


def _saved_for(spark: SparkSession, folder: str, record: tuple) -> DataFrame | None:
    """The table saved in ``folder``, if its record is complete and equals ``record``."""
    try:
        saved = spark.read.schema(INPUT_RECORD).parquet(f"{folder}/input").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{folder}/table") if saved and tuple(saved) == record else None


def segment_table(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    years: tuple[int, ...] = (2017, 2018),
) -> DataFrame:
    """Segment table of a data folder and date, computed once and anew when the input's files or the rules change.

    It is saved under the output folder with a record of the input, written last,
    so that a later session finds it, and takes it only if it is whole and current.
    """
    record = (as_of, ",".join(map(str, years)), *_fingerprint(spark, data_dir, years))
    made_of = hashlib.sha1(repr((record, SEGMENT_RULES, TIER_CUTS)).encode()).hexdigest()[:16]
    folder = f"{job_root(spark, data_dir, 'scored')}/{made_of}"
    key = (spark.sparkContext.applicationId, folder)
    if key not in _MEMO:
        saved = _saved_for(spark, folder, record)
        if saved is None:
            tables = read_tables(spark, data_dir)
            built = build_segment_table([tables.period(y) for y in years], tables.products, as_of)
            built.write.mode("overwrite").parquet(f"{folder}/table")
            spark.createDataFrame([record], INPUT_RECORD).coalesce(1).write.mode("overwrite").parquet(f"{folder}/input")
            saved = spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{folder}/table")
        _MEMO[key] = saved
    return _MEMO[key]


def members(spark: SparkSession, data_dir: str, segment: str, as_of: str = AS_OF) -> DataFrame:
    """Customers of one segment of the standard segment table."""
    return segment_members(segment_table(spark, data_dir, as_of), segment)


# ---------------------------------------------------------------- jobs


def stack_payment_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly tables stacked, repeats kept."""
    return stack_periods(*read_tables(spark, data_dir).periods)


def stack_payment_periods_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly tables stacked with whole-row repeats removed."""
    return stack_periods(*read_tables(spark, data_dir).periods, distinct=True)


def enrich_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts of every outcome joined to product, outcome and method descriptions."""
    t = read_tables(spark, data_dir)
    return enrich_payments(
        stack_periods(*t.periods), t.products, t.messages, t.methods, outcome="all"
    )


def segment_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt of the Best Customers, any outcome and product."""
    t = read_tables(spark, data_dir)
    return segment_payments(stack_periods(*t.periods), segment_table(spark, data_dir), BEST)


def rfm_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of the analysis date."""
    return segment_table(spark, data_dir).select("customer_id", "recency", "frequency", "monetary")


def rfm_metrics_sub_category_job(
    spark: SparkSession, data_dir: str, sub_category: str = "Electricity"
) -> DataFrame:
    """The RFM metrics over payments of one product sub-category only."""
    t = read_tables(spark, data_dir)
    rows = scoring_input(t.periods, t.products, F.col("sub_category") == F.lit(sub_category))
    return rfm_metrics(rows, AS_OF)


def rfm_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware percent ranks of every customer's metrics, 0 best."""
    return segment_table(spark, data_dir).select("customer_id", "r_rank", "f_rank", "m_rank")


def rfm_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile tiers 1 (best) to 4 of every customer's ranks."""
    return segment_table(spark, data_dir).select("customer_id", "r_tier", "f_tier", "m_tier")


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit RFM score of every customer."""
    return segment_table(spark, data_dir).select("customer_id", "rfm_score")


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment label of every customer."""
    return segment_table(spark, data_dir).select("customer_id", "rfm_score", "segment")


def build_segment_table_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Score all customers, save the table under the output folder and read it back."""
    root = job_root(spark, data_dir, "segments")
    save_segment_table(segment_table(spark, data_dir, as_of), root, as_of)
    return load_segment_table(spark, root, as_of)


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the scoring jobs return, over the input
# tables registered as views under their own names. Tests compare the Spark
# jobs with them.

def scored_customers_sql(
    source: str = "SELECT * FROM payment_history_17 UNION SELECT * FROM payment_history_18",
    as_of: str = AS_OF,
    prefix: str = "",
    leading: str = "WITH",
) -> str:
    """DuckDB CTEs ending in ``<prefix>segments``: the segment table of ``source`` rows.

    ``leading`` is ``WITH``, or ``,`` to continue an existing CTE list.
    """
    p = prefix
    return f"""
{leading} {p}scoring_rows AS (
    SELECT s.*
    FROM ({source}) s
    JOIN products p ON s.product_id = p.product_number
    WHERE s.message_id = 1 AND s.customer_id IS NOT NULL
),
{p}metrics AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '{as_of}') AS INTEGER) AS recency,
           CAST(count(order_id) AS BIGINT) AS frequency,
           CAST(sum(final_price) AS BIGINT) AS monetary
    FROM {p}scoring_rows GROUP BY customer_id
),
""" + ranked_segments_sql(p)


def ranked_segments_sql(prefix: str = "", by: str | None = None) -> str:
    """DuckDB CTEs from ``<prefix>metrics`` to ``<prefix>segments``: ranks, tiers, scores, segments.

    With ``by``, customers are ranked only against rows with the same ``by`` value,
    and the column is kept first.
    """
    p = prefix
    part = f"PARTITION BY {by} " if by else ""
    keep = f"{by}, " if by else ""
    return f"""
{p}positions AS (
    SELECT *,
           rank() OVER ({part}ORDER BY recency ASC) - 1 AS rb,
           rank() OVER ({part}ORDER BY frequency DESC) - 1 AS fb,
           rank() OVER ({part}ORDER BY monetary DESC NULLS LAST) - 1 AS mb,
           count(*) OVER ({part}) - 1 AS n1
    FROM {p}metrics
),
{p}tiers AS (
    SELECT *,
           CAST(CASE WHEN 4 * rb <= n1 THEN 1 WHEN 2 * rb <= n1 THEN 2 WHEN 4 * rb <= 3 * n1 THEN 3 ELSE 4 END AS INTEGER) AS r_tier,
           CAST(CASE WHEN 4 * fb <= n1 THEN 1 WHEN 2 * fb <= n1 THEN 2 WHEN 4 * fb <= 3 * n1 THEN 3 ELSE 4 END AS INTEGER) AS f_tier,
           CAST(CASE WHEN 4 * mb <= n1 THEN 1 WHEN 2 * mb <= n1 THEN 2 WHEN 4 * mb <= 3 * n1 THEN 3 ELSE 4 END AS INTEGER) AS m_tier
    FROM {p}positions
),
{p}scored AS (
    SELECT {keep}customer_id, recency, frequency, monetary,
           CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(rb AS DOUBLE) / n1 END AS r_rank,
           CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(fb AS DOUBLE) / n1 END AS f_rank,
           CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(mb AS DOUBLE) / n1 END AS m_rank,
           r_tier, f_tier, m_tier,
           CAST(r_tier AS VARCHAR) || CAST(f_tier AS VARCHAR) || CAST(m_tier AS VARCHAR) AS rfm_score
    FROM {p}tiers
),
{p}segments AS (
    SELECT *,
           CASE
               WHEN rfm_score = '111' THEN 'Best Customers'
               WHEN regexp_full_match(rfm_score, '[34][34][1-4]') THEN 'Lost Bad Customers'
               WHEN regexp_full_match(rfm_score, '[34]2[1-4]') THEN 'Lost Customers'
               WHEN regexp_full_match(rfm_score, '21[1-4]') THEN 'Almost Lost'
               WHEN regexp_full_match(rfm_score, '11[234]') THEN 'Loyal Customers'
               WHEN regexp_full_match(rfm_score, '[12][123]1') THEN 'Big Spenders'
               WHEN regexp_full_match(rfm_score, '[12]4[1-4]') THEN 'New Customers'
               WHEN regexp_full_match(rfm_score, '[34]1[1-4]') THEN 'Hibernating'
               WHEN regexp_full_match(rfm_score, '[12][23][234]') THEN 'Potential Loyalists'
               ELSE 'unknown'
           END AS segment
    FROM {p}scored
)
"""


SCORED_CUSTOMERS_SQL = scored_customers_sql()

BUILD_SEGMENT_TABLE_SQL = SCORED_CUSTOMERS_SQL + "SELECT * FROM segments"
RFM_METRICS_SQL = SCORED_CUSTOMERS_SQL + "SELECT customer_id, recency, frequency, monetary FROM segments"
RFM_RANKS_SQL = SCORED_CUSTOMERS_SQL + "SELECT customer_id, r_rank, f_rank, m_rank FROM segments"
RFM_TIERS_SQL = SCORED_CUSTOMERS_SQL + "SELECT customer_id, r_tier, f_tier, m_tier FROM segments"
RFM_SCORES_SQL = SCORED_CUSTOMERS_SQL + "SELECT customer_id, rfm_score FROM segments"
RFM_SEGMENTS_SQL = SCORED_CUSTOMERS_SQL + "SELECT customer_id, rfm_score, segment FROM segments"

RFM_METRICS_SUB_CATEGORY_SQL = """
WITH rows AS (
    SELECT s.*
    FROM (SELECT * FROM payment_history_17 UNION SELECT * FROM payment_history_18) s
    JOIN products p ON s.product_id = p.product_number
    WHERE s.message_id = 1 AND s.customer_id IS NOT NULL AND p.sub_category = 'Electricity'
)
SELECT customer_id,
       CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2018-12-31') AS INTEGER) AS recency,
       CAST(count(order_id) AS BIGINT) AS frequency,
       CAST(sum(final_price) AS BIGINT) AS monetary
FROM rows GROUP BY customer_id
"""

STACK_PAYMENT_PERIODS_SQL = """
SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18
"""

STACK_PAYMENT_PERIODS_DISTINCT_SQL = """
SELECT * FROM payment_history_17 UNION SELECT * FROM payment_history_18
"""

ENRICH_PAYMENTS_SQL = """
SELECT s.*, p.product_group, p.category, p.sub_category, p.online_offline, m.description, pm.name
FROM (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18) s
JOIN products p ON s.product_id = p.product_number
JOIN payment_messages m ON s.message_id = m.message_id
JOIN paying_methods pm ON s.payment_id = pm.method_id
"""

SEGMENT_PAYMENTS_SQL = SCORED_CUSTOMERS_SQL + """
SELECT s.*
FROM (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18) s
WHERE s.customer_id IN (SELECT customer_id FROM segments WHERE segment = 'Best Customers')
"""
