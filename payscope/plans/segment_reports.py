"""Reports over the per-customer segment table.

These read one row per scored customer, never payment rows, so every shuffle
here is at most the size of the customer base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope import AS_OF
from payscope.functions.expressions import age_bucket, percent_sql
from payscope.operators.shares import share_of_total
from payscope.plans.segment_table import SCORED_CUSTOMERS_SQL, scored_customers_sql, segment_table
from payscope.session import job_root
from payscope.sources.tables import read_tables

PREVIOUS_AS_OF = "2017-12-31"
"""Analysis date of the end-of-2017 segment table used for migrations."""


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment with the total and each segment's percent share."""
    return share_of_total(
        segments, ["segment"], F.count("customer_id"), "Count_customers", "total_customers"
    ).orderBy(F.desc("Count_customers"), "segment")


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Sum of monetary value per segment with the total and percent share."""
    return share_of_total(
        segments, ["segment"], F.sum("monetary"), "total_price_by_seg", "total_price"
    ).orderBy(F.desc("total_price_by_seg"), "segment")


def rfm_score_distribution(segments: DataFrame) -> DataFrame:
    """Customers per three-digit score with the segment it maps to and its share."""
    out = share_of_total(
        segments, ["rfm_score", "segment"], F.count("customer_id"), "customers", None, "share"
    )
    return out.orderBy("rfm_score")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size, means and ranges of recency, frequency and monetary per segment."""
    return (
        segments.groupBy("segment")
        .agg(
            F.count("customer_id").alias("customers"),
            F.avg("recency").alias("avg_recency"),
            F.avg("frequency").alias("avg_frequency"),
            F.avg("monetary").alias("avg_monetary"),
            F.min("recency").alias("min_recency"),
            F.max("recency").alias("max_recency"),
            F.min("monetary").alias("min_monetary"),
            F.max("monetary").alias("max_monetary"),
        )
        .orderBy(F.desc("customers"), "segment")
    )


def rfm_tier_cuts(segments: DataFrame) -> DataFrame:
    """Customers and the range of metric values in each tier of each metric."""
    stacked = segments.select(
        F.explode(
            F.array(
                F.struct(F.lit("recency").alias("metric"), F.col("r_tier").alias("tier"),
                         F.col("recency").cast("long").alias("value")),
                F.struct(F.lit("frequency").alias("metric"), F.col("f_tier").alias("tier"),
                         F.col("frequency").cast("long").alias("value")),
                F.struct(F.lit("monetary").alias("metric"), F.col("m_tier").alias("tier"),
                         F.col("monetary").cast("long").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    return (
        stacked.groupBy("metric", "tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .orderBy("metric", "tier")
    )


def inactivity_by_segment(segments: DataFrame) -> DataFrame:
    """Customers per segment and 90-day bucket of days since their latest purchase."""
    return share_of_total(
        segments.withColumn("bucket", age_bucket("recency")),
        ["segment", "bucket"],
        F.count("customer_id"),
        "customers",
        None,
        "percent",
        within=["segment"],
    ).orderBy("segment", F.desc("customers"), "bucket")


def top_customers_by_monetary(segments: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest monetary value, numbered from 1.

    A distributed top-k: each task keeps its best ``n`` rows, and only those
    are numbered.
    """
    order = [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = segments.select("customer_id", "monetary", "frequency", "recency", "segment").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id", "monetary", "frequency", "recency", "segment",
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each customer's segment in two segment tables, NULL where not scored."""
    b = before.select("customer_id", F.col("segment").alias("segment_2017"))
    a = after.select("customer_id", F.col("segment").alias("segment_2018"))
    return b.join(a, "customer_id", "full_outer").select("customer_id", "segment_2017", "segment_2018")


def segment_migration_matrix(migration: DataFrame) -> DataFrame:
    """Customers per (before, after) segment pair and their share of the before segment."""
    return share_of_total(
        migration,
        ["segment_2017", "segment_2018"],
        F.count(F.lit(1)),
        "customers",
        None,
        "share_of_2017",
        within=["segment_2017"],
    ).orderBy("segment_2017", F.desc("customers"), "segment_2018")


def export_segment_members(segments: DataFrame, root: str, as_of: str) -> str:
    """Write each segment's members to its own folder ``root/as_of=<date>/segment=<label>``.

    A rerun for the same date replaces that date's folder as a whole, so no
    member stays in a segment that has emptied since. Rows are not
    regrouped by segment before writing, so a large segment is written by
    many tasks in parallel rather than by one.
    """
    path = f"{root.rstrip('/')}/as_of={as_of}"
    members = segments.select("customer_id", "segment", "rfm_score", "monetary")
    members.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("segment").parquet(path)
    return path


# ---------------------------------------------------------------- jobs


def segment_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_distribution(segment_table(spark, data_dir))


def segment_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_revenue(segment_table(spark, data_dir))


def rfm_score_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_score_distribution(segment_table(spark, data_dir))


def segment_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_profile(segment_table(spark, data_dir))


def rfm_tier_cuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_tier_cuts(segment_table(spark, data_dir))


def inactivity_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactivity_by_segment(segment_table(spark, data_dir))


def top_customers_by_monetary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_monetary(segment_table(spark, data_dir))


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    before = segment_table(spark, data_dir, PREVIOUS_AS_OF, years=(2017,))
    return segment_migration(before, segment_table(spark, data_dir))


def segment_migration_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_migration_matrix(segment_migration_job(spark, data_dir))


def export_segment_members_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Publish one folder per segment under the output folder and read all back."""
    root = job_root(spark, data_dir, "segment_members")
    path = export_segment_members(segment_table(spark, data_dir, as_of), root, as_of)
    schema = "customer_id BIGINT, rfm_score STRING, monetary BIGINT, segment STRING"
    back = spark.read.schema(schema).option("basePath", path).parquet(path)
    return back.select("customer_id", "segment", "rfm_score", "monetary")


# ------------------------------------------------- reference SQL (DuckDB)

SEGMENT_DISTRIBUTION_SQL = SCORED_CUSTOMERS_SQL + f"""
SELECT segment, CAST(count(*) AS BIGINT) AS Count_customers,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_customers,
       {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS percent
FROM segments GROUP BY segment
"""

SEGMENT_REVENUE_SQL = SCORED_CUSTOMERS_SQL + f"""
SELECT segment, CAST(sum(monetary) AS BIGINT) AS total_price_by_seg,
       CAST(sum(sum(monetary)) OVER () AS BIGINT) AS total_price,
       {percent_sql("sum(monetary)", "sum(sum(monetary)) OVER ()")} AS percent
FROM segments GROUP BY segment
"""

RFM_SCORE_DISTRIBUTION_SQL = SCORED_CUSTOMERS_SQL + f"""
SELECT rfm_score, segment, CAST(count(*) AS BIGINT) AS customers,
       {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS share
FROM segments GROUP BY rfm_score, segment
"""

SEGMENT_PROFILE_SQL = SCORED_CUSTOMERS_SQL + """
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
       min(recency) AS min_recency, max(recency) AS max_recency,
       min(monetary) AS min_monetary, max(monetary) AS max_monetary
FROM segments GROUP BY segment
"""

RFM_TIER_CUTS_SQL = SCORED_CUSTOMERS_SQL + """
SELECT metric, tier, CAST(count(*) AS BIGINT) AS customers,
       CAST(min(v) AS BIGINT) AS min_value, CAST(max(v) AS BIGINT) AS max_value
FROM (
    SELECT 'recency' AS metric, r_tier AS tier, CAST(recency AS BIGINT) AS v FROM segments
    UNION ALL SELECT 'frequency', f_tier, frequency FROM segments
    UNION ALL SELECT 'monetary', m_tier, monetary FROM segments
) GROUP BY metric, tier
"""

INACTIVITY_BY_SEGMENT_SQL = SCORED_CUSTOMERS_SQL + f"""
SELECT segment, bucket, CAST(count(*) AS BIGINT) AS customers,
       {percent_sql("count(*)", "sum(count(*)) OVER (PARTITION BY segment)")} AS percent
FROM (
    SELECT segment,
           CASE WHEN recency <= 90 THEN '< 3 month' WHEN recency <= 180 THEN '3 - 6 month'
                WHEN recency <= 270 THEN '6 - 9 month' WHEN recency <= 360 THEN '9 - 12 month'
                WHEN recency <= 450 THEN '12 - 15 month' WHEN recency <= 540 THEN '15 - 18 month'
                WHEN recency <= 630 THEN '18 - 21 month' WHEN recency <= 720 THEN '21 - 24 month'
                ELSE '> 2 year' END AS bucket
    FROM segments
) GROUP BY segment, bucket
"""

TOP_CUSTOMERS_BY_MONETARY_SQL = SCORED_CUSTOMERS_SQL + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INTEGER) AS position,
           customer_id, monetary, frequency, recency, segment
    FROM segments
) WHERE position <= 100
"""

EXPORT_SEGMENT_MEMBERS_SQL = SCORED_CUSTOMERS_SQL + """
SELECT customer_id, segment, rfm_score, monetary FROM segments
"""

_MIGRATION_CTES = SCORED_CUSTOMERS_SQL + scored_customers_sql(
    "SELECT DISTINCT * FROM payment_history_17", PREVIOUS_AS_OF, prefix="prev_", leading=","
) + """,
migration AS (
    SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
           b.segment AS segment_2017, a.segment AS segment_2018
    FROM segments a FULL OUTER JOIN prev_segments b ON a.customer_id = b.customer_id
)
"""

SEGMENT_MIGRATION_SQL = _MIGRATION_CTES + "SELECT * FROM migration"

SEGMENT_MIGRATION_MATRIX_SQL = _MIGRATION_CTES + f"""
SELECT segment_2017, segment_2018, CAST(count(*) AS BIGINT) AS customers,
       {percent_sql("count(*)", "sum(count(*)) OVER (PARTITION BY segment_2017)")} AS share_of_2017
FROM migration GROUP BY segment_2017, segment_2018
"""
