"""Batch pipelines: curated ingest, incremental segment refresh and the report runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope import AS_OF
from payscope.functions.expressions import is_success
from payscope.operators.payments import enrich_payments, join_products, segment_payments, stack_periods
from payscope.operators.scoring import score_customers
from payscope.operators.sizing import materialize, materialize_observed
from payscope.plans import cohort_reports, mix, promotions, purchases
from payscope.plans.segment_table import (
    BEST,
    LOST_BAD,
    load_segment_table,
    save_segment_table,
    segment_table,
)
from payscope.session import job_root
from payscope.sources.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from payscope.sources.tables import PERIOD_TABLES, check_every_file, read_tables

CURATED_SCHEMA = T.StructType([*PAYMENTS_SCHEMA.fields, T.StructField("period", T.IntegerType())])

# ---------------------------------------------------------------- ingest


def quarantine_reason() -> F.Column:
    """Why a row cannot belong to a customer, or NULL when it can."""
    reason = F.concat_ws(
        "; ",
        F.when(F.col("customer_id").isNull(), F.lit("customer_id is NULL")),
        F.when(F.col("transaction_date").isNull(), F.lit("transaction_date is NULL")),
    )
    return F.when(reason != "", reason)


def ingest_payment_history(periods: dict[int, DataFrame], curated_root: str, quarantine_root: str) -> None:
    """Write the periods into a curated table partitioned by ``period``, and the rows
    without a customer or time into a quarantine table with their reason.

    Each period's folder is replaced as a whole, also by no rows, so rerunning
    after a stop or on corrected input leaves exactly the input's rows.
    """
    for year, df in sorted(periods.items()):
        rows = df.select(*PAYMENT_COLUMNS).withColumn("reason", quarantine_reason())
        rows.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{curated_root}/period={year}")
        rows.where("reason is not null").write.mode("overwrite").parquet(f"{quarantine_root}/period={year}")


def ingest_payment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both yearly tables into the curated table and return its rows."""
    t = read_tables(spark, data_dir)
    for year in PERIOD_TABLES:
        check_every_file(t.period(year), PAYMENTS_SCHEMA)
    root = job_root(spark, data_dir, "curated")
    ingest_payment_history({y: t.period(y) for y in PERIOD_TABLES}, f"{root}/payments", f"{root}/quarantine")
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{root}/payments")


# ---------------------------------------------------------------- refresh


def refresh_segment_table(
    previous: DataFrame,
    previous_as_of: str,
    old_periods: list[DataFrame],
    new_period: DataFrame,
    products: DataFrame,
    as_of: str,
) -> DataFrame:
    """Segment table as of ``as_of`` from a saved table and one new period of payments.

    Per-customer metrics are merged rather than rebuilt: the saved table gives
    each customer's latest purchase date (``previous_as_of - recency``), order
    count and spend; only new rows that are not repeats of already-scored rows
    are aggregated and added. Ranks are global, so all customers are then
    re-ranked. Old rows are compared only from the new period's earliest time
    on, which Parquet statistics use to skip most of the old files.
    """
    fresh = stack_periods(new_period, distinct=True)
    earliest = fresh.agg(F.min("transaction_date")).first()[0]
    if earliest is not None:
        old = stack_periods(*old_periods, distinct=True).where(F.col("transaction_date") >= F.lit(earliest))
        cond = [fresh[c].eqNullSafe(old[c]) for c in PAYMENT_COLUMNS]
        fresh = fresh.join(old, cond, "left_anti")
    delta = (
        join_products(fresh.where(is_success() & F.col("customer_id").isNotNull()), products)
        .groupBy("customer_id")
        .agg(
            F.max(F.col("transaction_date").cast("date")).alias("_d_last"),
            F.count("order_id").alias("_d_freq"),
            F.sum(F.col("final_price").cast("long")).alias("_d_mon"),
        )
    )
    prev = previous.select(
        "customer_id",
        F.date_sub(F.lit(previous_as_of).cast("date"), F.col("recency")).alias("_p_last"),
        F.col("frequency").alias("_p_freq"),
        F.col("monetary").alias("_p_mon"),
    )
    merged = prev.join(delta, "customer_id", "full_outer").select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.greatest("_p_last", "_d_last")).cast("int").alias("recency"),
        (F.coalesce("_p_freq", F.lit(0)) + F.coalesce("_d_freq", F.lit(0))).cast("long").alias("frequency"),
        F.when(
            F.col("_p_mon").isNull() & F.col("_d_mon").isNull(), F.lit(None).cast("long")
        ).otherwise(F.coalesce("_p_mon", F.lit(0)) + F.coalesce("_d_mon", F.lit(0))).alias("monetary"),
    )
    metrics, stats = materialize_observed(merged, "refreshed-metrics", {"n": F.count(F.lit(1))})
    return score_customers(metrics, customers=stats["n"])


REFRESH_FROM = (2017, "2017-12-31")
REFRESH_TO = (2018, AS_OF)


def refresh_segment_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the end-of-2017 table, refresh it with the 2018 payments and return the result."""
    t = read_tables(spark, data_dir)
    root = job_root(spark, data_dir, "refreshed_segments")
    (old_year, old_as_of), (new_year, new_as_of) = REFRESH_FROM, REFRESH_TO
    save_segment_table(segment_table(spark, data_dir, old_as_of, years=(old_year,)), root, old_as_of)
    previous = load_segment_table(spark, root, old_as_of)
    refreshed = refresh_segment_table(previous, old_as_of, [t.period(old_year)], t.period(new_year), t.products, new_as_of)
    save_segment_table(refreshed, root, new_as_of)
    return load_segment_table(spark, root, new_as_of)


# ---------------------------------------------------------------- report runs

SliceArgs = dict
Report = tuple[str, Callable[[DataFrame], DataFrame], SliceArgs]

BEST_CUSTOMER_REPORTS: list[Report] = [
    ("promotion_share_by_customer", promotions.promotion_share_by_customer, {}),
    ("promotion_share", promotions.promotion_share, {}),
    ("favorite_weekday", purchases.favorite_weekday, {}),
    ("category_mix", mix.category_mix, {}),
    ("purchase_interval_distribution", purchases.purchase_interval_distribution, {}),
    ("product_group_mix", mix.product_group_mix, {}),
    ("cohort_retention", cohort_reports.cohort_retention, {}),
    ("hourly_orders", mix.hourly_orders, {}),
    ("sub_category_mix", mix.sub_category_mix, {}),
    ("payment_method_mix", mix.payment_method_mix, {"products": False, "methods": True}),
    ("first_purchase_mix", purchases.first_purchase_mix, {}),
]

LOST_BAD_CUSTOMER_REPORTS: list[Report] = [
    ("purchase_age_buckets", purchases.purchase_age_buckets, {}),
    ("last_purchase_top", purchases.last_purchase_top, {}),
    ("payment_status_by_channel", mix.payment_status_by_channel, {"outcome": "all", "messages": True}),
    ("failure_reasons", mix.failure_reasons, {"outcome": "failed", "messages": True}),
    ("cohort_retention_vs_peak", cohort_reports.cohort_retention_vs_peak, {"messages": True}),
    ("cohort_channel_mix", cohort_reports.cohort_channel_mix, {"messages": True}),
    ("spend_summary", promotions.spend_summary, {"messages": True}),
    ("promotion_order_totals", promotions.promotion_order_totals, {"messages": True}),
    ("promotion_revenue_split", promotions.promotion_revenue_split, {"messages": True}),
    ("monthly_sub_category_pivot", mix.monthly_sub_category_pivot, {"messages": True}),
]

RUN_SCHEMA = "segment STRING, report STRING, path STRING, rows BIGINT"


def report_input(own: DataFrame, lookups: dict[str, DataFrame], slice_args: SliceArgs) -> DataFrame:
    """One segment's payments with the outcome and the lookups that a report asks for, products unless it declines them."""
    wanted = {"products": True, **slice_args}
    outcome = wanted.pop("outcome", "success")
    return enrich_payments(own, outcome=outcome, **{k: lookups[k] for k, v in wanted.items() if v})


def run_segment_reports(
    spark: SparkSession,
    data_dir: str,
    segments: DataFrame,
    segment: str,
    reports: list[Report],
    out_root: str,
    as_of: str = AS_OF,
) -> DataFrame:
    """Compute each report for ``segment`` from ``segments`` and write it under
    ``out_root/as_of=<date>/<report>``, replacing an earlier run; return one
    summary row per report with the rows written."""
    summary = []
    t = read_tables(spark, data_dir)
    lookups = {"products": t.products, "messages": t.messages, "methods": t.methods}
    # The payments are read once; every report then reads this segment's rows only.
    own = materialize(segment_payments(stack_periods(*t.periods), segments, segment), "segment-payments")
    for name, report, slice_args in reports:
        rows = report_input(own, lookups, slice_args)
        path = f"{out_root.rstrip('/')}/as_of={as_of}/{name}"
        report(rows).write.mode("overwrite").parquet(path)
        summary.append((segment, name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, RUN_SCHEMA)


def _saved_segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The saved segment table of ``data_dir`` for ``as_of``, building and saving it first."""
    root = job_root(spark, data_dir, "segments")
    save_segment_table(segment_table(spark, data_dir, as_of), root, as_of)
    return load_segment_table(spark, root, as_of)


def best_customers_report_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven Best Customers reports from the saved segment table."""
    out = job_root(spark, data_dir, "reports/best_customers")
    return run_segment_reports(spark, data_dir, _saved_segments(spark, data_dir), BEST, BEST_CUSTOMER_REPORTS, out)


def lost_bad_customers_report_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten Lost Bad Customers reports from the saved segment table."""
    out = job_root(spark, data_dir, "reports/lost_bad_customers")
    return run_segment_reports(spark, data_dir, _saved_segments(spark, data_dir), LOST_BAD, LOST_BAD_CUSTOMER_REPORTS, out)


# ------------------------------------------------- reference SQL (DuckDB)

INGEST_PAYMENT_HISTORY_SQL = """
SELECT *, 2017 AS period FROM payment_history_17 WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
UNION ALL
SELECT *, 2018 AS period FROM payment_history_18 WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
"""
