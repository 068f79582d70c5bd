"""Both report sets for every segment, as one table with a folder per segment and report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.payments import label_segments, stack_periods
from payscope.operators.sizing import materialize, scratch_path
from payscope.plans.pipelines import BEST_CUSTOMER_REPORTS, LOST_BAD_CUSTOMER_REPORTS, report_input
from payscope.plans.segment_table import segment_table
from payscope.session import job_root
from payscope.sources.tables import PaymentTables, read_tables

REPORTS = [*BEST_CUSTOMER_REPORTS, *LOST_BAD_CUSTOMER_REPORTS]

KEY_COLUMNS = {
    "promotion_share": 0, "spend_summary": 0, "promotion_order_totals": 0, "promotion_revenue_split": 0,
    "cohort_retention": 2, "payment_status_by_channel": 2, "cohort_retention_vs_peak": 2, "cohort_channel_mix": 2,
}
"""How many leading columns name a report's rows; one where not listed."""

RESULT_SCHEMA = "key1 STRING, key2 STRING, measure STRING, value STRING, segment STRING, report STRING"

SEGMENTS_AT_ONCE = 4
"""Segments whose reports are submitted together, so that small jobs do not wait for each other."""


def as_measures(report: DataFrame, n_keys: int) -> DataFrame:
    """One row per report row and measure: ``key1``, ``key2``, ``measure`` and ``value``, all as text.

    The first ``n_keys`` columns are keys, the others measures. Fractions get two decimals.
    """
    def text(name: str) -> Column:
        fraction = dict(report.dtypes)[name] == "double"
        return (F.col(name).cast("decimal(38,2)") if fraction else F.col(name)).cast("string")

    keys = [text(c) for c in report.columns[:n_keys]] + [F.lit(None).cast("string")] * (2 - n_keys)
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), text(c).alias("value")) for c in report.columns[n_keys:]])
    # Row order is of no use here; Spark leaves out a sort whose rows are redistributed.
    return report.hint("rebalance").select(keys[0].alias("key1"), keys[1].alias("key2"), F.explode(measures).alias("m")).select("key1", "key2", "m.*")


def report_on_every_segment(tables: PaymentTables, segments: DataFrame, out_root: str) -> DataFrame:
    """Write all reports for every segment in ``segments`` under ``out_root`` and return them as one table.

    Payments are labelled and laid out by segment once; each report then reads
    its segment's part. The output is replaced as a whole, so a segment or
    report that no longer has rows leaves nothing behind.
    """
    spark = tables.spark
    by_segment = scratch_path(spark, "payments-by-segment")
    labelled = label_segments(stack_periods(*tables.periods), segments)
    # Each task sorts its rows by segment to write them, so rows are dealt out by order, not by customer.
    labelled.hint("rebalance", "order_id", "transaction_date").write.partitionBy("segment").parquet(by_segment)
    payments = spark.read.schema(labelled.schema).parquet(by_segment)
    lookups = {"products": tables.products, "messages": tables.messages, "methods": tables.methods}

    def results(segment: str) -> DataFrame:
        own = payments.where(F.col("segment") == segment).drop("segment")
        parts = [
            as_measures(report(report_input(own, lookups, wanted)), KEY_COLUMNS.get(name, 1))
            .withColumns({"segment": F.lit(segment), "report": F.lit(name)})
            for name, report, wanted in REPORTS
        ]
        return materialize(reduce(DataFrame.unionByName, parts), "segment-reports")

    names = sorted(r.segment for r in segments.select("segment").distinct().collect())
    with ThreadPoolExecutor(SEGMENTS_AT_ONCE) as pool:
        done = list(pool.map(results, names))
    if done:
        everything = reduce(DataFrame.unionByName, done)
    else:
        everything = spark.createDataFrame([], RESULT_SCHEMA)
    # Rebalancing gives a small report one file, and a report by customer as many as it needs.
    everything.hint("rebalance", "segment", "report").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "segment", "report"
    ).parquet(out_root)
    written = spark.read.schema(RESULT_SCHEMA).parquet(out_root)
    return written.select("segment", "report", "key1", "key2", "measure", "value")


def segment_report_run_any_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports on best and on lost customers, for every segment of the folder's customers."""
    return report_on_every_segment(read_tables(spark, data_dir), segment_table(spark, data_dir), job_root(spark, data_dir, "reports/every_segment"))
