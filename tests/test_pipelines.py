"""Curated ingest, quarantine and reruns."""

import os

from pyspark.sql import functions as F

from payscope.plans import pipelines
from payscope.session import job_root
from tests import oracle


def test_ingest_rerun_keeps_one_copy_and_quarantines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = oracle.spark_rows(pipelines.ingest_payment_history_job(spark, data_dir))
    second = oracle.spark_rows(pipelines.ingest_payment_history_job(spark, data_dir))
    assert first == second
    quarantine = spark.read.parquet(job_root(spark, data_dir, "curated") + "/quarantine")
    con = oracle.duck(data_dir)
    expected = con.execute(
        "SELECT count(*) FROM (SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18) "
        "WHERE customer_id IS NULL OR transaction_date IS NULL"
    ).fetchall()[0][0]
    assert quarantine.count() == expected
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_report_run_writes_every_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    summary = pipelines.lost_bad_customers_report_run_job(spark, data_dir).collect()
    assert [r.report for r in summary] == [name for name, _, _ in pipelines.LOST_BAD_CUSTOMER_REPORTS]
    for r in summary:
        assert spark.read.parquet(r.path).count() == r.rows
