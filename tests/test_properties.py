"""Properties that tie the reports together, checked on the mid-size data folder."""

import os

import pytest
from pyspark.sql import functions as F

from payscope.operators.cohorts import cohort_retention
from payscope.plans import cohort_reports, mix, segment_reports, segment_table
from payscope.plans.cohort_reports import cohort_retention_vs_peak
from payscope.plans.segment_slices import segment_slice
from payscope.plans.segment_table import LOST_BAD
from tests import oracle


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_segment_sizes_sum_to_scored_customers(spark, data_dir):
    seg = segment_table.segment_table(spark, data_dir)
    dist = segment_reports.segment_distribution_job(spark, data_dir).collect()
    assert sum(r.Count_customers for r in dist) == seg.count() == dist[0].total_customers


def test_segment_revenue_total_is_sum_of_monetary(spark, data_dir):
    seg = segment_table.segment_table(spark, data_dir)
    total = seg.agg(F.sum("monetary")).first()[0]
    rows = segment_reports.segment_revenue_job(spark, data_dir).collect()
    assert {r.total_price for r in rows} == {total}


def test_month_zero_retention_is_full(spark, data_dir):
    rows = cohort_reports.cohort_retention_all_job(spark, data_dir).where("month_n = 0").collect()
    assert rows and all(r.retention_rate == "100.00%" for r in rows)


def test_retention_against_month_zero_equals_against_peak(spark, data_dir):
    rows = segment_slice(spark, data_dir, LOST_BAD, messages=True)
    a = {(r.cohort_month, r.month_n): (r.retained_customers, r.retention_rate) for r in cohort_retention(rows).collect()}
    b = {(r.first_month, r.month_n): (r.retained_customers, r.percent)
         for r in cohort_retention_vs_peak(rows).collect()}
    assert a == b


def test_pivot_cells_sum_to_total(spark, data_dir):
    for r in mix.monthly_sub_category_pivot_job(spark, data_dir).collect():
        assert sum(r[str(m)] or 0 for m in range(1, 13)) == r.total_order


def test_repartitioning_changes_no_result(spark, data_dir):
    rows = segment_slice(spark, data_dir, LOST_BAD, messages=True)
    base = oracle.spark_rows(cohort_retention(rows))
    shuffled = oracle.spark_rows(cohort_retention(rows.repartition(13, "order_id")))
    assert base == shuffled
