"""Approximate figures stay within their stated error of the exact values."""

import os

from payscope.plans import approx, cohort_reports, overview, segment_table
from payscope.plans.segment_slices import all_customer_rows


def test_approx_distinct_customers_by_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {r.month: r.customers for r in overview.monthly_revenue_job(spark, data_dir).collect()}
    est = {r.month: r.approx_customers for r in approx.approx_distinct_customers_by_month_job(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert est[month] == n
        else:
            assert abs(est[month] - n) <= 0.02 * n


def test_approx_cohort_retention(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {(r.cohort_month, r.month_n): r.retained_customers
             for r in cohort_reports.cohort_retention_all_job(spark, data_dir).collect()}
    rows = approx.approx_cohort_retention_job(spark, data_dir).collect()
    assert {(r.cohort_month, r.month_n) for r in rows} == set(exact)
    for r in rows:
        n = exact[(r.cohort_month, r.month_n)]
        assert abs(r.approx_retained - n) <= (0 if n < 100 else 0.02 * n)
        if r.month_n == 0:
            assert r.approx_rate == 1.0


def test_approx_rfm_tier_cuts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    values = sorted((r.monetary for r in segment_table.rfm_metrics_job(spark, data_dir).collect()
                     if r.monetary is not None), reverse=True)
    n = len(values)
    for r in approx.approx_rfm_tier_cuts_job(spark, data_dir).collect():
        target = r.q * (n - 1)
        positions = [i for i, v in enumerate(values) if v == r.cut_value]
        assert positions and min(abs(i - target) for i in positions) <= 0.01 * n


def test_approx_sub_category_orders(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = all_customer_rows(spark, data_dir)
    exact = {r.sub_category: r["count(order_id)"] for r in rows.groupBy("sub_category").agg({"order_id": "count"}).collect()}
    est = {r.sub_category: r.approx_orders for r in approx.approx_sub_category_orders_job(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.01 * v for k, v in exact.items())
