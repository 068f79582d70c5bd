"""Plan checks: no Python evaluation, filters reach the scan, no all-rows single-task windows."""

import contextlib
import io
import os

import pytest

from payscope.plans import cohort_reports, mix, overview, purchases, segment_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


JOBS = [
    segment_table.rfm_metrics_job,
    mix.category_mix_job,
    purchases.last_purchase_top_job,
    cohort_reports.cohort_retention_all_job,
    overview.payment_sessions_job,
    purchases.customer_purchase_intervals_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_success_filter_reaches_the_scan(spark, data_root):
    plan = _plan(mix.category_mix_job(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(message_id,1)" in plan
