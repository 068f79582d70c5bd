"""Reports on every segment, against the statements of the single reports."""

import os

import pytest
from pyspark.sql import functions as F

from payscope.operators.payments import label_segments
from payscope.plans import every_segment, segment_table
from payscope.plans.pipelines import BEST_CUSTOMER_REPORTS, LOST_BAD_CUSTOMER_REPORTS
from payscope.sources.tables import read_tables
from tests import oracle
from tests.test_reference_sql import CASES


def long_rows(con, segment, name):
    cur = con.execute(CASES[name][1])
    columns = [d[0] for d in cur.description]
    n_keys = every_segment.KEY_COLUMNS.get(name, 1)
    text = lambda v: v if v is None else f"{v:.2f}" if isinstance(v, float) else str(v)
    for row in cur.fetchall():
        keys = [*map(text, row[:n_keys]), None, None][:2]
        for column, value in zip(columns[n_keys:], row[n_keys:]):
            yield (segment, name, *keys, column, text(value))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_segment_gets_every_report(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in every_segment.segment_report_run_any_job(spark, data_dir).collect()]
    con = oracle.duck(data_dir)
    for segment, reports in ((segment_table.BEST, BEST_CUSTOMER_REPORTS), (segment_table.LOST_BAD, LOST_BAD_CUSTOMER_REPORTS)):
        names = [name for name, _, _ in reports]
        want = [row for name in names for row in long_rows(con, segment, name)]
        assert sorted(map(str, want)) == sorted(str(r) for r in got if r[0] == segment and r[1] in names)
    in_table = {r[0] for r in con.execute(f"SELECT DISTINCT segment FROM ({segment_table.BUILD_SEGMENT_TABLE_SQL})").fetchall()}
    assert {r[0] for r in got if r[1] == "promotion_share"} == in_table


def test_a_rerun_leaves_nothing_of_segments_that_are_gone(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    tables, segments = read_tables(spark, data_dir), segment_table.segment_table(spark, data_dir)
    out = str(tmp_path / "reports")
    two = segments.where(F.col("segment").isin(segment_table.BEST, segment_table.LOST_BAD))
    every_segment.report_on_every_segment(tables, two, out)
    again = every_segment.report_on_every_segment(tables, two.where(F.col("segment") == segment_table.BEST), out)
    assert {r.segment for r in again.select("segment").distinct().collect()} == {segment_table.BEST}
    assert [f for f in os.listdir(out) if f.startswith("segment=")] == [f"segment={segment_table.BEST}"]
    assert every_segment.report_on_every_segment(tables, two.limit(0), out).count() == 0


def test_labelling_does_not_sort_the_payments(spark):
    # Made-up orders, half of them by one customer.
    orders = spark.range(100).selectExpr("if(id < 50, 1, id) AS customer_id", "id AS order_id")
    segments = spark.createDataFrame([(1, "a"), (60, "b")], "customer_id long, segment string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        labelled = label_segments(orders, segments)
        assert "Sort" not in labelled._jdf.queryExecution().executedPlan().toString()
        assert {(r.segment, r["count"]) for r in labelled.groupBy("segment").count().collect()} == {("a", 50), ("b", 1)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
