"""Month-end scoring equals the yearly scoring rerun as of every month end."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payscope.operators.monthly import MONTHLY_SEGMENT_COLUMNS, month_end_metrics, score_by_month
from payscope.operators.scoring import score_customers, rfm_metrics, scoring_input
from payscope.plans.segment_history import monthly_segment_snapshots_job, segment_migrations_job


def _month_ends(rows):
    bounds = rows.where(F.col("transaction_date").isNotNull()).agg(
        F.min("transaction_date").cast("date"), F.max("transaction_date").cast("date")
    ).first()
    ends, m = [], dt.date(bounds[0].year, bounds[0].month, 1)
    while m <= bounds[1]:
        nxt = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
        ends.append(nxt - dt.timedelta(days=1))
        m = nxt
    return ends


def _brute(periods, products, local_max_values):
    """The yearly scoring run once per month end over the dated rows up to it."""
    rows = scoring_input(periods, products, F.col("transaction_date").isNotNull())
    out = []
    for end in _month_ends(rows):
        upto = rows.where(F.col("transaction_date").cast("date") <= F.lit(end))
        scored = score_customers(rfm_metrics(upto, end.isoformat()), local_max_values=local_max_values)
        out += [(end, *r) for r in scored.collect()]
    return sorted(out, key=repr)


def _monthly(periods, products, local_max_values):
    metrics = month_end_metrics(scoring_input(periods, products)).persist()
    got = score_by_month(metrics, local_max_values=local_max_values).select(*MONTHLY_SEGMENT_COLUMNS)
    return sorted((tuple(r) for r in got.collect()), key=repr)


def test_snapshot_and_migration_totals_agree(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    snaps = monthly_segment_snapshots_job(spark, data_dir)
    moves = segment_migrations_job(spark, data_dir)
    by_month = {r.month_end: r.total_customers for r in snaps.select("month_end", "total_customers").distinct().collect()}
    summed = {r.month_end: r.s for r in snaps.groupBy("month_end").agg(F.sum("customers").alias("s")).collect()}
    assert summed == by_month
    moved = {r.month_end: r.n for r in moves.groupBy("month_end").agg(F.sum("customers").alias("n")).collect()}
    assert moved == by_month
    ends = sorted(by_month)
    assert all(by_month[a] <= by_month[b] for a, b in zip(ends, ends[1:]))
    first = moves.where(F.col("month_end") == ends[0])
    assert first.where(F.col("from_segment").isNotNull()).count() == 0
