"""Repurchase forecasts against what came after, and on small made-up histories."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from payscope.operators.sessions import PARTS_PER_INPUT_PART
from payscope.plans.forecasts import purchase_days, repurchase_forecast
from payscope.plans.segment_slices import all_customer_rows

DAY = date(2018, 10, 2)


def ordered_right(scores, bought):
    """How often a random buyer scores higher than a random other; ties count half."""
    ranks = scores.rank()
    buyers = bought.sum()
    return (ranks[bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(bought) - buyers))


@pytest.fixture(scope="module")
def payments(spark, data_root):
    return all_customer_rows(spark, os.path.join(data_root, "sf0.01"))


def test_backtest_beats_the_last_purchase_date_and_the_overall_share(spark, payments):
    got = repurchase_forecast(payments, [str(DAY)], "2018-12-31").toPandas().set_index("customer_id").sort_index()
    bought_on = payments.select("customer_id", F.to_date("transaction_date").alias("day")).dropna().toPandas()
    before = bought_on[bought_on.day <= DAY].groupby("customer_id").day.max().sort_index()
    after = bought_on[(bought_on.day > DAY) & (bought_on.day <= DAY + timedelta(90))].customer_id
    assert list(got.index) == list(before.index)
    bought = got.bought.astype(bool)
    assert (bought == got.index.isin(after)).all()
    assert min(bought.sum(), (~bought).sum()) >= 500
    assert ordered_right(got.probability, bought) >= ordered_right(before.map(date.toordinal), bought) - 0.01
    assert ((got.probability - bought) ** 2).mean() < bought.mean() * (1 - bought.mean())


def test_later_payments_do_not_change_a_forecast(spark, payments):
    known = payments.where(F.to_date("transaction_date") <= F.lit(DAY))
    full, cut = [
        {r.customer_id: r.probability for r in repurchase_forecast(p, [str(DAY)], "2018-12-31").collect()} for p in (payments, known)
    ]
    assert full.keys() == cut.keys()
    assert all(full[c] == pytest.approx(cut[c], abs=1e-6) for c in full)


def test_without_earlier_customers_everyone_gets_one_chance(spark):
    # Made-up purchases: two customers on and just before the date, one after it, one unknown.
    rows = [(1, DAY), (1, DAY + timedelta(90)), (2, DAY - timedelta(1)), (2, DAY + timedelta(91)), (3, DAY + timedelta(1)), (None, DAY)]
    df = spark.createDataFrame([(c, datetime.combine(d, datetime.min.time())) for c, d in rows], "customer_id long, transaction_date timestamp_ntz")
    got = repurchase_forecast(df, [str(DAY), "2018-12-31"], "2018-12-31").collect()
    assert {(str(r.as_of), r.customer_id): r.bought for r in got} == {
        ("2018-10-02", 1): True, ("2018-10-02", 2): False, ("2018-12-31", 1): None, ("2018-12-31", 2): None, ("2018-12-31", 3): None,
    }
    assert all(0 < r.probability < 1 for r in got)
    assert repurchase_forecast(df.limit(0), [str(DAY)], "2018-12-31").count() == 0


def test_more_input_is_dealt_out_to_more_tasks(spark):
    # Made-up purchases of a few customers.
    df = spark.range(60).selectExpr("id % 7 AS customer_id", "timestamp_ntz'2018-10-02' + make_dt_interval(id % 5) AS transaction_date")
    for parts in (1, 3):
        days = purchase_days(df.repartition(parts))
        assert days.rdd.getNumPartitions() == parts * PARTS_PER_INPUT_PART
        assert days.count() == 35
