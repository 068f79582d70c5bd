"""A small hand-made payment history with known answers for every report.

The rows are made up for the test: two periods, a repeated row, an unknown
product, a NULL promotion, failed attempts and purchases on both sides of a
year boundary. With five scored customers the ranks land exactly on the
tier cuts.
"""

import datetime as dt

import pytest

from payscope.operators.scoring import SEGMENT_TABLE_COLUMNS
from payscope.plans import cohort_reports, mix, promotions, purchases, segment_reports, segment_table
from payscope.plans.segment_slices import segment_slice
from payscope.plans.segment_table import LOST_BAD
from payscope.sources.schemas import MESSAGES_SCHEMA, METHODS_SCHEMA, PAYMENTS_SCHEMA, PRODUCTS_SCHEMA

PRODUCTS = [
    (10, "Payment", "Billing", "Electricity", "Online"),
    (11, "Payment", "Shopping", "Grocery", "Offline"),
    (12, "Top-up", "Account", "Deposit", "Not payment"),
]
MESSAGES = [(1, "Success"), (2, "Declined"), (3, "Timeout"), (4, "Insufficient funds"), (5, "Cancelled")]
METHODS = [(1, "Card"), (2, "Wallet"), (3, "Bank transfer"), (4, "Voucher"), (5, "Cash")]


def _t(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


PAYMENTS = [
    (1, 101, 10, _t("2017-12-31 23:59"), 100, 1, "0", 1),
    (1, 102, 11, _t("2018-01-01 00:01"), 200, 1, "P1", 1),
    (1, 103, 10, _t("2018-12-24 09:00"), 300, 1, "0", 2),
    (1, 104, 10, _t("2018-12-31 09:30"), 400, 1, None, 2),
    (1, 105, 99, _t("2018-06-01 12:00"), 999, 1, "0", 1),
    (2, 201, 12, _t("2018-10-01 10:00"), 50, 1, "0", 1),
    (2, 202, 12, _t("2018-11-01 10:00"), 50, 1, "0", 1),
    (2, 203, 12, _t("2018-12-01 10:00"), 50, 1, "0", 1),
    (3, 301, 11, _t("2018-03-01 15:00"), 300, 1, "0", 2),
    (3, 302, 11, _t("2018-06-01 15:00"), 300, 1, "0", 2),
    (3, 303, 11, _t("2018-09-01 15:00"), 300, 1, "0", 2),
    (4, 401, 10, _t("2017-01-05 08:00"), 120, 1, "P2", 1),
    (4, 402, 11, _t("2018-07-04 08:00"), 80, 1, "0", 1),
    (4, 403, 10, _t("2018-12-30 08:00"), 70, 2, "0", 1),
    (5, 501, 12, _t("2017-01-20 20:00"), 10, 1, "0", 2),
    (5, 501, 12, _t("2017-01-20 20:00"), 10, 1, "0", 2),
    (5, 502, 11, _t("2017-02-01 20:00"), 30, 3, "0", 2),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    p17 = [r for r in PAYMENTS if r[3].year == 2017]
    p18 = [r for r in PAYMENTS if r[3].year == 2018]
    for name, rows, schema in [
        ("payment_history_17", p17, PAYMENTS_SCHEMA),
        ("payment_history_18", p18, PAYMENTS_SCHEMA),
        ("products", PRODUCTS, PRODUCTS_SCHEMA),
        ("payment_messages", MESSAGES, MESSAGES_SCHEMA),
        ("paying_methods", METHODS, METHODS_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_segment_table(spark, golden_dir):
    seg = segment_table.segment_table(spark, golden_dir).orderBy("customer_id")
    assert seg.columns == SEGMENT_TABLE_COLUMNS
    got = [(r.customer_id, r.recency, r.frequency, r.monetary, r.r_rank, r.f_rank, r.m_rank, r.rfm_score, r.segment)
           for r in seg.collect()]
    assert got == [
        (1, 0, 4, 1000, 0.0, 0.0, 0.0, "111", "Best Customers"),
        (2, 30, 3, 150, 0.25, 0.25, 0.75, "113", "Loyal Customers"),
        (3, 121, 3, 900, 0.5, 0.25, 0.25, "211", "Almost Lost"),
        (4, 180, 2, 200, 0.75, 0.75, 0.5, "332", "Lost Bad Customers"),
        (5, 710, 1, 10, 1.0, 1.0, 1.0, "444", "Lost Bad Customers"),
    ]


def test_segment_distribution_and_revenue(spark, golden_dir):
    assert rows(segment_reports.segment_distribution_job(spark, golden_dir)) == [
        ("Lost Bad Customers", 2, 5, "40.00%"),
        ("Almost Lost", 1, 5, "20.00%"),
        ("Best Customers", 1, 5, "20.00%"),
        ("Loyal Customers", 1, 5, "20.00%"),
    ]
    assert rows(segment_reports.segment_revenue_job(spark, golden_dir)) == [
        ("Best Customers", 1000, 2260, "44.25%"),
        ("Almost Lost", 900, 2260, "39.82%"),
        ("Lost Bad Customers", 210, 2260, "9.29%"),
        ("Loyal Customers", 150, 2260, "6.64%"),
    ]


def test_best_customer_reports(spark, golden_dir):
    d = golden_dir
    assert rows(promotions.promotion_share_by_customer_job(spark, d)) == [(1, 1, 2, "33.33%", "66.67%")]
    assert rows(promotions.promotion_share_job(spark, d)) == [(1, 2, "33.33%", "66.67%")]
    assert rows(purchases.favorite_weekday_job(spark, d)) == [("Monday", 1), ("Sunday", 0)]
    assert rows(mix.category_mix_job(spark, d)) == [("Billing", 3, 4, "75.00%"), ("Shopping", 1, 4, "25.00%")]
    assert rows(purchases.purchase_interval_distribution_job(spark, d)) == [(121, 1)]
    assert rows(mix.product_group_mix_job(spark, d)) == [("Payment", 4, 4, "100.00%")]
    assert rows(cohort_reports.cohort_retention_job(spark, d)) == [
        ("2017-12", 0, 1, 1, "100.00%"),
        ("2017-12", 1, 1, 1, "100.00%"),
        ("2017-12", 12, 1, 1, "100.00%"),
    ]
    assert rows(mix.hourly_orders_job(spark, d)) == [(9, 2, 4, "50.00%"), (0, 1, 4, "25.00%"), (23, 1, 4, "25.00%")]
    assert rows(mix.sub_category_mix_job(spark, d)) == [("Electricity", 3, 4, "75.00%"), ("Grocery", 1, 4, "25.00%")]
    assert rows(mix.payment_method_mix_job(spark, d)) == [("Card", 3, 5, "60.00%"), ("Wallet", 2, 5, "40.00%")]
    assert rows(purchases.first_purchase_mix_job(spark, d)) == [("Electricity", 1, 1, "100.00%")]


def test_lost_bad_customer_reports(spark, golden_dir):
    d = golden_dir
    assert rows(purchases.purchase_age_buckets_job(spark, d)) == [
        ("21 - 24 month", 1, 2, "50.00%"),
        ("> 2 year", 1, 2, "50.00%"),
    ]
    assert sorted(rows(purchases.last_purchase_age_buckets_job(spark, d))) == [
        ("21 - 24 month", 1, 2, "50.00%"),
        ("3 - 6 month", 1, 2, "50.00%"),
    ]
    assert rows(purchases.last_purchase_top_job(spark, d)) == [
        ("Deposit", 1, 10, 90, "50.00%", "11.11%"),
        ("Grocery", 1, 80, 90, "50.00%", "88.89%"),
    ]
    assert rows(mix.payment_status_by_channel_job(spark, d)) == [
        ("Offline", "Faild", 1, "50.00%"),
        ("Online", "Faild", 1, "50.00%"),
        ("Not payment", "Success", 2, "50.00%"),
        ("Offline", "Success", 1, "25.00%"),
        ("Online", "Success", 1, "25.00%"),
    ]
    assert rows(mix.failure_reasons_job(spark, d)) == [("Declined", 1, 2, "50.00%"), ("Timeout", 1, 2, "50.00%")]
    assert rows(cohort_reports.cohort_retention_vs_peak_job(spark, d)) == [
        ("2017-01", 0, 2, 2, "100.00%"),
        ("2017-01", 18, 1, 2, "50.00%"),
    ]
    assert rows(cohort_reports.cohort_channel_mix_job(spark, d)) == [
        ("2017-01", 0, 1, 0, 2, "33.33%", "0.00%", "66.67%"),
        ("2017-01", 18, 0, 1, 0, "0.00%", "100.00%", "0.00%"),
    ]
    assert rows(promotions.spend_summary_job(spark, d)) == [(2, 220, 110.0)]
    assert rows(promotions.promotion_order_totals_job(spark, d)) == [(4, 1, 3)]
    assert rows(promotions.promotion_revenue_split_job(spark, d)) == [(120, 100, "54.55%", "45.45%")]
    pivot = rows(mix.monthly_sub_category_pivot_job(spark, d))
    none = [None] * 12

    def cells(**months):
        out = list(none)
        for m, v in months.items():
            out[int(m[1:]) - 1] = v
        return out

    assert pivot == [
        ("Deposit", 2, *cells(m1=2)),
        ("Electricity", 1, *cells(m1=1)),
        ("Grocery", 1, *cells(m7=1)),
    ]


def test_empty_segment(spark, golden_dir):
    empty = segment_slice(spark, golden_dir, "No Such Segment", messages=True)
    assert rows(promotions.promotion_share(empty)) == [(0, 0, None, None)]
    assert rows(promotions.promotion_revenue_split(empty)) == [(None, None, None, None)]
    assert rows(promotions.spend_summary(empty)) == []
    assert rows(promotions.promotion_order_totals(empty)) == []
    assert rows(mix.category_mix(empty)) == []


def test_lost_bad_slice_keeps_repeats(spark, golden_dir):
    assert segment_slice(spark, golden_dir, LOST_BAD).count() == 4
