"""Reruns on changed input, late files and restarts. All payments here are made up."""

import os
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from payscope.operators import cohorts
from payscope.operators.payments import segment_payments
from payscope.plans import campaigns, cohort_reports, pipelines, promotions, purchases, segment_reports, segment_table
from payscope.plans.segment_slices import segment_slice
from payscope.plans.segment_table import BEST
from payscope.sources import tables
from payscope.sources.schemas import METHODS_SCHEMA, PAYMENTS_SCHEMA, PRODUCTS_SCHEMA
from payscope.sources.tables import check_every_file
from payscope.streaming import jobs as streams

DAY = datetime(2018, 6, 1)


def payment(customer, order, price=10, day=DAY):
    return (customer, order, 1, day, price, 1, "0", 1)


def write(spark, path, rows, schema=PAYMENTS_SCHEMA, age_days=0):
    """One Parquet file in the table ``path``, last modified ``age_days`` ago."""
    before = set(os.listdir(path)) if os.path.exists(path) else set()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    at = (datetime.now() - timedelta(days=age_days)).timestamp()
    for name in set(os.listdir(path)) - before:
        os.utime(f"{path}/{name}", (at, at))


@pytest.fixture
def folder(spark, tmp_path):
    root = str(tmp_path)
    write(spark, f"{root}/products.parquet", [(1, "Payment", "Billing", "Water", "Online")], PRODUCTS_SCHEMA)
    write(spark, f"{root}/paying_methods.parquet", [(1, "Card")], METHODS_SCHEMA)
    write(spark, f"{root}/payment_history_17.parquet", [payment(1, 1)])
    write(spark, f"{root}/payment_history_18.parquet", [payment(1, 2), payment(2, 3)])
    return root


def test_streams_count_a_file_that_arrives_a_month_late(spark, folder):
    counts = lambda: (
        streams.hourly_orders_stream_job(spark, folder).agg(F.sum("orders")).first()[0],
        streams.failure_rate_stream_job(spark, folder).agg(F.sum("attempts")).first()[0],
        streams.customer_metrics_stream_job(spark, folder).agg(F.sum("frequency")).first()[0],
    )
    assert counts() == (3, 3, 3)
    write(spark, f"{folder}/payment_history_17.parquet", [payment(9, 9)], age_days=30)
    assert counts() == (4, 4, 4)


def test_streams_go_on_where_an_earlier_session_stopped(spark, folder):
    context = spark.sparkContext
    configured = os.path.dirname(context.getCheckpointDir().removeprefix("file:"))
    streams.customer_metrics_stream_job(spark, folder)
    kept = streams._checkpoint(spark, folder, "customer_metrics")
    batches = sorted(os.listdir(kept.removeprefix("file:") + "/commits"))
    context.setCheckpointDir(configured)  # as a new session does, under a new name of its own
    assert streams.customer_metrics_stream_job(spark, folder).count() == 2
    assert sorted(os.listdir(kept.removeprefix("file:") + "/commits")) == batches


def test_new_payments_give_new_segments_in_the_same_session(spark, folder):
    url = f"file://{folder}"
    assert segment_table.segment_table(spark, url).count() == 2
    write(spark, f"{folder}/payment_history_18.parquet", [payment(3, 4)])
    assert segment_table.segment_table(spark, url).count() == 3


def test_a_new_session_takes_a_saved_table_that_is_current(spark, folder, monkeypatch):
    first = sorted(segment_table.segment_table(spark, folder).collect())
    built = []
    monkeypatch.setattr(segment_table, "_MEMO", {})  # as a new session starts
    build = segment_table.build_segment_table
    monkeypatch.setattr(segment_table, "build_segment_table", lambda *a: built.append(a) or build(*a))
    assert sorted(segment_table.segment_table(spark, folder).collect()) == first and not built
    write(spark, f"{folder}/payment_history_18.parquet", [payment(9, 9)])
    assert segment_table.segment_table(spark, folder).count() == len(first) + 1 and len(built) == 1


def test_an_emptied_segment_leaves_no_members_behind(spark, tmp_path):
    root, schema = str(tmp_path / "members"), "customer_id long, segment string, rfm_score string, monetary long"
    segment_reports.export_segment_members(spark.createDataFrame([(1, "A", "111", 5), (2, "B", "222", 5)], schema), root, "2018-12-31")
    path = segment_reports.export_segment_members(spark.createDataFrame([(1, "B", "222", 5), (2, "B", "222", 5)], schema), root, "2018-12-31")
    assert {tuple(r) for r in spark.read.parquet(path).select("customer_id", "segment").collect()} == {(1, "B"), (2, "B")}


def test_corrected_rows_leave_the_quarantine(spark, tmp_path):
    curated, quarantine = str(tmp_path / "curated"), str(tmp_path / "quarantine")
    for customer, kept, held in ((None, 0, 1), (5, 1, 0)):
        pipelines.ingest_payment_history({2018: spark.createDataFrame([payment(customer, 1)], PAYMENTS_SCHEMA)}, curated, quarantine)
        assert (spark.read.parquet(curated).count(), spark.read.parquet(quarantine).count()) == (kept, held)
    assert spark.read.parquet(curated).first().period == 2018


def test_ingest_fails_if_one_file_lacks_a_column(spark, folder):
    assert pipelines.ingest_payment_history_job(spark, folder).count() == 3
    spark.createDataFrame([payment(7, 7)], PAYMENTS_SCHEMA).drop("final_price").write.mode("append").parquet(f"{folder}/payment_history_18.parquet")
    with pytest.raises(ValueError, match="missing column final_price"):
        pipelines.ingest_payment_history_job(spark, folder)


@pytest.mark.parametrize("client", [True, False])
def test_ingest_fails_if_one_file_has_another_type(spark, tmp_path, monkeypatch, client):
    """Also in a store for which pyarrow has no client."""
    def no_client(path):
        raise OSError("Unable to load the client")

    if not client:
        monkeypatch.setattr(tables, "FileSystem", SimpleNamespace(from_uri=no_client))
    path = str(tmp_path / "with a space")
    write(spark, path, [payment(1, 1), payment(2, 2)])
    table = spark.read.schema(PAYMENTS_SCHEMA).parquet(path)
    check_every_file(table, PAYMENTS_SCHEMA)
    other = spark.createDataFrame([payment(7, 7)], PAYMENTS_SCHEMA).withColumn("payment_id", F.col("payment_id").cast("long"))
    other.write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="payment_id is bigint, expected int"):
        check_every_file(spark.read.schema(PAYMENTS_SCHEMA).parquet(path), PAYMENTS_SCHEMA)


@pytest.mark.parametrize("job, reports, segment", [
    (pipelines.best_customers_report_run_job, pipelines.BEST_CUSTOMER_REPORTS, BEST),
    (pipelines.lost_bad_customers_report_run_job, pipelines.LOST_BAD_CUSTOMER_REPORTS, segment_table.LOST_BAD),
])
def test_report_runs_write_what_the_single_reports_return(spark, data_root, job, reports, segment):
    data_dir = os.path.join(data_root, "sf0.001")
    written = {r.report: r for r in job(spark, data_dir).collect()}
    assert written.keys() == {name for name, *_ in reports}
    as_text = lambda df: sorted(map(str, df.collect()))
    for name, report, how in reports:
        assert as_text(spark.read.parquet(written[name].path)) == as_text(report(segment_slice(spark, data_dir, segment, **how))), name


PER_CUSTOMER = [
    promotions.promotion_share_by_customer, promotions.spend_summary, purchases.favorite_weekday, purchases.purchase_interval_distribution,
    purchases.first_purchase_mix, purchases.purchase_age_buckets, purchases.last_purchase_top, cohorts.cohort_retention,
    cohort_reports.cohort_retention_vs_peak, cohort_reports.cohort_channel_mix,
]


@pytest.fixture
def small_partitions(spark):
    """No broadcasts, and partitions so small that a busy key of a test outgrows them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def is_split(out):
    out.collect()
    return "skew=true" in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", PER_CUSTOMER, ids=lambda r: r.__name__)
def test_a_busy_customer_is_split_over_tasks(spark, small_partitions, report):
    """Without a broadcast, adaptive execution splits the customer who makes nearly all payments, also before a report by customer."""
    # Hashes, so that compression doesn't hide how much the customer has.
    hot = spark.range(0, 400_000, 1, 32).withColumn("h", F.abs(F.xxhash64("id") % 10**9)).selectExpr(
        "if(id % 50 = 0, id, 7L) as customer_id", "h as order_id", "h as final_price", "uuid() as sub_category", "string(h) as promotion_id",
        "if(h % 2 = 0, 'Online', 'Offline') as online_offline", "timestamp_ntz'2018-01-01' + make_interval(0, 0, 0, 0, 0, 0, h % 30000000) as transaction_date",
    )
    segments = spark.range(0, 400_000).selectExpr("id as customer_id", "'A' as segment")
    assert is_split(report(segment_payments(hot, segments, "A")))


def test_customers_who_bought_the_same_are_split_over_tasks(spark, small_partitions):
    """Nearly all buy products 0 and 1 only, and are offered what the others bought."""
    products = spark.range(40).selectExpr(
        "id as product_number", "'Payment' as product_group", "'Billing' as category", "concat('Kind ', id) as sub_category", "'Online' as online_offline"
    )
    customers = spark.range(0, 200_000, 1, 8).selectExpr("id", "xxhash64(id) as customer_id")
    bought = customers.selectExpr("customer_id", "explode(if(id % 100 = 0, array(0L, 1L, 2 + id div 100 % 38), array(0L, 1L))) as product_id")
    offers = campaigns.product_offers(bought, products)
    assert is_split(offers)
    assert offers.select("customer_id").distinct().count() == 200_000
