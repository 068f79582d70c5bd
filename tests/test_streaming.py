"""Streaming jobs: the final table equals the batch result, and a rerun changes nothing."""

import os

import pytest

from payscope.plans import segment_table
from payscope.sources.tables import read_tables
from payscope.streaming import jobs as streams
from tests import oracle


def test_customer_metrics_stream_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = oracle.spark_rows(streams.customer_metrics_stream_job(spark, data_dir))
    again = oracle.spark_rows(streams.customer_metrics_stream_job(spark, data_dir))
    batch = oracle.spark_rows(segment_table.rfm_metrics_job(spark, data_dir))
    assert first == again == batch


def test_hourly_orders_stream_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = oracle.spark_rows(streams.hourly_orders_stream_job(spark, data_dir))
    again = oracle.spark_rows(streams.hourly_orders_stream_job(spark, data_dir))
    assert first == again
    con = oracle.duck(data_dir)
    assert oracle.duck_rows(con, streams.HOURLY_ORDERS_STREAM_SQL) == first


def test_small_files_are_taken_in_together(spark, data_root, tmp_path):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "payment_history_17.parquet"))
    source.repartition(12).write.parquet(str(tmp_path / "payments"))
    methods = read_tables(spark, os.path.join(data_root, "sf0.001")).methods
    streams.run_available(streams.failure_rate_updates(streams.payment_stream(spark, str(tmp_path / "payments")), methods), str(tmp_path / "state"))
    assert [name for name in os.listdir(tmp_path / "state" / "commits") if name.isdigit()] == ["0"]


def test_hourly_orders_take_small_files_in_together(spark, data_root, tmp_path):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    tables.period(2018).repartition(12).write.parquet(str(tmp_path / "payments"))
    streams.run_available(streams.hourly_orders_updates(streams.payment_stream(spark, str(tmp_path / "payments")), tables.products), str(tmp_path / "state"))
    assert [name for name in os.listdir(tmp_path / "state" / "commits") if name.isdigit()] == ["0"]


@pytest.mark.parametrize("job, name", [(streams.hourly_orders_stream_job, "hourly_orders"), (streams.failure_rate_stream_job, "failure_rate")])
def test_state_by_time_window_has_few_partitions(spark, data_root, tmp_path, job, name):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    spark.conf.set("payscope.output.dir", str(tmp_path))
    try:
        job(spark, os.path.join(data_root, "sf0.001"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
        spark.conf.unset("payscope.output.dir")
    (state,) = (tmp_path / "streams" / name).glob("*/checkpoint/state/0")
    assert len([p for p in state.iterdir() if p.name.isdigit()]) == streams.WINDOW_PARTITIONS


def test_metrics_state_is_kept_on_disk_whatever_the_session_says(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    stream = streams.payment_stream(spark, streams.payment_glob(data_dir))
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", in_memory)
    streams.run_available(streams.customer_metrics_updates(stream, read_tables(spark, data_dir).products), str(tmp_path / "state"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "state" / "offsets" / "0").read_text()
