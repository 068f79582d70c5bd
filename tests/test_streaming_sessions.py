"""Streaming sessions: after every arriving file the table equals a brute-force pass over all rows so far."""

import datetime as dt
import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from payscope.plans.overview import PAYMENT_SESSIONS_SQL, payment_sessions
from payscope.sources.schemas import PAYMENTS_SCHEMA
from payscope.streaming.jobs import payment_stream
from payscope.streaming.sessions import keep_attempts, session_table

ARROW_SCHEMA = pa.schema(
    [
        ("customer_id", pa.int64()),
        ("order_id", pa.int64()),
        ("product_id", pa.int64()),
        ("transaction_date", pa.timestamp("us")),
        ("final_price", pa.int64()),
        ("message_id", pa.int32()),
        ("promotion_id", pa.string()),
        ("payment_id", pa.int32()),
    ]
)

GAP = dt.timedelta(minutes=30)


def _brute(rows):
    """Sessions of the distinct rows with a customer, by walking each customer's sorted attempts."""
    distinct = {r for r in rows if r[0] is not None}
    by_customer = {}
    for r in distinct:
        by_customer.setdefault(r[0], []).append(r)
    sessions = []
    for cust, items in by_customer.items():
        timeless = [r for r in items if r[3] is None]
        if timeless:
            ok = [r for r in timeless if r[5] == 1]
            priced = [r[4] for r in ok if r[4] is not None]
            sessions.append((cust, None, None, len(timeless), len(ok), sum(priced) if priced else None))
        current, prev = None, None
        for r in sorted((r for r in items if r[3] is not None), key=lambda r: r[3]):
            if prev is None or r[3] - prev > GAP:
                current = [cust, r[3], r[3], 0, 0, None]
                sessions.append(current)
            current[2] = r[3]
            current[3] += 1
            if r[5] == 1:
                current[4] += 1
                if r[4] is not None:
                    current[5] = (current[5] or 0) + r[4]
            prev = r[3]
    return sorted((tuple(s) for s in sessions), key=repr)


def _write(folder, index, rows):
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(_arrow(rows), path)
    # The file source picks up files in modification-time order; make that the arrival order.
    stamp = 1_700_000_000 + 10 * index
    os.utime(path, (stamp, stamp))


def _run_files(spark, tmp_path, files):
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "sessions")
    os.makedirs(inbox)
    seen = []
    for i, rows in enumerate(files):
        _write(inbox, i, rows)
        seen.extend(rows)
        keep_attempts(payment_stream(spark, os.path.join(inbox, "*.parquet")), root)
        got = sorted((tuple(r) for r in session_table(spark, root).collect()), key=repr)
        assert got == _brute(seen), f"after file {i}"


T0 = dt.datetime(2018, 5, 1, 10, 0)


def _late_files():
    # Made-up attempts arriving out of order.
    t = T0
    first = [
        (1, 1, 10, t, 100, 1, "0", 1),
        (1, 2, 10, t + dt.timedelta(minutes=50), 200, 1, "0", 1),
        (2, 3, 10, t, 50, 2, "0", 1),
        (3, 4, 10, t + dt.timedelta(days=1), None, 1, "0", 1),
    ]
    late = [
        (1, 5, 10, t + dt.timedelta(minutes=25), 300, 1, "0", 1),  # bridges customer 1's two sessions
        (2, 6, 10, t - dt.timedelta(minutes=20), 70, 1, "0", 1),  # moves customer 2's start earlier
        (1, 1, 10, t, 100, 1, "0", 1),  # repeat of an earlier row
        (1, 7, 10, None, 40, 1, "0", 1),  # no timestamp
        (None, 8, 10, t, 10, 1, "0", 1),  # no customer
    ]
    later = [
        (2, 9, 10, t - dt.timedelta(minutes=20), 70, 1, "0", 1),  # same time as an earlier point
        (1, 10, 10, None, None, 2, "0", 1),
        (3, 11, 10, t + dt.timedelta(days=1, minutes=30), 5, 1, "0", 1),  # exactly one gap later
        (4, 12, 10, t + dt.timedelta(hours=23, minutes=59), 1, 1, "0", 1),  # crosses midnight
        (4, 13, 10, t + dt.timedelta(hours=24, minutes=10), 1, 1, "0", 1),
    ]
    return [first, late, later]


def _arrow(rows):
    cols = list(zip(*rows))
    return pa.table([pa.array(c, f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def test_late_rows_merge_and_move_sessions(spark, tmp_path):
    _run_files(spark, tmp_path, _late_files())


def test_batch_query_and_reference_sql_agree(spark):
    files = _late_files()
    rows = [r for f in files for r in f]
    got = sorted((tuple(r) for r in payment_sessions(spark.createDataFrame(rows, PAYMENTS_SCHEMA)).collect()), key=repr)
    assert got == _brute(rows)
    con = duckdb.connect()
    con.register("payment_history_17", _arrow(files[0] + files[1]))
    con.register("payment_history_18", _arrow(files[1] + files[2]))
    assert sorted(con.sql(PAYMENT_SESSIONS_SQL).fetchall(), key=repr) == _brute(rows)


def test_random_arrival_order(spark, tmp_path):
    # Made-up attempts: a busy customer, gaps around the session gap, spread over files in random order.
    rng = random.Random(7)
    base = dt.datetime(2018, 3, 1, 22, 0)
    rows = []
    for cust, n in [(1, 300), (2, 30), (3, 3)]:
        t = base
        for i in range(n):
            t = t + dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 3600, 86400]))
            rows.append((cust, 1000 * cust + i, 10, t, rng.choice([100, None]), rng.choice([1, 2, None]), "0", 1))
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    _run_files(spark, tmp_path, [rows[i::4] for i in range(4)])


def test_keeping_attempts_needs_no_state(spark, tmp_path):
    # Made-up attempts, one of them twice.
    os.makedirs(tmp_path / "inbox")
    _write(str(tmp_path / "inbox"), 0, _late_files()[0] * 2)
    keep_attempts(payment_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "sessions"))
    assert not list((tmp_path / "sessions" / "checkpoint").glob("state/*"))
    assert sum(r.attempts for r in session_table(spark, str(tmp_path / "sessions")).collect()) == 4
