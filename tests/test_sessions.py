"""Sessionization against a brute-force pass over each customer's sorted attempts."""

import datetime as dt
import random

import pytest

from payscope.operators.sessions import PARTS_PER_INPUT_PART, sessionize
from payscope.sources.schemas import PAYMENTS_SCHEMA


def _rows(seed):
    # Made-up attempts: one very busy customer, exact 30-minute gaps, repeated times.
    rng = random.Random(seed)
    base = dt.datetime(2018, 3, 1, 23, 0, 0)
    out = []
    for cust, n in [(1, 600), (2, 40), (3, 1), (4, 25)]:
        t = base
        for i in range(n):
            step = rng.choice([0, 60, 1799, 1800, 1801, 3600, 7200, 86400])
            t = t + dt.timedelta(seconds=step)
            msg = rng.choice([1, 1, 2, None])
            price = rng.choice([100, 250, None])
            out.append((cust, 1000 * cust + i, 10, t, price, msg, "0", 1))
    out.append((4, 9999, 10, base, 5, 1, "0", 1))
    return out


def _brute(rows, gap=dt.timedelta(minutes=30)):
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r[0], []).append(r)
    sessions = []
    for cust, items in by_customer.items():
        items.sort(key=lambda r: r[3])
        current = None
        prev = None
        for r in items:
            if prev is None or r[3] - prev > gap:
                current = [cust, r[3], r[3], 0, 0, None]
                sessions.append(current)
            current[2] = r[3]
            current[3] += 1
            if r[5] == 1:
                current[4] += 1
                if r[4] is not None:
                    current[5] = (current[5] or 0) + r[4]
            prev = r[3]
    return sorted(tuple(s) for s in sessions)


@pytest.mark.parametrize("bucket_seconds", [600, 3600, 86400])
def test_sessions_match_brute_force(spark, bucket_seconds):
    rows = _rows(bucket_seconds)
    df = spark.createDataFrame(rows, PAYMENTS_SCHEMA).repartition(5)
    got = sorted(
        tuple(r)
        for r in sessionize(df, bucket_seconds=bucket_seconds)
        .select("customer_id", "session_start", "session_end", "attempts", "successful", "amount")
        .collect()
    )
    assert got == _brute(rows)


def test_more_input_is_dealt_out_to_more_tasks(spark, capsys):
    rows = spark.createDataFrame([], "customer_id long, transaction_date timestamp_ntz, message_id int, final_price long")
    for parts in (3, 30):
        sessionize(rows.repartition(parts)).explain()
        assert f", {parts * PARTS_PER_INPUT_PART})" in capsys.readouterr().out
