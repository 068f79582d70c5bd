"""Spans of credentials against Python's own matching. All credentials here are made up."""

import hashlib
import random
import re
import time

from payscope.llm.secrets import KINDS, find_secrets, secrets_job, written
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string"
BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def plain_spans(text):
    found = [
        (m.start(), rank, m.end(), kind) for rank, (kind, (pattern, counts)) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "") if counts(m)
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_strong_spans_match_their_definition(spark):
    rng = random.Random(11)
    bits = ["token", "TOKEN", "api_key", "apikey", "Secret", " = ", ":", "=", "'", '"', " ", "  ", "\n", "é", "\U0001f600", "AKIA", "AKIA" * 5,
            "0123456789abcdef" * 2, "deadbeef", "abc12", "xyz-", "Z" * 16, "A1" * 8, "token=token: abcdefgh", "user: bob", "\t"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 30)))) for i in range(400)] + [(1000, None), (1001, "token=abcdef " * 700)]
    got = find_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", written(F.col("strong")).alias("s")).collect()
    assert {r.doc_id: r.s for r in got} == {i: plain_spans(t) for i, t in rows}


def linked(spark, *texts):
    got = find_secrets(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    return [sorted(KINDS[s.rank] for s in r.linked) for r in got]


def test_weak_parts_count_only_together(spark):
    user, key, url = "user_name = bob42", "qL9" + "xT7bR2mK" * 4, "postgres://db.internal:5432/main"
    far = " lorem ipsum" * 60
    assert linked(
        spark, user, key, url, f"{user} {url}", f"{user}, then {key}", f"{key}\n{user}\n{url}", f"{user}{far} {key}",
        f"{url} password: hunter22", f"AKIA{'B' * 16} {key}", f"{url}{far} {user} {key}", f"{user} token={key}",
    ) == [
        [], [], [], [], ["identifier", "secret"], ["endpoint", "identifier", "secret"], [],
        ["endpoint"], ["secret"], ["identifier", "secret"], ["identifier"],
    ]


def test_a_secret_is_found_as_a_bare_value_and_beside_an_address(spark):
    key = "wJa7" + "xT7bR2mK/9" * 3 + "EXAMPL"
    assert linked(spark, f"AWS_ACCESS_KEY_ID=AKIA{'B' * 16}\nAWS_SECRET_ACCESS_KEY={key}", f"redis://cache.internal:6379 {key}", f"VALUE={key}") == [
        ["secret"], ["endpoint", "secret"], [],
    ]


def test_long_parts_are_linked_at_either_end(spark):
    key, user = "qL9" + "xT7bR2mK" * 4, "user_name = bob42"
    for size in (150, 390, 410, 700, 5000):
        url = "https://files.example/" + "a.b" * (size // 3)
        for gap in (1, 20, 199, 200, 201):
            space = " " * gap
            near = ["endpoint", "secret"] if gap <= 200 else []
            assert linked(spark, f"{url}{space}{key}", f"{key}{space}{url}") == [near, near]
    assert linked(spark, f"{key * 30} {user}", f"{user} {key * 30}") == [["identifier", "secret"]] * 2


def test_a_text_with_very_many_matches(spark):
    """Positions stay right beyond one block of matches, and no step takes time by the square of their number."""
    digest = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(15_000)]
    text = "".join(f"{d} http://a.b/{d[:5]}\n" for d in digest)
    started = time.monotonic()
    (got,) = find_secrets(spark.createDataFrame([(1, text)], SCHEMA)).collect()
    assert time.monotonic() - started < 40
    assert [(s.start, s.end) for s in got.strong] == [(i * 82, i * 82 + 64) for i in range(15_000)]
    assert sorted((s.start, s.end) for s in got.linked) == [(i * 82 + 65, i * 82 + 81) for i in range(15_000)]


def test_weak_parts_inside_strong_ones_do_not_count(spark):
    key = "qL9" + "xT7bR2mK" * 4
    assert linked(spark, f"user: bob42 token={key}", f"http://a.b/{'0a' * 16} {key}", f"{key} login: {'0a' * 16}") == [["identifier"], [], []]


def test_repeated_rows_nulls_and_an_empty_table(spark):
    text = "login: alice9 " + "aB3" * 12
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], SCHEMA).withColumn("row", F.lit("x"))
    assert sorted((str(r.doc_id), len(r.linked)) for r in find_secrets(df).collect()) == [("1", 2), ("1", 2), ("2", 0), ("None", 2)]
    assert find_secrets(df.limit(0)).count() == 0


def test_job_counts_and_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in secrets_job(spark, folder).collect():
        want = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(k + ":") for k in BASE)
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
