"""Histogram sums against summing all lengths anew for each limit."""

import random

from payscope.llm.token_counts import length_histogram, token_counts_job, token_lengths, truncated_totals
from payscope.llm.tokenizer import encoding, read_vocabulary


def test_every_limit_is_answered_exactly(spark):
    rng = random.Random(12)
    lengths = [int(rng.lognormvariate(6, 1.6)) for _ in range(3000)] + [0, 0, 1, 1023, 1024, 1025, 2048, 90_000]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "length long"))
    rows = histogram.collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for r in rng.sample(rows, 200):
        assert r.docs == lengths.count(r.length)
        assert r.docs_from == sum(n >= r.length for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert r.quantile == sum(n <= r.length for n in lengths) / len(lengths)
        assert r.truncated_total == sum(min(n, r.length) for n in lengths)
    limits = [0, 7, 1500, 10**9]
    assert list(truncated_totals(histogram, limits).first()) == [sum(min(n, limit) for n in lengths) for limit in limits]


def test_lengths_are_those_of_the_encoder(spark, data_root):
    folder, vocabulary = f"{data_root}/sf0.001", read_vocabulary()
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = sum(len(encoding(vocabulary).encode_ordinary(t or "")) for t in texts)
    assert max(r.tokens_from for r in token_counts_job(spark, folder).collect()) == want


def test_null_texts_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, 1), ("", 2)], "text string, length int")
    assert [r.length for r in token_lengths(df, read_vocabulary()).collect()] == [0, 0]
    assert length_histogram(token_lengths(df.limit(0), read_vocabulary())).count() == 0
