"""Packed sequences put every id of every document in exactly one place."""

import random
from collections import defaultdict

import pytest
from payscope.llm.packing import best_fit, byte_ids, pack, packing_job
from pyspark.sql import functions as F


def check(rows, lengths, capacities):
    """Pieces cover each document once, and sequences without gap or overlap; returns the padding share."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence].append((r.offset, r.length, r.capacity))
    assert pieces.keys() == lengths.keys()
    for doc, parts in pieces.items():
        at = 0
        for number, (piece, start, length) in enumerate(sorted(parts)):
            assert (piece, start) == (number, at)
            at += length
        assert at == lengths[doc]
    room = 0
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert {c for *_, c in parts} == {min(c for c in capacities if c >= at)}
        room += parts[0][2]
    return 1 - sum(lengths.values()) / room


def test_random_lengths_fill_their_sequences(spark):
    rng = random.Random(6)
    lengths = {i: int(rng.lognormvariate(5, 1.5)) for i in range(4000)} | {9000: 100_000, 9001: 0, 9002: 64, 9003: 1024}
    df = spark.createDataFrame(list(lengths.items()), "doc_id long, n long").repartition(6)
    rows = pack(df, F.col("n"), (64, 256, 1024), shard_docs=1000).collect()
    assert check(rows, lengths, (64, 256, 1024)) < 0.01
    assert len({r.sequence.split("-")[0] for r in rows}) == 5


def test_best_fit_takes_the_tightest_room():
    bins, offsets, capacity = best_fit([7, 6, 4, 3, 2], (4, 10))
    assert (bins, offsets, capacity) == ([0, 1, 1, 0, 2], [0, 0, 6, 7, 0], [10, 10, 4])


def test_lengths_are_chosen_by_what_fits_them():
    *_, capacity = best_fit([3000] * 1000, (3000, 8192))
    assert capacity == [3000] * 1000
    *_, capacity = best_fit([5000] * 100 + [3000] * 300, (3000, 8000))
    assert sorted(capacity) == [3000] * 200 + [8000] * 100


def test_odd_rows(spark):
    rows = [(None, "x"), (None, "yy"), (1, None), (2, ""), (3, "abc"), (3, "abc")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = pack(df, byte_ids(F.col("text")), (4,)).collect()
    assert sorted((str(r.doc_id), r.length) for r in got) == [("1", 1), ("2", 1), ("3", 4), ("3", 4), ("None", 2), ("None", 3)]
    assert pack(df.limit(0), F.lit(1)).count() == 0
    with pytest.raises(ValueError):
        pack(df, F.lit(1), ())


def test_job_places_every_byte(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    lengths = {d: len((t or "").encode()) + 1 for d, t in documents}
    assert check(packing_job(spark, folder).collect(), lengths, (512, 1024, 2048, 4096, 8192)) < 0.02
