"""Benchmark passages against comparing every passage with every item."""

import random
import string
from collections import Counter

import numpy as np
from payscope.llm.decontamination import benchmark_matches, decontaminate, decontamination_job, mixed, window_codes

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def plain_words(text):
    return "".join(c for c in (text or "").lower() if c not in string.punctuation).split()


def plain_similarity(words, item):
    """The best weighted Jaccard measure of an item and any passage of its length."""
    width = min(5, len(item))
    bag = lambda w: Counter(tuple(w[i : i + width]) for i in range(len(w) - width + 1))
    best, want = 0.0, bag(item)
    for start in range(max(1, len(words) - len(item) + 1)):
        got = bag(words[start : start + len(item)])
        best = max(best, (got & want).total() / max(1, (got | want).total()))
    return best


def test_matches_are_those_of_brute_force(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(rng.randint(12, 50)) for _ in range(25)] + [["tiny", "item"], ["w1"] * 9]
    docs = []
    for doc in range(150):
        words = prose(rng.randint(0, 120))
        for _ in range(rng.randint(0, 2)):
            copy = list(rng.choice(items))
            for _ in range(rng.choice((0, 0, 1, 2, 5))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            at = rng.randint(0, len(words))
            words[at:at] = copy
        docs.append((doc, " ".join(words)))
    want = {
        (doc, i): round(s, 9) for doc, text in docs for i, item in enumerate(items)
        if (s := plain_similarity(text.split(), item)) >= 0.8
    }
    frame = spark.createDataFrame([(i, " ".join(w).title() + ".") for i, w in enumerate(items)], ITEMS)
    for part_bytes in (10**6, 1000):
        found = benchmark_matches(spark.createDataFrame(docs, DOCS), frame, part_bytes=part_bytes).collect()
        got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found}
        assert len(got) == len(found)
        assert {k: v for k, v in want.items() if v == 1} == {k: v for k, v in got.items() if v == 1}
        assert got.keys() <= want.keys() and len(got) >= 0.97 * len(want)
    assert len(want) > 60


def test_long_items_with_a_run_of_other_words_are_found(spark):
    rng = random.Random(3)
    for size, run in ((200, 17), (400, 40)):
        items = [rng.choices([f"w{i}" for i in range(3000)], k=size) for _ in range(60)]
        docs = []
        for i, item in enumerate(items):
            at = rng.randint(5, size - run - 5)
            copy = item[:at] + [f"other{rng.randrange(10**6)}" for _ in range(run)] + item[at + run :]
            assert plain_similarity(copy, item) >= 0.8
            docs.append((i, " ".join(["before"] * 9 + copy + ["after"] * 9)))
        frame = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], ITEMS)
        got = {(r.doc_id, r.item_id) for r in benchmark_matches(spark.createDataFrame(docs, DOCS), frame).collect()}
        assert got <= {(i, i) for i in range(60)} and len(got) >= 57


def test_window_codes_are_majorities():
    hashes = mixed(np.arange(1, 40, dtype=np.uint64), 5)
    for width in (1, 4, 9):
        want = [
            sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in hashes[i : i + width]) > width)
            for i in range(len(hashes) - width + 1)
        ]
        assert window_codes(hashes, width).tolist() == want


def test_odd_rows(spark):
    items = spark.createDataFrame([(None, "alpha beta gamma delta epsilon zeta"), (2, None), (3, "..."), (4, "")], ITEMS)
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "Alpha, beta gamma delta. Epsilon zeta!")], DOCS + "")
    assert [(r.doc_id, r.item_id, r.similarity) for r in benchmark_matches(docs, items).collect()] == [(3, None, 1.0)]
    clashing = docs.selectExpr("*", "1 as item_id", "'a' as passage")
    assert sorted(str(r.doc_id) for r in decontaminate(clashing, items).collect()) == ["1", "2", "None"]
    assert decontaminate(clashing, items.limit(0)).count() == 4
    assert benchmark_matches(docs.limit(0), items).count() == 0


def test_items_in_the_documents_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").selectExpr("*").toPandas()[["doc_id" if name == "documents" else "item_id", "text"]].itertuples(index=False)]
    want = {(d, i) for i, item in read("benchmark") for d, text in read("documents") if item in (text or "")}
    assert want and want <= {(r.doc_id, r.item_id) for r in decontamination_job(spark, folder).collect()}
