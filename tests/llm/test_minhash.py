"""Near-copy groups by full shingle sets against comparing all documents with each other."""

import random

from payscope.llm import minhash
from payscope.llm.minhash import near_duplicates

from tests.llm.test_simhash import groups


def plain_set(text, n=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def near_copies(rng, families, copies, words):
    """Made-up texts: families of a text, exact copies, and copies with words changed here and there."""
    vocabulary = [f"w{i}" for i in range(2000)]
    for family in range(families):
        text = rng.choices(vocabulary, k=words)
        for copy in range(copies):
            yield family * 1000 + copy, " ".join(text)
            if copy % 3:
                text[rng.randrange(words)] = rng.choice(vocabulary)


def check(spark, rows):
    sets = {d: plain_set(t) for d, t in rows if d is not None}
    ids = sorted(sets)
    want = groups(ids, [(a, b) for i, a in enumerate(ids) for b in ids[:i] if linked(sets[a], sets[b])])
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {d: len(s) for d, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    return want


def test_groups_match_brute_force(spark):
    odd = [(90001, None), (90002, ""), (90003, " \t\n"), (90004, "one two"), (90005, "ONE  two"), (90006, "one two three")]
    rows = [*near_copies(random.Random(5), 30, 12, 150), *odd, odd[3], odd[0]]
    want = check(spark, rows)
    assert len(set(want.values())) < len(want) - 100


def test_large_buckets_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 7)
    check(spark, list(near_copies(random.Random(6), 2, 90, 120)))


def test_empty_table_missing_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, set_id int, bands string, id int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f", 1, "x", 2), (None, "a b c d e f", 1, "x", 2), (7, "a b c d e f", 1, "x", 2), (8, "a b c d e f", 1, "x", 2)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (7, 7, True), (8, 7, False)]
