"""Shared lines against a plain reading of the rule."""

import hashlib
import random
from collections import defaultdict

from payscope.llm.line_dedup import drop_repeated_lines, keep_bitmaps, line_dedup_job

BLANKS = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def expected(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def found(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in df.collect()}


def test_random_documents_match_the_rule(spark):
    rng = random.Random(5)
    pool = [f"{'shared Line É number'} {i}" for i in range(9)] + ["short", "", "  ", "x" * 20, "x" * 19]
    rows = []
    for doc in range(60):
        lines = [rng.choice(("", " ", "\t\f")) + rng.choice((str.upper, str))(rng.choice(pool)) for _ in range(rng.randint(0, 150))]
        rows.append((doc * 40_000, "\n".join(lines) + rng.choice(("", "\n"))))
    assert found(drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_one_line_in_every_document_stays_in_the_last(spark):
    rows = [(i, "a very common line of text\n\nown %d" % i) for i in range(500)]
    got = found(drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(7)))
    assert got == expected(rows)
    assert [d for d, r in got.items() if r[1] == 0] == [499]


def test_nulls_empty_texts_and_repeated_rows(spark):
    line = "this line is long enough to count"
    rows = [(1, None), (2, ""), (3, line), (3, line), (4, line), (None, line), (5, line + "\n" + line)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text, r.n_dropped) for r in got) == [
        ("1", "", 0), ("2", "", 0), ("3", "", 1), ("3", "", 1), ("4", "", 1), ("5", line + "\n" + line, 0), ("None", line, 0),
    ]


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], SCHEMA + ", n_lines string, pos int, h1 int, slice int, words int")
    assert drop_repeated_lines(df).columns == ["doc_id", "text", "pos", "h1", "slice", "words", "n_lines", "n_dropped"]
    assert drop_repeated_lines(df).count() == 0


def test_bitmaps_hold_only_words_with_dropped_lines(spark):
    lines = [f"line number {i} of a long text" for i in range(200)]
    rows = [(1, "\n".join(lines)), (2, lines[130]), (3, lines[130])]
    maps = {r.doc_id: r.words for r in keep_bitmaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert maps == {1: {2: ~(1 << 2)}, 2: {0: ~1}}


def test_job_digests_what_stays(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in expected(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup_job(spark, folder).collect()} == want


def test_other_columns_keep_their_values_whatever_their_names(spark):
    names = ["_words", "_lines", "_kept", "_row", "_doc", "version", "a.b"]
    line = "a line that three documents share"
    df = spark.createDataFrame([(i, f"{line}\nown {i}", *names) for i in range(3)], ["doc_id", "text", *names])
    got = {r.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert [got[i].text for i in range(3)] == ["own 0", "own 1", f"{line}\nown 2"]
    assert all(tuple(r)[2:9] == tuple(names) for r in got.values())
