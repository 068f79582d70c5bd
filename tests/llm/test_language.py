"""Languages told apart on documents that the model has not seen."""

import zlib

import numpy as np
from payscope.llm.language import RUNS, fit, held_out, language_job, predict, subword_counts, train

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_documents_are_recognised(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = language_job(spark, folder).collect()
    assert len(got) == len(truth)
    unseen = [r for r in got if r.held_out]
    assert 0.17 < len(unseen) / len(got) < 0.23
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.99
    assert np.mean([r.accepted for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_and_unlabelled_rows(spark):
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(40)] + [(100 + i, f"der hund und die katze nummer {i}", "de") for i in range(40)]
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 ... !", "de"), (903, "the dog", None), (None, "der hund", "de")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit(df)
    assert model.languages == ("de", "en")
    got = {r.doc_id: (r.lang_pred, r.score > 0.5) for r in predict(df, model).collect()}
    assert [got[i] for i in (900, 901, 902)] == [("und", False)] * 3
    assert got[903] == ("en", True) and got[None] == ("de", True) and got[101] == ("de", True)
    assert {r.lang_pred for r in predict(df, fit(df.limit(0))).collect()} == {"und"}
    assert predict(df.limit(0), model).count() == 0


def test_a_repeated_id_is_learned_from_once_per_language(spark):
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(20)] + [(100 + i, f"der hund nummer {i}", "de") for i in range(20)]
    copies = [(7, "the cat and the dog", None), (7, None, "en"), *[(7, "the cat and the dog number 7", "en")] * 500]
    once, often = fit(spark.createDataFrame(rows, SCHEMA)), fit(spark.createDataFrame(rows + copies, SCHEMA))
    assert often.languages == once.languages == ("de", "en")
    assert np.array_equal(often.scores, once.scores)


def test_long_texts_are_counted_whole():
    text = "abcdefghij klm é " * 130_000
    assert subword_counts(text).sum() == sum(len(text.encode()) - run + 1 for run in RUNS)
    assert subword_counts("A").sum() == 0


def test_one_language_needs_no_choice():
    model = train([(np.array([1]), np.array([1.0]))] * 3, ["en"] * 3)
    assert model.probabilities(subword_counts("any text")).tolist() == [1.0]


def test_held_out_is_a_fixed_fifth(spark):
    ids = spark.range(200)
    rows = ids.withColumn("h", held_out(ids["id"])).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
