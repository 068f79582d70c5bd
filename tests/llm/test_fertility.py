"""Quality counts against a plain reading of their definitions, and the verdict on made-up corpora."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from payscope.llm.fertility import keep_good, measure, quality, quality_job, repeated_words, script_of
from payscope.llm.tokenizer import encode, encoding, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(covered),
    )


def odd_texts():
    rng = random.Random(2)
    for size in (0, 1, 7, 8, 9, 16, 60, 300):
        for pool in (2, 5, 50):
            words = [f"wörd{rng.randrange(pool)}" for _ in range(size)]
            yield "".join(w + rng.choice((" ", "\n", "\t", "  ", "\n\n", "# ", "\x0b", " ")) for w in words)
    passage = "one two three four five six seven eight"
    yield from (None, "", "\n \n", f"{passage}\n{passage}\nnine\n{passage} ten", "a\x1cb\x85c", "|| ** <>")


def test_counts_match_their_definitions(vocabulary):
    for text in odd_texts():
        assert measure(text, vocabulary)[:5] == plain_counts(text), repr(text)


def test_long_white_space_encodes_as_the_pattern_says(vocabulary):
    encoder = encoding(vocabulary)
    for text in ("a  b\n\n c   ", "   ", "x \n y", "\n\n\nx", "a　　b  ", "  a", "a\n\n\n", "", "x"):
        assert encode(encoder, text, long_run=2).tolist() == encoder.encode_ordinary(text)
    long = "a" + " " * 2_000_000 + "b"
    assert encoder.decode(encode(encoder, long).tolist()) == long


def test_measures_of_known_ids(vocabulary):
    *_, tokens, per_token, byte_share, entropy = measure("aaaa", vocabulary)
    assert (per_token, byte_share) == (4 / tokens, 0.0)
    ids = encode(encoding(vocabulary), "the cat and the dog and the \U00013000")
    shares = np.array(list(Counter(ids.tolist()).values())) / len(ids)
    *_, byte_share, entropy = measure("the cat and the dog and the \U00013000", vocabulary)
    assert entropy == pytest.approx(-(shares * np.log2(shares)).sum())
    assert byte_share > 0.2
    assert repeated_words([b"x"] * 9) == 9
    assert [script_of(t) for t in ("abc", "где", "漢字", "", "123")] == ["Latin", "Cyrillic", "Han", "Other", "Other"]


def test_noise_is_rejected_and_prose_is_kept(spark, vocabulary):
    rng = random.Random(4)
    nouns = "river house garden letter winter market road teacher window story village morning".split()
    verbs = "finds leaves remembers crosses paints repairs opens follows".split()

    def sentence():
        return f"The {rng.choice(nouns)} near the {rng.choice(nouns)} {rng.choice(verbs)} another {rng.choice(nouns)}."

    prose = [(i, " ".join(sentence() for _ in range(rng.randint(5, 90))), rng.choice(("en", None))) for i in range(600)]
    # Made-up corrupted text: shouting, symbols after each word, and a wrong decoding.
    noise = [(1000 + i, " ".join(f"{w.upper()}$$$%&" for _ in range(9) for w in sentence().split()), "en") for i in range(20)]
    noise += [(2000 + i, " ".join(sentence().encode("utf-16").decode("latin-1") for _ in range(5)), "en") for i in range(20)]
    bare = [(3000, None, "en"), (3001, "too short", "en"), (3002, "the same eight words come again and again " * 9, "en")]
    got = {r.doc_id: r for r in quality(spark.createDataFrame(prose + noise + bare, SCHEMA), vocabulary).collect()}
    assert sum(not got[i].kept for i, *_ in prose) <= 6
    assert not any(got[i].kept for i, *_ in noise + bare)
    assert [got[i].base_failed for i, *_ in bare] == [True] * 3 and not got[1000].base_failed


def test_a_much_copied_text_does_not_narrow_the_bands(spark, vocabulary):
    rng = random.Random(8)
    words = "river house garden letter winter market road teacher window story village morning paint bridge stone cloud".split()

    def text():
        pool = rng.sample(words, rng.randint(6, 16))
        return " ".join(rng.choice(pool) for _ in range(200))

    various = [(i, text(), "en") for i in range(200)]
    copied = text()
    copies = [(1000 + i, copied, "en") for i in range(400)]
    near = [(2000 + i, f"{copied} {word}", "en") for i, word in enumerate(words * 25)]
    kept = lambda rows: {r.doc_id for r in quality(spark.createDataFrame(rows, SCHEMA), vocabulary).where("kept").collect()}
    alone = kept(various)
    assert len(alone) > 190
    for more in (copies, near):
        assert kept(various + more) >= alone | {i for i, *_ in more}


def test_rows_without_an_id_are_kept_by_their_own_text(spark, vocabulary):
    rng = random.Random(3)
    words = "river house garden letter winter market road teacher window story village morning paint bridge stone cloud".split()
    rows = [(i if i % 10 else None, " ".join(rng.choice(words) for _ in range(200)), "en") for i in range(200)]
    rows += [(None, "too short", "en"), (7, "too short", "en"), (None, None, None)]
    got = [r.text for r in keep_good(spark.createDataFrame(rows, SCHEMA), vocabulary).where("doc_id is null").collect()]
    assert len(got) > 15 and set(got) <= {text for _, text, _ in rows[:200]}


def test_empty_table_and_clashing_columns(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string, kept string, size int")
    assert quality(empty, vocabulary).count() == 0


def test_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    verdict = quality_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    shares = {r.quality: r.kept for r in verdict.groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "kept").collect()}
    kept = {r.quality: r.n for r in verdict.where("kept").groupBy("quality").count().withColumnRenamed("count", "n").collect()}
    assert kept[1] / shares[1] > 0.99
    assert kept[0] / shares[0] < 0.4
