"""Language identification by averaged subword embeddings.

Runs of two to four bytes of the lower-cased text are hashed into buckets. Each
bucket has a learned vector; a text's vector is the mean of its runs', and a
linear softmax over it gives the probability of each language. Vectors and
softmax are trained together by stochastic gradient descent on a bounded sample.
Part of the sample is kept back to calibrate the probabilities and to find the
probability below which a prediction is better rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.operators.sizing import materialize

BUCKETS = 1 << 15
RUNS = (2, 3, 4)
UNKNOWN = "und"

DOCS_PER_LANGUAGE = 800
"""Labelled documents learned from per language, at most."""

DIMENSIONS = 16
EPOCHS = 6
BATCH = 16
RATE = 40.0
"""Step size; large because a mean over thousands of runs moves each vector little."""

MAX_ERROR = 0.01
"""Share of accepted calibration documents that may be wrong."""

PIECE = 1 << 20
"""Bytes hashed at a time."""


def subword_counts(text: str) -> np.ndarray:
    """How many of a text's byte runs fall into each bucket."""
    octets = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(octets), PIECE):
        piece = octets[at : at + PIECE + RUNS[-1] - 1]
        for run in RUNS:
            n = min(PIECE, len(piece) - run + 1)
            if n < 1:
                continue
            hashes = np.full(n, run, np.uint32)
            for i in range(run):
                hashes = hashes * np.uint32(0x01000193) ^ piece[i : i + n]
            hashes = hashes * np.uint32(0x9E3779B1) >> np.uint32(17)
            counts += np.bincount(hashes, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class Model:
    """``scores`` has each bucket's share in each language's score: vector times softmax weights."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each language; ``counts`` has a row per text."""
        totals = np.maximum(1, counts.sum(axis=-1, keepdims=True))
        return softmax(self.sharpness * (counts @ self.scores / totals + self.bias))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def train(counts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], seed: int = 0) -> Model:
    """A model from each sample text's buckets and shares, and its language.

    Every fifth text is for calibration. With a single language all texts are of it.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return Model((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(names, languages)
    order = rng.permutation(len(target))
    calibration, training = np.split(order, [len(order) // 5])
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.uniform(-0.5, 0.5, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for i, row in enumerate(rows):
            out[i, counts[row][0]] = counts[row][1]
        return out

    steps = EPOCHS * -(-len(training) // BATCH)
    for step in range(steps):
        rows = rng.choice(training, min(BATCH, len(training)), replace=False)
        shares, rate = dense(rows), RATE * (1 - step / steps)
        means = shares @ vectors
        wrong = softmax(means @ weights + bias)
        wrong[np.arange(len(rows)), target[rows]] -= 1
        wrong /= len(rows)
        vectors -= rate * (shares.T @ (wrong @ weights.T))
        weights -= rate / 40 * (means.T @ wrong)
        bias -= rate / 400 * wrong.sum(axis=0)
    return calibrated(Model(names, vectors @ weights, bias), (dense(calibration[i : i + BATCH]) for i in range(0, len(calibration), BATCH)), target[calibration])


def calibrated(model: Model, shares: Iterator[np.ndarray], target: np.ndarray) -> Model:
    """The model with the sharpness that makes its probabilities likeliest, and its rejection limit."""
    if not len(target):
        return model
    scores = np.concatenate([s @ model.scores + model.bias for s in shares])
    doubt = 1 / (len(target) + 2)  # even if all are right, the next text may not be

    def likelihood(sharpness: float) -> float:
        logs = np.log(softmax(sharpness * scores) + 1e-12)
        return (1 - doubt) * logs[np.arange(len(target)), target].mean() + doubt * logs.mean()

    sharpness = max(2.0 ** np.arange(-6, 4.5, 0.5), key=likelihood)
    probabilities = softmax(sharpness * scores)
    best = probabilities.max(axis=1)
    order = np.argsort(-best)
    errors = np.cumsum(probabilities.argmax(axis=1)[order] != target[order])
    good = np.flatnonzero(errors <= MAX_ERROR * np.arange(1, len(order) + 1))
    least = best[order[good[-1]]] if len(good) else 1.0
    return Model(model.languages, model.scores, model.bias, float(sharpness), float(least))


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """A model from ``labelled`` rows (``doc_id``, ``text``, ``lang``), at most ``docs_per_language`` of each.

    The rows are chosen by a hash of their id, so the same table gives the same
    model. Rows without a label or an id take no part. An id counts once for each
    language it has, with its smallest text. Tasks count the subwords; the
    session's process gets only counts.
    """
    draw = F.xxhash64("doc_id")
    usable = labelled.where("lang is not null and doc_id is not null")
    known = usable.select("doc_id", "lang").distinct()
    sizes = materialize(known.groupBy("lang").agg(F.count("*").alias("docs")), "language-sizes")
    # The lowest hashes are chosen. Leaving out the clearly higher ones first keeps a frequent language from filling one task.
    low = draw / 2.0**64 + 0.5 < (2 * docs_per_language + 50) / F.col("docs")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id"))
    chosen = known.join(sizes, "lang").where(low).withColumn("rank", rank).where(F.col("rank") <= docs_per_language)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc, text, lang in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "lang"))):
                if has_letter(text):
                    counts = subword_counts(text)
                    buckets = np.flatnonzero(counts)
                    shares = counts[buckets] / counts.sum()
                    out.append((doc, lang, buckets.astype(np.int32).tobytes(), shares.astype(np.float32).tobytes()))
            columns = [list(c) for c in zip(*out)] or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "lang", "buckets", "shares"])

    types = [pa.int64(), pa.string(), pa.binary(), pa.binary()]
    sampled = usable.join(chosen.select("doc_id", "lang"), ["doc_id", "lang"], "left_semi")
    texts = sampled.groupBy(F.col("doc_id").cast("long"), "lang").agg(F.min("text").alias("text")).select("doc_id", "text", "lang")
    sample = texts.mapInArrow(batches, "doc_id long, lang string, buckets binary, shares binary").toPandas().sort_values(["doc_id", "lang"])
    counts = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for b, s in zip(sample.buckets, sample.shares)]
    return train(counts, sample.lang.tolist())


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row, from its whole text alone.

    ``score`` is the calibrated probability of the predicted language; below the
    model's limit the prediction is not ``accepted``. Texts that are null or have
    no letter are ``und`` with score 0.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            names, scores = [], []
            for text in batch["text"]:
                text = text.as_py()
                name, score = UNKNOWN, 0.0
                if model.languages and has_letter(text):
                    chances = model.probabilities(subword_counts(text))
                    name, score = model.languages[chances.argmax()], float(chances.max())
                names.append(name)
                scores.append(score)
            accepted = pa.array([n != UNKNOWN and s >= model.least for n, s in zip(names, scores)], pa.bool_())
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), accepted], names=columns)

    columns = ["doc_id", "lang_pred", "score", "accepted"]
    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(batches, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document of the folder, learned from those not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return predict(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
