"""Quality rules: how well a public vocabulary fits each document.

Natural text of a language takes about the same number of characters per token
everywhere, mixes its tokens about as evenly, and rarely falls back to single
bytes. Symbol noise, shouting, word lists and broken encodings do not. What is
usual is read from the whole corpus, per language (or script, where the language
is unknown) and text size, where a text counts once however many copies or near
copies it has; documents far outside are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.llm.simhash import close_pairs, fingerprint
from payscope.llm.tokenizer import encode, encoding, partial_characters, read_vocabulary
from payscope.operators.sizing import materialize

BLANKS = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
SHINGLE = 3
"""Words in a shingle of the fingerprints that tell near copies."""

WINDOW = 8
"""Words in a window that must not repeat."""

FENCE = 3.0
"""Interquartile ranges beyond the quartiles at which a document is rejected."""

MEASURES = {"chars_per_token": 0.05, "byte_share": 0.04, "entropy": 0.1}
"""The three measures, with the least interquartile range assumed of each."""

SCRIPTS = {
    "Latin": (0x41, 0x24F), "Greek": (0x370, 0x3FF), "Cyrillic": (0x400, 0x52F), "Hebrew": (0x590, 0x5FF),
    "Arabic": (0x600, 0x77F), "Devanagari": (0x900, 0x97F), "Thai": (0xE00, 0xE7F), "Kana": (0x3040, 0x30FF),
    "Han": (0x4E00, 0x9FFF), "Hangul": (0xAC00, 0xD7AF),
}
"""First and last code point of the main block of common scripts."""

MEASURED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double, tongue string, code long"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a ``window``-word passage found twice or more in ``words``."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    last = dict(zip(words, range(len(words))))
    if len(last) == len(words):
        return 0
    names = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    sums = np.zeros(n, np.uint64)
    for i in range(window):
        sums = (sums + names[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    sums.sort()
    if not (sums[1:] == sums[:-1]).any():
        return 0  # equal passages have equal sums
    width = 1
    while width < window:  # number the passages of 2, 4 and 8 words by the pairs they consist of
        step = min(width, window - width)
        pairs = names[: len(names) - step] * (names.max() + 1) + names[step:]
        _, names = np.unique(pairs, return_inverse=True)
        width += step
    again = np.bincount(names)[names] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def script_of(text: str) -> str:
    """The script most of a text's characters belong to, ``Other`` if none."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = {name: np.count_nonzero((points >= first) & (points <= last)) for name, (first, last) in SCRIPTS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "Other"


def measure(text: str | None, vocabulary: bytes) -> tuple:
    """Plain counts of a text and its fertility under a vocabulary, from ``n_words`` to ``entropy`` in ``MEASURED``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    ids = encode(encoding(vocabulary), text)
    in_order = np.sort(ids)
    ends = np.flatnonzero(np.append(in_order[1:] != in_order[:-1], [True] * bool(len(ids))))
    shares = np.diff(ends, prepend=-1) / max(1, len(ids))
    return (
        len(words),
        len(text) - len(raw) + len(raw.translate(None, BLANKS)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(ids),
        len(text) / max(1, len(ids)),
        float(partial_characters(vocabulary)[ids].mean()) if len(ids) else 0.0,
        float(-(shares * np.log2(shares)).sum()) + 0.0,
    )


def measures(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``MEASURED`` for every document.

    ``tongue`` is its ``lang``, or its script if that is null, and ``code`` its SimHash fingerprint.
    """
    names = [c.split()[0] for c in MEASURED.split(", ")]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            if texts:
                columns = [pa.array(c) for c in zip(*(measure(text, vocabulary) for text in texts))]
                tongues = [lang or script_of(text or "") for lang, text in zip(langs, texts)]
                codes = np.fromiter((fingerprint(text, SHINGLE) for text in texts), np.uint64, len(texts)).view(np.int64)
                yield pa.record_batch([batch["doc_id"], *columns, pa.array(tongues), pa.array(codes)], names=names)

    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.cast("string").alias("lang"))
    return slim.mapInArrow(batches, MEASURED)


def distinct_texts(measured: DataFrame) -> DataFrame:
    """``tongue``, ``size`` and ``MEASURES`` of one document of each group of near copies, per ``tongue`` and ``size``.

    Copies share a fingerprint and are reduced to one before groups are looked for.
    """
    one = F.min(F.struct("code", *MEASURES)).alias("one")
    texts = materialize(measured.groupBy("tongue", "size", "code").agg(one), "fertility-texts")
    groups = connected_components(close_pairs(texts.select(F.col("code").alias("id"), "code").distinct()))
    grouped = texts.join(groups, texts["code"] == groups["node"], "left").withColumn("component", F.coalesce("component", "code"))
    return grouped.groupBy("tongue", "size", "component").agg(F.min("one").alias("one")).select("tongue", "size", *[f"one.{m}" for m in MEASURES])


def bands(measured: DataFrame, fence: float = FENCE) -> DataFrame:
    """Lowest and highest value of each measure that is usual in a ``tongue`` and ``size`` class.

    Quartiles are taken exactly, from counts of values rounded to hundredths. Each row of ``measured`` counts.
    """
    long = measured.select("tongue", "size", F.explode(F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.round(m, 2))])).alias("measure", "value"))
    counts = long.groupBy("tongue", "size", "measure", "value").agg(F.count("*").alias("docs"))
    quartiles = counts.groupBy("tongue", "size", "measure").agg(F.percentile("value", [0.25, 0.75], F.col("docs")).alias("q"))
    least = F.create_map(*[F.lit(x) for item in MEASURES.items() for x in item])
    margin = fence * F.greatest(F.col("q")[1] - F.col("q")[0], least[F.col("measure")])
    limits = F.struct((F.col("q")[0] - margin).alias("low"), (F.col("q")[1] + margin).alias("high"))
    return quartiles.groupBy("tongue", "size").agg(F.map_from_entries(F.collect_list(F.struct(F.col("measure"), limits))).alias("limits"))


def usual(limits: Column) -> Column:
    """Whether all measures of a row lie within ``limits``; a low share of byte tokens is never a fault."""
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.col(name) <= limits[name]["high"]
        if name != "byte_share":
            inside &= F.col(name) >= limits[name]["low"]
    return inside


def quality(documents: DataFrame, vocabulary: bytes, min_words: int = 20, max_repeated: int = 30, fence: float = FENCE) -> DataFrame:
    """Counts, fertility measures and verdict (``kept``) of every document.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated``
    percent of them in repeated passages. Such documents are not kept, nor set
    what is usual. The others are kept if each measure is within the band of
    their language and size; a size class spans a factor of four in tokens, and
    what most of its texts are like is what counts as usual there. Near copies count
    as one text, so that a much copied one does not narrow the band. A null text
    has no words. Repeated rows are judged alike, once each.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = materialize(measures(documents, vocabulary), "fertility").withColumns({
        "base_failed": failed,
        "size": F.floor(F.log2(F.greatest("n_tokens", F.lit(1))) / 2),
    })
    # Read back from a table, the bands are known to be few, and documents need not be shuffled to them.
    usual_bands = materialize(bands(distinct_texts(measured.where(~failed)), fence), "fertility-bands")
    judged = measured.join(usual_bands, ["tongue", "size"], "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual(F.col("limits")), F.lit(False))).drop("limits", "code")


def keep_good(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``documents`` without those that :func:`quality` rejects.

    Each row is judged by its own text, so rows without a ``doc_id``, or with the
    same one, are treated as any other.
    """
    judged_by = F.xxhash64(*[c for c in ("doc_id", "text", "lang") if c in documents.columns])
    kept = quality(documents.withColumn("doc_id", judged_by), vocabulary).where("kept").select(F.col("doc_id").alias("_judged"))
    return documents.join(kept, judged_by == kept["_judged"], "left_semi")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document in the folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality(documents, read_vocabulary()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "tongue", "n_tokens", *MEASURES,
    )
