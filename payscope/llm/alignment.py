"""Alignment of two tokenizers over the same texts.

Both cut a text's bytes into tokens. Sorted by where they start, all tokens of
both form groups: a new group begins where a token starts at or after the
furthest end seen so far, that is, where both tokenizers cut. Within a group
every two tokens of different tokenizers that overlap are found in the same pass.
How often tokens end together over a whole corpus says which ids stand for one
another, as is needed to move embeddings or output distributions between models.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.tokenizer import encode, encoding, read_vocabulary
from payscope.operators.sizing import materialize

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
"""Files of the default tokenizers, in the folder that TOKENIZER_DIR names."""

SPACE_MARK = "▁"
"""How pieces write a space."""

BATCH_BYTES = 1 << 20
"""Bytes of text aligned before results are handed on, about; a longer text is handled alone."""

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups string, pairs array<long>, times array<long>"


@lru_cache(maxsize=2)
def piece_processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The processor of a piece model and the bytes of each id; built once in each Python process."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def content(i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    return pieces, [content(i) for i in range(pieces.get_piece_size())]


@lru_cache(maxsize=2)
def id_texts(ids: int, first_after: str) -> np.ndarray:
    """Every id in decimal, once before a comma and once before ``first_after``."""
    return np.array([f"{i}{mark}" for mark in (",", first_after) for i in range(ids)], object)


@lru_cache(maxsize=2)
def byte_lengths(vocabulary: bytes) -> np.ndarray:
    """Bytes of each id of a byte-level vocabulary."""
    encoder = encoding(vocabulary)
    return np.array([len(encoder.decode_single_token_bytes(i)) for i in range(encoder.max_token_value + 1)])


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of each A and of each B token, and the positions of all overlapping A-B pairs, in order.

    Each tokenizer's tokens follow one another without gaps, from 0 to the same end.
    """
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    is_b = np.arange(len(ends)) >= len(ends_a)
    order = np.lexsort((is_b, starts))
    starts, furthest, is_b = starts[order], np.maximum.accumulate(ends[order]), is_b[order]
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[1:] >= furthest[:-1]]))
    # After the last token that starts at a place, the latest A and the latest B token overlap.
    seen_b = np.cumsum(is_b)
    last = np.flatnonzero(np.concatenate([starts[1:] != starts[:-1], [True]]))
    return group[: len(ends_a)], group[len(ends_a) :], last - seen_b[last], seen_b[last] - 1


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, size_a: int, size_b: int) -> str:
    """Groups as text: ids of A, a bar, ids of B; groups are parted by semicolons."""
    counts = np.bincount(group_a), np.bincount(group_b)
    upto = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
    parts = np.empty(len(a) + len(b), object)
    ends_group = [np.concatenate([g[1:] != g[:-1], [True]]) for g in (group_a, group_b)]
    parts[np.arange(len(a)) + upto[1][group_a]] = id_texts(size_a, "|")[a + size_a * ends_group[0]]
    parts[np.arange(len(b)) + upto[0][group_b + 1]] = id_texts(size_b, ";")[b + size_b * ends_group[1]]
    return "".join(parts.tolist())[:-1]


def align(documents: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Alignment of every text, a space put before it: the columns of ``ALIGNED``.

    A is the byte-level tokenizer of ``vocabulary``, B the piece tokenizer of
    ``model``. Control strings in texts are ordinary text. ``pairs`` are the
    distinct pairs of ids that end together (A id times B's number of ids, plus B
    id), ``times`` says how often each does. Null and empty texts, and those that
    a tokenizer doesn't give back byte by byte, have no tokens. ``row`` tells rows
    apart that share a ``doc_id``.
    """

    def one(text: str, a: np.ndarray, b: np.ndarray) -> tuple | None:
        raw, size_b = f" {text}".encode(), len(piece_processor(model)[1])
        lengths_a, content_b = byte_lengths(vocabulary), piece_processor(model)[1]
        pieces = [content_b[i] for i in b]
        if b"".join(pieces) != raw or encoding(vocabulary).decode_bytes(a.tolist()) != raw:
            return None
        ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        b = np.array(b)
        group_a, group_b, over_a, over_b = coalesce(ends_a, ends_b)
        together = ends_a[over_a] == ends_b[over_b]
        pairs, times = np.unique(a[over_a[together]].astype(np.int64) * size_b + b[over_b[together]], return_counts=True)
        groups = written_groups(a, b, group_a, group_b, len(lengths_a), size_b)
        return len(a), len(b), int(group_a[-1]) + 1, len(over_a), groups, pairs, times

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = [column.split()[0] for column in ALIGNED.split(", ")]

        def finished(out: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for batch in rows:
            out, held = [], 0
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                text = text.as_py()
                found = text and one(text, encode(encoding(vocabulary), f" {text}"), piece_processor(model)[0].encode(text))
                out.append((row.as_py(), doc.as_py(), *(found or (0, 0, 0, 0, "", [], []))))
                held += len(text or "")
                if held > BATCH_BYTES:
                    yield finished(out)
                    out, held = [], 0
            if out:
                yield finished(out)

    slim = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return slim.mapInArrow(batches, ALIGNED)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, its ``links`` in the corpus, and whether that is the ``best`` of its B id.

    Of two tokens that end together the shorter is an ending of the longer. So
    there are at most as many pairs as both vocabularies have bytes, whatever the
    corpus, and the table can be broadcast.
    """
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("x.*")
    counts = materialize(each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links")), "pair-counts")
    most = counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("links").alias("most"))
    return counts.join(most, F.col("pair") % size_b == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def scored(documents: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Alignment figures of every document, with how usual its pairs are in the whole corpus.

    ``n_links`` counts places where an A and a B token end together, ``n_best``
    those whose pair is the most frequent of its B id (ties included), and
    ``count_sum`` adds up the pairs' frequencies. ``groups_sha256`` is a digest of
    the written groups, empty without tokens.
    """
    aligned = materialize(
        align(documents, vocabulary, model)
        .withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups"), "alignment",
    )
    counts = pair_counts(aligned, len(piece_processor(model)[1]))
    each = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.*")
    sums = each.join(F.broadcast(counts), F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"),
    )
    figure = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", figure("n_links"), figure("n_best"), figure("count_sum"), "groups_sha256", "n_overlaps"
    )


def alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the folder's documents between the two default tokenizers."""
    file = lambda name: read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    return scored(spark.read.parquet(f"{data_dir}/documents.parquet"), file(BYTE_VOCABULARY), file(PIECE_MODEL))
