"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
near copies. Two fingerprints that differ in at most 3 bits differ in at most
one bit of their upper or of their lower half. So every fingerprint is stored
under both halves, and looked up under each half and its one-bit variations:
an equality join that finds every such pair without comparing all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.operators.sizing import materialize

SEED = 42
MAX_BITS = 3
BLOCK = 1 << 16
"""Shingles whose bits are added up at a time, so that long texts need no more memory."""


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``; 0 if there are none."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; A-Z and a-z are alike.

    Words are parted by ASCII white space. A text of fewer words is one shingle;
    one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    return majority_bits(np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64))


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long, of every document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            codes = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "code": codes.view(np.int64)})

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(batches, "doc_id long, code long")


def close_pairs(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose codes differ in 1 to ``max_bits`` bits, by an index on both halves.

    ``codes`` has one row per distinct ``code`` and an ``id``. Of two halves that
    differ in one bit one has it clear, so looking up with single clear bits set
    finds each such pair once. ``max_bits`` may be 3 at most: beyond that two
    halves could both differ in two bits.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index on two halves finds differences of at most 3 bits")
    halves = codes.select("id", "code", F.posexplode(F.expr("array(shiftrightunsigned(code, 32), code & 4294967295L)")).alias("side", "half"))
    clear = F.expr("filter(transform(sequence(0, 31), i -> shiftleft(1L, i)), m -> (half & m) = 0)")
    probes = halves.select(
        F.col("id").alias("a"), F.col("code").alias("code_a"), "side", "half",
        F.explode(F.concat(F.array(F.lit(0).cast("long")), clear)).alias("flip"),
    ).select("a", "code_a", "side", (F.col("half") + F.col("flip")).alias("half"), "flip")
    found = probes.join(halves, ["side", "half"]).where(
        (F.bit_count(F.col("code_a").bitwiseXOR(F.col("code"))) <= max_bits)
        & ((F.col("flip") != 0) | (F.col("code_a") < F.col("code")))
    )
    return found.select("a", F.col("id").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's ``doc_id``, ``code`` and ``component_id``, the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; links of links count. Exact copies share a fingerprint and enter the
    search as one, however many there are. Null, empty and blank texts share
    fingerprint 0. Rows without a ``doc_id`` are left out.
    """
    marked = materialize(fingerprints(documents.where("doc_id is not null"), shingle), "fingerprints")
    codes = materialize(marked.groupBy("code").agg(F.min("doc_id").alias("id")), "codes")
    groups = connected_components(close_pairs(codes, max_bits))
    classes = codes.join(groups, codes["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(classes, "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one of each group of near copies, the one with the smallest ``doc_id``. Rows without an id all stay."""
    first = near_duplicates(documents, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    return documents.join(first, "doc_id", "left_semi").select(documents.columns).union(documents.where("doc_id is null"))


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document in the folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
