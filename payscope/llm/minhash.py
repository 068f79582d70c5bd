"""Near-duplicate documents by MinHash, checked on their full shingle sets.

The least values of many universal hash functions over a document's word
shingles agree, for two documents, about as often as their sets overlap. Bands
of a few such minima bring similar documents into common buckets. In a bucket,
documents whose minima agree too rarely are set aside, and the others' full sets
are compared, so every reported link is exact. Links then grow into groups.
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

SHINGLE = 5
PERCENT = 85
"""Documents are linked if this share of their joint shingles, at least, is common to both."""

BANDS, ROWS = 20, 5
"""Minima per band and bands: two documents just similar enough meet in no bucket once in 100,000 times."""

DOUBT = 5
"""Standard deviations by which an estimate from the minima may fall short of the needed similarity."""

BLOCK_DOCS, BLOCK_SHINGLES = 128, 1 << 20
"""Documents and shingles in one part of a bucket, about; larger buckets are compared part by part."""

CHUNK = 1 << 12


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    return np.fromiter((xxhash.xxh64_intdigest(str(i), seed) | 1 for i in range(count)), np.uint64, count)


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes; A-Z and a-z are alike.

    Words are parted by ASCII white space. A text of fewer words is one shingle;
    one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for at, factor in enumerate(odd_numbers(size, seed=size)):
        total += hashes[at : at + len(total)] * factor
    return np.unique(total)


def minima(shingles: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """The least value of each of ``count`` universal hash functions (multiply, add, shift)."""
    factors, terms = odd_numbers(count, seed=1), odd_numbers(count, seed=2)
    least = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), CHUNK):
        least = np.minimum(least, (shingles[at : at + CHUNK, None] * factors + terms).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the shingle set) and the ``bands`` of every document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), size)
                least = minima(shingles).reshape(BANDS, ROWS)
                keys = [xxhash.xxh64_intdigest(band.tobytes(), at) - 2**63 for at, band in enumerate(least)]
                out.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys) if len(shingles) else (0, None, None))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 3, (pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", "n_shingles", "set_id", "bands"])

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(batches, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def full_sets(documents: DataFrame, size: int) -> DataFrame:
    """``set_id``, ``shingles`` and ``least`` (the minima), both packed, once for every distinct set."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sets = [shingle_set(text.as_py(), size) for text in batch["text"]]
            packed = [s.tobytes() for s in sets]
            columns = [[xxhash.xxh3_128_digest(p) for p in packed], packed, [minima(s).tobytes() for s in sets]]
            yield pa.record_batch([pa.array(c, pa.binary()) for c in columns], names=["set_id", "shingles", "least"])

    found = documents.select(F.col("text").cast("string")).mapInArrow(batches, "set_id binary, shingles binary, least binary")
    return found.groupBy("set_id").agg(F.first("shingles").alias("shingles"), F.first("least").alias("least"))


def buckets(bands: DataFrame) -> DataFrame:
    """``band`` and ``parts`` of the buckets to search: those of several sets, one of each list of members."""
    mark = F.xxhash64("set_id")
    several = bands.groupBy("band").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("weight"), F.bit_xor(mark).alias("marks"), F.min("set_id").alias("first")
    ).where("docs > 1")
    parts = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("weight") / BLOCK_SHINGLES)).cast("int")
    return several.groupBy("docs", "weight", "marks", "first").agg(F.min("band").alias("band")).select("band", parts.alias("parts"))


def in_blocks(bands: DataFrame, chosen: DataFrame) -> DataFrame:
    """Members of the chosen buckets by ``band``, ``low`` and ``high``: any two of a bucket share a block.

    A bucket of several parts has a block for each two of them.
    """
    part = F.pmod(F.xxhash64("set_id"), "parts").cast("int")
    members = bands.join(chosen, "band").select("band", "set_id", "id", "parts", part.alias("part"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    )
    return members.withColumn("other", F.explode(others)).select(
        "band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "set_id", "id"
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, code = owner[shared[code]], (np.cumsum(shared) - 1)[code[shared[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), CHUNK):
        here = slice(*np.searchsorted(code, (first, first + CHUNK)))
        has = np.zeros((len(sets), CHUNK), np.float32)
        has[owner[here], code[here] - first] = 1
        counts += has @ has.T
    return counts.astype(np.int64) + np.diag([len(s) for s in sets]) * (1 - np.eye(len(sets), dtype=np.int64))


def similar(sets: list[np.ndarray], least: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets are linked: first by their minima, then by the sets themselves."""
    need = percent / 100 - DOUBT * (percent / 100 * (1 - percent / 100) / least.shape[1]) ** 0.5
    likely = np.stack([(least == own).mean(axis=1) >= need for own in least])
    np.fill_diagonal(likely, False)
    linked = np.zeros_like(likely)
    left = np.flatnonzero(likely.any(axis=1))
    if len(left):
        sizes = np.array([len(sets[i]) for i in left])
        common = common_counts([sets[i] for i in left])
        linked[np.ix_(left, left)] = 100 * common >= percent * (sizes[:, None] + sizes - common)
    return linked & likely


def joined(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest id that it reaches."""
    now = ids
    while True:
        reached = np.minimum(now, np.where(linked, now, np.iinfo(np.int64).max).min(axis=1))
        if (reached == now).all():
            return now
        now = reached


def links(blocks: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``, joined by links within one block: each member with the smallest it reaches there."""

    def search(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        least = np.stack([np.frombuffer(s, np.uint32) for s in block["least"].to_pylist()])
        reached = joined(similar(sets, least, percent), ids)
        moved = reached != ids
        return pa.table({"a": ids[moved], "b": reached[moved]})

    return blocks.groupBy("band", "low", "high").applyInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links reach; the document
    with that id is the one ``kept``. Equal sets enter the search as one, however
    many documents have them. Texts without words have no shingles and are linked
    with nothing. Rows that share a ``doc_id`` belong together. Rows without one
    are linked with nothing, have no ``component_id`` and are kept.
    """
    marked = materialize(sketches(documents, shingle), "sketches")
    sets = materialize(
        marked.where("doc_id is not null and set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("bands").alias("bands")), "sets",
    )
    bands = materialize(sets.select("set_id", "id", "n_shingles", F.explode("bands").alias("band")), "bands")
    blocks = materialize(in_blocks(bands, materialize(buckets(bands), "buckets")), "blocks")
    searched = documents.join(blocks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    found = links(blocks.join(materialize(full_sets(searched, shingle), "full-sets"), "set_id"), percent)
    groups = connected_components(found)
    classes = sets.join(groups, sets["id"] == groups["node"], "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return marked.join(materialize(classes, "classes"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def minhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document in the folder, by whole texts."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
