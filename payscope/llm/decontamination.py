"""Documents that hold passages of a benchmark.

Every passage as long as a benchmark item is a candidate. Its word shingles are
reduced to a SimHash fingerprint, an index of fingerprint blocks finds the items
within a bit radius, and the weighted similarity of the shingles decides.
Passages without a single shingle of an item have similarity zero and are passed
over before they are fingerprinted, which is nearly all of a corpus.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
"""Bits in which a passage and an item may differ to be compared."""

PART_BYTES = 8_000_000
"""Benchmark text searched for in one pass over the documents, about. Prepared, it takes some 60 times its size in each task."""

PUNCTUATION = string.punctuation.encode()
BLOCK = 4096
"""Passages fingerprinted at a time."""

FOUND = "doc_id long, item_id long, similarity double, passage string"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(None, PUNCTUATION).split()


def mixed(numbers: np.ndarray, width: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` numbers, or of those at ``starts``."""
    if starts is None:
        starts = np.arange(max(0, len(numbers) - width + 1))
    out = np.zeros(len(starts), np.uint64)
    for i in range(width):
        out = (out ^ numbers[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9) ^ out >> np.uint64(32)


def window_codes(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash fingerprints of every ``width`` consecutive shingle hashes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1).view(">u8").ravel().astype(np.uint64)


class Items:
    """Benchmark items prepared for the search; small enough to go with each task.

    Words get numbers, and words of no item get 0, so that a document's words
    are looked up once and all later steps work on numbers. Before passages are
    fingerprinted, the zeros give way to a number per word: else a run of such
    words would be one shingle many times over and outweigh the others.
    """

    def __init__(self, ids: list, texts: list[str | None], shingle: int, radius: int):
        self.vocabulary: dict[bytes, int] = {}
        self.blocks = np.array_split(np.arange(64, dtype=np.uint64), radius + 1)
        self.radius = radius
        self.ids, self.bags, self.codes = [], [], []
        self.widths: dict[int, set[int]] = defaultdict(set)  # shingle width: items' numbers of shingles
        self.tables: dict[tuple, list[int]] = defaultdict(list)
        known = defaultdict(lambda: defaultdict(set))
        for item, text in zip(ids, texts):
            words = words_of(text)
            if not words:
                continue
            width = min(shingle, len(words))
            hashes = mixed(self.numbers(words, grow=True), width)
            code = window_codes(hashes, len(hashes))[0]
            shape = (width, len(hashes))
            for key in self.keys(code):
                self.tables[(shape, *key)].append(len(self.ids))
            for h in hashes.tolist():
                known[width][h].add(len(hashes))
            self.ids.append(item)
            self.bags.append(Counter(hashes.tolist()))
            self.codes.append(int(code))
        self.known = {w: np.array(sorted(hashes), np.uint64) for w, hashes in known.items()}
        self.sizes = {w: [hashes[h] for h in sorted(hashes)] for w, hashes in known.items()}

    def numbers(self, words: list[bytes], grow: bool = False) -> np.ndarray:
        """The words' numbers; with ``grow``, new words get the next ones."""
        if grow:
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))

    @staticmethod
    def told_apart(words: list[bytes], numbers: np.ndarray) -> np.ndarray:
        """``numbers`` with a hash of the word, above all items' numbers, in place of each 0."""
        out = numbers.copy()
        unknown = np.flatnonzero(numbers == 0)
        out[unknown] = np.fromiter((xxhash.xxh64_intdigest(words[i]) | 1 << 63 for i in unknown.tolist()), np.uint64, len(unknown))
        return out

    def keys(self, code: int) -> Iterator[tuple[int, int]]:
        """A fingerprint's blocks. Two that differ in ``radius`` bits at most share one of ``radius + 1``."""
        for number, bits in enumerate(self.blocks):
            yield number, int(code) >> int(bits[0]) & (1 << len(bits)) - 1

    def search(self, text: str | None, least: float) -> list[tuple[int, float, str]]:
        """Item, similarity and passage of the best match of each item in a text."""
        words = words_of(text)
        numbers = self.numbers(words)
        known_words = numbers > 0
        distinct = None
        best: dict[int, tuple[float, int, int]] = {}
        for width, known in self.known.items():
            count = len(words) - width + 1
            if count < 1:
                continue
            whole = known_words[:count].copy()
            for i in range(1, width):
                whole &= known_words[i : i + count]
            starts = np.flatnonzero(whole)
            hashes = mixed(numbers, width, starts)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            spots = defaultdict(list)
            for i in np.flatnonzero(known[at] == hashes).tolist():
                for size in self.sizes[width][at[i]]:
                    spots[size].append(starts[i])
            if spots:
                distinct = self.told_apart(words, numbers) if distinct is None else distinct
                hashes = mixed(distinct, width)
            for size, near in spots.items():
                for start, code in self.passages(hashes, size, np.array(near)):
                    self.compare(hashes, (width, size), start, code, least, best)
        return [
            (self.ids[i], similarity, b" ".join(words[start : start + length]).decode())
            for i, (similarity, start, length) in sorted(best.items())
        ]

    @staticmethod
    def passages(hashes: np.ndarray, size: int, near: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start and fingerprint of every passage of ``size`` shingles that holds one of ``near``."""
        last = len(hashes) - size
        if last < 0:
            starts = np.zeros(1, np.int64)
            size = len(hashes)
        else:
            edges = np.zeros(last + 2, np.int64)
            np.add.at(edges, np.clip(near - size + 1, 0, last + 1), 1)
            np.add.at(edges, np.clip(near + 1, 0, last + 1), -1)
            starts = np.flatnonzero(np.cumsum(edges[:-1]))
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            for first in range(int(run[0]), int(run[-1]) + 1, BLOCK):
                end = min(first + BLOCK, int(run[-1]) + 1)
                codes = window_codes(hashes[first : end + size - 1], size)
                yield from zip(range(first, end), codes.tolist())

    def compare(self, hashes: np.ndarray, shape: tuple[int, int], start: int, code: int, least: float, best: dict) -> None:
        """Keep in ``best`` what the items that share a block with a passage's fingerprint come to."""
        near = {i for key in self.keys(code) for i in self.tables.get((shape, *key), ())}
        near = [i for i in near if (self.codes[i] ^ code).bit_count() <= self.radius]
        if not near:
            return
        bag = Counter(hashes[start : start + shape[1]].tolist())
        for i in near:
            shared = sum(min(n, bag[h]) for h, n in self.bags[i].items())
            similarity = shared / (bag.total() + shape[1] - shared)
            if similarity >= least and similarity > best.get(i, (0.0,))[0]:
                best[i] = (similarity, start, shape[1] + shape[0] - 1)


def parts_of(benchmark: DataFrame, part_bytes: int) -> Iterator[pd.DataFrame]:
    """The items in parts of about ``part_bytes`` of text, so that no part outgrows a task."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY,
    radius: int = RADIUS, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``passage`` where a document holds an item.

    Similarity is the weighted Jaccard measure of the word shingles of the item
    and of a passage of the same length, each shingle weighing as often as it
    occurs; the best passage counts. Items shorter than a shingle must occur
    word for word, and items without words never match. The benchmark is searched
    for in parts of bounded size, one pass over the documents each. Repeated rows
    of either table give repeated matches.
    """
    found = documents.sparkSession.createDataFrame([], FOUND)
    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for part in parts_of(benchmark, part_bytes):
        items = Items([None if pd.isna(i) else int(i) for i in part.item_id], part.text.tolist(), shingle, radius)

        def batches(rows: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                out = [
                    (doc.as_py(), *match) for doc, text in zip(batch["doc_id"], batch["text"])
                    for match in items.search(text.as_py(), similarity)
                ]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.string())
                yield pa.record_batch([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=names)

        names = [c.split()[0] for c in FOUND.split(", ")]
        found = found.union(slim.mapInArrow(batches, FOUND))
    return found


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; rows without ``doc_id`` stay."""
    return documents.join(benchmark_matches(documents, benchmark).select("doc_id"), "doc_id", "left_anti").select(documents.columns)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the folder's documents."""
    read = spark.read.parquet
    return benchmark_matches(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
