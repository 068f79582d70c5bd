"""Packing of documents into training sequences of several permitted lengths.

A document's length is counted in ids. One longer than the longest sequence is
cut into full sequences and a rest; rests and short documents are packed by best
fit, longest first. A piece goes into the open sequence that it fills best. If
none has room, one is opened at the permitted length that the pieces still to come
would leave least padding in, and at the end every sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
"""Permitted sequence lengths, in ids."""

SHARD_DOCS = 20_000
"""Documents packed together by one task, about."""

PLACED = "doc_id long, piece long, start long, length long, sequence string, offset long, capacity long"


def padding(room: int, values: list[int], counts: list[int]) -> int:
    """What stays empty of ``room`` if the longest pieces that fit go there, one after the other.

    ``values`` are the distinct lengths in rising order, with ``counts`` pieces each
    still to be placed.
    """
    at = len(values)
    while room and (at := min(at, bisect_right(values, room)) - 1) >= 0 and values[at]:
        room -= values[at] * min(room // values[at], counts[at])
    return room


def capacity_to_open(length: int, capacities: tuple[int, ...], values: list[int], counts: list[int]) -> int:
    """The capacity to open for a piece of ``length`` when the given others are still to be placed.

    The cost of a capacity is the share of it that they would leave empty; of
    equally good ones the largest leaves most choice.
    """
    fitting = capacities[bisect_left(capacities, length) :]
    return min(fitting, key=lambda c: (padding(c - length, values, counts) / c, -c))


def best_fit(lengths: Iterable[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """Bin number and offset of each length, and the capacity of each bin.

    ``lengths`` come longest first and none is above the largest capacity. Open
    bins are kept in order of their room, so the tightest fit is one search away.
    """
    lengths = list(lengths)
    values, counts = map(list, zip(*sorted(Counter(lengths).items()))) if lengths else ([], [])
    rooms: list[tuple[int, int]] = []  # free ids and number of each bin that has any
    used: list[int] = []
    bins, offsets = [], []
    for length in lengths:
        if length < values[-1]:
            values.pop(), counts.pop()
        counts[-1] -= 1
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity_to_open(length, capacities, values, counts), len(used)
            used.append(0)
        bins.append(number)
        offsets.append(used[number])
        used[number] += length
        if room > length:
            insort(rooms, (room - length, number))
    return bins, offsets, [capacities[bisect_left(capacities, u)] for u in used]


def pack(documents: DataFrame, length: Column, capacities: tuple[int, ...] = CAPACITIES, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    ``piece`` numbers a document's pieces, which take its ids from ``start``
    for ``length``; they lie in ``sequence`` from ``offset``; ``capacity`` is that
    sequence's length. No id is dropped or repeated. Documents are dealt to
    shards of about ``shard_docs`` by their id, and a shard is packed by one
    task from ids and lengths alone, so the padding lost where shards end stays
    below one sequence in thousands. Documents of null or no length are one empty
    piece in a sequence; rows without ``doc_id`` are packed like any other, and
    repeated rows once each.
    """
    sizes = tuple(sorted(set(capacities)))
    if not sizes or sizes[0] < 1:
        raise ValueError("capacities must be positive")
    longest = sizes[-1]
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("ids"))
    shards = max(1, -(-documents.count() // shard_docs))
    dealt = slim.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.rand(1))), F.lit(shards)))

    def place(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["doc_id", "ids"], ignore_index=True)
        pieces = np.maximum(1, -(-docs.ids.to_numpy() // longest))
        row = np.repeat(np.arange(len(docs)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        out = pd.DataFrame({"doc_id": docs.doc_id.astype("Int64").to_numpy()[row] if docs.doc_id.isna().any() else docs.doc_id.to_numpy()[row], "piece": piece, "start": piece * longest})
        out["length"] = np.minimum(longest, docs.ids.to_numpy()[row] - out.start)
        out = out.iloc[np.argsort(-out.length.to_numpy(), kind="stable")]
        bins, offsets, capacity = best_fit(out.length.tolist(), sizes)
        name = f"{docs.shard[0]}-"
        return out.assign(sequence=[name + str(b) for b in bins], offset=offsets, capacity=np.array(capacity)[bins])

    return dealt.groupBy("shard").applyInPandas(place, PLACED)


def byte_ids(text: Column) -> Column:
    """Length of a text for a byte-level model: one id per UTF-8 byte and one that ends the document."""
    return F.octet_length(F.coalesce(text, F.lit(""))) + 1


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of a byte-level model from all documents of the folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(documents, byte_ids(F.col("text")))
