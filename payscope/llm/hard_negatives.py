"""Hard negatives for contrastive training: other labels' vectors that an anchor nearly takes for its own.

Scores are inner products of scaled, rounded vectors, so they are whole numbers.
An anchor's positives set windows of scores in which its negatives must lie. Each
vector is stored with its angles to a few reference directions. An anchor's angle
to a vector lies between the difference and the sum of their angles to any such
direction; with the lengths this bounds the score. Vectors are bounded in small
groups of like angles, and only groups whose bounds overlap a window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.sizing import materialize

SCALE = 256
"""Factor of the components before they are rounded down."""

REFERENCES = 16
"""Vectors of the table whose directions serve as references."""

SLOTS, SLOT_ROWS = 16, 1 << 16
"""The table is searched in this many slots, or in more so that a slot has about so many rows at most."""

BLOCK_ANCHORS = 1 << 14
TILE = 256
"""Vectors that are bounded together."""

SLACK = 1e-6
"""Radians, and share of the largest score, by which bounds are widened against rounding."""

NO_LIMIT = 2**63 - 1
FOUND = "anchor_id long, window int, other_id long, score long"


def usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows that can be scored, one for each ``vec_id``, with whether it is an ``anchor``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        first.alias("first"), F.coalesce(F.bool_or(is_anchor), F.lit(False)).alias("anchor")
    ).select("id", "first.*", "anchor")


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def scaled(vectors: list[list[float]], width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.floor(SCALE * out)


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """``id``, ``label``, the packed whole-number ``vector`` and its packed ``angles`` to the references."""
    unit = references / np.maximum(lengths(references), 1)[:, None]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            vectors = scaled(batch["embedding"].to_pylist(), references.shape[1])
            angles = np.arccos(np.clip(vectors @ unit.T / np.maximum(lengths(vectors), 1)[:, None], -1, 1))
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (vectors, angles)]
            yield pa.record_batch([batch["id"], batch["label"], *packed], names=["id", "label", "vector", "angles"])

    return rows.mapInArrow(batches, "id long, label long, vector binary, angles binary")


def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, angles, ids and labels of a table made by :func:`with_angles`."""
    packed = [np.frombuffer(b"".join(table[c].to_pylist()), np.float64).reshape(len(table), -1) for c in ("vector", "angles")]
    return *packed, table["id"].to_numpy(), table["label"].to_numpy()


def score_bounds(anchor_angles: np.ndarray, anchor_lengths: np.ndarray, angles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector of a tile."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    nearest = np.maximum(anchor_angles - high, low - anchor_angles).max(axis=1)
    furthest = np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low).min(axis=1)
    top, bottom = np.cos(np.clip(nearest - SLACK, 0, np.pi)), np.cos(np.clip(furthest + SLACK, 0, np.pi))
    spare = 1 + SLACK * anchor_lengths * sizes.max()
    most = anchor_lengths * top * np.where(top > 0, sizes.max(), sizes.min()) + spare
    least = anchor_lengths * bottom * np.where(bottom > 0, sizes.min(), sizes.max()) - spare
    return least, most


def exact_scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Inner products as whole numbers; ``largest`` bounds them and every partial sum."""
    if largest < 2**53:
        kind = np.float32 if largest < 2**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return (whole[0] @ whole[1].T).astype(np.int64)  # fails rather than give a score that 64 bits can't hold


def best(found: np.ndarray, keep: int) -> np.ndarray:
    """Of rows (anchor, window, id, score) the ``keep`` best of each anchor and window: high scores, then small ids."""
    found = found[np.lexsort((found[:, 2], -found[:, 3], found[:, 1], found[:, 0]))]
    opens = np.ones(len(found), bool)
    opens[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    at = np.arange(len(found))
    return found[at - np.maximum.accumulate(np.where(opens, at, 0)) < keep]


def search_slot(rows: pa.Table, anchors: pa.Table, keep: int, same_label: bool) -> np.ndarray:
    """The ``keep`` best rows of one slot for every window of one block of anchors."""
    found = np.empty((0, 4), np.int64)
    if not len(rows) or not len(anchors):
        return found
    vectors, angles, ids, labels = columns(rows)
    own, own_angles, own_ids, own_labels = columns(anchors)
    windows = anchors["windows"].to_pylist()
    low = np.full((len(anchors), max(map(len, windows))), NO_LIMIT)
    high = -low
    for i, own_windows in enumerate(windows):
        for w, window in enumerate(own_windows):
            low[i, w], high[i, w] = window["low"], window["high"]
    sizes, own_sizes = lengths(vectors), lengths(own)
    nearest = angles.argmin(axis=1)
    order = np.lexsort((angles[np.arange(len(rows)), nearest], nearest))
    fresh = []
    for tile in (order[at : at + TILE] for at in range(0, len(order), TILE)):
        least, most = score_bounds(own_angles, own_sizes, angles[tile], sizes[tile])
        some = np.flatnonzero(((low <= most[:, None]) & (high >= least[:, None]) & (low <= high)).any(axis=1))
        if not len(some):
            continue
        scores = exact_scores(own[some], vectors[tile], own_sizes.max() * sizes[tile].max() * (1 + SLACK))
        fits = ((own_labels[some, None] == labels[tile]) == same_label) & (own_ids[some, None] != ids[tile])
        for w in range(low.shape[1]):
            i, j = np.nonzero(fits & (scores >= low[some, w, None]) & (scores <= high[some, w, None]))
            fresh.append(np.column_stack([some[i], np.full(len(i), w), ids[tile[j]], scores[i, j]]))
        if sum(map(len, fresh)) > len(found):
            found, fresh = best(np.concatenate([found, *fresh]), keep), []
            # Where a window has enough, only rows as good as its last can still count.
            last = found[keep - 1 :]
            full = last[(last[:, :2] == found[: len(last), :2]).all(axis=1)]
            low[full[:, 0], full[:, 1]] = full[:, 3]
    found = best(np.concatenate([found, *fresh]), keep)
    found[:, 0] = own_ids[found[:, 0]]
    return found


def search(rows: DataFrame, anchors: DataFrame, slots: range, blocks: int, keep: int, same_label: bool) -> DataFrame:
    """Best rows in some ``slots`` of the table for every window of the anchors, slot by slot and block by block."""

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search_slot(left, right, keep, same_label)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(found.T, types)], names=["anchor_id", "window", "other_id", "score"])

    series = lambda numbers: F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))
    table = rows.where(F.col("slot").between(slots[0], slots[-1])).withColumn("block", series(range(blocks)))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("slot", series(slots))
    return table.groupBy("slot", "block").cogroup(asked.groupBy("slot", "block")).applyInArrow(pair, FOUND)


def ranked(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def search_all(rows: DataFrame, anchors: DataFrame, slots: int, blocks: int, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows of the whole table for every window of the anchors.

    The first slots, about as many as the root of their number, show how good a
    row must be at least; the others then return little else than results.
    """
    first = max(1, round(slots**0.5))
    early = materialize(ranked(search(rows, anchors, range(first), blocks, keep, same_label), keep), "early")
    last = early.where(F.col("rank") == keep).groupBy(F.col("anchor_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("last")
    )
    raised = F.transform("windows", lambda w, i: F.struct(
        F.greatest(w["low"], F.element_at("last", i)).alias("low"), w["high"].alias("high")
    ))
    closer = anchors.join(last, "id", "left").withColumn("windows", raised).drop("last")
    return ranked(early.drop("rank").union(search(rows, closer, range(first, slots), blocks, keep, same_label)), keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels within the window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Positives are an anchor's
    best other rows of its label; negatives score from ``low`` to ``high`` percent
    of the positive. Ties go to the smaller id. Rows without id, label or vector,
    or with a missing or infinite component, take no part. Of rows with the same id
    the one with the smallest label, then vector, counts. Shorter vectors are
    filled up with zeros. Other columns are ignored.
    """
    plain = materialize(usable(vectors, is_anchor), "vectors")
    count, asked, width = plain.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("embedding"))).first()
    sample = plain.orderBy(F.xxhash64("id")).limit(REFERENCES).select("embedding").collect()
    references = scaled([r.embedding for r in sample] or [[]], width or 0)
    slots, blocks = max(SLOTS, -(-count // SLOT_ROWS)), max(1, -(-asked // BLOCK_ANCHORS))
    rows = materialize(with_angles(plain, references).withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int")), "angles")
    anchors = materialize(rows.drop("slot").join(plain.where("anchor").select("id"), "id", "left_semi"), "anchors")
    window = lambda least, most: F.struct(least.cast("long").alias("low"), most.cast("long").alias("high"))
    anywhere = anchors.withColumn("windows", F.array(window(F.lit(-NO_LIMIT), F.lit(NO_LIMIT))))
    near = materialize(search_all(rows, anywhere, slots, blocks, positives, same_label=True), "positives").select(
        "anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # No score is both at least a smaller and at most a larger share of a negative one.
    wide = "cast(positive_score as decimal(38, 0))"
    limits = window(F.expr(f"({low} * {wide} + 99) div 100"), F.expr(f"{high} * {wide} div 100"))
    wanted = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", limits.alias("limits")))).getField("limits").alias("windows")
    )
    found = search_all(rows, anchors.join(wanted, "id"), slots, blocks, negatives, same_label=False)
    return found.withColumn("place", F.col("window") + 1).join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
