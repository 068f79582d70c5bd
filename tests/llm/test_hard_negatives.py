"""Mined negatives against scoring every pair of vectors."""

import math
import random

import numpy as np
import pytest
from payscope.llm import hard_negatives as mining
from payscope.llm.hard_negatives import hard_negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id long, label int, embedding array<float>, score string, id int"


def brute_force(rows, is_anchor):
    usable = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (_, v) in usable.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = set()
    for a in filter(is_anchor, usable):
        others = sorted((-score(a, b), b) for b in usable if b != a)
        same = [(-s, b) for s, b in others if usable[b][0] == usable[a][0]][:5]
        different = [(-s, b) for s, b in others if usable[b][0] != usable[a][0]]
        for p, positive in same:
            fits = [(s, b) for s, b in different if 30 * p <= 100 * s <= 90 * p][:10]
            out |= {(a, positive, rank, b, p, s) for rank, (s, b) in enumerate(fits, 1)}
    return out


def vectors(rng, count, clusters=6, width=12):
    """Made-up vectors around a few centres, some repeated, with labels that cut across the centres."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(clusters)]
    for i in range(count):
        centre = centres[rng.randrange(clusters)]
        spread = rng.choice((0, 0.1, 0.6))
        yield i, rng.randrange(4), [float(np.float32(x + rng.gauss(0, spread))) for x in centre], "x", 1


@pytest.mark.parametrize("slots", [4, 16])
def test_all_negatives_of_all_anchors(spark, monkeypatch, slots):
    monkeypatch.setattr(mining, "SLOTS", slots)
    monkeypatch.setattr(mining, "TILE", 16)
    rng = random.Random(slots)
    rows = list(vectors(rng, 700))
    odd = [
        (None, 1, rows[0][2]), (2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [1.0, None]), (2030, 1, [math.nan] * 12),
        (2040, 1, [math.inf] * 12), (2050, 1, []), (2060, 2, [0.0] * 12), (2070, 3, [1.5, 2.5]), (2080, 1, [3e5] * 12), (2090, 1, [2e6] * 12),
    ]
    rows += [(*r, "y", 2) for r in odd] + rows[:20] + [(10, 0, rows[5][2], "z", 3)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(6), F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 1000
    assert {tuple(r) for r in got} == want


def test_tiles_far_from_every_window_are_not_scored(monkeypatch):
    rng = np.random.default_rng(2)
    centres = np.eye(8)
    vectors = np.floor(256 * (centres[np.repeat(np.arange(8), 64)] + rng.normal(0, 0.01, (512, 8))))
    angles = np.arccos(np.clip(vectors @ centres / np.linalg.norm(vectors, axis=1)[:, None], -1, 1))
    import pyarrow as pa
    table = pa.table({
        "id": np.arange(512), "label": np.arange(512) % 2, "vector": [v.tobytes() for v in vectors], "angles": [a.tobytes() for a in angles],
    })
    anchor = table.slice(0, 1).append_column("windows", pa.array([[{"low": 40_000, "high": 80_000}]]))
    monkeypatch.setattr(mining, "TILE", 64)
    scored = []
    exact = mining.exact_scores
    monkeypatch.setattr(mining, "exact_scores", lambda a, b, most: scored.append(len(b)) or exact(a, b, most))
    assert len(mining.search_slot(table, anchor, 10, same_label=True)) == 10
    assert sum(scored) == 64


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
