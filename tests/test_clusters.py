"""Rank clusters against moving every customer by hand."""

import random

from payscope.plans.clusters import rank_clusters

SCHEMA = "customer_id long, segment string, r_rank double, f_rank double, m_rank double"


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def means(points, cluster):
    of = {}
    for point, label in zip(points, cluster):
        of.setdefault(label, []).append(point)
    return {label: [sum(x) / len(own) for x in zip(*own)] for label, own in of.items()}


def by_hand(points, cluster, max_moved):
    while True:
        centres = means(points, cluster)
        after = [min(centres, key=lambda c: (distance(p, centres[c]), c != own, c)) for p, own in zip(points, cluster)]
        if sum(a != b for a, b in zip(after, cluster)) <= max_moved * len(points):
            return cluster
        cluster = after


def test_clusters_move_until_few_customers_would(spark):
    rng = random.Random(3)
    middles = [[rng.random() for _ in range(3)] for _ in range(4)]
    points = [tuple(x + rng.gauss(0, 0.08) for x in rng.choice(middles)) for _ in range(400)]
    segments = [f"s{int(p[0] * 3) % 5}" for p in points]
    rows = [(i, s, *p) for i, (s, p) in enumerate(zip(segments, points))]
    got = {r.customer_id: (r.segment, r.cluster) for r in rank_clusters(spark.createDataFrame(rows, SCHEMA), 0.005).collect()}
    want = by_hand(points, segments, 0.005)
    assert want != segments
    assert got == {i: (s, c) for i, (s, c) in enumerate(zip(segments, want))}
    spread = lambda cluster: sum(distance(p, means(points, cluster)[c]) for p, c in zip(points, cluster))
    assert spread(want) <= spread(segments)


def test_customers_equally_near_stay_and_an_empty_table_stays_empty(spark):
    rows = [(1, "a", 0.0, 0.0, 0.0), (2, "b", 0.0, 0.0, 0.0), (3, "b", 0.0, 0.0, 0.0)]
    got = rank_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.customer_id: r.cluster for r in got} == {1: "a", 2: "b", 3: "b"}
    assert rank_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
