import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payscope.operators.ranking import better_counts
from payscope.operators.scoring import SEGMENT_RULES, UNKNOWN_SEGMENT, segment_of


def _values(seed, n, distinct, null_share):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        v = None if rng.random() < null_share else rng.randint(-distinct, distinct)
        out.append((i, v))
    return out


@pytest.mark.parametrize("ascending", [True, False])
@pytest.mark.parametrize("distinct", [3, 50, 5000])
def test_better_counts_equal_percent_rank(spark, ascending, distinct):
    df = spark.createDataFrame(_values(distinct, 3000, distinct, 0.05), "id long, v long").repartition(7)
    got = better_counts(df, {"b": ("v", ascending)})
    order = F.col("v").asc_nulls_first() if ascending else F.col("v").desc_nulls_last()
    want = df.withColumn("r", F.rank().over(Window.orderBy(order)) - 1)
    diff = got.join(want, "id").where(F.col("b") != F.col("r")).count()
    assert got.count() == 3000
    assert diff == 0


@pytest.mark.parametrize("ascending", [True, False])
def test_grouped_better_counts_equal_partitioned_rank(spark, ascending):
    # Groups of very different sizes, one of them a single row, with NULL values and a NULL-free group.
    rows = [(i, v, i % 3 if i < 2990 else 3) for i, v in _values(11, 3000, 40, 0.05)]
    rows.append((3000, None, 4))
    rows += [(3001 + i, i % 5, 5) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, v long, g long").repartition(5)
    got = better_counts(df.withColumn("extra", F.lit(1)), {"b": ("v", ascending)}, by=["g"])
    order = F.col("v").asc_nulls_first() if ascending else F.col("v").desc_nulls_last()
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(order)) - 1)
    assert got.columns == ["id", "v", "g", "extra", "b"]
    assert got.count() == len(rows)
    assert got.join(want, "id").where(F.col("b") != F.col("r")).count() == 0


def test_better_counts_single_row(spark):
    df = spark.createDataFrame([(1, 5)], "id long, v long")
    assert better_counts(df, {"b": ("v", True)}).first().b == 0


def test_extreme_values_and_several_columns_at_once(spark):
    least, most = -(2**63), 2**63 - 1
    df = spark.createDataFrame([(1, least, 5), (2, most, 5), (3, 0, None), (4, None, 7)], "id long, v long, w int")
    got = better_counts(df, {"low": ("v", True), "high": ("v", False), "w_high": ("w", False)}).collect()
    assert {r.id: (r.low, r.high, r.w_high) for r in got} == {1: (1, 2, 1), 2: (3, 0, 1), 3: (2, 1, 3), 4: (0, 3, 0)}


def test_segment_rules_cover_all_scores_in_order(spark):
    scores = [f"{r}{f}{m}" for r in "1234" for f in "1234" for m in "1234"]
    df = spark.createDataFrame([(s,) for s in scores], "rfm_score string")
    counts = {r.segment: r["count"] for r in df.select(segment_of("rfm_score").alias("segment")).groupBy("segment").count().collect()}
    expected = [1, 16, 8, 4, 3, 4, 8, 8, 12]
    assert [counts.get(label, 0) for _, label in SEGMENT_RULES] == expected
    assert counts.get(UNKNOWN_SEGMENT, 0) == 0
    labels = {r.rfm_score: r.s for r in df.select("rfm_score", segment_of("rfm_score").alias("s")).collect()}
    assert labels["111"] == "Best Customers"
    assert labels["211"] == "Almost Lost"
    assert labels["121"] == "Big Spenders"
