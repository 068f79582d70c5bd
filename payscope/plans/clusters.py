"""Natural groups of customers by their three ranks, next to the segments that rules make.

Each segment starts as a cluster. In every round a customer moves to the cluster
whose mean is nearest, until hardly anyone would move. Where clusters end up
unlike their segments, the rules part customers who are alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payscope.operators.scoring import RANK_COLUMNS
from payscope.operators.sizing import materialize
from payscope.plans.segment_table import segment_table

MAX_MOVED = 0.001
"""Share of the customers that one more round may still move."""

def nearest(centres: Sequence[Row]) -> Column:
    """The cluster with the nearest centre; the row's own ``cluster`` if that is as near.

    The centres are one constant, so that Spark compiles the same code for every round.
    """
    known = F.array(*[F.struct(F.lit(c["cluster"]).alias("label"), *[F.lit(c[r]).alias(r) for r in RANK_COLUMNS]) for c in centres])

    def place(centre: Column) -> Column:
        distance = sum(((F.col(r) - centre[r]) * (F.col(r) - centre[r]) for r in RANK_COLUMNS), F.lit(0.0))
        return F.struct(distance.alias("distance"), (centre["label"] != F.col("cluster")).alias("other"), centre["label"].alias("label"))

    return F.array_min(F.transform(known, place))["label"]


def rank_clusters(segments: DataFrame, max_moved: float = MAX_MOVED) -> DataFrame:
    """``customer_id``, ``segment`` and ``cluster``, the segment that the customer's final cluster started as.

    Only the clusters' means and sizes reach the driver. A cluster that loses all
    its customers has no mean and disappears.
    """
    means = [F.avg(r).alias(r) for r in RANK_COLUMNS]
    now = segments.select("customer_id", "segment", *RANK_COLUMNS, F.col("segment").alias("cluster"))
    centres = now.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *means).collect()
    customers = sum(c["size"] for c in centres)
    while customers:
        after = materialize(now.withColumn("before", F.col("cluster")).withColumn("cluster", nearest(centres)), "clusters")
        centres = after.groupBy("cluster").agg(F.count_if(F.col("before") != F.col("cluster")).alias("moved"), *means).collect()
        if sum(c["moved"] for c in centres) <= max_moved * customers:
            break
        now = after.drop("before")
    return now.select("customer_id", "segment", "cluster")


def rfm_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all scored customers next to their segments."""
    return rank_clusters(segment_table(spark, data_dir))
