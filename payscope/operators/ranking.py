"""Exact, tie-aware global ranks computed without a single-partition window.

``percent_rank`` over an unpartitioned window moves every row into one task.
Here the distinct values of all ranked columns are counted first. The counts are
range-partitioned, best values first, so a value's rank is the total of the
partitions before its own plus a running total within it. Any number of values
takes this one way, and only one row per partition meets the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.sizing import materialize


def _place(value: str, ascending: bool) -> tuple[Column, Column]:
    """Two sort keys that put the best value first: the place of NULL, then the value.

    The complement of a whole number reverses the order without an overflow.
    """
    v = F.col(value).cast("long")
    null_late = F.col(value).isNotNull() if ascending else F.col(value).isNull()
    return null_late, F.coalesce(v if ascending else F.bitwise_not(v), F.lit(0).cast("long"))


def better_counts(df: DataFrame, ranked: Mapping[str, tuple[str, bool]], by: Sequence[str] = ()) -> DataFrame:
    """Add, for each entry of ``ranked``, the number of rows of ``df`` whose value is strictly better.

    ``ranked`` maps a new column to ``(value, ascending)``. Ascending means that
    smaller is better and NULL is best; otherwise larger is better and NULL is
    worst. Values are whole numbers. Equal values get equal counts. With ``by``,
    rows are compared only within their group of ``by`` values, which must not be
    NULL. ``df`` is read once more for each entry, so pass a materialized frame.
    """
    groups = [f"_by{i}" for i in range(len(by))]
    places = [
        F.struct(F.lit(i).alias("_metric"), *[c.alias(n) for n, c in zip(("_late", "_key"), _place(*how))])
        for i, how in enumerate(ranked.values())
    ]
    values = df.select(*[F.col(c).alias(g) for g, c in zip(groups, by)], F.explode(F.array(*places)).alias("_v"))
    counts = values.select(*groups, "_v.*").groupBy("_metric", *groups, "_late", "_key").agg(F.count(F.lit(1)).alias("_n"))
    # Written out, so that every later step sees the same partitions.
    parts = materialize(
        counts.repartitionByRange("_metric", *groups, "_late", "_key").withColumn("_part", F.spark_partition_id()), "value-counts"
    )
    before = lambda *keys: Window.partitionBy("_metric", *groups, *keys).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    offsets = parts.groupBy("_metric", *groups, "_part").agg(F.sum("_n").alias("_sum")).select(
        "_metric", *groups, "_part", total("_sum", before().orderBy("_part")).alias("_before")
    )
    within = total("_n", before("_part").orderBy("_late", "_key"))
    better = materialize(
        parts.join(offsets, ["_metric", *groups, "_part"]).withColumn("_better", F.col("_before") + within), "better-counts"
    )
    out = df
    for i, (name, how) in enumerate(ranked.items()):
        side = better.where(F.col("_metric") == i).select(*groups, "_late", "_key", F.col("_better").alias(name))
        late, key = _place(*how)
        same = (late == side["_late"]) & (key == side["_key"])
        for group, column in zip(groups, by):
            same = same & (out[column] == side[group])
        out = out.join(side, same).drop("_late", "_key", *groups)
    return out
