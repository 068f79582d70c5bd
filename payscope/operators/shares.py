"""Grouped measures with their total and percentage share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.expressions import percent_text


def share_of_total(
    df: DataFrame,
    keys: Sequence[str | Column],
    measure: Column,
    measure_name: str,
    total_name: str | None = "total",
    percent_name: str = "percent",
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measure`` per ``keys`` and add its total and percentage share.

    The total is taken over all groups, or over the groups sharing the
    ``within`` columns. The window runs on the aggregated rows only, one row
    per group, never on payment rows.
    """
    grouped = df.groupBy(*keys).agg(measure.alias(measure_name))
    total = F.sum(measure_name).over(Window.partitionBy(*within))
    out = grouped.withColumn("_total", total.cast("long"))
    out = out.withColumn(percent_name, percent_text(measure_name, "_total"))
    if total_name:
        out = out.withColumnRenamed("_total", total_name)
        cols = [c for c in out.columns if c not in (total_name, percent_name)] + [total_name, percent_name]
    else:
        out = out.drop("_total")
        cols = out.columns
    return out.select(*cols)
