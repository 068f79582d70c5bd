"""Payment rows of one segment's customers, prepared the way each report reads them.

All slices stack both periods keeping repeats. The outcome filter is applied
first (it reaches the Parquet scan), then segment membership as a semi-join,
then the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.payments import enrich_payments, segment_members, semi_join_members, stack_periods
from payscope.plans.segment_table import SCORED_CUSTOMERS_SQL, members
from payscope.sources.tables import read_tables


def segment_slice(
    spark: SparkSession,
    data_dir: str,
    segment: str,
    outcome: str = "success",
    products: bool = True,
    messages: bool = False,
    methods: bool = False,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``segment``'s customers with the requested outcome and lookups joined.

    Membership comes from ``segments`` when given (for example a saved segment
    table), else from the standard segment table of ``data_dir``.
    """
    t = read_tables(spark, data_dir)
    rows = stack_periods(*t.periods)
    rows = enrich_payments(rows, outcome=outcome)
    member_ids = segment_members(segments, segment) if segments is not None else members(spark, data_dir, segment)
    rows = semi_join_members(rows, member_ids)
    return enrich_payments(
        rows,
        t.products if products else None,
        t.messages if messages else None,
        t.methods if methods else None,
        outcome="all",
    )


def all_customer_rows(
    spark: SparkSession,
    data_dir: str,
    outcome: str = "success",
    products: bool = True,
    messages: bool = False,
    methods: bool = False,
) -> DataFrame:
    """Rows of all customers, stacked with repeats, with outcome filter and lookups."""
    t = read_tables(spark, data_dir)
    return enrich_payments(
        stack_periods(*t.periods),
        t.products if products else None,
        t.messages if messages else None,
        t.methods if methods else None,
        outcome=outcome,
    )


# ------------------------------------------------- reference SQL (DuckDB)

ALL_ROWS_SQL = "SELECT * FROM payment_history_17 UNION ALL SELECT * FROM payment_history_18"


def slice_sql(
    segment: str | None,
    outcome: str = "success",
    products: bool = True,
    messages: bool = False,
    methods: bool = False,
    name: str = "d",
) -> str:
    """DuckDB CTEs ending in ``name``: the rows a report reads, as :func:`segment_slice`."""
    cols = ["s.*"]
    joins = []
    where = []
    if products:
        cols.append("p.product_group, p.category, p.sub_category, p.online_offline")
        joins.append("JOIN products p ON s.product_id = p.product_number")
    if messages:
        cols.append("m.description")
        joins.append("JOIN payment_messages m ON s.message_id = m.message_id")
    if methods:
        cols.append("pm.name")
        joins.append("JOIN paying_methods pm ON s.payment_id = pm.method_id")
    if outcome == "success":
        where.append("s.message_id = 1")
    elif outcome == "failed":
        where.append("s.message_id <> 1")
    if segment is not None:
        where.append(f"s.customer_id IN (SELECT customer_id FROM segments WHERE segment = '{segment}')")
    head = SCORED_CUSTOMERS_SQL + "," if segment is not None else "WITH"
    return (
        f"{head} {name} AS (SELECT {', '.join(cols)} FROM ({ALL_ROWS_SQL}) s {' '.join(joins)}"
        f"{' WHERE ' + ' AND '.join(where) if where else ''})\n"
    )


def labelled_sql(
    outcome: str = "success",
    products: bool = True,
    messages: bool = False,
    methods: bool = False,
    name: str = "d",
) -> str:
    """DuckDB CTEs ending in ``name``: rows of scored customers with their ``segment``."""
    base = slice_sql(None, outcome, products, messages, methods, name=f"{name}_all")
    return (
        SCORED_CUSTOMERS_SQL + "," + base[len("WITH"):]
        + f", {name} AS (SELECT r.*, g.segment FROM {name}_all r JOIN segments g ON r.customer_id = g.customer_id)\n"
    )
