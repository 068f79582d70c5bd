"""Stacking, enrichment and segment membership of payment attempts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.expressions import is_success
from payscope.sources.schemas import PAYMENT_COLUMNS

OUTCOMES = ("success", "failed", "all")


def stack_periods(*periods: DataFrame, distinct: bool = False) -> DataFrame:
    """Stack yearly payment tables by column name.

    With ``distinct=True`` whole-row repeats are removed (NULL equals NULL,
    text compared exactly), as scoring needs; otherwise every row is kept as
    often as it occurs, as the reports read them.
    """
    if not periods:
        raise ValueError("at least one payment period is required")
    stacked = reduce(
        lambda a, b: a.unionByName(b), [p.select(*PAYMENT_COLUMNS) for p in periods]
    )
    return stacked.distinct() if distinct else stacked


def filter_outcome(payments: DataFrame, outcome: str = "success") -> DataFrame:
    """Keep successful, failed (non-NULL outcome other than success) or all attempts."""
    if outcome not in OUTCOMES:
        raise ValueError(f"outcome must be one of {OUTCOMES}")
    if outcome == "success":
        return payments.where(is_success())
    if outcome == "failed":
        return payments.where(~is_success())
    return payments


def join_products(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join the catalog on ``product_id = product_number``.

    Unknown or NULL products drop; a product key listed twice yields the row
    once per catalog row.
    """
    cat = products.select("product_number", "product_group", "category", "sub_category", "online_offline")
    return payments.join(cat, payments["product_id"] == cat["product_number"], "inner").drop(
        "product_number"
    )


def join_messages(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Inner-join the outcome lookup on ``message_id``; NULL or unknown ids drop."""
    msg = messages.select("message_id", "description")
    return payments.join(msg, "message_id", "inner").select(*payments.columns, "description")


def join_methods(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Inner-join the payment-method lookup on ``payment_id = method_id``."""
    meth = methods.select("method_id", "name")
    return payments.join(meth, payments["payment_id"] == meth["method_id"], "inner").drop("method_id")


def enrich_payments(
    payments: DataFrame,
    products: DataFrame | None = None,
    messages: DataFrame | None = None,
    methods: DataFrame | None = None,
    outcome: str = "success",
) -> DataFrame:
    """Keep the requested outcome, then inner-join the given lookups.

    The outcome filter is applied first so that it reaches the Parquet scan.
    """
    out = filter_outcome(payments, outcome)
    if products is not None:
        out = join_products(out, products)
    if messages is not None:
        out = join_messages(out, messages)
    if methods is not None:
        out = join_methods(out, methods)
    return out


def segment_members(segments: DataFrame, segment: str | None = None) -> DataFrame:
    """``customer_id`` of one segment (all scored customers if ``None``), as often as ``segments`` holds it."""
    members = segments if segment is None else segments.where(F.col("segment") == F.lit(segment))
    return members.select("customer_id").where(F.col("customer_id").isNotNull())


def semi_join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Keep rows whose ``customer_id`` is a member; never multiplies rows.

    Spark broadcasts a member list that turns out small. Otherwise it shuffles both
    sides and splits a customer with a very large share of the rows over tasks. It
    could not do so if an aggregate by customer were to use the join's shuffle, so
    the join is on the id's complement: the aggregate then combines rows in every
    task and shuffles the little that is left.
    """
    ids = members.select(F.bitwise_not("customer_id").alias("_member"))
    return rows.join(ids, F.bitwise_not(rows["customer_id"]) == ids["_member"], "left_semi")


def label_segments(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Inner-join each row to its customer's segment label (scored customers only), on ids as :func:`semi_join_members`.

    Tasks hold the labels of their customers and pass the rows by. A sort of both
    sides would hold all rows of a customer who has a large share of them.
    """
    labels = segments.select(F.bitwise_not("customer_id").alias("_member"), "segment").hint("shuffle_hash")
    return rows.join(labels, F.bitwise_not(rows["customer_id"]) == labels["_member"]).drop("_member")


def segment_payments(payments: DataFrame, segments: DataFrame, segment: str) -> DataFrame:
    """All rows of the customers in ``segment``, any outcome, values unchanged."""
    return semi_join_members(payments, segment_members(segments, segment))
