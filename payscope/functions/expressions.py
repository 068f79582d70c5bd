"""Column expressions used across the reports.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = 1
"""``message_id`` of a successful payment attempt."""

NO_PROMOTION = "0"
"""``promotion_id`` text meaning the order used no promotion (compared exactly)."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(message_id: Column | str = "message_id") -> Column:
    """True for a successful attempt; NULL outcome is neither success nor failure."""
    return _col(message_id) == F.lit(SUCCESS)


def is_promoted(promotion_id: Column | str = "promotion_id") -> Column:
    """True when a promotion code other than exactly ``'0'`` was used; NULL stays NULL."""
    return _col(promotion_id) != F.lit(NO_PROMOTION)


def is_normal(promotion_id: Column | str = "promotion_id") -> Column:
    """True when the order used no promotion (``promotion_id`` exactly ``'0'``)."""
    return _col(promotion_id) == F.lit(NO_PROMOTION)


def percent_text(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded half up to two decimals, written as ``'12.34%'``.

    The rounding is done on whole basis points in integer arithmetic,
    ``bp = (20000 * |n| + |d|) div (2 * |d|)`` with the sign of ``n / d``, so it
    is exact, rounds halves away from zero and does not depend on
    floating-point formatting. A zero or NULL denominator gives NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    magnitude = _trunc_div(F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2, d != 0)
    return _format_basis_points(magnitude * sign)


def _trunc_div(a: Column, b: Column, ok: Column) -> Column:
    """Exact integer division truncated toward zero, NULL when ``ok`` is false.

    Decimal division rounds its quotient to a fixed scale, so the floor of
    ``|a| / |b|`` is corrected by one step using the exact remainder.
    """
    num, den = F.abs(a), F.abs(b)
    q0 = F.floor(num / den).cast("decimal(38,0)")
    r = num - q0 * den
    q = q0 - F.when(r < 0, 1).otherwise(0) + F.when(r >= den, 1).otherwise(0)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return F.when(ok, signed.cast("long"))


def _format_basis_points(bp: Column) -> Column:
    mag = F.abs(bp)
    return F.concat(
        F.when(bp < 0, F.lit("-")).otherwise(F.lit("")),
        (mag / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((mag % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``n / d`` as a double, NULL for a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up_2(numerator: Column | str, denominator: Column | str) -> Column:
    """``n / d`` rounded to two decimals, halves away from zero, as a double."""
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    hundredths = _trunc_div(an * 200 + ad, ad * 2, ad != 0)
    return (hundredths * sign).cast("double") / 100.0


def percent_sql(n: str, d: str) -> str:
    """DuckDB text of :func:`percent_text`, for reference statements."""
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    b = f"((20000 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    neg = f"(({nn} < 0) <> ({dd} < 0) AND {b} <> 0)"
    return (
        f"CASE WHEN {dd} <> 0 THEN (CASE WHEN {neg} THEN '-' ELSE '' END)"
        f" || CAST({b} // 100 AS VARCHAR) || '.'"
        f" || lpad(CAST({b} % 100 AS VARCHAR), 2, '0') || '%' END"
    )


def month_label(ts: Column | str = "transaction_date") -> Column:
    """Calendar month of a timestamp as ``'yyyy-MM'``."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(ts: Column | str = "transaction_date") -> Column:
    """Months since year 0 (``12 * year + month - 1``), for month arithmetic."""
    t = _col(ts)
    return F.year(t) * 12 + F.month(t) - 1


def epoch_micros(ts: Column | str = "transaction_date") -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, without any zone shift."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def weekday_name(ts: Column | str = "transaction_date") -> Column:
    """English full weekday name (``'Monday'`` .. ``'Sunday'``) of a timestamp."""
    return F.date_format(_col(ts), "EEEE")


# 90-day buckets of days since a purchase: (inclusive upper bound, label).
# Anything above the last bound, or NULL, is "> 2 year".
AGE_BUCKETS = [
    (90, "< 3 month"),
    (180, "3 - 6 month"),
    (270, "6 - 9 month"),
    (360, "9 - 12 month"),
    (450, "12 - 15 month"),
    (540, "15 - 18 month"),
    (630, "18 - 21 month"),
    (720, "21 - 24 month"),
]
AGE_BUCKET_OVER = "> 2 year"


def age_bucket(days: Column | str) -> Column:
    """Label of the 90-day bucket holding ``days`` (negative ages fall in the first)."""
    d = _col(days)
    expr = None
    for upper, label in AGE_BUCKETS:
        expr = F.when(d <= upper, F.lit(label)) if expr is None else expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BUCKET_OVER))
