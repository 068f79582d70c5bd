"""Column expressions shared by the reports; all are built-in Spark expressions."""

from payscope.functions.expressions import (
    AGE_BUCKETS,
    NO_PROMOTION,
    SUCCESS,
    age_bucket,
    is_normal,
    is_promoted,
    is_success,
    month_index,
    month_label,
    percent_text,
    round_half_up_2,
    safe_ratio,
    weekday_name,
)

__all__ = [
    "AGE_BUCKETS",
    "NO_PROMOTION",
    "SUCCESS",
    "age_bucket",
    "is_normal",
    "is_promoted",
    "is_success",
    "month_index",
    "month_label",
    "percent_text",
    "round_half_up_2",
    "safe_ratio",
    "weekday_name",
]
