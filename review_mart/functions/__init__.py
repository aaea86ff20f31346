"""Column expressions shared by the mart builds and the reports."""

from review_mart.functions.columns import (
    blank_or_null,
    clean_city,
    comment_type,
    delivery_status,
    is_blank,
    rounded_mean,
    rounded_ratio,
    satisfaction,
    text_length,
)

__all__ = [
    "blank_or_null",
    "clean_city",
    "comment_type",
    "delivery_status",
    "is_blank",
    "rounded_mean",
    "rounded_ratio",
    "satisfaction",
    "text_length",
]
