"""Column helpers shared by the cleaners and reports."""

from fieldlens.functions.columns import (
    clean_text,
    label_blank,
    month_start,
    pct,
    ratio,
    to_amount,
    to_flag,
    to_money,
    to_number,
    unarmour,
    WHITESPACE_CLASS,
)

__all__ = [
    "clean_text",
    "label_blank",
    "month_start",
    "pct",
    "ratio",
    "to_amount",
    "to_flag",
    "to_money",
    "to_number",
    "unarmour",
    "WHITESPACE_CLASS",
]
