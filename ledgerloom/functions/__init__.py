"""Column expressions shared by the operators; all are Spark built-ins, so they stay in
whole-stage code generation."""
from ledgerloom.functions.dates import month_start, strict_iso_date
from ledgerloom.functions.text import (
    NULL_TOKENS,
    any_null,
    any_token,
    full_name,
    non_blank,
    title_case,
)

__all__ = [
    "NULL_TOKENS",
    "any_null",
    "any_token",
    "full_name",
    "month_start",
    "non_blank",
    "strict_iso_date",
    "title_case",
]
