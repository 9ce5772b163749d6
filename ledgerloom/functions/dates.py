"""Strict date handling for text dates that were never parsed upstream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, hyphen, two digits, hyphen, two digits; no spaces.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(c: str | Column) -> Column:
    """The date named by text in exact ``yyyy-MM-dd`` form, or NULL when the text has another
    shape or names a day that does not exist (``2025-02-30``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a strict ISO text date; NULL when the text is not one."""
    return F.trunc(strict_iso_date(c), "month")
