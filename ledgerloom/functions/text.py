"""Text predicates and name formatting."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value that upstream systems type out as text. The match is exact:
# other casings (nULL, NuLL) and padded forms (' NULL') are real values and stay.
NULL_TOKENS: tuple[str, ...] = ("Null", "null", "NULL")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_null(cols: Iterable[str | Column]) -> Column:
    """True when any of ``cols`` is NULL; never NULL itself."""
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols], F.lit(False))


def any_token(cols: Iterable[str | Column], tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when any of ``cols`` equals a null token exactly; a NULL value is not a token."""
    tokens = list(tokens)
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(_col(c).isin(*tokens), F.lit(False)) for c in cols],
        F.lit(False),
    )


def non_blank(c: str | Column) -> Column:
    """Not NULL and not empty once leading and trailing spaces are removed.

    Only the space character is stripped, as Spark's ``trim`` does: a tab-only value is
    not blank. The result is never NULL, so a NULL counts as blank.
    """
    col = _col(c)
    return F.coalesce(col.isNotNull() & (F.trim(col) != ""), F.lit(False))


def title_case(c: str | Column) -> Column:
    """Trim spaces, then upper-case the first character of every space-separated word and
    lower-case the rest (``o'neil`` -> ``O'neil``, ``mary-ann`` -> ``Mary-ann``)."""
    return F.initcap(F.trim(_col(c)))


def full_name(first: str | Column, last: str | Column) -> Column:
    """Display name: both parts title-cased and joined by one space; NULL if either is."""
    return F.concat(title_case(first), F.lit(" "), title_case(last))
