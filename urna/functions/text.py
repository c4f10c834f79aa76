"""Column expressions for raw electoral text: null tokens, counts, keys, timestamps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null tokens each file family publishes in place of a missing value.
VOTES_NULL_TOKENS = ("#NULO",)
TURNOUT_NULL_TOKENS = ("NA",)
REGISTRY_NULL_TOKENS = ("#NE", "#NULO#")

# A whole number: optional sign, then digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Sequence[str]) -> Column:
    """The value, or null when it is exactly one of the family's null tokens."""
    c = col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def whole_number(c: str | Column) -> Column:
    """Text holding an optionally signed run of digits as bigint; anything else is null."""
    c = col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def numeric_code(c: str | Column) -> Column:
    """A code read as a number: leading zeros vanish, non-numeric text is null.

    Goes through double so that '3550308' and '3550308.0' agree, then keeps the
    code as bigint so it never prints with a decimal point.
    """
    as_double = col(c).try_cast("double")
    return F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))


def composite_key(parts: Iterable[str | Column]) -> Column:
    """Parts joined by '_'; a missing part is written as the text 'NA'."""
    return F.concat_ws("_", *[F.coalesce(col(p), F.lit("NA")) for p in parts])


def published_timestamp(date_col: str | Column, time_col: str | Column) -> Column:
    """dd/mm/yyyy plus hh:mm:ss as a timestamp in UTC, whatever the session's time zone; null if unparsable."""
    text = F.concat_ws(" ", col(date_col), col(time_col), F.lit("+0000"))
    both = col(date_col).isNotNull() & col(time_col).isNotNull()
    return F.when(both, F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm:ss Z")))


def first_char(c: str | Column) -> Column:
    return F.substring(col(c).cast("string"), 1, 1)
