"""Text expressions: display names, code prefixes and plain-number parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text is digits with an optional point and fraction ('7', '7.', '07.20').
# \z anchors at the very end, so a trailing newline does not match.
PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]*)?\z"

# Whole text is capital letters, digits and points; one trailing newline is tolerated.
CODE_FORMAT_PATTERN = r"^[A-Z0-9.]+\n?\z"

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a NULL part reads as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def starts_with_any(col: Column, prefixes) -> Column:
    """True when col starts with one of the prefixes (case-sensitive); NULL for NULL input."""
    return reduce(lambda a, b: a | b, [col.startswith(p) for p in prefixes])


def is_plain_number(col: Column) -> Column:
    return col.rlike(PLAIN_NUMBER_PATTERN)


def plain_number_decimal(col: Column) -> Column:
    """The exact value of plain-number text as DECIMAL(38,18), else NULL."""
    return F.when(is_plain_number(col), col.try_cast("decimal(38,18)"))


def plain_number(col: Column) -> Column:
    """The value of plain-number text as a double, else NULL (the row is kept)."""
    return F.when(is_plain_number(col), col.try_cast("double"))
