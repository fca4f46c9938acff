"""Number parsing for German-formatted and messy text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions.text import strip

# A plain decimal: optional sign, digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def plain_decimal(c: Column) -> Column:
    """The trimmed text as a double if it is a plain decimal, else null."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def german_decimal(c: Column) -> Column:
    """German number text: dots are thousands separators, the comma is decimal.

    ``'1.234,5'`` is 1234.5; empty, ``'k.A.'`` and other text is null.
    """
    s = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return plain_decimal(s)


def german_integer(c: Column) -> Column:
    """Integer text with thousands dots (``'48.210'``); anything else is null."""
    s = strip(F.replace(c, F.lit("."), F.lit("")))
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("long"))


def count_or_zero(c: Column) -> Column:
    """A plain number truncated to an integer; empty, '-', null or junk is 0."""
    return F.coalesce(plain_decimal(c).cast("long"), F.lit(0).cast("long"))


def count_or_fail(c: Column, what: str) -> Column:
    """Casualty-style counts: blank or dash is 0, '1 234' is 1234, junk fails.

    Null, or the trimmed text '-', '–' or '' is 0.  Otherwise spaces are
    removed and the text read as a decimal (a dot is a decimal point) and
    truncated toward zero.  Any other text fails the job with its value.
    """
    s = strip(c)
    compact = F.regexp_replace(s, r"\s", "")
    value = F.when(compact.rlike(PLAIN_DECIMAL), compact.try_cast("double"))
    return (F.when(c.isNull() | s.isin("-", "–", ""), F.lit(0).cast("long"))
            .when(value.isNotNull(), value.cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what} count: "), c)))
            .cast("long"))
