"""Parsers for display values, as ``Column -> Column`` expressions.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation, and all of them return null instead of raising
on empty, missing or malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a value: ASCII and Unicode spaces.
WHITE_SPACE = (" \t\n\r\u000b\u000c\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# A posting time must carry a fraction of seconds and a zone (Z or an offset).
POSTING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,9}(Z|[+-]\d{2}:?\d{2})$"

# Casts are guarded by these patterns: a failing cast is far slower than a match.
_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends, Unicode spaces included."""
    return F.trim(c, F.lit(WHITE_SPACE))


def _scaled(text: Column, marker: str, factor: int) -> Column:
    rest = F.replace(text, F.lit(marker), F.lit(""))
    number = F.when(rest.rlike(_DECIMAL_PATTERN), rest.try_cast("double"))
    return (number * F.lit(float(factor))).try_cast("bigint")


def parse_compact_count(c: Column) -> Column:
    """Display count to bigint: ``87``, ``1,234``, ``12.3K``, ``4.1M``, ``N Views``.

    The first test that holds decides, each a case-sensitive "contains":
    K scales the rest by one thousand and M by one million (the decimal is
    read as a double and the product truncated, so ``32.3K`` gives 32299),
    a comma is a thousands separator, and a text with ``Views`` takes its
    first run of digits. Anything else must be a plain integer.
    Empty, blank or malformed input gives null.
    """
    s = strip_space(c)
    plain = F.when(s.rlike(_INTEGER_PATTERN), s.try_cast("bigint"))
    no_commas = F.replace(s, F.lit(","), F.lit(""))
    return (
        F.when(s.contains("K"), _scaled(s, "K", 1000))
        .when(s.contains("M"), _scaled(s, "M", 1000000))
        .when(s.contains(","), F.when(no_commas.rlike(_INTEGER_PATTERN), no_commas.try_cast("bigint")))
        .when(s.contains("Views"), F.regexp_substr(s, F.lit("[0-9]+")).try_cast("bigint"))
        .otherwise(plain)
    )


def parse_posting_time(c: Column) -> Column:
    """ISO-8601 text with fraction and zone to the instant it states."""
    return F.when(c.rlike(POSTING_TIME_PATTERN), c.try_cast("timestamp"))


def parse_posting_time_lenient(c: Column) -> Column:
    """Like :func:`parse_posting_time`, but the fraction of seconds is optional."""
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
    return F.when(c.rlike(pattern), c.try_cast("timestamp"))


def parse_height(c: Column) -> Column:
    """Height text to int: the first white-space-separated token as an integer.

    ``184 cm`` gives 184 and ``0`` gives 0; ``1.84 m``, ``184cm`` and blank
    give null.
    """
    token = F.regexp_extract(c, r"^\s*(\S+)", 1)
    return F.when(token.rlike(_INTEGER_PATTERN), token.try_cast("int"))


def parse_rating(c: Column) -> Column:
    """Mean-rating text to a 32-bit float; null when it is not a number."""
    s = strip_space(c)
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast("float"))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_space(c) == F.lit(""))
