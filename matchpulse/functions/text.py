"""Tokenising and normalising post text.

Tokens come from Spark's regular-expression functions and higher-order
array functions. Unicode normalisation has no Spark SQL function, so
:func:`text_form` is a vectorised pandas UDF over Arrow batches.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# ASCII punctuation, the characters stripped from both ends of a token.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_PUNCT_CLASS = "[!-/:-@\\[-`{-~]"
# The characters Python's str.split() treats as white space, spelled out so
# that token boundaries match it without a Unicode-mode regex.
_WS_CHARS = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
_WS = f"[{_WS_CHARS}]"
_SPACE_RUN = f"{_WS}+"
_EDGE_PUNCT = f"^{_PUNCT_CLASS}+|{_PUNCT_CLASS}+$"
_TRAILING_PUNCT = f"{_PUNCT_CLASS}+$"

# The vectorised helpers below travel to Python workers by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_words(c: Column) -> Column:
    """Split on runs of white space, dropping the empty pieces at the ends."""
    return F.filter(F.split(c, _SPACE_RUN), lambda w: w != F.lit(""))


def tokens(c: Column) -> Column:
    """Array of lower-cased tokens: white-space pieces stripped of ASCII
    punctuation at both ends, empty tokens dropped. Null text gives null."""
    pieces = F.split(F.lower(c), _SPACE_RUN)
    return F.array_remove(F.transform(pieces, lambda w: F.regexp_replace(w, _EDGE_PUNCT, "")), "")


def surname(name: Column) -> Column:
    """A player's surname in lower case: the name after its first ". ", else all of it."""
    dot = F.instr(name, ". ")
    return F.lower(F.when(dot > 0, F.substring(name, dot + 2, F.length(name))).otherwise(name))


def marked_tags(c: Column, marker: str) -> Column:
    """Tags introduced by ``marker`` ('#' or '@'): white-space pieces that
    start with it, trailing ASCII punctuation removed, marker dropped; the
    marker alone is ignored. Returned as written (not case-folded)."""
    pieces = split_words(c)
    marked = F.filter(pieces, lambda w: w.startswith(marker))
    cleaned = F.transform(marked, lambda w: F.substring(F.regexp_replace(w, _TRAILING_PUNCT, ""), 2, 1 << 30))
    return F.filter(cleaned, lambda w: w != F.lit(""))


def _form(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


@pandas_udf(StringType())
def _text_form_udf(s: pd.Series) -> pd.Series:
    return s.map(_form, na_action="ignore")


def _fold(value: str | None) -> str | None:
    return None if value is None else value.casefold()


@pandas_udf(StringType())
def _casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


@pandas_udf(ArrayType(StringType()))
def _casefold_all_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda items: [_fold(x) for x in items], na_action="ignore")


def casefold_all(c: Column) -> Column:
    """Unicode case folding of every element of an array of strings."""
    return _casefold_all_udf(c)


def text_form(c: Column) -> Column:
    """NFC-normalised, trimmed, inner white space collapsed, case-folded."""
    return _text_form_udf(c)


def casefold(c: Column) -> Column:
    """Unicode case folding (``Straße`` and ``STRASSE`` fold alike)."""
    return _casefold_udf(c)
