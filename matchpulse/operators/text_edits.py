"""What changed between the versions of a text, word by word.

Two versions are aligned by a longest common subsequence of their words. A row of its
table is one large integer with a bit for each word of the older version, so a whole
row is computed with a few operations. Texts too long for a whole table are cut in two
where the best alignment passes, and each half is aligned alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The alignment travels to Python workers by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_BITS = 1 << 30


def _rows(old: list[str], new: list[str]) -> Iterator[int]:
    """For each word of ``new``: a number whose bit i is 0 where the common
    subsequence with the first i + 1 words of ``old`` is longer than with i."""
    places: dict[str, int] = {}
    for i, word in enumerate(old):
        places[word] = places.get(word, 0) | 1 << i
    row = every = (1 << len(old)) - 1
    for word in new:
        same = row & places.get(word, 0)
        row = (row + same | row - same) & every
        yield row


def _lengths(old: list[str], new: list[str]) -> np.ndarray:
    """Length of the common subsequence of ``new`` and each beginning of ``old``."""
    row = (1 << len(old)) - 1
    for row in _rows(old, new):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(old) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(old)]
    return np.r_[0, np.cumsum(1 - bits.astype(np.int64))]


def align(old: list[str], new: list[str]) -> list[str]:
    """The words of both versions in reading order, each after a sign: ``=`` kept,
    ``-`` removed, ``+`` added (after those removed there). As many words as possible
    are kept."""
    start, end = 0, 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    while end < min(len(old), len(new)) - start and old[-1 - end] == new[-1 - end]:
        end += 1
    head, tail = [f"={w}" for w in old[:start]], [f"={w}" for w in old[len(old) - end:]]
    old, new = old[start:len(old) - end], new[start:len(new) - end]
    if len(old) * len(new) > TABLE_BITS and len(new) > 1:
        half = len(new) // 2
        cut = int((_lengths(old, new[:half]) + _lengths(old[::-1], new[half:][::-1])[::-1]).argmax())
        return head + align(old[:cut], new[:half]) + align(old[cut:], new[half:]) + tail
    table, i, j, middle = list(_rows(old, new)), len(old), len(new), []
    while i and j:
        if table[j - 1] >> (i - 1) & 1:
            i -= 1
            middle.append(f"-{old[i]}")
        elif j > 1 and not table[j - 2] >> (i - 1) & 1:
            j -= 1
            middle.append(f"+{new[j]}")
        else:
            i, j = i - 1, j - 1
            middle.append(f"={old[i]}")
    rest = [f"-{w}" for w in old[:i]] + [f"+{w}" for w in new[:j]]
    parts = groupby(rest + middle[::-1], lambda w: w[0] == "=")
    return head + [w for same, part in parts for w in (part if same else sorted(part, key=lambda w: w[0] == "+"))] + tail


def text_edits(versions: DataFrame, key: tuple[str, ...], text: str, order: tuple[str, ...]) -> DataFrame:
    """One row per version of a text but the first, compared with the one before.

    Returns ``key``, ``version`` (from 2), the words ``kept``, ``removed`` and
    ``added``, and ``edits``: the signed words of :func:`align`, joined by spaces.
    Words are split on white space, which they cannot hold, so both versions' words
    can be read from it.
    """
    @F.pandas_udf("string")
    def edits(old: pd.Series, new: pd.Series) -> pd.Series:
        return pd.Series([" ".join(align(a.split(), b.split())) for a, b in zip(old, new, strict=True)], dtype=object)

    follow = Window.partitionBy(*key).orderBy(*order)
    pairs = (versions.select(*key, F.row_number().over(follow).cast("int").alias("version"), F.lag(text).over(follow).alias("_old"),
                             F.col(text).alias("_new")).where("version > 1"))
    found = pairs.select(*key, "version", edits("_old", "_new").alias("edits"))
    count = lambda sign: F.size(F.filter(F.split("edits", " "), lambda w: w.startswith(sign))).cast("bigint")
    return found.select(*key, "version", count("=").alias("kept"), count("-").alias("removed"), count("+").alias("added"), "edits")
