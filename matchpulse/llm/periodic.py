"""Stretches of text that repeat with a period, such as a loop in generated text.

A run is a longest stretch of words in which words ``period`` apart are equal.
Runs are found with a suffix automaton of the words. Its suffix links form a tree
in which the path from a prefix to the root holds all endings of that prefix, and
each node remembers where its words last ended. A link-cut tree keeps nodes of one
such place together as a path. Appending a word walks the few paths between its
prefix and the root and recolours them with the new place. A path whose words last
ended ``d`` words ago and that are ``d`` words or longer overlap or touch their own
copy: a square, which is then extended to its run.

Each word of a run is part of eight words that occur twice, so the automaton reads
only stretches of such words. This check is a sort of hashes and leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
LEAST_WORDS = 24
LEAST_TIMES = 3  # periods in a run
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's link and longest length for each state, and the
    state of each prefix. State 0 is the root, with link -1."""
    link, length, edges, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        edges.append({})
        state = last
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new
            state = link[state]
        if state >= 0:
            target = edges[state][word]
            if length[target] != length[state] + 1:
                copy = len(link)
                link.append(link[target])
                length.append(length[state] + 1)
                edges.append(edges[target].copy())
                link[target] = copy
                while state >= 0 and edges[state].get(word) == target:
                    edges[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
        prefixes.append(new)
    return link, length, prefixes


class LastPlaces:
    """A link-cut tree over suffix links; each preferred path has one colour,
    the last place where its words ended. Node 0 stands for no node."""

    def __init__(self, link: list[int]):
        self.up = [0, *(p + 1 for p in link)]
        self.left, self.right = [0] * len(self.up), [0] * len(self.up)
        self.colour = [-1] * len(self.up)  # right for the root of each splay tree

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (y := up[x]) and (left[y] == x or right[y] == x):
            z = up[y]
            if inner := z and (left[z] == y or right[z] == y):
                # Zig-zig turns the parent first, zig-zag the node itself.
                self._rotate(y if (left[z] == y) == (left[y] == x) else x)
            self._rotate(x)
            if not inner:
                break

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            left[y] = b = right[x]
            right[x] = y
        else:
            right[y] = b = left[x]
            left[x] = y
        if b:
            up[b] = y
        up[y], up[x] = x, z
        if z and left[z] == y:
            left[z] = x
        elif z and right[z] == y:
            right[z] = x
        else:
            self.colour[x] = self.colour[y]

    def recolour(self, node: int, place: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root with ``place``. Returns the
        deepest node and the former colour of each path that this cuts."""
        x, below, cut = node + 1, 0, []
        up, right, colour = self.up, self.right, self.colour
        while x:
            self._splay(x)
            cut.append((x - 1, colour[x]))
            if right[x]:
                colour[right[x]] = colour[x]
            right[x] = below
            below, x = x, up[x]
        self._splay(node + 1)
        colour[node + 1] = place
        return cut


def runs(words: list[int], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run in a sequence of numbers that is
    ``least_words`` and ``least_times`` periods long, by start, then period."""
    link, length, prefixes = suffix_links(words)
    places, found, reached = LastPlaces(link), [], {}
    for end, state in enumerate(prefixes):
        for node, before in places.recolour(state, end):
            period = end - before
            # The last place is the nearest, so no smaller period fits.
            if before < 0 or length[node] < period or reached.get(period, -1) >= end:
                continue
            start, stop = before - length[node] + 1, end + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop - 1
            if stop - start >= max(least_words, least_times * period):
                found.append((start, stop - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repeated_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """From and to of the stretches made of ``WINDOW`` words that occur twice."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for i, mix in enumerate(_MIX):  # 2, 4, then 8 words
        hashes = hashes[:-(1 << i)] * mix + hashes[1 << i:]
        hashes ^= hashes >> np.uint64(29)
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    edge = np.diff(np.r_[False, np.isin(hashes, again), False].astype(np.int8))
    return list(zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + WINDOW - 1).tolist(), strict=True))


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a list of words, as in :func:`runs`."""
    if len(words) < LEAST_WORDS:
        return []
    found = []
    for first, end in _repeated_stretches(words):
        if end - first >= LEAST_WORDS:
            number: dict[bytes, int] = {}
            part = [number.setdefault(w, len(number)) for w in words[first:end]]
            found += [(start + first, length, period) for start, length, period in runs(part)]
    return found


def without_repeats(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, of each run only the first period."""
    if not found:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in found:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep, strict=True) if k]


RESULT = ("_id {id}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def find_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``runs`` (by start, then period) and ``collapsed``, the text
    with single spaces and without the repeats of its runs.

    Words are runs of other than ASCII white space. A run has 24 words and three
    periods or more. Null, empty and short texts have no runs; a null text
    collapses to an empty one. Repeated rows each give a row. Other columns are
    not read. Texts are read one by one, and memory grows with the longest.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace").split() for t in batch["_text"]]
            found = [text_runs(words) for words in texts]
            yield pd.DataFrame({
                "_id": batch["_id"],
                "runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in f] for f in found],
                "collapsed": [b" ".join(without_repeats(w, f)).decode() for w, f in zip(texts, found, strict=True)]})

    rows = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInPandas(search, RESULT.format(id=kind)).withColumnRenamed("_id", id_column)
