"""The best documents for each item of a list, ranked by the words that they share.

A word counts more if few documents have it, more if a document repeats it, and less
in a long document. What a document gains from a word is the same for every item, so
documents are vectors of such gains, items are sets of words, and a score is the sum
of a vector over a set.

Items and documents each form a hierarchy whose nodes hold coordinate maxima: the
words of any item below, and the largest gain of any document below. The sum of a
document node's maxima over an item node's words is more than any pair below can
score. If it is less than the weakest of the items' ``k``-th scores so far, the whole
batch of pairs is left out, which loses nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable
from matchpulse.operators.skew import top_k_per_group

# Bytes outside of words become spaces; other than ASCII letters and digits, only
# characters beyond ASCII are part of words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
TERMS_AT_ONCE = 200_000  # of items, counted once for each item
CELLS_AT_ONCE = 1 << 22  # of the matrix of documents and words
ITEMS_IN_LEAF, DOCUMENTS_IN_LEAF = 8, 32
ROWS_TO_SPLIT_BY = 64


def terms(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_WORDS).split()


@dataclass
class Node:
    """Members below and the maxima of their coordinates: for items the words that
    any has, for documents the largest gain from each word."""

    members: np.ndarray
    most: np.ndarray
    parts: list[Node] = field(default_factory=list)
    has: np.ndarray | None = None  # which member of a leaf has which word


def item_tree(sets: list[np.ndarray], members: np.ndarray) -> Node:
    """Items split, again and again, by the word that nearest to half of them have."""
    words, counts = np.unique(np.concatenate([sets[i] for i in members]), return_counts=True)
    if len(members) <= ITEMS_IN_LEAF:
        return Node(members, words, has=np.array([np.isin(words, sets[i]) for i in members]).astype(np.int64))
    word = words[np.abs(2 * counts - len(members)).argmin()]
    with_word = np.array([word in sets[i] for i in members])
    if with_word.all():
        with_word[::2] = False
    return Node(members, words, [item_tree(sets, members[with_word]), item_tree(sets, members[~with_word])])


def document_tree(gains: np.ndarray, members: np.ndarray) -> Node:
    """Documents split at the median of the word whose gains differ most, judged by
    some of them, as it matters to speed only."""
    if len(members) <= DOCUMENTS_IN_LEAF:
        return Node(members, gains[members].max(axis=0))
    some = gains[members[::-(-len(members) // ROWS_TO_SPLIT_BY)]]
    order = members[np.argsort(gains[members, some.std(axis=0).argmax()], kind="stable")]
    parts = [document_tree(gains, half) for half in np.array_split(order, 2)]
    return Node(members, np.maximum(parts[0].most, parts[1].most), parts)


class Best:
    """The ``k`` best documents of each item so far, over any number of blocks."""

    def __init__(self, sets: list[np.ndarray], k: int):
        self.k, self.tree = k, item_tree(sets, np.arange(len(sets)))
        self.found: list[list[tuple]] = [[] for _ in sets]
        self.weakest = np.ones(len(sets), np.int64)  # only scores above 0 count

    def add(self, gains: np.ndarray, ids: list) -> None:
        self._visit(self.tree, document_tree(gains, np.arange(len(ids))), gains, ids)

    def _visit(self, items: Node, documents: Node, gains: np.ndarray, ids: list) -> None:
        if documents.most[items.most].sum() < self.weakest[items.members].min():
            return
        if items.parts or documents.parts:
            # The documents that may score most come first and raise the bar.
            below = sorted(documents.parts or [documents], key=lambda d: -d.most[items.most].sum())
            for d in below:
                for i in items.parts or [items]:
                    self._visit(i, d, gains, ids)
            return
        may = np.flatnonzero(items.has @ documents.most[items.most] >= self.weakest[items.members])
        if not len(may):
            return
        scores = items.has[may] @ gains[np.ix_(documents.members, items.most)].T
        for item, row in zip(items.members[may], scores, strict=True):
            if len(good := np.flatnonzero(row >= self.weakest[item])):
                new = [(-int(row[g]), ids[documents.members[g]]) for g in good]
                self.found[item] = sorted(self.found[item] + new)[:self.k]
                if len(self.found[item]) == self.k:
                    self.weakest[item] = -self.found[item][-1][0]


def rank_documents(items: DataFrame, documents: DataFrame, k: int = 50, id_column: str = "doc_id",
                   item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``; equal
    scores go by id. With N documents that have words, df of them with a word, and a
    document m times as long as the mean, a word that occurs tf times there gives
    ``ln((2N + 2) / (2df + 1)) * tf / (tf + 1 + m)``, in whole numbers (1,000 to the
    unit for the logarithm, 1,000,000 for the rest).

    Rows of one item are one text; repeated documents are ranked each. Null texts have
    no words, and rows with a null id take no part. Other columns are not read. Items
    are taken in blocks of bounded size, and each block reads all documents once.
    """
    item_kind = items.schema[item_column].dataType.simpleString()
    id_kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))

    def distinct_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_item": batch["_item"], "_terms": [list(set(terms(t))) for t in batch["_text"]]})

    wanted = durable(items.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("_item"), F.col(text_column).alias("_text"))
                     .mapInPandas(distinct_terms, f"_item {item_kind}, _terms array<binary>").where(F.size("_terms") > 0))
    blocks = -(-(wanted.agg(F.sum(F.size("_terms"))).first()[0] or 0) // TERMS_AT_ONCE)
    found = documents.sparkSession.createDataFrame([], f"_item {item_kind}, _id {id_kind}, score long")
    for number in range(blocks):
        sets: dict = {}
        for item, own in wanted.where(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == number).collect():
            sets.setdefault(item, set()).update(map(bytes, own))
        if sets:
            found = found.unionByName(_best_of_block(sets, rows, k, item_kind, id_kind))
    order = [F.desc("score"), F.col("_id")]
    return top_k_per_group(found, ["_item"], order, k).select(
        F.col("_item").alias(item_column), F.col("rank").cast("int").alias("rank"), F.col("_id").alias(id_column), "score")


def _best_of_block(items: dict, rows: DataFrame, k: int, item_kind: str, id_kind: str) -> DataFrame:
    """The ``k`` best of each partition for each of these items."""
    number = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    names, sets = list(items), [np.array(sorted(number[t] for t in s)) for s in items.values()]

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [terms(t) for t in batch["_text"]]
            counts = [Counter(filter(None.__ne__, map(number.get, w))) for w in words]
            yield pd.DataFrame({"_id": batch["_id"], "n": [len(w) for w in words],
                                "terms": [list(c) for c in counts], "times": [list(c.values()) for c in counts]})

    stored = durable(rows.mapInPandas(vectors, f"_id {id_kind}, n long, terms array<int>, times array<long>"))
    texts, length = stored.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(len(number), np.int64)
    for term, df in stored.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, at_once = Best(sets, k), max(1, CELLS_AT_ONCE // len(number))
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.iloc[start:start + at_once]
                at, times = np.concatenate(part["terms"].to_list()), np.concatenate(part["times"].to_list()).astype(np.int64)
                row = np.repeat(np.arange(len(part)), part["terms"].map(len))
                m = 50 + 50 * part["n"].to_numpy() * texts // length
                gains = np.zeros((len(part), len(number)), np.int64)
                gains[row, at] = weights[at] * (1_000_000_000 * times // (1000 * times + 20 * m[row]))
                best.add(gains, part["_id"].tolist())
        yield pd.DataFrame([(name, i, -score) for name, own in zip(names, best.found, strict=True) for score, i in own],
                           columns=["_item", "_id", "score"])

    return stored.where(F.size("terms") > 0).mapInPandas(search, f"_item {item_kind}, _id {id_kind}, score long")
