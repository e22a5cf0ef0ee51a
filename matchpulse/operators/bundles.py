"""Sets of items that posts keep using together.

A bundle is a set that enough posts use whole and that no further item can join without
losing one of them. Each bundle is looked for in the posts with its rarest item, cut to
items at least as common, so a very common item has few different posts left. A set
found there may lack a rarer item that all its posts have; it then has the same posts as
the whole bundle and gives way to it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.session import checkpoint_root

# The search travels to Python workers by value, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closed_sets(has: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of columns that rows of ``least`` weight in all have, as large as these
    rows allow, each once, with its rows. ``has`` tells which row has which column."""
    every = np.ones(len(has), bool)
    if weights.sum() < least:
        return
    todo = [(has.all(axis=0), every, -1)]
    while todo:
        own, rows, last = todo.pop()
        yield own, rows
        for column in np.flatnonzero(~own[last + 1:]) + last + 1:
            fewer = rows & has[:, column]
            if weights[fewer].sum() >= least:
                wider = has[fewer].all(axis=0)
                # Else the same set comes from an earlier column.
                if not (wider & ~own)[:column].any():
                    todo.append((wider, fewer, column))


def item_bundles(posts: DataFrame, least: int = 3) -> DataFrame:
    """``items`` (sorted), ``posts`` and ``clubs`` of each bundle of two items or more
    that ``least`` posts use. ``posts`` has ``club`` and an array of ``items``."""
    checkpoint_root(posts.sparkSession)
    numbered = posts.select(F.monotonically_increasing_id().alias("post"), "club", F.array_distinct("items").alias("items")).where(F.size("items") > 1).checkpoint()
    uses = numbered.select("post", "club", F.explode("items").alias("item"))
    common = uses.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    ranked = (uses.join(common, "item").groupBy("post", "club").agg(F.array_sort(F.collect_list(F.struct("n", "item")))["item"].alias("items"))
              .select("items", F.array("club").alias("clubs"), F.lit(1).alias("n"), F.xxhash64("post").alias("a"), F.xxhash64("post", F.lit(1)).alias("b")))

    def merged(rows: DataFrame) -> DataFrame:
        """Rows with equal items as one; ``a`` and ``b`` stand for the set of posts."""
        return rows.groupBy("items").agg(F.array_distinct(F.flatten(F.collect_set("clubs"))).alias("clubs"), F.sum("n").alias("n"),
                                         F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))

    tails = F.transform(F.sequence(F.lit(1), F.size("items") - 1), lambda i: F.slice("items", i, F.size("items")))
    cut = merged(merged(ranked).where(F.size("items") > 1).select(F.explode(tails).alias("items"), "clubs", "n", "a", "b"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        names, clubs = (sorted({x for own in rows[c] for x in own}) for c in ("items", "clubs"))
        has, of = (np.array([np.isin(values, list(own)) for own in rows[c]]) for c, values in (("items", names), ("clubs", clubs)))
        weights, marks = rows["n"].to_numpy(), rows[["a", "b"]].to_numpy()
        found = [([names[i] for i in np.flatnonzero(own)], int(weights[used].sum()), int(of[used].any(axis=0).sum()), *np.bitwise_xor.reduce(marks[used]).tolist())
                 for own, used in closed_sets(has, weights, least) if own.sum() > 1]
        return pd.DataFrame(found, columns=["items", "posts", "clubs", "a", "b"])

    found = cut.groupBy(F.col("items")[0]).applyInPandas(search, "items array<string>, posts long, clubs long, a long, b long")
    return (found.groupBy("posts", "clubs", "a", "b").agg(F.max_by("items", F.size("items")).alias("items")).select("items", "posts", "clubs"))
