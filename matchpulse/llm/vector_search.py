"""Exact search for the vectors with the highest inner product.

Vectors are made integers. In a block of vectors, each non-zero component is a
posting whose impact is its size, quantised to powers of two. Segments of
postings are added to all scores from the highest impact down. What the
segments still to come can add to a score is bounded by the norm of that rest,
so after each segment it is known which vectors can still be among the best.
The search of a block ends once few are left, and these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
QUERIES_AT_ONCE = 256
POSSIBLE_PER_QUERY = 32  # few enough to score exactly


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest score for each row where ``is_query``.

    A component x counts as ``floor(scale * x)``. Ties go to the smaller id; a
    row is never its own result. Vectors that are null or hold a null or
    non-finite component take no part; a shorter vector counts as if zeros
    followed, so an empty one scores 0. Fewer than ``k`` others give as many
    rows. Rows with a null id take no part. Rows that share an id count as one with
    several vectors, and its score is the highest of these. Returns ``query_id``, ``rank`` from
    1, the id column and ``score``.

    Queries and candidates meet in blocks of bounded size. The work is the
    number of queries times the number of vectors at most.
    """
    x = F.col(vector_column)
    clean = vectors.where(x.isNotNull() & F.col(id_column).isNotNull()).where(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))).select(
        F.col(id_column).alias("_id"), F.coalesce(is_query, F.lit(False)).alias("_query"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("_x"))
    rows, queries = clean.agg(F.count("*"), F.count_if("_query")).first()
    row_blocks, query_blocks = -(-rows // CANDIDATES_PER_BLOCK) or 1, -(-queries // QUERIES_PER_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n, seed: F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(n)).cast("int")
    left = clean.withColumn("_a", every(query_blocks)).withColumn("_b", block(row_blocks, 1)).drop("_query")
    right = clean.where("_query").withColumn("_a", block(query_blocks, 2)).withColumn("_b", every(row_blocks)).drop("_query")
    found = (left.groupBy("_a", "_b").cogroup(right.groupBy("_a", "_b"))
             .applyInPandas(lambda a, b: pd.concat([pd.DataFrame(_RESULT), *_search(a, b, k)]),
                            "query_id long, _id long, score long")
             .groupBy("query_id", "_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_id").alias(id_column), "score"))


_RESULT = {c: np.empty(0, np.int64) for c in ("query_id", "_id", "score")}


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    if rows.empty or queries.empty:
        return
    width = max(1, rows["_x"].map(len).max(), queries["_x"].map(len).max())
    # All rows of an id are in the same block; here they stand together.
    rows = rows.sort_values("_id")
    x, ids = _matrix(rows["_x"], width), rows["_id"].to_numpy()
    segments = list(_segments(x))
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries.iloc[start:start + QUERIES_AT_ONCE]
        q, q_ids = _matrix(part["_x"], width), part["_id"].to_numpy()
        at, member = _possible(q, segments, q_ids[:, None] == ids[None, :], k, np.unique(ids, return_index=True)[1])
        exact = np.einsum("ij,ij->i", q[at], x[member])
        order = np.lexsort((ids[member], -exact, at))
        _, first = np.unique(np.stack([at[order], ids[member[order]]]), axis=1, return_index=True)
        order = order[np.sort(first)]  # the best row of each id
        at, member, exact = at[order], member[order], exact[order]
        best = np.arange(len(at)) - np.searchsorted(at, at) < k
        yield pd.DataFrame({"query_id": q_ids[at[best]], "_id": ids[member[best]], "score": exact[best]})


def _segments(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """From the highest impact down: the dimensions with postings, these
    postings as columns, and the norm of each vector's lower impacts."""
    size = np.abs(x.astype(float))
    impact = np.frexp(size)[1]  # 0 for zero, else 1 + the power of two
    for level in np.unique(impact[size > 0])[::-1]:
        now = (impact == level) & (size > 0)
        dims = np.flatnonzero(now.any(axis=0))
        yield dims, np.where(now, x, 0)[:, dims].astype(float), np.sqrt((np.where(impact < level, size, 0) ** 2).sum(axis=1))


def _possible(q: np.ndarray, segments: list, own: np.ndarray, k: int, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector that hold all of the ``k`` best of each query.
    ``firsts`` tells where the vectors of each id begin."""
    score, norm = np.zeros(own.shape), np.sqrt((q.astype(float) ** 2).sum(axis=1))
    score[own] = -np.inf
    if len(firsts) <= k + 1:
        return np.nonzero(~own)
    possible = ~own
    for dims, postings, rest in segments:
        score += q[:, dims].astype(float) @ postings.T
        # The last term outweighs rounding in sums of doubles.
        slack = norm[:, None] * rest[None, :] + 1e-9 * (1 + norm[:, None] * rest.max()) + 1e-12 * np.abs(np.where(own, 0, score))
        sure = score - slack
        if len(firsts) < sure.shape[1]:
            sure = np.maximum.reduceat(sure, firsts, axis=1)
        least = np.partition(sure, -k, axis=1)[:, -k]
        possible = (score + slack >= least[:, None]) & ~own
        if possible.sum() <= POSSIBLE_PER_QUERY * len(q):
            break
    return np.nonzero(possible)
