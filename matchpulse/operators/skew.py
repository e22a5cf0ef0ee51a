"""Helpers that keep a hot group from landing in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into before its final ranking.
DEFAULT_SPLITS = 16


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int | Column,
                    rank_col: str = "rank", splits: int = DEFAULT_SPLITS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank from 1.

    Two rounds: each group is first cut into ``splits`` hash sub-groups and
    every sub-group keeps its own first ``k``; only those candidates are then
    ranked per group. A group holding a large share of the rows is therefore
    sorted by many tasks, and the final window sees at most ``splits * k``
    rows per group. ``k`` may be a column (a per-group limit).
    """
    limit = k if isinstance(k, Column) else F.lit(k)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(splits))
    first = (df.withColumn("_split", salt)
             .withColumn("_r1", F.row_number().over(Window.partitionBy(*group, "_split").orderBy(*order)))
             .where(F.col("_r1") <= limit)
             .drop("_r1", "_split"))
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= limit)
