"""Exact nearest neighbours by distance within groups, without pairing all rows.

About the square root of a group's rows are pivots, and each row belongs to the cell
of its nearest pivot. The neighbours in a row's own cell bound how far its true ones
can be. By the triangle inequality, a row within that bound is as far from any pivot
as the row itself, give or take the bound. So most cells are skipped whole, and in
the others only a ring around the pivot is compared.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.session import checkpoint_root

# Outweighs rounding in the distances that decide what is skipped.
SLACK = 1e-9


def _distance(a: Column, b: Column, size: int) -> Column:
    return F.sqrt(reduce(add, ((a[i] - b[i]) * (a[i] - b[i]) for i in range(size)), F.lit(0.0)))


def nearest_in_group(points: DataFrame, k: int, size: int) -> DataFrame:
    """For each row of ``points`` (``ID``, ``group``, ``features`` of ``size`` numbers),
    the ``k`` other rows of its group at the smallest distance, ties by ID.

    Returns ``ID``, ``rank`` from 1, ``similar_ID`` and ``distance``.
    """
    checkpoint_root(points.sparkSession)
    points = points.select("ID", "group", "features").checkpoint()
    # Of rows with equal features, any other row wants those with the smallest IDs.
    twins = Window.partitionBy("group", "features").orderBy("ID")
    useful = points.withColumn("_n", F.row_number().over(twins)).where(F.col("_n") <= k + 1).drop("_n")
    sizes = useful.groupBy("group").agg(F.ceil(F.sqrt(F.count(F.lit(1)))).cast("int").alias("_root"), F.min("ID").alias("_least"))
    pivots = (useful.join(sizes, "group").where((F.pmod(F.xxhash64("ID"), "_root") == 0) | (F.col("ID") == F.col("_least")))
              .select("group", F.col("ID").alias("cell"), F.col("features").alias("_pivot")))
    # A pivot is a point too: its distance from a row, and the nearest one of all. A row
    # meets the pivots of its group as one array, so that no task sorts all such pairs.
    to_pivots = _distance(F.col("features"), F.col("_pivot"), size)
    listed = pivots.groupBy("group").agg(F.collect_list(F.struct("cell", "_pivot")).alias("_pivots"))
    far = F.transform("_pivots", lambda p: F.struct(_distance(F.col("features"), p["_pivot"], size).alias("from_pivot"), p["cell"].alias("cell")))
    placed = points.join(listed, "group").withColumn("_c", F.array_min(far)).select("ID", "group", "features", "_c.cell", "_c.from_pivot").checkpoint()
    candidates = (placed.join(useful.select("ID"), "ID", "left_semi")
                  .select("cell", F.col("ID").alias("similar_ID"), F.col("features").alias("_other"), F.col("from_pivot").alias("_other_from")))
    distance = _distance(F.col("features"), F.col("_other"), size)
    order = Window.partitionBy("ID").orderBy("distance", "similar_ID")

    def best(pairs: DataFrame) -> DataFrame:
        found = pairs.where("ID != similar_ID").select("ID", "similar_ID", distance.alias("distance"))
        return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)

    bounds = best(placed.join(candidates, "cell")).where(F.col("rank") == k).select("ID", F.col("distance").alias("_bound"))
    # A row with too few neighbours in its cell has no bound yet and looks everywhere.
    bound = F.coalesce("_bound", F.lit(float("inf"))) + SLACK
    rings = candidates.groupBy("cell").agg(F.min("_other_from").alias("_low"), F.max("_other_from").alias("_high"))
    visits = (placed.join(bounds, "ID", "left").select("ID", "group", "features", bound.alias("_bound"))
              .join(pivots.join(rings, "cell"), "group").withColumn("_from", to_pivots)
              .where((F.col("_from") - F.col("_bound") <= F.col("_high")) & (F.col("_from") + F.col("_bound") >= F.col("_low"))))
    # Only rows within the bound are ranked: the ring holds many more.
    near = (F.abs(F.col("_from") - F.col("_other_from")) <= F.col("_bound")) & (distance <= F.col("_bound"))
    return best(visits.join(candidates, "cell").where(near)).select("ID", "rank", "similar_ID", "distance")
