"""How a post's likes grow with its age and level off.

The share of its final likes that a post has at some age follows one curve for all
posts, ``1 - exp(-(age / scale) ** shape)``. Two sightings of a post give the growth
between their ages whatever its level, so the curve is fitted to mean growth by pairs of
ages. Each post's own level then follows from its last count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.operators.posts import POST_KEY

# Steps for each doubling of the age, by which growth is averaged, and the range of ages
# in hours; a post's first minutes say little.
STEPS, YOUNGEST, OLDEST = 8, 0.1, 10_000.0


def fit_curve(growth: pd.DataFrame) -> tuple[float, float]:
    """``scale`` in hours and ``shape`` with the least squared error, from rows of
    ``young`` and ``old`` (mean log ages), mean log ``growth`` and their number ``n``."""
    young, old, grown, n = (growth[c].to_numpy(float) for c in ("young", "old", "growth", "n"))
    share = lambda age, scale, shape: np.log(-np.expm1(-np.exp(np.clip(shape * (age - scale), -30, 5))))
    error = lambda at: (n * (share(old, *at) - share(young, *at) - grown) ** 2).sum()
    best, width = (np.log(12.0), 1.0), np.array([3.0, 0.8])
    for _ in range(25):  # a grid that narrows around its best point
        grid = [(best[0] + a * width[0], max(0.05, best[1] + b * width[1])) for a in np.linspace(-1, 1, 9) for b in np.linspace(-1, 1, 9)]
        best, width = min(grid, key=error), width * 0.6
    return float(np.exp(best[0])), float(best[1])


def predict_likes(sightings: DataFrame) -> DataFrame:
    """For each post with two sightings or more, the likes expected at the latest one,
    from the earlier ones alone, and the level at which they should end.

    Sightings before the posting time or without a count of likes are left out. Only
    mean growth by pairs of ages reaches the driver, about ten thousand rows at most.
    """
    age = (F.unix_micros("request_time") - F.unix_micros("posting_time")) / F.lit(3600e6)
    counts = (sightings.where((F.col("likes") >= 0) & (F.col("request_time") >= F.col("posting_time")))
              .groupBy(*POST_KEY, "request_time").agg(F.max("likes").alias("likes")))
    seen = F.struct("request_time", "likes", F.ln(F.greatest(F.lit(YOUNGEST), F.least(F.lit(OLDEST), age))).alias("age"))
    series = counts.groupBy(*POST_KEY).agg(F.array_sort(F.collect_list(seen)).alias("s")).where(F.size("s") > 1)
    n = F.size("s")
    pairs = series.where(n > 2).select(F.explode(F.arrays_zip(F.slice("s", F.lit(1), n - 2).alias("a"), F.slice("s", F.lit(2), n - 2).alias("b"))).alias("p"))
    step = lambda c: F.floor(F.col(c) * (STEPS / np.log(2)))
    growth = pairs.groupBy(step("p.a.age").alias("i"), step("p.b.age").alias("j")).agg(
        F.avg("p.a.age").alias("young"), F.avg("p.b.age").alias("old"), F.count(F.lit(1)).alias("n"),
        F.avg(F.log1p("p.b.likes") - F.log1p("p.a.likes")).alias("growth")).toPandas()
    scale, shape = fit_curve(growth) if len(growth) else (12.0, 1.0)

    def share(log_age: Column) -> Column:
        return F.ln(-F.expm1(-F.exp(F.lit(shape) * (log_age - F.lit(float(np.log(scale)))))))

    last, held = F.element_at("s", -2), F.element_at("s", -1)
    level = F.log1p(last["likes"]) - share(last["age"])
    return series.select(*POST_KEY, held["request_time"].alias("seen_at"), held["likes"].alias("actual"),
                         F.expm1(level + share(held["age"])).alias("predicted"), F.expm1(level).alias("final_likes"))
