"""Dates on which a series moves to a new level and stays there.

A series is cut into stretches so that the squared differences from each stretch's mean
and a penalty for each stretch add up to the least possible sum. The best cut up to a
day follows from the best cuts up to earlier days, so all cuts are covered without
being listed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The search travels to Python workers by value, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_DAYS = 7
ROUNDING = 1e-9


def stretches(y: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """The first positions of the stretches, each of ``least`` entries or more. Of
    equally good cuts, the one with fewest stretches, then the earliest cuts."""
    n = len(y)
    if n < 2 * least:
        return [0]
    y = y - y.mean()
    penalty = 2 * y.var() * np.log(n)
    sums, squares = np.r_[0, np.cumsum(y)], np.r_[0, np.cumsum(y * y)]
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        sizes = end - starts
        total = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / sizes + penalty
        good = np.flatnonzero(total <= total.min() + ROUNDING * (1 + squares[-1]))
        count, cuts[end], start = min((len(cuts[s]), (*cuts[s], int(s)), s) for s in good)
        cost[end] = total[start]
    return list(cuts[n])


def level_shifts(series: DataFrame) -> DataFrame:
    """The stretches of each club's series (``club``, ``run_date``, ``y``).

    Returns ``club``, ``from_date``, ``to_date``, the number of entries ``days``, the
    mean ``level`` and its ``change`` from the stretch before. A series has one entry a
    day, so a task holds the days of one club.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("run_date")
        y, dates = rows["y"].to_numpy(), rows["run_date"].to_numpy()
        starts = stretches(y)
        ends = [*starts[1:], len(y)]
        levels = [float(y[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({"club": rows["club"].iloc[0], "from_date": dates[starts], "to_date": dates[np.array(ends) - 1],
                             "days": np.diff([*starts, len(y)]), "level": levels,
                             "change": [None, *(b - a for a, b in zip(levels, levels[1:], strict=False))]})

    return series.groupBy("club").applyInPandas(cut, "club string, from_date date, to_date date, days long, level double, change double")
