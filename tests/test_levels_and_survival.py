"""Level shifts against all possible cuts, and survival against a table worked by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from matchpulse.operators.level_shifts import level_shifts, stretches
from matchpulse.operators.survival import spell_survival


def all_cuts(n, least, start=0):
    if n - start < least:
        return
    yield (start,)
    for cut in range(start + least, n - least + 1):
        for rest in all_cuts(n, least, cut):
            yield (start, *rest)


def test_stretches_match_all_cuts():
    pick = random.Random(9)
    for _ in range(150):
        y = np.array([pick.choice([0.0, 1.0, 1.0, 5.0]) + 4 * (i > pick.randrange(20)) for i in range(pick.randrange(4, 17))])
        penalty = 2 * y.var() * np.log(len(y))
        cost = lambda c: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() + penalty for a, b in zip(c, (*c[1:], len(y)), strict=True))
        want = min(all_cuts(len(y), 3), key=lambda c: (round(cost(c), 7), len(c), c))
        assert tuple(stretches(y, 3)) == want
    assert stretches(np.ones(40)) == [0]


def test_planted_shifts_are_found(spark):
    pick = random.Random(10)
    day = lambda i: dt.date(2027, 1, 1) + dt.timedelta(days=2 * i)
    rows = [("Town", day(i), (2.0 if i < 30 else 5.0 if i < 45 else 1.0) + pick.random()) for i in range(90)] + [("City", day(i), 1.0) for i in range(3)]
    pick.shuffle(rows)
    found = level_shifts(spark.createDataFrame(rows, "club string, run_date date, y double")).orderBy("club", "from_date").collect()
    assert [(r.club, r.from_date, r.to_date, r.days) for r in found] == [
        ("City", day(0), day(2), 3), ("Town", day(0), day(29), 30), ("Town", day(30), day(44), 15), ("Town", day(45), day(89), 45)]
    assert found[0].change is None and 2.5 < found[2].change < 3.5


def test_survival_of_open_and_ended_spells(spark):
    spells = [("Town", 10, True), ("Town", 10, False), ("Town", 20, True), ("Town", 30, False), ("City", 5, False), ("City", 20, True)]
    found = spell_survival(spark.createDataFrame(spells, "club string, days int, ended boolean")).collect()
    assert sorted((r.club or "", r.days, r.at_risk, r.ended, round(r.staying, 9)) for r in found) == [
        ("", 10, 5, 1, 0.8), ("", 20, 3, 2, round(0.8 / 3, 9)), ("City", 20, 1, 1, 0.0), ("Town", 10, 4, 1, 0.75), ("Town", 20, 2, 1, 0.375)]
