"""Nearest neighbours within groups against a plain search."""

from __future__ import annotations

import math
import random

from matchpulse.operators.neighbours import nearest_in_group


def test_neighbours_match_a_plain_search(spark):
    pick = random.Random(2)
    rows = []
    for i in range(400):
        # Few different values, so that many distances are equal.
        point = [float(pick.randrange(4)), float(pick.randrange(3)), pick.choice([0.0, pick.random()])]
        rows.append((i * 3, pick.choice(["a", "a", "a", "b"]), point))
    rows += [(5_000 + i, "twins", [1.0, 2.0, 3.0]) for i in range(40)] + [(9_000, "few", [0.0] * 3), (9_001, "few", [1.0] * 3), (9_002, "one", [0.0] * 3)]
    want = []
    for i, group, x in rows:
        others = sorted((math.dist(x, y), j) for j, g, y in rows if g == group and j != i)[:5]
        want += [(i, rank, j, round(d, 9)) for rank, (d, j) in enumerate(others, 1)]
    got = nearest_in_group(spark.createDataFrame(rows, "ID long, group string, features array<double>"), 5, 3).collect()
    assert sorted((r.ID, r.rank, r.similar_ID, round(r.distance, 9)) for r in got) == sorted(want)
