"""Word alignment against a plain table. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from matchpulse.operators import text_edits as te


def plain_common(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, best[j] = best[j], before + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


@pytest.mark.parametrize("bits", [1 << 30, 20])
def test_alignment_keeps_the_most_words(monkeypatch, bits):
    monkeypatch.setattr(te, "TABLE_BITS", bits)
    pick = random.Random(4)
    for _ in range(600):
        a, b = ([pick.choice("abcdef"[:pick.randrange(1, 7)]) for _ in range(pick.randrange(1, 25))] for _ in range(2))
        found = te.align(a, b)
        assert [w[1:] for w in found if w[0] != "+"] == a and [w[1:] for w in found if w[0] != "-"] == b
        assert sum(w[0] == "=" for w in found) == plain_common(a, b)


def test_edits_between_versions(spark):
    long = [f"w{i}" for i in range(6_000)]
    rows = [("Town", 1, "We won  today -2 +1", 1), ("Town", 1, "We\nwon -2 today", 2), ("Town", 1, "We Won", 3), ("City", 1, "alone", 1),
            ("City", 2, " ".join(long), 1), ("City", 2, " ".join(long[3_000:] + long[:3_000]), 2)]
    found = te.text_edits(spark.createDataFrame(rows, "club string, at int, tweet string, seen int"), ("club", "at"), "tweet", ("seen", "tweet"))
    got = sorted(tuple(r) for r in found.collect())
    assert [r[:6] for r in got] == [("City", 2, 2, 3_000, 3_000, 3_000), ("Town", 1, 2, 3, 2, 1), ("Town", 1, 3, 1, 3, 1)]
    assert got[2][6] == "=We -won --2 -today +Won"
