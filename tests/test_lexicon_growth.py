"""Valences of unlisted words against a direct solution. All words are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from matchpulse.operators.lexicon_growth import expand_lexicon


def test_valences_solve_the_equations(spark):
    pick = random.Random(8)
    posts = [[f"w{int(pick.expovariate(0.08))}" for _ in range(pick.randrange(0, 9))] for _ in range(250)]
    posts += [["far", "farther"], ["farther", "w3"], ["island", "sand"], ["alone"], ["good"], []]
    listed = {"w1": 2.0, "w5": -3.0, "w9": 0.5, "good": 3.0, "unused": 1.0}
    words = sorted({w for p in posts for w in p})
    at = {w: i for i, w in enumerate(words)}
    links = np.zeros((len(words), len(words)))
    for post in posts:
        for a, b in combinations(sorted(set(post)), 2):
            links[at[a], at[b]] += 1
            links[at[b], at[a]] += 1
    near = np.array([w in listed for w in words])
    for _ in words:
        near |= links @ near > 0
    open_ = [w for w in words if w not in listed and near[at[w]]]
    u, k = [at[w] for w in open_], [at[w] for w in words if w in listed]
    matrix = np.diag(links[u].sum(axis=1)) - links[np.ix_(u, u)]
    want = np.linalg.solve(matrix, links[np.ix_(u, k)] @ [listed[words[i]] for i in k])
    df = spark.createDataFrame([(p,) for p in posts], "tokens array<string>")
    got = {r.token: r for r in expand_lexicon(df, spark.createDataFrame(list(listed.items()), "token string, valence double")).collect()}
    assert set(got) == set(open_) and "island" not in got
    assert np.allclose([got[w].valence for w in open_], want, atol=1e-6)
    assert all(got[w].posts == sum(w in p for p in posts) for w in open_)
    assert expand_lexicon(df.limit(0), spark.createDataFrame([], "token string, valence double")).count() == 0


def test_no_table_passes_through_the_driver(spark, monkeypatch):
    """Made-up posts. With more words than may be broadcast, all joins are shuffled."""
    posts = spark.createDataFrame([(["good", "shirt", "red"],), (["red", "bad"],), (["shirt", "bad"],)], "tokens array<string>")
    listed = spark.createDataFrame([("good", 2.0), ("bad", -1.0)], "token string, valence double")
    want = sorted(map(tuple, expand_lexicon(posts, listed).collect()))
    plans, frame = [], type(posts)
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpoint(df))
    got = expand_lexicon(posts, listed, most_broadcast=0)
    assert sorted(map(tuple, got.collect())) == want and [r[0] for r in want] == ["red", "shirt"]
    assert len(plans) > 4 and not any("BroadcastExchange" in p for p in [*plans, got._jdf.queryExecution().toString()])
