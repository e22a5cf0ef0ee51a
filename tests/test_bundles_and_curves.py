"""Bundles against all subsets, and growth curves on posts made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from matchpulse.operators.bundles import item_bundles
from matchpulse.operators.growth_curve import predict_likes
from matchpulse.plans.posts import hashtag_bundles
from matchpulse.sources.tables import RAW_TWEETS


def test_bundles_match_all_subsets(spark):
    pick = random.Random(12)
    campaign = ["#a", "#b", "@c"]
    rows = [(pick.choice("XYZ"), [f"#{pick.choice('abcdefgh')}" for _ in range(pick.randrange(5))] + (campaign if pick.random() < 0.2 else []))
            for _ in range(80)] + [("X", ["#rare", "#a", "@rare"])] * 3 + [("Y", None), ("Y", [])]
    sets = [(c, frozenset(i or ())) for c, i in rows]
    names, want = sorted(set().union(*(s for _, s in sets))), {}
    for size in range(2, 8):
        for bundle in combinations(names, size):
            using = [(c, s) for c, s in sets if s.issuperset(bundle)]
            if len(using) >= 3 and frozenset.intersection(*(s for _, s in using)) == frozenset(bundle):
                want[bundle] = (len(using), len({c for c, _ in using}))
    got = item_bundles(spark.createDataFrame(rows, "club string, items array<string>")).collect()
    assert len(got) == len(want) and {tuple(r["items"]): (r.posts, r.clubs) for r in got} == want


def test_later_likes_are_predicted(spark):
    pick, start, rows, want = random.Random(13), dt.datetime(2027, 1, 1), [], {}
    for i in range(300):
        level, ages = pick.randrange(200, 50_000), sorted(pick.uniform(1, 90) for _ in range(pick.randrange(1, 6)))
        likes = [round(level * (1 - math.exp(-((a / 20) ** 0.8)))) for a in ages]
        rows += [("Town", start, f"post {i}", start + dt.timedelta(hours=a), n) for a, n in zip(ages, likes, strict=True)]
        if len(ages) > 1:
            want[f"post {i}"] = (likes[-1], level)
    rows += [("Town", start, "post 0", start - dt.timedelta(hours=1), 5), ("Town", start, "post 0", start, None), ("Town", start, "once", start, 3)]
    got = predict_likes(spark.createDataFrame(rows, "club string, posting_time timestamp, tweet string, request_time timestamp, likes long")).collect()
    assert {r.tweet: r.actual for r in got} == {t: a for t, (a, _) in want.items()}
    for r in got:
        assert abs(r.predicted / r.actual - 1) < 0.06 and abs(r.final_likes / want[r.tweet][1] - 1) < 0.1 and r.final_likes >= r.predicted


def test_bundles_of_posts_have_their_marks(spark, tmp_path):
    tweet = "Big #Derby day, @Town! #derby"
    rows = [("Town", "1", dt.datetime(2027, 1, 2), f"2027-01-01T1{i}:00:00.000Z", tweet.upper() if i else tweet, *["1"] * 4, dt.date(2027, 1, 2)) for i in range(3)]
    spark.createDataFrame([dict(zip(("club", "followers", "request_time", "posting_time", "tweet", "retweet", "likes", "replies", "views", "run_date"), r, strict=True))
                           for r in rows], RAW_TWEETS).write.parquet(f"{tmp_path}/tweet_snapshots.parquet")
    assert [tuple(r) for r in hashtag_bundles(spark, str(tmp_path)).collect()] == [(["#derby", "@town"], 3, 1)]
