"""Silent profiles over captures that arrive in any order. All captures are made up."""

from __future__ import annotations

import datetime as dt
import random

from matchpulse.plans.context import JobContext
from matchpulse.sources.tables import CAPTURES, CLUBS
from matchpulse.streaming.jobs import stream_silent_profiles

START, HOUR = dt.datetime(2027, 1, 1), dt.timedelta(hours=1)


def test_alerts_survive_restarts_and_late_captures(spark, tmp_path, lake_root):
    clubs = [(i, f"Club {i}", f"club{i}", 1) for i in range(4)]
    spark.createDataFrame([dict(zip(("club_id", "club", "handle", "league_id"), c, strict=True)) for c in clubs], CLUBS).write.parquet(f"{tmp_path}/clubs.parquet")
    pick = random.Random(6)
    hours = {0: [0, 3, 27, 52, 53, 120], 1: sorted(pick.sample(range(200), 12)), 2: [10], 9: [240]}
    rows = [(f"https://microblog.example/club{c}", h) for c, times in hours.items() for h in times] * 2 + [("https://microblog.example/club3", None)]
    pick.shuffle(rows)
    captures = [(i, url, 0, None if h is None else START + h * HOUR, "") for i, (url, h) in enumerate(rows)]
    for number in range(4):
        spark.createDataFrame(captures[number::4], CAPTURES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/captures.parquet")
        found = stream_silent_profiles(spark, str(tmp_path), lake_root).collect()
        seen = [c for n in range(number + 1) for c in captures[n::4] if c[3]]
        now, want = max(c[3] for c in seen), set()
        for i in range(4):
            times = sorted({c[3] for c in seen if c[1].endswith(f"club{i}")})
            want |= {(i, a) for a, b in zip(times, times[1:] + [now]) if b - a > 24 * HOUR} or (set() if times else {(i, None)})
        assert len(found) == len(want) and {(r.club_id, r.silent_since) for r in found} == want
    # Nothing new: the same result, and no alert was stored twice.
    assert {(r.club_id, r.silent_since) for r in stream_silent_profiles(spark, str(tmp_path), lake_root).collect()} == want
    alerts = spark.read.parquet(JobContext(spark, str(tmp_path), lake_root).lake.path("streams", "silent_profiles") + "/alerts").collect()
    stored = [(r.club_id, r.silent_since) for r in alerts]
    assert len(stored) == len(set(stored)) and {w for w in want if w[1]} <= set(stored)
