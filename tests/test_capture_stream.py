"""Visits that wait for snapshots, across restarts. All captures are made up."""

from __future__ import annotations

import datetime as dt

from matchpulse.plans.context import FETCHED, RAW_TWEETS_ZONE, JobContext
from matchpulse.sources.tables import CAPTURES
from matchpulse.streaming.jobs import stream_ingest_captures

DAY = dt.datetime(2027, 1, 1, 10)


def page(*texts):
    header = '<div class="p-hdr">' + '<span class="p-st">9</span>' * 3 + "</div>"
    counts = "".join(f'<div data-testid="{c}">1</div>' for c in ("retweet", "like", "reply"))
    cards = "".join(f'<article data-testid="tweet"><div data-testid="tweetText">{t}</div><time datetime="x"></time>{counts}</article>' for t in texts)
    return f'{header}{cards}<div class="r-vw"><a aria-label="5 Views"></a></div>'


def test_a_visit_waits_for_an_hour_and_is_replaced_by_late_snapshots(spark, tmp_path, lake_root):
    spark.createDataFrame([(1, "Town", "town", 1)], "club_id long, club string, handle string, league_id long").write.parquet(f"{tmp_path}/clubs.parquet")
    zone = JobContext(spark, str(tmp_path), lake_root, FETCHED)
    path = zone.zone(RAW_TWEETS_ZONE)

    def send(*captures):
        rows = [(visit + n, "https://microblog.example/town", n, at, page(*texts)) for visit, n, at, texts in captures]
        spark.createDataFrame(rows, CAPTURES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/captures.parquet")
        found = stream_ingest_captures(spark, str(tmp_path), lake_root).collect()
        stored = spark.read.parquet(path)
        assert sorted(r.tweet for r in found) == sorted(r.tweet for r in stored.collect()) and "run_date" in stored.columns
        waits = spark.read.parquet(f"{zone.lake.path('streams', 'ingest_captures')}/visits_waiting")
        last = waits.agg({"batch_id": "max"}).first()[0]
        return sorted(r.tweet for r in found), sorted(r.visit_id for r in waits.where(f"batch_id = {last} AND url IS NOT NULL").collect())

    minute = dt.timedelta(minutes=1)
    # The input ends here, so the rows of a waiting visit are returned as well.
    assert send((10, 0, DAY, ["a", "b"])) == (["a", "b"], [10])
    assert send((20, 0, DAY + 30 * minute, ["c"]), (20, 1, DAY + 31 * minute, ["d"]), (20, 2, DAY + 32 * minute, ["d"])) == (["a", "b", "c", "d"], [10])
    assert send((30, 0, DAY + 65 * minute, ["e"])) == (["a", "b", "c", "d", "e"], [30])
    # A snapshot after the hour is up, and a copy of one that is known.
    assert send((10, 1, DAY + minute, ["b", "f"]), (20, 0, DAY + 30 * minute, ["c"])) == (["a", "b", "c", "d", "e", "f"], [30])
    assert zone.lake.complete_dates(path) == set()
    assert send((50, 0, DAY + dt.timedelta(days=1), ["g"])) == (["a", "b", "c", "d", "e", "f", "g"], [50])
    assert zone.lake.complete_dates(path) == {DAY.date()}
