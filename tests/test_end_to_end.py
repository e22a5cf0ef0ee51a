"""The dated flow on made-up captures and API pages that share run dates."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from capture_model import raw_tweets
from matchpulse.plans import captures, daily, players
from matchpulse.sources.captures import PROFILE_BASE, raw_tweets_from_captures
from matchpulse.sources.lake import Lake
from matchpulse.sources.tables import read_table
from matchpulse.streaming import jobs as streams
from oracle import canon

DAYS = [dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 5)]


def _at(day, hour=10, minute=0):
    return dt.datetime.combine(day, dt.time(hour, minute), dt.timezone.utc)


def _html(text, likes):
    """A made-up profile page with one post."""
    return ('<div class="p-hdr"><span class="p-st">Reds</span><span class="p-st">@reds</span><span class="p-st">2K</span></div>'
            f'<article data-testid="tweet"><div data-testid="tweetText">{text}</div>'
            '<time datetime="2026-09-01T08:00:00.000Z"></time><div data-testid="retweet">1</div>'
            f'<div data-testid="like">{likes}</div><div data-testid="reply">3</div></article>'
            '<div class="r-vw"><a aria-label="15 Views"></a></div>')


def _page(goals):
    """A made-up API response with two players, one of a club that is not listed."""
    def entry(i, club):
        stats = {"team": {"name": club}, "games": {"appearences": 4, "minutes": 300, "rating": "7.5", "position": "Attacker"},
                 "goals": {"total": goals, "assists": 2}, "passes": {"key": 2}, "tackles": {"interceptions": 1}}
        return {"player": {"id": i, "name": f"P{i}", "height": "180 cm"}, "statistics": [stats]}

    return json.dumps({"get": "players", "parameters": {"league": "39", "page": "1", "season": "2026"}, "errors": [],
                       "results": 2, "paging": {"current": 1, "total": 1}, "response": [entry(1, "Reds"), entry(2, "Elsewhere")]})


@pytest.fixture()
def made_up(tmp_path, sf001):
    """Input tables with a visit and a page fetch on each of ``DAYS``, and one
    visit without a fetch time."""
    folder = tmp_path / "in"
    folder.mkdir()

    def put(name, rows):
        schema = pq.read_schema(f"{sf001}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([{f: r.get(f) for f in schema.names} for r in rows], schema), folder / f"{name}.parquet")

    put("clubs", [{"club_id": 1, "club": "Reds", "handle": "reds", "league_id": 39, "country": "x"}])
    put("lexicon", [{"token": "good", "valence": 2.0}])
    put("captures", [{"capture_id": 10 * i, "url": f"{PROFILE_BASE}reds", "snapshot_no": 0, "fetched_at": at, "html": _html(f"good {i}", i)}
                     for i, at in enumerate([*map(_at, DAYS), None])])
    put("player_pages", [{"fetch_id": i, "league": "39", "season": "2026", "page": 1, "fetched_at": _at(d), "http_status": 200,
                          "payload": _page(4 * i)} for i, d in enumerate(DAYS)])
    return str(folder)


WANT = [("Reds", 2000, i, 1, "P1", 7.5, 1.0 * i, 0.5, 4 * i + 2, d) for i, d in enumerate(DAYS)]


def _rows(df):
    return sorted((tuple(r) for r in df.select("club", "followers", "likes", "ID", "name", "note_moy", "ratio_but", "assist_ratio",
                                               "decisive", "run_date").collect()), key=lambda r: r[-1])


def test_combined_rows_by_hand(spark, made_up, tmp_path):
    assert _rows(daily.backfill_history(spark, made_up, lake_root=str(tmp_path / "a"))) == WANT
    for day, row in zip(DAYS, WANT, strict=True):
        assert _rows(daily.daily_run(spark, made_up, day, lake_root=str(tmp_path / "b"))) == [row]


def test_a_run_stopped_after_any_stage_resumes(spark, made_up, tmp_path, monkeypatch):
    lake, write = str(tmp_path / "lake"), Lake.write_dates
    for stage in ("raw/tweets", "raw/players", "format/tweets", "format/players", "combine/combined"):
        def stop(self, df, table_path, *args, stage=stage, **kwargs):
            assert not Lake.complete_dates(self, table_path) or "quarantine" in table_path, "a complete date is written again"
            write(self, df, table_path, *args, **kwargs)
            if table_path.endswith(stage):
                raise KeyboardInterrupt
        monkeypatch.setattr(Lake, "write_dates", stop)
        with pytest.raises(KeyboardInterrupt):
            daily.backfill_history(spark, made_up, lake_root=lake)
    assert _rows(daily.backfill_history(spark, made_up, lake_root=lake)) == WANT


def test_visits_without_a_time_are_stored(spark, made_up, tmp_path):
    got = captures.ingest_tweets(spark, made_up, lake_root=str(tmp_path / "lake"))
    assert sorted((r.tweet, r.run_date) for r in got.collect()) == [("good 0", DAYS[0]), ("good 1", DAYS[1]), ("good 2", DAYS[2]), ("good 3", None)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_captures_against_an_html_parser(spark, data_root, tables, tmp_path):
    folder = f"{data_root}/{tables}"
    if not os.path.exists(folder):
        pytest.skip("these tables are optional")
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    want = raw_tweets(read("captures"), read("clubs"), PROFILE_BASE)
    got = captures.ingest_tweets(spark, folder, lake_root=str(tmp_path / "lake"))
    plain = lambda rows: canon([tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows])
    assert plain(map(tuple, got.collect())) == plain(want)
    kept = captures.capture_visit_summary(spark, folder).agg(F.sum("kept")).first()[0]
    assert kept == len(want)
    own = raw_tweets_from_captures(*(read_table(spark, folder, t) for t in ("captures", "clubs")), views_scope="card")
    want = raw_tweets(read("captures"), read("clubs"), PROFILE_BASE, "card")
    assert plain(map(tuple, own.collect())) == plain(want)
    found = captures.viewer_response(spark, folder).collect()
    assert {r.club for r in found} == {r[0] for r in want if r[4] and r[3]}
    assert all(r.viewed <= r.posts and (r.response is None) == (r.views == 0) for r in found) and any(r.response for r in found)


def test_closed_spells_are_not_written_again(spark, sf01, tmp_path):
    source, lake = tmp_path / "in", tmp_path / "lake"
    source.mkdir()
    table = pq.read_table(f"{sf01}/player_snapshots.parquet")
    dates = sorted(d for d in set(table["run_date"].to_pylist()) if d)
    seen = {}
    for last in (dates[len(dates) // 2], dates[-1], dates[-1]):
        rows = table.filter(pa.array(d is not None and d <= last for d in table["run_date"].to_pylist()))
        pq.write_table(rows, source / "player_snapshots.parquet")
        got = canon([tuple(r) for r in players.player_club_history(spark, str(source), lake_root=str(lake)).collect()])
        whole = players.player_club_history(spark, str(source), lake_root=str(tmp_path / f"new-{len(seen)}"))
        assert got == canon([tuple(r) for r in whole.collect()])
        files = {p: p.stat().st_mtime_ns for p in lake.rglob("closed_spells/**/*.parquet")}
        assert seen.items() <= files.items()
        seen = files


def test_alerts_are_stored_with_the_batch_that_raises_them(spark, tmp_path, sf001):
    source = tmp_path / "in"
    (source / "tweet_snapshots.parquet").mkdir(parents=True)
    pq.write_table(pa.table({"token": ["bad"], "valence": [-3.0]}), source / "lexicon.parquet")
    schema = pq.read_schema(f"{sf001}/tweet_snapshots.parquet")

    def send(n, text, name):
        # Made-up posts.
        rows = [{"club": "Reds", "tweet": f"{text} {i}", "request_time": _at(DAYS[0], 10, i), "run_date": DAYS[0]} for i in range(n)]
        pq.write_table(pa.Table.from_pylist([{f: r.get(f) for f in schema.names} for r in rows], schema),
                       source / "tweet_snapshots.parquet" / f"{name}.parquet")
        final = streams.stream_sentiment_alerts(spark, str(source), lake_root=str(tmp_path / "lake")).collect()
        return len(final), spark.read.parquet(str(next((tmp_path / "lake").rglob("alerts")))).count()

    assert send(4, "bad", "a") == (0, 0)
    assert send(2, "bad luck", "b") == (1, 1)
    assert send(30, "fine", "c") == (0, 1)
