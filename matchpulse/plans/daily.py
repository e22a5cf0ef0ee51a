"""The dated dataflow: captures and API pages through raw, formatted and
combined zones, for one run date or for every date.

Every stage writes its output for a date and marks the date complete only
after the write committed. A rerun, after a stop at any stage or after
completion, skips the stages whose output for the date is complete and redoes
the rest, so the result is the same and other dates are untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.operators import combine as cmb
from matchpulse.operators import pages as pg
from matchpulse.operators import players as pl
from matchpulse.operators import tweets as tw
from matchpulse.plans.captures import ingest_tweet_rows
from matchpulse.plans.context import (
    COMBINED_ZONE,
    FETCHED,
    FORMAT_PLAYERS_ZONE,
    FORMAT_TWEETS_ZONE,
    RAW_PLAYERS_ZONE,
    RAW_TWEETS_ZONE,
    JobContext,
)
from matchpulse.plans.pages import SEASON, ingest_player_rows, quarantine_unusable
from matchpulse.sources import api_pages as api
from matchpulse.sources import captures as cap
from matchpulse.sources.lake import on_dates, write_csv
from matchpulse.sources.tables import COMBINED, FORMATTED_PLAYERS, FORMATTED_TWEETS, RAW_PLAYERS, RAW_TWEETS


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _stage(ctx: JobContext, zone, day: dt.date, build) -> None:
    """Run ``build()`` and overwrite ``day`` of ``zone`` with it, unless complete."""
    path = ctx.zone(zone)
    if not ctx.lake.is_complete(path, day):
        ctx.lake.write_one_date(build(), path, day)


def _captures_near(ctx: JobContext, day: dt.date) -> DataFrame:
    """Captures that can belong to a visit starting on ``day``: fetched from
    the day before to the day after (a visit lasts seconds, so whole visits are
    kept), plus those without a fetch time. The range filter reaches the
    Parquet scan; visits of other days are dropped when the date is written."""
    start = dt.datetime.combine(day - dt.timedelta(days=1), dt.time())
    end = start + dt.timedelta(days=3)
    ts = F.col("fetched_at")
    return ctx.table("captures").where(ts.isNull() | ((ts >= F.lit(start)) & (ts < F.lit(end))))


def _pages_on(ctx: JobContext, day: dt.date) -> DataFrame:
    start = dt.datetime.combine(day, dt.time())
    ts = F.col("fetched_at")
    pages = ctx.table("player_pages").where((ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1))))
    return api.parse_fetches(pages)


def run_date_stages(ctx: JobContext, day: dt.date, export: bool = True) -> DataFrame:
    """All stages for one run date; returns the combined rows of that date."""
    lake = ctx.lake
    _stage(ctx, RAW_TWEETS_ZONE, day,
           lambda: cap.raw_tweets_from_captures(_captures_near(ctx, day), ctx.table("clubs")))

    def raw_players():
        parsed = _pages_on(ctx, day)
        quarantine_unusable(ctx, parsed)
        return pg.raw_players_from_pages(parsed, ctx.table("clubs"), SEASON)

    _stage(ctx, RAW_PLAYERS_ZONE, day, raw_players)
    _stage(ctx, FORMAT_TWEETS_ZONE, day, lambda: tw.format_tweets(
        lake.read(ctx.zone(RAW_TWEETS_ZONE), RAW_TWEETS, [day]), ctx.table("lexicon")))
    _stage(ctx, FORMAT_PLAYERS_ZONE, day, lambda: pl.format_players(
        lake.read(ctx.zone(RAW_PLAYERS_ZONE), RAW_PLAYERS, [day]).select(*pl.RAW_PLAYER_COLUMNS[:22], "run_date")))
    _stage(ctx, COMBINED_ZONE, day, lambda: cmb.combine(
        lake.read(ctx.zone(FORMAT_TWEETS_ZONE), FORMATTED_TWEETS, [day]),
        lake.read(ctx.zone(FORMAT_PLAYERS_ZONE), FORMATTED_PLAYERS, [day])))
    combined = lake.read(ctx.zone(COMBINED_ZONE), COMBINED, [day])
    if export:
        write_csv(combined, lake.path("export", f"combined_csv/run_date={day.isoformat()}"))
    return combined


def latest_common_date(ctx: JobContext) -> dt.date | None:
    """Default run date: the latest date on which both captures and usable
    API pages exist, else the latest capture date."""
    caps = (ctx.table("captures").where(F.col("fetched_at").isNotNull())
            .select(F.to_date("fetched_at").alias("d")).distinct())
    pages = (ctx.table("player_pages").where((F.col("http_status") == 200) & (F.col("season") == SEASON))
             .select(F.to_date("fetched_at").alias("d")).distinct())
    both = caps.join(pages, "d").agg(F.max("d")).first()[0]
    return both or caps.agg(F.max("d")).first()[0]


def daily_run(spark: SparkSession, data_dir: str, run_date=None, lake_root: str | None = None) -> DataFrame:
    """One run date end to end: raw, formatted and combined zones and the CSV
    export; returns the combined rows of that date."""
    ctx = JobContext(spark, data_dir, lake_root, FETCHED)
    day = _as_date(run_date) if run_date is not None else latest_common_date(ctx)
    if day is None:
        return spark.createDataFrame([], COMBINED)
    return run_date_stages(ctx, day)


def backfill_history(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every run date's combined rows from all stored captures and API pages.

    Each stage handles all of its incomplete dates in one job (one shuffle,
    dynamic partition overwrite), so the work does not grow with the number
    of dates, and a rerun resumes with the dates not yet complete.
    """
    ctx = JobContext(spark, data_dir, lake_root, FETCHED)
    lake = ctx.lake
    tweet_dates = set(ingest_tweet_rows(ctx, skip_complete=True))
    player_dates = set(ingest_player_rows(ctx))

    def refresh(zone, dates, build, rebalance=True):
        path = ctx.zone(zone)
        todo = set(dates) - lake.complete_dates(path)
        if todo:
            lake.write_dates(build(todo), path, todo, rebalance=rebalance)

    refresh(FORMAT_TWEETS_ZONE, tweet_dates, lambda ds: tw.format_tweets(
        lake.read(ctx.zone(RAW_TWEETS_ZONE), RAW_TWEETS, ds), ctx.table("lexicon")))
    refresh(FORMAT_PLAYERS_ZONE, player_dates, lambda ds: pl.format_players(
        lake.read(ctx.zone(RAW_PLAYERS_ZONE), RAW_PLAYERS, ds).select(*pl.RAW_PLAYER_COLUMNS[:22], "run_date")))
    both = sorted(tweet_dates & player_dates - {None})
    refresh(COMBINED_ZONE, both, lambda ds: cmb.combine(
        lake.read(ctx.zone(FORMAT_TWEETS_ZONE), FORMATTED_TWEETS, ds),
        lake.read(ctx.zone(FORMAT_PLAYERS_ZONE), FORMATTED_PLAYERS, ds)), rebalance=False)
    return lake.read(ctx.zone(COMBINED_ZONE), COMBINED, both)


def incremental_format_tweets(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Format only the run dates of the stored raw tweets not yet formatted.

    A date is marked complete only after its write succeeded, so a stop
    part-way leaves it incomplete and the next run redoes it.
    """
    ctx = JobContext(spark, data_dir, lake_root)
    raw = ctx.table("tweet_snapshots")
    path = ctx.zone(FORMAT_TWEETS_ZONE)
    dates = {r[0] for r in raw.select("run_date").distinct().collect()}
    todo = dates - ctx.lake.complete_dates(path)
    if todo:
        fresh = tw.format_tweets(raw.where(on_dates(todo)), ctx.table("lexicon"))
        ctx.lake.write_dates(fresh, path, todo)
    return ctx.lake.read(path, FORMATTED_TWEETS, dates)
