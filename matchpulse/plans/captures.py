"""Jobs over stored profile-page captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.operators import posts as ps
from matchpulse.plans.context import FETCHED, RAW_TWEETS_ZONE, JobContext
from matchpulse.session import checkpoint_root
from matchpulse.sources import captures as cap
from matchpulse.sources.lake import on_dates
from matchpulse.sources.tables import RAW_TWEETS


def ingest_tweet_rows(ctx: JobContext, skip_complete: bool = False) -> list:
    """Extract raw tweet rows from the captures and write the raw tweet zone.

    The date of each visit is known without its HTML, so the HTML is read for
    the dates to be written only. ``skip_complete`` leaves complete dates alone.
    Returns all dates that have visits of listed clubs.
    """
    path, captures, clubs = ctx.zone(RAW_TWEETS_ZONE), ctx.table("captures"), ctx.table("clubs")
    checkpoint_root(ctx.spark)
    visits = cap.visit_dates(captures, clubs).checkpoint()
    wanted = {r[0] for r in visits.select("run_date").distinct().collect()}
    todo = wanted - (ctx.lake.complete_dates(path) if skip_complete else set())
    if todo:
        if todo != wanted:
            visits = visits.where(on_dates(todo))
            # A few days for each open date: one small value per day.
            days = [r[0] for r in visits.select(F.explode(F.sequence("run_date", F.to_date("last_fetch")))).distinct().collect()]
            captures = captures.where(cap.fetched_on(days))
        ctx.lake.write_dates(cap.raw_tweets_from_captures(captures, clubs, visits=visits), path, todo)
    return list(wanted)


def ingest_tweets(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stored profile captures to raw tweet rows: post cards and follower
    counts extracted, clubs labelled from the profile url, incomplete cards
    and scrolled-in repeats dropped; written to the raw tweet zone by run_date."""
    ctx = JobContext(spark, data_dir, lake_root, FETCHED)
    dates = ingest_tweet_rows(ctx)
    return ctx.lake.read(ctx.zone(RAW_TWEETS_ZONE), RAW_TWEETS, dates)


def capture_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored profile visit: club, snapshots, cards, complete and kept
    cards, whether the header was there, and when the visit started."""
    ctx = JobContext(spark, data_dir, None, FETCHED)
    return cap.visit_summary(ctx.table("captures"), ctx.table("clubs"))


def viewer_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each club's viewers who react to its posts, from each post's own
    view count at its latest sighting."""
    ctx = JobContext(spark, data_dir, None, FETCHED)
    raw = cap.raw_tweets_from_captures(ctx.table("captures"), ctx.table("clubs"), views_scope="card")
    posts = ps.with_reactions(ps.latest_counts(ps.sightings(raw)))
    seen = F.col("views") > 0
    total = lambda c: F.coalesce(F.sum(F.when(seen, F.col(c))), F.lit(0)).cast("bigint")
    return (posts.groupBy("club").agg(F.count(F.lit(1)).alias("posts"), F.count_if(seen).alias("viewed"), total("views").alias("views"),
                                      total("reactions").alias("reactions"))
            .withColumn("response", F.try_divide(F.col("reactions").cast("double"), F.col("views").cast("double"))))
