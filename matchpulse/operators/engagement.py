"""Club-level engagement over formatted tweets, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.functions.metrics import reactions


def club_daily(formatted: DataFrame) -> DataFrame:
    """Per club and run date: rows, distinct posts, greatest followers,
    reactions (rows with a missing count skipped), mean fidelity, sentiment
    and reactions per hour."""
    r = reactions(F.col("retweet"), F.col("likes"), F.col("replies"))
    return (formatted.groupBy("club", "run_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("posting_time", "tweet").alias("posts"),
                 F.max("followers").alias("followers"),
                 F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias("reactions"),
                 F.avg("fidelity").alias("mean_fidelity"),
                 F.avg("sentiment").alias("mean_sentiment"),
                 F.avg("reaction_per_hour").alias("mean_reaction_per_hour")))


def league_of(clubs: DataFrame) -> DataFrame:
    """``(club, league_id)`` of the caller's list: small and fixed-size."""
    return clubs.select("club", "league_id").where(F.col("club").isNotNull()).dropDuplicates(["club"])


def rank_daily(daily: DataFrame, clubs: DataFrame) -> DataFrame:
    """Dense rank of clubs by mean fidelity per run date, overall and in their league."""
    rows = daily.where(F.col("mean_fidelity").isNotNull()).join(league_of(clubs), "club", "left")
    overall = Window.partitionBy("run_date").orderBy(F.col("mean_fidelity").desc())
    in_league = Window.partitionBy("run_date", "league_id").orderBy(F.col("mean_fidelity").desc())
    return rows.select(
        "run_date", "club", "league_id", "mean_fidelity",
        F.dense_rank().over(overall).cast("int").alias("rank_overall"),
        F.when(F.col("league_id").isNotNull(), F.dense_rank().over(in_league)).cast("int").alias("rank_in_league"))


def share_of_voice(daily: DataFrame, clubs: DataFrame) -> DataFrame:
    """Each listed club's share of its league's reactions per run date."""
    rows = daily.join(league_of(clubs).where(F.col("league_id").isNotNull()), "club", "inner")
    total = F.sum("reactions").over(Window.partitionBy("run_date", "league_id"))
    with_total = rows.select("run_date", "league_id", "club", "reactions", total.cast("bigint").alias("league_reactions"))
    share = F.try_divide(F.col("reactions").cast("double"), F.col("league_reactions").cast("double"))
    return with_total.select("run_date", "league_id", "club", "reactions", "league_reactions", share.alias("share"))


AGE_BUCKETS = ((0, 1, "0-1"), (1, 3, "1-3"), (3, 6, "3-6"), (6, 12, "6-12"), (12, 24, "12-24"),
               (24, 72, "24-72"), (72, None, "72+"))


def by_age_bucket(formatted: DataFrame) -> DataFrame:
    """Rows, mean likes and mean reactions per hour by elapsed-hours bucket."""
    e = F.col("elapsed_h")
    bucket = None
    for low, high, name in AGE_BUCKETS:
        cond = (e >= low) if high is None else ((e >= low) & (e < high))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (formatted.where(e.isNotNull() & (e >= 0))
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("likes").alias("mean_likes"),
                 F.avg("reaction_per_hour").alias("mean_reaction_per_hour")))


def weekly_rollup(formatted: DataFrame, clubs: DataFrame) -> DataFrame:
    """Reaction totals per week at three levels in one result: per club
    (with its league), per league, and overall; one rollup aggregation."""
    r = reactions(F.col("retweet"), F.col("likes"), F.col("replies"))
    rows = (formatted.where(r.isNotNull())
            .select(F.date_sub(F.next_day("run_date", "Mon"), 7).alias("week"), "club", r.alias("_r"))
            .join(league_of(clubs), "club", "left"))
    rolled = (rows.rollup("week", "league_id", "club")
              .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("reactions"),
                   F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "club").when(F.col("_g") == 1, "league").when(F.col("_g") == 3, "all")
    return (rolled.withColumn("level", level).where(F.col("level").isNotNull())
            .select("level", "week", "league_id", "club", "rows", "reactions"))


def combined_summary(formatted_tweets: DataFrame, formatted_players: DataFrame) -> DataFrame:
    """Per club and run date of the combined table, without building the
    pairs: each side is aggregated on its own and the two summaries joined,
    so the tweets-times-players fan-out never materialises."""
    t = formatted_tweets.groupBy("club", "run_date").agg(
        F.count(F.lit(1)).alias("tweet_rows"), F.avg("fidelity").alias("mean_fidelity"))
    p = formatted_players.groupBy("club", "run_date").agg(
        F.count(F.lit(1)).alias("player_rows"), F.sum("buts").cast("bigint").alias("goals"),
        F.avg(F.when(F.col("note_moy") > 0, F.col("note_moy").cast("double"))).alias("mean_rating"))
    joined = t.join(p, ["club", "run_date"], "inner")
    return joined.select("club", "run_date", "tweet_rows", "player_rows",
                         (F.col("tweet_rows") * F.col("player_rows")).alias("pairs"),
                         "mean_fidelity", "goals", "mean_rating")
