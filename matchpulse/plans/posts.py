"""Jobs over the stored raw tweet sightings (``tweet_snapshots``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchpulse.functions.parsing import is_blank, parse_compact_count, parse_posting_time, parse_rating
from matchpulse.functions.rule_sentiment import score_by_rules
from matchpulse.functions.sentiment import prepare_lexicon, with_sentiment
from matchpulse.functions.text import casefold_all, marked_tags, split_words, tokens
from matchpulse.operators import engagement as eg
from matchpulse.operators import posts as ps
from matchpulse.operators import text_stats as ts
from matchpulse.operators import tweets as tw
from matchpulse.operators.bundles import item_bundles
from matchpulse.operators.growth_curve import predict_likes
from matchpulse.operators.level_shifts import level_shifts
from matchpulse.operators.lexicon_growth import expand_lexicon
from matchpulse.operators.players import format_players, zero_fill
from matchpulse.operators.text_edits import text_edits
from matchpulse.operators.tweets import RAW_TWEET_COLUMNS
from matchpulse.plans.context import JobContext


def current_posts(ctx: JobContext) -> DataFrame:
    return ps.latest_counts(ps.sightings(ctx.table("tweet_snapshots")))


def distinct_formatted(ctx: JobContext) -> DataFrame:
    """Formatted tweets with exact repeated raw rows counted once."""
    raw = ctx.table("tweet_snapshots").select(*RAW_TWEET_COLUMNS).distinct()
    return tw.format_tweets(raw, ctx.table("lexicon"))


def scored_posts(ctx: JobContext) -> DataFrame:
    """Current posts with the sentiment of their text."""
    return with_sentiment(current_posts(ctx), ctx.table("lexicon"))


def tweet_latest_counts(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """One current row per post with the counts of its latest sighting; the
    reduced sightings and the current-post table are kept in the lake."""
    ctx = JobContext(spark, data_dir, lake_root)
    sights_path, raw = ctx.lake.path("current", "post_sightings"), ctx.table("tweet_snapshots")
    if stored := ctx.lake.latest_version(sights_path):
        # Upsert: stored sightings and new rows reduce to the same table in any
        # order, so a replayed or late run date never overwrites a later sighting.
        sights = ps.upsert_sightings(spark.read.parquet(stored), raw)
    else:
        sights = ps.sightings(raw)
    posts = ps.latest_counts(spark.read.parquet(ctx.lake.write_version(sights, sights_path)))
    return spark.read.parquet(ctx.lake.write_version(posts, ctx.lake.path("current", "posts")))


def text_versions(ctx: JobContext) -> DataFrame:
    """The texts of at least one word that a club showed for the same posting time,
    each with the time when it was first seen."""
    return (ps.post_rows(ctx.table("tweet_snapshots")).where(F.size(split_words(F.col("tweet"))) > 0)
            .groupBy(*ps.POST_KEY).agg(F.min("request_time").alias("first_seen")))


def post_text_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a club kept, removed and added from one version of a post to the next."""
    return text_edits(text_versions(JobContext(spark, data_dir)), ("club", "posting_time"), "tweet", ("first_seen", "tweet"))


def tweet_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like counts at the first and last sighting of posts seen twice or more,
    and the growth per hour between them."""
    ctx = JobContext(spark, data_dir)
    return ps.engagement_growth(ps.sightings(ctx.table("tweet_snapshots")))


def tweet_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours after posting at which a post first showed half its highest likes."""
    ctx = JobContext(spark, data_dir)
    return ps.half_life(ps.sightings(ctx.table("tweet_snapshots")))


def top_tweets_per_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five posts of each club with the most reactions at their latest sighting."""
    return ps.top_posts(current_posts(JobContext(spark, data_dir)), 5)


def hourly_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean likes per club and UTC hour of posting."""
    return ps.hourly_profile(current_posts(JobContext(spark, data_dir)))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts more than three standard deviations above their club's mean reactions."""
    return ps.outliers(current_posts(JobContext(spark, data_dir)))


def posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's posts grouped into bursts at most an hour apart."""
    return ps.bursts(current_posts(JobContext(spark, data_dir)))


def stratified_post_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of every club's posts, at least one each."""
    return ps.sample_posts(current_posts(JobContext(spark, data_dir)), seed)


def rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment of every distinct post text by the word lists in ``sentiment_terms``
    and the VADER method's rules for negations, boosters, idioms, capitals and marks."""
    ctx = JobContext(spark, data_dir)
    return score_by_rules(ctx.table("tweet_snapshots"), ctx.table("sentiment_terms"))


def sentiment_by_club_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean sentiment of each club's posts and shares of positive and negative posts."""
    posts = scored_posts(JobContext(spark, data_dir))
    month = F.trunc("posting_time", "month").alias("month")
    s = F.col("sentiment")
    return (posts.groupBy("club", month)
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(s).alias("mean_sentiment"),
                 F.avg(F.when(s >= 0.05, 1.0).otherwise(0.0)).alias("positive"),
                 F.avg(F.when(s <= -0.05, 1.0).otherwise(0.0)).alias("negative")))


def cross_club_repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post texts used by two or more clubs, ignoring case, spacing and Unicode form."""
    return ts.repeated_texts(current_posts(JobContext(spark, data_dir)))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts use each word, and how often in all."""
    return ts.word_frequencies(current_posts(JobContext(spark, data_dir)))


def hashtag_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags and account mentions per club: posts using each and total uses."""
    return ts.tag_counts(current_posts(JobContext(spark, data_dir)))


def club_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and run date: rows, posts, followers, reactions, mean fidelity and sentiment."""
    return eg.club_daily(distinct_formatted(JobContext(spark, data_dir)))


def engagement_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of time in which a club's reactions per row keep one level."""
    daily = eg.club_daily(distinct_formatted(JobContext(spark, data_dir))).where(F.col("reactions") >= 0)
    return level_shifts(daily.select("club", "run_date", F.log1p(F.col("reactions") / F.col("rows")).alias("y")))


def club_engagement_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs ranked each run date by mean fidelity, overall and within their league."""
    ctx = JobContext(spark, data_dir)
    return eg.rank_daily(eg.club_daily(distinct_formatted(ctx)), ctx.table("clubs"))


def club_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed club's share of its league's reactions per run date."""
    ctx = JobContext(spark, data_dir)
    return eg.share_of_voice(eg.club_daily(distinct_formatted(ctx)), ctx.table("clubs"))


def engagement_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean likes and mean reactions per hour by the age of the sighting."""
    return eg.by_age_bucket(distinct_formatted(JobContext(spark, data_dir)))


def league_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reactions per club, per league and overall in one result."""
    ctx = JobContext(spark, data_dir)
    return eg.weekly_rollup(distinct_formatted(ctx), ctx.table("clubs"))


def club_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's follower count per run date and the change since its previous run."""
    ctx = JobContext(spark, data_dir)
    per_day = (ctx.table("tweet_snapshots")
               .select("club", "run_date", parse_compact_count(F.col("followers")).alias("f"))
               .where(F.col("f").isNotNull())
               .groupBy("club", "run_date").agg(F.max("f").alias("followers")))
    w = Window.partitionBy("club").orderBy("run_date")
    prev = per_day.select("club", "run_date", "followers",
                          F.lag("run_date").over(w).alias("prev_run_date"),
                          F.lag("followers").over(w).alias("prev_followers"))
    change = F.col("followers") - F.col("prev_followers")
    return prev.select("club", "run_date", "followers", "prev_run_date", "prev_followers",
                       change.alias("change"),
                       F.try_divide(change.cast("double"), F.col("prev_followers").cast("double")).alias("pct_change"))


def sighting_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows read after their run date, posted after being read, or read
    more than a week after posting."""
    raw = JobContext(spark, data_dir).table("tweet_snapshots").select(*RAW_TWEET_COLUMNS)
    posted = parse_posting_time(F.col("posting_time"))
    rt = F.col("request_time")
    flags = raw.withColumns({
        "after_run_date": F.coalesce(F.to_date(rt) != F.col("run_date"), F.lit(False)),
        "posted_after_read": F.coalesce(posted > rt, F.lit(False)),
        "stale": F.coalesce(F.unix_micros(rt) - F.unix_micros(posted) > F.lit(604800 * 1_000_000), F.lit(False)),
    })
    return flags.where(F.col("after_run_date") | F.col("posted_after_read") | F.col("stale"))


def tweet_parse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and raw column: rows, nulls, values that fail to parse and distinct values."""
    raw = JobContext(spark, data_dir).table("tweet_snapshots")
    checks = {c: parse_compact_count(F.col(c)).isNull() for c in tw.COUNT_COLUMNS}
    checks["posting_time"] = parse_posting_time(F.col("posting_time")).isNull()
    checks["tweet"] = is_blank(F.col("tweet"))
    order = ("followers", "posting_time", "retweet", "likes", "replies", "views", "tweet")
    stacked = raw.select("run_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), checks[c].alias("bad"))
        for c in order])).alias("_c")).select("run_date", "_c.*")
    return (stacked.groupBy("run_date", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_if(F.col("value").isNotNull() & F.col("bad")).alias("unparsed"),
                 F.count_distinct("value").alias("distinct_values")))


def combined_club_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and run date of the combined table: rows on each side, pairs,
    mean fidelity, goals and mean rating, without double counting."""
    ctx = JobContext(spark, data_dir)
    tweets = tw.format_tweets(ctx.table("tweet_snapshots"), ctx.table("lexicon"))
    return eg.combined_summary(tweets, format_players(ctx.table("player_snapshots")))


def _squads(ctx: JobContext) -> DataFrame:
    """Per club: players at their latest run date (most matches, then smallest
    club on ties), goals, matches, goals per match and mean positive rating."""
    snaps = zero_fill(ctx.table("player_snapshots"))
    pref = F.struct((-F.unix_date("run_date")).alias("d"), (-F.col("matchs")).alias("m"), F.col("club").alias("c"),
                    F.col("buts"), F.col("note_moy"))
    latest = (snaps.groupBy("ID")
              .agg(F.min_by(F.struct("club", "buts", "matchs", "note_moy"), pref).alias("_p"))
              .select("ID", "_p.*"))
    rating = parse_rating(F.col("note_moy")).cast("double")
    goals, matches = F.sum("buts").cast("bigint"), F.sum("matchs").cast("bigint")
    return (latest.groupBy("club")
            .agg(F.count(F.lit(1)).alias("players"), goals.alias("goals"), matches.alias("_matches"),
                 F.avg(F.when(rating > 0, rating)).alias("mean_rating"))
            .withColumn("goals_per_match", F.try_divide(F.col("goals").cast("double"), F.col("_matches").cast("double"))))


def engagement_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club over the season: posts, mean reactions and sentiment next to
    the squad's goals, goals per match and mean rating."""
    ctx = JobContext(spark, data_dir)
    posts = ps.with_reactions(scored_posts(ctx))
    engagement = posts.groupBy("club").agg(F.count(F.lit(1)).alias("posts"),
                                           F.avg("reactions").alias("mean_reactions"),
                                           F.avg("sentiment").alias("mean_sentiment"))
    return engagement.join(_squads(ctx), "club").select(
        "club", "posts", "mean_reactions", "mean_sentiment", "players", "goals", "goals_per_match", "mean_rating")


def engagement_performance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation across clubs between engagement and goals per match."""
    rows = engagement_vs_performance(spark, data_dir).where(
        F.col("mean_reactions").isNotNull() & F.col("mean_sentiment").isNotNull()
        & F.col("goals_per_match").isNotNull())
    n = F.count(F.lit(1))

    def r(x: str, y: str):
        ok = (n >= 3) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0)
        return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.corr(x, y))))

    return rows.agg(n.alias("clubs"), r("mean_reactions", "goals_per_match").alias("r_reactions_goals"),
                    r("mean_sentiment", "goals_per_match").alias("r_sentiment_goals"))


def lexicon_expansion(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Valences for words that the lexicon lacks, from the words used with them. Listed
    and new words together are kept as a lexicon for sentiment scores."""
    ctx = JobContext(spark, data_dir, lake_root)
    listed = prepare_lexicon(ctx.table("lexicon"))
    words = current_posts(ctx).select(tokens(F.col("tweet")).alias("tokens"))
    found = expand_lexicon(words, listed).checkpoint()
    together = listed.select("token", F.col("valence").cast("double")).unionByName(found.select("token", "valence"))
    ctx.lake.write_version(together, ctx.lake.path("reports", "expanded_lexicon"))
    return found


def hashtag_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags and mentions that three posts or more use together."""
    posts = current_posts(JobContext(spark, data_dir))

    def tags(marker: str) -> Column:
        return F.transform(casefold_all(marked_tags(F.col("tweet"), marker)), lambda tag: F.concat(F.lit(marker), tag))

    return item_bundles(posts.select("club", F.concat(tags("#"), tags("@")).alias("items")))


def reaction_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likes expected at each post's latest sighting, from earlier ones, and in the end."""
    return predict_likes(ps.sightings(JobContext(spark, data_dir).table("tweet_snapshots")))
