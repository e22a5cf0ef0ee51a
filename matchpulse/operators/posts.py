"""Posts: merging daily sightings into one row per post, and what is built on it.

A post has no id in the source. It is identified by its club, its exact text
and the instant its posting time states (a fraction of seconds is optional
here). Rows without text or with an unreadable posting time belong to no post.

Sightings are first reduced per (post, request_time, run_date), then per post.
Both reductions are aggregations, which Spark combines map-side before the
shuffle, so a post or a text seen very many times does not end up whole in
one task. Reducing sightings is idempotent and order-independent, which makes
it the upsert of the current-post table: merging old sightings with new rows
and reducing again gives the same result in any split and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.functions.metrics import reactions_present
from matchpulse.functions.parsing import parse_compact_count, parse_posting_time_lenient
from matchpulse.operators.skew import top_k_per_group

POST_KEY = ("club", "posting_time", "tweet")
COUNTS = ("followers", "retweet", "likes", "replies", "views")

# Order of the sighting that wins at one request time: more likes, then
# retweets, replies, views, followers; null counts lowest.
_BEST = ("likes", "retweet", "replies", "views", "followers")


def post_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that belong to a post, with counts parsed."""
    parsed = {c: parse_compact_count(F.col(c)) for c in COUNTS}
    parsed["posting_time"] = parse_posting_time_lenient(F.col("posting_time"))
    return (raw.select("club", "tweet", "posting_time", "request_time", "run_date", *COUNTS)
            .withColumns(parsed)
            .where(F.col("tweet").isNotNull() & F.col("posting_time").isNotNull() & F.col("club").isNotNull()))


def reduce_sightings(rows: DataFrame) -> DataFrame:
    """One row per post, request time and run date with the best counts there.

    Accepts parsed post rows or an earlier output of itself (the upsert)."""
    best = F.max_by(F.struct(*COUNTS), F.struct(*_BEST))
    return (rows.groupBy(*POST_KEY, "request_time", "run_date").agg(best.alias("_b"))
            .select(*POST_KEY, "request_time", "run_date", *[F.col(f"_b.{c}").alias(c) for c in COUNTS]))


def sightings(raw: DataFrame) -> DataFrame:
    return reduce_sightings(post_rows(raw))


def upsert_sightings(current: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge new raw rows into stored sightings. A late or replayed run date
    never overwrites a later sighting: the latest is chosen, not the last."""
    return reduce_sightings(current.unionByName(post_rows(raw)))


def latest_counts(sights: DataFrame) -> DataFrame:
    """One current row per post: counts of its latest sighting (greatest
    request_time, then more likes, retweets, replies, views), first and last
    seen, number of distinct sighting times and run dates."""
    order = F.struct("request_time", *_BEST)
    latest = F.max_by(F.struct(*COUNTS), order)
    return (sights.groupBy(*POST_KEY)
            .agg(latest.alias("_l"),
                 F.min("request_time").alias("first_seen"),
                 F.max("request_time").alias("last_seen"),
                 F.count_distinct("request_time").alias("sightings"),
                 F.count_distinct("run_date").alias("run_dates"))
            .select(*POST_KEY, *[F.col(f"_l.{c}").alias(c) for c in COUNTS],
                    "first_seen", "last_seen", "sightings", "run_dates"))


def with_reactions(posts: DataFrame) -> DataFrame:
    """Add ``reactions``: sum of the non-null retweet, likes and replies."""
    return posts.withColumn("reactions", reactions_present(F.col("retweet"), F.col("likes"), F.col("replies")))


def engagement_growth(sights: DataFrame) -> DataFrame:
    """Posts seen at two or more times: likes at the first and last time and
    the growth per hour between them."""
    per_time = sights.groupBy(*POST_KEY, "request_time").agg(F.max("likes").alias("likes"))
    grown = (per_time.groupBy(*POST_KEY)
             .agg(F.min("request_time").alias("first_seen"), F.max("request_time").alias("last_seen"),
                  F.count(F.lit(1)).alias("_n"),
                  F.min_by("likes", "request_time").alias("likes_first"),
                  F.max_by("likes", "request_time").alias("likes_last"))
             .where(F.col("_n") >= 2))
    hours = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(3600e6)
    return grown.select(
        *POST_KEY, "first_seen", "last_seen", "likes_first", "likes_last", hours.alias("hours"),
        F.try_divide((F.col("likes_last") - F.col("likes_first")).cast("double"), hours).alias("likes_per_hour"))


def half_life(sights: DataFrame) -> DataFrame:
    """Hours after posting at which a post seen at three or more times first
    showed at least half of its highest like count."""
    per_time = sights.groupBy(*POST_KEY, "request_time").agg(F.max("likes").alias("likes"))
    stats = (per_time.groupBy(*POST_KEY)
             .agg(F.count(F.lit(1)).alias("_n"), F.max("likes").alias("max_likes"))
             .where((F.col("_n") >= 3) & (F.col("max_likes") > 0)))
    reached = (per_time.join(stats, list(POST_KEY))
               .where(F.col("likes") * 2 >= F.col("max_likes"))
               .groupBy(*POST_KEY, "max_likes").agg(F.min("request_time").alias("_t")))
    hours = (F.unix_micros("_t") - F.unix_micros("posting_time")) / F.lit(3600e6)
    return reached.select(*POST_KEY, "max_likes", hours.alias("half_life_h"))


def top_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` posts of each club with the most reactions at their latest
    sighting; ties by later posting time, then text."""
    order = [F.col("reactions").desc(), F.col("posting_time").desc(), F.col("tweet").asc()]
    ranked = top_k_per_group(with_reactions(posts).select(*POST_KEY, "reactions"), ["club"], order, k)
    return ranked.select("club", F.col("rank").cast("int").alias("rank"), "posting_time", "tweet", "reactions")


def hourly_profile(posts: DataFrame) -> DataFrame:
    """Posts and mean latest likes per club and UTC hour of posting."""
    per_hour = (posts.groupBy("club", F.hour("posting_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("posts"), F.avg("likes").alias("mean_likes")))
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("club"))
    return per_hour.select("club", F.col("hour").cast("int").alias("hour"), "posts", "mean_likes",
                           share.alias("share"))


def outliers(posts: DataFrame, min_posts: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Posts whose reactions exceed their club's mean by more than ``sigmas``
    population standard deviations, in clubs with at least ``min_posts``."""
    r = with_reactions(posts)
    stats = (r.groupBy("club").agg(F.count(F.lit(1)).alias("_n"), F.avg("reactions").alias("club_mean"),
                                   F.stddev_pop("reactions").alias("club_sd"))
             .where((F.col("_n") >= min_posts) & (F.col("club_sd") > 0)))
    joined = r.join(stats, "club")
    z = (F.col("reactions") - F.col("club_mean")) / F.col("club_sd")
    return (joined.where(F.col("reactions") > F.col("club_mean") + F.lit(sigmas) * F.col("club_sd"))
            .select(*POST_KEY, "reactions", "club_mean", "club_sd", z.alias("z")))


def bursts(posts: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Group each club's posts into bursts with gaps of at most ``gap_seconds``.

    Posts within one slot of ``gap_seconds`` always share a burst, so they are
    aggregated by slot first. Only the slots are put in order, and their number
    depends on the time covered, not on the number of posts.
    """
    gap = gap_seconds * 1_000_000
    slots = (posts.groupBy("club", F.floor(F.unix_micros("posting_time") / gap).alias("_slot"))
             .agg(F.min("posting_time").alias("_from"), F.max("posting_time").alias("_to"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("club").orderBy("_slot")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(w))
    starts = slots.withColumn("_new", F.when(pause <= gap, 0).otherwise(1))
    numbered = starts.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("club", "_burst")
            .agg(F.min("_from").alias("burst_start"), F.max("_to").alias("burst_end"), F.sum("_n").alias("posts"))
            .select("club", "burst_start", "burst_end", F.col("posts").cast("bigint").alias("posts")))


def sample_posts(posts: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample: from a club with n posts exactly
    max(1, round-half-up(fraction * n)) posts, each equally likely.

    Posts are ordered by a seeded hash of their key, which is a uniform
    random permutation, and each club keeps the first k of that order. The
    order is cut into 65,536 ranges. Posts are counted by range, whole ranges
    are taken up to the one that holds the k-th post, and no task sorts more
    than a range.
    """
    keyed = posts.select(*POST_KEY, "likes", F.xxhash64(F.lit(seed), *POST_KEY).alias("_h")).withColumn(
        "_range", F.shiftright("_h", 48))
    ranges = keyed.groupBy("club", "_range").agg(F.count(F.lit(1)).alias("_n"))
    club = Window.partitionBy("club")
    upto = F.sum("_n").over(club.orderBy("_range"))
    k = F.greatest(F.lit(1), F.floor(F.sum("_n").over(club) * F.lit(fraction) + F.lit(0.5)))
    edges = (ranges.select("club", F.col("_range").alias("_edge"), (k - (upto - F.col("_n"))).alias("_left"), "_n")
             .where(F.col("_left").between(1, F.col("_n"))).drop("_n"))
    near = keyed.join(edges, "club").where(F.col("_range") <= F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy("club", "_range").orderBy("_h", "tweet", "posting_time"))
    return (near.withColumn("_rank", rank).where((F.col("_range") < F.col("_edge")) | (F.col("_rank") <= F.col("_left")))
            .select(*POST_KEY, "likes"))
