"""Typing raw tweet rows and the checks around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.functions import metrics as M
from matchpulse.functions.parsing import is_blank, parse_compact_count, parse_posting_time
from matchpulse.functions.sentiment import DEFAULT_RULES, SentimentRules, with_sentiment
from matchpulse.sources.tables import FORMATTED_TWEETS, RAW_TWEETS

COUNT_COLUMNS = ("followers", "retweet", "likes", "replies", "views")
RAW_TWEET_COLUMNS = tuple(f.name for f in RAW_TWEETS.fields)
FORMATTED_TWEET_COLUMNS = tuple(f.name for f in FORMATTED_TWEETS.fields)


def type_tweet_rows(raw: DataFrame) -> DataFrame:
    """Parse display counts and posting time; other columns pass unchanged."""
    parsed = {name: parse_compact_count(F.col(name)) for name in COUNT_COLUMNS}
    parsed["posting_time"] = parse_posting_time(F.col("posting_time"))
    return raw.withColumns(parsed)


def add_tweet_metrics(typed: DataFrame) -> DataFrame:
    """fidelity, elapsed_h and reaction_per_hour from typed columns."""
    c = F.col
    return (typed
            .withColumn("fidelity", M.fidelity(c("likes"), c("replies"), c("retweet"), c("followers")))
            .withColumn("elapsed_h", M.elapsed_hours(c("request_time"), c("posting_time")))
            .withColumn("reaction_per_hour",
                        M.per_hour(M.reactions(c("retweet"), c("likes"), c("replies")), c("elapsed_h"))))


def format_tweets(raw: DataFrame, lexicon: DataFrame, rules: SentimentRules = DEFAULT_RULES) -> DataFrame:
    """Raw tweet rows to formatted rows: one row per input row, repeats kept.

    Counts become bigint, posting time an instant; fidelity, elapsed hours,
    reactions per hour and lexicon sentiment are added, all in the row's own
    place, without a shuffle.
    """
    typed = add_tweet_metrics(type_tweet_rows(raw.select(*RAW_TWEET_COLUMNS)))
    return with_sentiment(typed, lexicon, "tweet", rules).select(*FORMATTED_TWEET_COLUMNS)


def failure_reason():
    """First reason a raw tweet row cannot be typed, or null when it can."""
    c = F.col

    def bad_count(name: str):
        return parse_compact_count(c(name)).isNull()

    return (F.when(is_blank(c("tweet")), F.lit("no_text"))
            .when(parse_posting_time(c("posting_time")).isNull(), F.lit("bad_posting_time"))
            .when(bad_count("retweet") | bad_count("likes") | bad_count("replies"), F.lit("bad_reaction_count"))
            .when(bad_count("followers"), F.lit("bad_followers")))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed, with the first reason; repeats kept."""
    return (raw.select(*RAW_TWEET_COLUMNS)
            .withColumn("reason", failure_reason())
            .where(F.col("reason").isNotNull()))
