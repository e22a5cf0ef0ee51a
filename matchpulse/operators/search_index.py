"""A word index over posts, ranked by term frequency and rarity (BM25).

A post's weight for a word grows with its uses, less with each further one,
counts more in short posts, and more for words that few posts use. The weight
of several words is the sum of their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.functions.text import tokens
from matchpulse.session import checkpoint_root

POST = ("club", "posting_time", "tweet_sha256")
SATURATION = 1.2
LENGTH_SHARE = 0.75
# Words and their counts this many are some tens of megabytes.
MOST_BROADCAST = 500_000


def indexed_texts(posts: DataFrame) -> DataFrame:
    """Each post's identifier, number of tokens and text."""
    return posts.select("club", "posting_time", F.sha2("tweet", 256).alias("tweet_sha256"),
                        F.size(tokens(F.col("tweet"))).cast("bigint").alias("length"), "tweet")


def _counted(words: Column) -> Column:
    """Each word of a sorted array with the number of its uses."""
    n = F.size(words)
    starts = F.filter(F.sequence(F.lit(1), n), lambda i: (i == 1) | (F.get(words, i - 1) != F.get(words, i - 2)))
    runs = F.transform(F.array(starts), lambda s: F.zip_with(s, F.concat(F.slice(s, 2, F.size(s)), F.array(n + 1)), lambda i, end: F.struct(
        F.get(words, i - 1).alias("token"), (end - i).cast("bigint").alias("uses"))))
    return F.when(n > 0, runs[0])


def word_weights(texts: DataFrame) -> DataFrame:
    """One row per token and post that uses it, with ``uses`` and ``weight``."""
    total, mean = texts.where("length > 0").agg(F.count(F.lit(1)), F.avg("length")).first()
    # A post's words are counted in its own row, without a shuffle. The sorted words are
    # bound to a name, so that they are made only once.
    words = F.flatten(F.transform(F.array(F.array_sort(tokens(F.col("tweet")))), _counted))
    uses = (texts.select(*POST, "length", F.explode_outer(words).alias("_w")).where(F.col("_w").isNotNull())
            .select("_w.token", *POST, "length", "_w.uses"))
    # Counted apart rather than in a window, so that no task holds all posts of a common word.
    checkpoint_root(texts.sparkSession)
    posts = uses.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    posts = F.broadcast(posts) if posts.count() <= MOST_BROADCAST else posts
    rarity = F.log1p((F.lit(total) - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    length = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(mean)
    return uses.join(posts, "token").select(
        "token", *POST, "uses", (rarity * F.col("uses") / (F.col("uses") + SATURATION * length)).alias("weight"))


def search(index: DataFrame, texts: DataFrame, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` posts with the highest weight for ``words`` (lower-case tokens), with their texts."""
    best = (index.where(F.col("token").isin(words)).groupBy(*POST).agg(F.sum("weight").alias("weight"))
            .orderBy(F.desc("weight"), *POST).limit(k))
    return texts.join(best, list(POST)).select("club", "posting_time", "tweet", "weight").orderBy(F.desc("weight"), *POST[:2], "tweet")
