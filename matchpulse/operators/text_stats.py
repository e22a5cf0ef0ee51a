"""Word, hashtag and mention statistics over posts, and repeated texts.

Counting "posts using a token" and "total uses" is done in one aggregation:
every post contributes its distinct tokens flagged for the post count and all
its tokens flagged for the use count, and Spark sums both map-side before the
shuffle, so a very common word never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.functions.text import casefold_all, marked_tags, text_form, tokens


def _post_and_use_counts(df: DataFrame, group: list[str], items: str) -> DataFrame:
    """``group + [item]`` with ``posts`` (rows containing it) and ``uses``."""
    # Outer explodes: an inner one makes Spark infer a non-empty filter on the
    # computed array and evaluate it twice, below the aggregation that built the posts.
    distinct_items = df.select(*group, F.explode_outer(F.array_distinct(F.col(items))).alias("_item"),
                               F.lit(1).alias("_p"), F.lit(0).alias("_u"))
    all_items = df.select(*group, F.explode_outer(F.col(items)).alias("_item"), F.lit(0).alias("_p"),
                          F.lit(1).alias("_u"))
    return (distinct_items.unionByName(all_items).where(F.col("_item").isNotNull())
            .groupBy(*group, "_item")
            .agg(F.sum("_p").cast("bigint").alias("posts"), F.sum("_u").cast("bigint").alias("uses")))


def word_frequencies(posts: DataFrame) -> DataFrame:
    """Per token: posts containing it and total occurrences over all posts."""
    toks = posts.select(tokens(F.col("tweet")).alias("_toks"))
    return (_post_and_use_counts(toks, [], "_toks")
            .select(F.col("_item").alias("token"), "posts", F.col("uses").alias("occurrences")))


def tag_counts(posts: DataFrame) -> DataFrame:
    """Per club, kind ("hashtag" or "mention") and case-folded tag: posts and uses."""
    kinds = []
    for kind, marker in (("hashtag", "#"), ("mention", "@")):
        tags = casefold_all(marked_tags(F.col("tweet"), marker))
        kinds.append(posts.select("club", F.lit(kind).alias("kind"), tags.alias("_tags")))
    counted = _post_and_use_counts(kinds[0].unionByName(kinds[1]), ["club", "kind"], "_tags")
    return counted.select("club", "kind", F.col("_item").alias("tag"), "posts", "uses")


def repeated_texts(posts: DataFrame) -> DataFrame:
    """Normalised text forms used by posts of two or more clubs."""
    texts = posts.select("tweet").distinct()
    forms = texts.select("tweet", text_form(F.col("tweet")).alias("text_form")).where(F.col("text_form") != "")
    joined = posts.select("club", "tweet").join(forms, "tweet")
    return (joined.groupBy("text_form")
            .agg(F.count_distinct("club").alias("clubs"), F.count(F.lit(1)).alias("posts"),
                 F.min("tweet").alias("example"))
            .where(F.col("clubs") >= 2))
