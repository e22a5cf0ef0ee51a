"""Near-duplicate texts by MinHash with banding, verified exactly.

Texts with equal word sets are grouped first, so many copies of one wording
cost as much as one. Each distinct word set gets ``bands * rows`` MinHash values (one
array function per set). Sets whose signatures agree on all values of some
band meet in an equi-join on (band, band hash). Most that meet only share
common words, and their number grows with the square of the texts, so the join
itself drops pairs that 64-bit masks of their words prove too different. Only
the rest, the candidate pairs, are stored, and each is checked with the exact Jaccard similarity of the two word
sets, so no pair below the threshold is returned. With 20 bands of 5 rows a
pair at similarity 0.8 is a candidate with probability 1 - (1 - 0.8^5)^20,
about 0.9996.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.functions.text import tokens
from matchpulse.session import checkpoint_root


def word_sets(texts: DataFrame, min_words: int = 5) -> DataFrame:
    """``(tweet, words, set_id)`` for distinct texts with at least ``min_words``
    distinct tokens; equal word sets have the same ``set_id``."""
    words = F.array_sort(F.array_distinct(tokens(F.col("tweet"))))
    return (texts.where(F.col("tweet").isNotNull()).select("tweet").distinct()
            .select("tweet", words.alias("words")).where(F.size("words") >= min_words)
            .withColumn("set_id", F.unhex(F.md5(F.array_join("words", " ")))))


def _min_hash(seed: int):
    """Smallest seeded hash over a text's words. The seed is bound by closure:
    a second lambda parameter would be taken for the element index."""
    return F.array_min(F.transform(F.col("words"), lambda w: F.xxhash64(F.lit(seed), w)))


def _word_mask():
    """64 bits, of which each word sets one."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
    return F.aggregate("words", F.lit(0).cast("bigint"), lambda mask, w: mask.bitwiseOR(bit(w)))


def candidate_pairs(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs ``a < b`` of sets that agree on a band and may reach ``threshold``."""
    mins = [_min_hash(seed) for seed in range(bands * rows)]
    signed = sets.select("set_id", F.size("words").alias("n"), _word_mask().alias("mask"), F.array(*mins).alias("sig"))
    keys = F.array(*[F.xxhash64(F.lit(b), F.slice(F.col("sig"), b * rows + 1, rows)) for b in range(bands)])
    # Only short ids meet under the band keys; the words follow for candidates.
    banded = signed.select("set_id", "n", "mask", F.explode_outer(keys).alias("key"))
    side = lambda s: banded.select("key", F.col("set_id").alias(s), F.col("n").alias(f"n{s}"), F.col("mask").alias(f"m{s}"))
    # Masks differ in no more bits than the sets do in words, which is at most this
    # share of both sizes. The small number is for rounding.
    share = (1 - threshold) / (1 + threshold) + 1e-9
    near = F.bit_count(F.col("ma").bitwiseXOR(F.col("mb"))) <= (F.col("na") + F.col("nb")) * share
    return side("a").join(side("b"), "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def similar_sets(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """``(a, b, jaccard)`` for pairs ``a < b`` of the distinct sets ``(set_id, words)``."""
    met = candidate_pairs(sets, threshold, bands, rows)
    words = lambda side: sets.select(F.col("set_id").alias(side), F.col("words").alias(f"w{side}"))
    jaccard = F.size(F.array_intersect("wa", "wb")).cast("double") / F.size(F.array_union("wa", "wb"))
    return (met.join(words("a"), "a").join(words("b"), "b").select("a", "b", jaccard.alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


def near_duplicates(texts: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5,
                    min_words: int = 5) -> DataFrame:
    """Pairs ``tweet_a < tweet_b`` whose word sets have Jaccard similarity >= ``threshold``."""
    checkpoint_root(texts.sparkSession)
    members = word_sets(texts, min_words).checkpoint()
    sets = members.groupBy("set_id").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))
    same = sets.where("n > 1").select(F.col("set_id").alias("a"), F.col("set_id").alias("b"), F.lit(1.0).alias("jaccard"))
    pairs = similar_sets(sets, threshold, bands, rows).unionByName(same)
    side = lambda s: members.select(F.col("set_id").alias(s), F.col("tweet").alias(f"t{s}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            # Both orders of two texts with the same words arise; one is kept.
            .where((F.col("a") != F.col("b")) | (F.col("ta") < F.col("tb")))
            .select(F.least("ta", "tb").alias("tweet_a"), F.greatest("ta", "tb").alias("tweet_b"), "jaccard"))
