"""Valences for words that a lexicon lacks, from the words that posts use with them.

Words are linked by the number of posts that use both. A listed word keeps its
valence, and every other word has the mean of its linked words, by weight. This is a
symmetric system of linear equations, solved for all words at once by conjugate
gradients. Pairs of words are never made: what a word gets from its links is the sum
over its posts of what their words have together, less its own part.

Nothing that grows with the posts passes through the driver. The values of up to
``MOST_BROADCAST`` words go to every task; those of more words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.session import checkpoint_root

TOLERANCE = 1e-8  # of the residual, relative to the start
MOST_ROUNDS = 1_000
# Words and values this many are a few megabytes.
MOST_BROADCAST = 50_000


def expand_lexicon(posts: DataFrame, lexicon: DataFrame, words: str = "tokens", most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """``token``, ``posts`` that use it and ``valence`` of each word that ``lexicon``
    (``token``, ``valence``) lacks, if links lead from it to a listed one.

    ``words`` is an array of words for each post. A word that a post repeats counts
    once. All valences lie within the range of those that are listed.
    """
    checkpoint_root(posts.sparkSession)
    numbered = posts.select(F.monotonically_increasing_id().alias("post"), F.array_distinct(words).alias("_w")).checkpoint()
    uses = numbered.where(F.size("_w") > 1).select("post", (F.size("_w") - 1).alias("others"), F.explode("_w").alias("token")).checkpoint()
    degrees = (uses.groupBy("token").agg(F.sum("others").cast("double").alias("d"), F.count(F.lit(1)).cast("double").alias("k"))
               .checkpoint())
    few = degrees.count() <= most_broadcast

    def gather(values: DataFrame, total) -> DataFrame:
        """What the posts of each word have in all, from ``token`` and ``value``."""
        valued = uses.join(values.hint("broadcast" if few else "merge"), "token", "left")
        by_post = valued.select("token", total("value").over(Window.partitionBy("post")).alias("value"))
        return by_post.where(F.col("value").isNotNull()).groupBy("token").agg(total("value").alias("value"))

    def match(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """A join by word that sends neither side through the driver."""
        return left.join(right.hint("merge"), "token", how)

    listed = lexicon.select("token", F.col("valence").cast("double").alias("value"))
    low, high = listed.agg(F.min("value"), F.max("value")).first()
    # A value means that links lead to a listed word.
    reached, count, before = listed, -1, -2
    while count != before:
        reached = gather(reached, F.max).checkpoint()
        before, count = count, reached.count()
    given = gather(listed, F.sum)
    unlisted = match(match(degrees, reached.select("token"), "left_semi"), listed.select("token"), "left_anti")
    start = match(unlisted, given, "left").select("token", "d", "k", F.lit(0.0).alias("x"), F.coalesce("value", F.lit(0.0)).alias("r"))
    state = start.withColumn("p", F.col("r") / F.col("d")).checkpoint()
    first = None
    for _ in range(MOST_ROUNDS):
        q = (F.col("d") + F.col("k")) * F.col("p") - F.col("value")
        state = (match(state, gather(state.select("token", F.col("p").alias("value")), F.sum))
                 .select("token", "d", "k", "x", "r", "p", q.alias("q")).checkpoint())
        over = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("d"))
        left, pr, pq, rq, qq = state.agg(over("r", "r"), F.sum(F.col("p") * F.col("r")), F.sum(F.col("p") * F.col("q")), over("r", "q"), over("q", "q")).first()
        first = left if first is None else first
        if not left or left <= TOLERANCE ** 2 * first or pq <= 0:
            break
        # Both factors come from this round's vectors alone, so rounding doesn't add up.
        step = pr / pq
        turn = (step * qq - rq) / pq
        r = F.col("r") - step * F.col("q")
        state = state.select("token", "d", "k", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"), (r / F.col("d") + turn * F.col("p")).alias("p"))
    valence = F.least(F.lit(high), F.greatest(F.lit(low), F.col("x")))
    used = numbered.select(F.explode("_w").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("posts"))
    return match(state.select("token", valence.alias("valence")), used).select("token", "posts", "valence")
