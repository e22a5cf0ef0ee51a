"""Lexicon sentiment as a Spark job.

Each row's text is scored where the row lies, by a vectorised function that
looks its tokens up in the lexicon, so neither texts nor rows are shuffled.
The sum of the valences found is normalised to a compound polarity
``S / sqrt(S*S + alpha)`` in [-1, 1]; a text without hits scores 0.0.

The lexicon is a caller-supplied table of fixed size, so every task gets a copy
of it; the texts are never collected. Valences are added as whole numbers, so
the sum is exact.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from matchpulse.functions.parsing import strip_space
from matchpulse.functions.text import ASCII_PUNCTUATION

# The vectorised function travels to Python workers by value, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens that flip the valence of a lexicon word within the next three tokens.
NEGATORS = ("not", "never", "no", "isn't", "don't", "wasn't")


@dataclass(frozen=True)
class SentimentRules:
    """Weights of the scoring rule; the defaults are the documented ones."""

    negation_factor: float = -0.74
    window: int = 3
    alpha: float = 15.0
    places: int = 4
    negators: tuple[str, ...] = NEGATORS


DEFAULT_RULES = SentimentRules()

_VALENCE = "decimal(20,8)"
_FACTOR = "decimal(6,4)"
# Decimal places of a valence times a factor.
_PLACES = 12


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per token: trimmed and lower-cased, mean of its non-null valences.

    Tokens whose valences are all null are left out.
    """
    return (lexicon
            .select(F.lower(strip_space(F.col("token"))).alias("token"), F.col("valence"))
            .where(F.col("valence").isNotNull() & (F.col("token") != ""))
            .groupBy("token")
            .agg(F.avg("valence").cast(_VALENCE).alias("valence")))


def _weights(lexicon: DataFrame, rules: SentimentRules) -> dict[str, tuple[int, int]]:
    """Each token's valence, plain and negated, as whole numbers of ``_PLACES`` places."""
    plain, negated = (F.col("valence") * F.lit(factor).cast(_FACTOR) for factor in ("1", str(rules.negation_factor)))
    rows = prepare_lexicon(lexicon).where(F.col("valence").isNotNull()).select("token", plain, negated).collect()
    return {token: (int(p.scaleb(_PLACES)), int(n.scaleb(_PLACES))) for token, p, n in rows}


def _valence_sum(text: Column, lexicon: DataFrame, rules: SentimentRules) -> Column:
    """The sum of the valences of a text's tokens, which are those of
    :func:`matchpulse.functions.text.tokens`. A token is negated when a negator
    is among the ``window`` tokens before it."""
    weights, negators, window = _weights(lexicon, rules), frozenset(rules.negators), rules.window

    def total(lowered: str) -> float:
        words = [w for piece in lowered.split() if (w := piece.strip(ASCII_PUNCTUATION))]
        found = 0
        for i, word in enumerate(words):
            if word in weights:
                negated = not negators.isdisjoint(words[max(0, i - window):i])
                found += weights[word][negated]
        return found / 10**_PLACES

    @pandas_udf("double")
    def totals(lowered: pd.Series) -> pd.Series:
        return lowered.map(total, na_action="ignore")

    return totals(F.lower(text))


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "tweet",
                   rules: SentimentRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``sentiment`` column (null for null text). Rows stay where they are."""
    s = F.col("_s")
    return (df.withColumn("_s", _valence_sum(F.col(text_col), lexicon, rules))
            .withColumn("sentiment", F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), rules.places))
            .drop("_s"))


def score_tweet_sentiment(tweets: DataFrame, lexicon: DataFrame,
                          rules: SentimentRules = DEFAULT_RULES) -> DataFrame:
    """``(tweet, sentiment)`` for every distinct non-null tweet text."""
    texts = tweets.select("tweet").where(F.col("tweet").isNotNull()).distinct()
    return with_sentiment(texts, lexicon, "tweet", rules)
