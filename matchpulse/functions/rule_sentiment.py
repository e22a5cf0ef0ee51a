"""Sentiment by word valences and the rules of the VADER method (Hutto and Gilbert, 2014).

Each word with a valence is adjusted by the three words before it (boosters, negations,
idioms), by capitals and by "least" and "but"; the sum, with exclamation and question
marks, gives a compound score from -1 to 1. The word lists are a table of the caller, so
lists of the same form can be loaded in their place.
"""

from __future__ import annotations

import math
import string
import sys
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rules travel to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The method's published weights.
CAPITALS, NEGATED, ALPHA = 0.733, -0.74, 15.0
NEVER_SO, BEFORE_BUT, AFTER_BUT = 1.25, 0.5, 1.5
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
QUESTION, MANY_QUESTIONS = 0.18, 0.96


@dataclass
class Terms:
    """Word lists by kind; ``emoji`` maps a character to its description."""

    word: dict[str, float] = field(default_factory=dict)
    booster: dict[str, float] = field(default_factory=dict)
    idiom: dict[str, float] = field(default_factory=dict)
    negation: dict[str, None] = field(default_factory=dict)
    emoji: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame) -> Terms:
        """From rows of ``term``, ``kind``, ``value`` and ``description``: a word list
        of fixed size. Terms without the value or description that they need are left
        out; of a term listed twice, the greatest value counts."""
        terms = cls()
        known = (F.col("kind") == "negation") | F.when(F.col("kind") == "emoji", F.col("description").isNotNull()).otherwise(F.col("value").isNotNull())
        kinds = F.col("kind").isin("word", "booster", "idiom", "negation", "emoji")
        for row in table.where(F.col("term").isNotNull() & kinds & known).orderBy("value", "description").collect():
            getattr(terms, row.kind)[row.term] = row.description if row.kind == "emoji" else row.value
        return terms


def _words(text: str, emoji: dict[str, str]) -> list[str]:
    """The words of a text, with emoji spelled out. Punctuation around a word goes,
    unless two characters or fewer would be left, as in an emoticon."""
    pieces = []
    for char in text:
        described = emoji.get(char)
        pieces.append(char if described is None else f" {described}" if pieces and not pieces[-1].endswith(" ") else described)
    bare = [(w, w.strip(string.punctuation)) for w in "".join(pieces).split()]
    return [w if len(b) <= 2 else b for w, b in bare]


class _Text:
    def __init__(self, text: str, terms: Terms):
        self.terms, self.words = terms, _words(text, terms.emoji)
        self.lower = [w.lower() for w in self.words]
        self.mixed = 0 < sum(map(str.isupper, self.words)) < len(self.words)

    def _negates(self, i: int) -> bool:
        return self.lower[i] in self.terms.negation or "n't" in self.lower[i]

    def _boost(self, i: int, valence: float) -> float:
        """What the word at ``i`` adds to a later word of this valence."""
        if self.lower[i] not in self.terms.booster:
            return 0.0
        boost = self.terms.booster[self.lower[i]] * (-1 if valence < 0 else 1)
        return boost + (CAPITALS if valence > 0 else -CAPITALS) * (self.mixed and self.words[i].isupper())

    def _turn(self, i: int, distance: int) -> float:
        """The factor by which a negation ``distance`` words before ``i`` turns it."""
        before = self.lower[max(0, i - distance):i]
        between = before[1:]
        if distance == 2 and before[0] == "never" and between[0] in ("so", "this"):
            return NEVER_SO
        if distance == 3 and ((before[0] == "never" and between[0] in ("so", "this")) or between[1] in ("so", "this")):
            return NEVER_SO
        if distance > 1 and before[0] == "without" and "doubt" in between:
            return 1.0
        return NEGATED if self._negates(i - distance) else 1.0

    def _idiom(self, i: int, valence: float) -> float:
        """The valence after phrases around ``i``, of which three words come before."""
        phrase = lambda a, b: " ".join(self.lower[i + a:i + b + 1])
        idioms = self.terms.idiom
        for span in ((-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)):
            if phrase(*span) in idioms:
                valence = idioms[phrase(*span)]
                break
        for end in (1, 2):
            if i + end < len(self.words) and phrase(0, end) in idioms:
                valence = idioms[phrase(0, end)]
        return valence + sum(self.terms.booster.get(phrase(*span), 0.0) for span in ((-3, -1), (-3, -2), (-2, -1)))

    def valence(self, i: int) -> float:
        lower, word = self.lower, self.terms.word
        if lower[i] in self.terms.booster or lower[i:i + 2] == ["kind", "of"] or lower[i] not in word:
            return 0.0
        # "No" before a listed word negates it and says nothing itself.
        valence = 0.0 if lower[i] == "no" and i + 1 < len(lower) and lower[i + 1] in word else word[lower[i]]
        if "no" in lower[max(0, i - 2):i] or (i > 2 and lower[i - 3] == "no" and lower[i - 1] in ("or", "nor")):
            valence = word[lower[i]] * NEGATED
        if self.mixed and self.words[i].isupper():
            valence += CAPITALS if valence > 0 else -CAPITALS
        for distance in (1, 2, 3):
            if i >= distance and lower[i - distance] not in word:
                valence += self._boost(i - distance, valence) * BOOST_BY_DISTANCE[distance - 1]
                valence *= self._turn(i, distance)
                if distance == 3:
                    valence = self._idiom(i, valence)
        if i and lower[i - 1] == "least" and "least" not in word and not (i > 1 and lower[i - 2] in ("at", "very")):
            valence *= NEGATED
        return valence

    def valences(self) -> list[float]:
        found = [self.valence(i) for i in range(len(self.words))]
        if "but" in self.lower:
            but = self.lower.index("but")
            # The method looks each value up by its first equal, so repeats of a value
            # weigh on that one.
            for i in range(len(found)):
                first = found.index(found[i])
                found[first] *= BEFORE_BUT if first < but else AFTER_BUT if first > but else 1.0
        return found


def compound(text: str, terms: Terms) -> float:
    """The compound score of a text, rounded to four places."""
    total = float(sum(_Text(text, terms).valences()))
    questions = text.count("?")
    marks = min(text.count("!"), MOST_EXCLAMATIONS) * EXCLAMATION
    marks += 0.0 if questions < 2 else questions * QUESTION if questions <= 3 else MANY_QUESTIONS
    total += marks if total > 0 else -marks if total < 0 else 0.0
    return round(max(-1.0, min(1.0, total / math.sqrt(total * total + ALPHA))), 4)


def score_by_rules(texts: DataFrame, terms: DataFrame, text_col: str = "tweet") -> DataFrame:
    """``text_col`` and ``sentiment`` of each distinct text that is not null."""
    lists = Terms.of(terms)

    @F.pandas_udf("double")
    def scores(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: compound(text, lists)).astype(float)

    return texts.select(text_col).where(F.col(text_col).isNotNull()).distinct().withColumn("sentiment", scores(text_col))
