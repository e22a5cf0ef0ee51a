"""Sentiment by rules, on the examples that the method's authors published."""

from __future__ import annotations

import pytest

from matchpulse.functions.rule_sentiment import Terms, compound, score_by_rules
from matchpulse.plans.posts import rule_sentiment

# The published valences of the words in these examples.
WORDS = {"smart": 1.7, "handsome": 2.2, "funny": 1.9, "good": 1.9, "horrible": -2.5, "great": 3.1, "bad": -2.5, "sux": -1.5, "sure": 1.3, "uncompelling": -0.9,
         ":)": 2.0, ":d": 2.3, "no": -1.2}
MORE, LESS = 0.293, -0.293
TERMS = Terms(word=WORDS, booster={"very": MORE, "uber": MORE, "friggin": MORE, "kind of": LESS}, idiom={"good stuff": 3.0},
              negation=dict.fromkeys(["not", "isn't", "nor", "never", "without"]), emoji={"🙂": "good face"})
EXAMPLES = {
    "VADER is smart, handsome, and funny.": 0.8316,
    "VADER is smart, handsome, and funny!": 0.8439,
    "VADER is very smart, handsome, and funny.": 0.8545,
    "VADER is VERY SMART, handsome, and FUNNY.": 0.9227,
    "VADER is VERY SMART, handsome, and FUNNY!!!": 0.9342,
    "VADER is VERY SMART, uber handsome, and FRIGGIN FUNNY!!!": 0.9469,
    "VADER is not smart, handsome, nor funny.": -0.7424,
    "The book was good.": 0.4404,
    "At least it isn't a horrible book.": 0.431,
    "The book was only kind of good.": 0.3832,
    "The plot was good, but the characters are uncompelling and the dialog is not great.": -0.7042,
    "Today SUX!": -0.5461,
    "Make sure you :) or :D today!": 0.8633,
    "Not bad at all": 0.431,
    "": 0.0,
}


@pytest.mark.parametrize("text", EXAMPLES)
def test_published_examples(text):
    assert compound(text, TERMS) == EXAMPLES[text]


def test_other_rules():
    score = lambda text: compound(text, TERMS)
    assert score("They all saw good stuff") == 0.6124  # the idiom's value instead of the word's
    assert score("so🙂") == score("so good face") > 0
    assert score("no good") < 0 and score("never so good") > score("good")


def test_terms_of_the_caller(spark, sf001):
    terms = [("good", "word", 1.9, None), ("very", "booster", 0.293, None), ("🙂", "emoji", None, "good"),
             ("book", "word", None, None), ("was", "booster", None, None), ("T", "emoji", None, None), (None, "word", 1.0, None), ("the", None, 1.0, None), ("good", "word", 0.1, None)]
    table = spark.createDataFrame(terms, "term string, kind string, value double, description string")
    texts = spark.createDataFrame([("The book was good.",), ("🙂",), ("The book was good.",), (None,), ("",)], "tweet string")
    assert {r.tweet: r.sentiment for r in score_by_rules(texts, table).collect()} == {"The book was good.": 0.4404, "🙂": 0.4404, "": 0.0}
    scores = [r.sentiment for r in rule_sentiment(spark, sf001).collect()]
    assert min(scores) < -0.5 and max(scores) > 0.5 and all(-1 <= s <= 1 for s in scores)
