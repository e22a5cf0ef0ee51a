"""The stage counts of the daily run against the stages, and searches in the stored index."""

from __future__ import annotations

from collections import Counter

import pytest

from matchpulse.operators import search_index
from matchpulse.plans import daily


def test_a_search_prefers_rare_words_and_short_posts(spark):
    """Made-up posts."""
    texts = ["derby win", "derby win and a long list of other words", "win", "win win", "...", "nothing here"]
    posts = spark.createDataFrame([("Reds", i, t) for i, t in enumerate(texts)], "club string, posting_time long, tweet string")
    stored = search_index.indexed_texts(posts)
    found = search_index.search(search_index.word_weights(stored), stored, ["derby", "win"], 3).collect()
    assert [r.tweet for r in found] == ["derby win", "derby win and a long list of other words", "win win"]


def test_uses_are_counted_in_the_row_of_their_post(spark):
    """Made-up posts."""
    posts = spark.createDataFrame([("Reds", 1, "win b win a Win"), ("Reds", 2, ""), ("Blues", 3, "a")], "club string, posting_time long, tweet string")
    weights = search_index.word_weights(search_index.indexed_texts(posts))
    assert "hashpartitioning" not in weights._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.posting_time, r.token, r.uses) for r in weights.collect()) == [(1, "a", 1), (1, "b", 1), (1, "win", 3), (3, "a", 1)]
