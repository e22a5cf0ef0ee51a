"""Learned models on rows kept from training, and estimates and text counts
against plain Python over the same posts."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from matchpulse.operators.posts import with_reactions
from matchpulse.plans import  posts


@pytest.fixture(scope="module")
def current(spark, sf01):
    return with_reactions(posts.tweet_latest_counts(spark, sf01)).collect()


def _error_share(rows):
    """The model's root mean squared error over that of the best constant."""
    error = statistics.fmean((r.actual - r.predicted) ** 2 for r in rows) ** 0.5
    return error / statistics.pstdev(r.actual for r in rows)


def test_a_sample_of_each_club(spark, sf01, current):
    sizes = Counter(r.club for r in current)
    got = Counter(r.club for r in posts.stratified_post_sample(spark, sf01).collect())
    assert got == {club: max(1, int(n * 0.01 + 0.5)) for club, n in sizes.items()}
