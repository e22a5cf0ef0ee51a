"""Scalar parsers and metrics on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchpulse.functions import metrics as M
from matchpulse.functions.parsing import parse_compact_count, parse_height, parse_posting_time, parse_rating


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_compact_counts(spark):
    values = ["87", "1,234", "1.2K", "2M", "32.3K", "4.1M", "15321 Views. Details", "Views",
              "1,234 Views", "1.2K Views", "1 View", "1.2k", "", None, "3000M", " 12", "—", "N/A", "3 456",
              "12.0", "+7"]
    # "1,234 Views" and "1.2K Views" meet the comma and K rules first and are not numbers there.
    expected = [87, 1234, 1200, 2000000, 32299, 4099999, 15321, None,
                None, None, None, None, None, None, 3000000000, 12, None, None, None,
                None, 7]
    assert _one(spark, parse_compact_count, values) == expected


def test_posting_time(spark):
    values = ["2023-05-28T17:30:00.000Z", "2023-05-28T17:30:00Z", "2023-05-28T18:30:00.000+01:00", None, "junk"]
    got = _one(spark, parse_posting_time, values)
    assert got[0] == dt.datetime(2023, 5, 28, 17, 30)
    assert got[1] is None
    assert got[2] == dt.datetime(2023, 5, 28, 17, 30)
    assert got[3] is None and got[4] is None


def test_height_and_rating(spark):
    assert _one(spark, parse_height, ["184 cm", "0", "184cm", "1.84 m", "   ", None]) == [184, 0, None, None, None, None]
    ratings = _one(spark, parse_rating, ["6.683333", "0", "abc", None])
    assert ratings[0] == pytest.approx(6.683333, rel=1e-6) and ratings[1] == 0.0
    assert ratings[2] is None and ratings[3] is None


def test_tweet_metrics(spark):
    df = spark.createDataFrame([(70, 10, 20, 1000), (70, 10, 20, 0)], "likes long, replies long, retweet long, f long")
    got = [r[0] for r in df.select(M.fidelity(F.col("likes"), F.col("replies"), F.col("retweet"), F.col("f"))).collect()]
    assert got == [pytest.approx(0.1), None]


@pytest.mark.parametrize("seconds,hours", [(17, 0.0), (18, 0.01), (522, 0.15), (-18, -0.01), (7200, 2.0)])
def test_elapsed_hours(spark, seconds, hours):
    start = dt.datetime(2026, 8, 1, 12, 0, 0)
    df = spark.createDataFrame([(start + dt.timedelta(seconds=seconds, microseconds=999), start)], "a timestamp, b timestamp")
    assert df.select(M.elapsed_hours(F.col("a"), F.col("b"))).first()[0] == pytest.approx(hours)


def test_per_match_ratios(spark):
    df = spark.createDataFrame([(3, 6), (3, 0)], "buts int, matchs int")
    got = [r[0] for r in df.select(M.ratio_or_zero(F.col("buts"), F.col("matchs"))).collect()]
    assert got == [0.5, 0.0]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789.,KMVviews kN/A-")), max_size=12), min_size=1, max_size=20))
def test_count_parser_never_raises(spark, values):
    got = _one(spark, parse_compact_count, values)
    assert len(got) == len(values)
