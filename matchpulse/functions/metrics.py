"""Engagement and per-match metrics as ``Column -> Column`` expressions.

Two division helpers exist on purpose: tweet metrics give null for a zero
divisor, player per-match ratios give 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null for a null operand or a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; 0.0 when the divisor is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        F.try_divide(numerator.cast("double"), denominator.cast("double")))


def reactions(retweet: Column, likes: Column, replies: Column) -> Column:
    """retweet + likes + replies; null when any of them is null."""
    return retweet + likes + replies


def reactions_present(retweet: Column, likes: Column, replies: Column) -> Column:
    """Sum of the non-null values among the three counts, 0 if all are null."""
    return F.coalesce(retweet, F.lit(0)) + F.coalesce(likes, F.lit(0)) + F.coalesce(replies, F.lit(0))


def fidelity(likes: Column, replies: Column, retweet: Column, followers: Column) -> Column:
    """(likes + replies + retweet) / followers."""
    return ratio_or_null(likes + replies + retweet, followers)


def elapsed_hours(later: Column, earlier: Column) -> Column:
    """later minus earlier, each cut to whole seconds, in hours, 2 places.

    Rounded half away from zero with integer arithmetic, so the result does
    not depend on how a binary double happens to round (522 s gives 0.15).
    """
    seconds = F.unix_seconds(later) - F.unix_seconds(earlier)
    hundredths = F.floor((F.abs(seconds) + F.lit(18)) / F.lit(36))
    return (F.signum(seconds) * hundredths / F.lit(100.0)).cast("double")


def per_hour(total: Column, hours: Column) -> Column:
    """total / hours; null for a null operand or a zero divisor."""
    return ratio_or_null(total, hours)
