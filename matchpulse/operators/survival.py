"""How long spells last, with spells that have not ended counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spell_survival(spells: DataFrame) -> DataFrame:
    """The share of spells still going after each number of days, for each club and,
    with a null club, for all together.

    ``spells`` has ``club``, ``days`` and ``ended``; a spell that has not ended is known
    only to have lasted its days. A spell counts as ``at_risk`` for as long as it was
    seen. ``staying`` is the product of the shares that did not end, over all lengths
    so far (the Kaplan-Meier estimate). Only counts by length are put in order.
    """
    both = spells.select(F.explode(F.array(F.struct("club"), F.struct(F.lit(None).cast("string").alias("club")))).alias("_c"), "days", "ended")
    counts = both.groupBy("_c.club", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ended"))
    club = Window.partitionBy("club").orderBy("days")
    longer = club.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = counts.withColumn("at_risk", F.sum("n").over(longer)).where(F.col("ended") > 0)
    stays = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(club)
    return rows.select("club", F.col("days").cast("int").alias("days"), "at_risk", "ended",
                       F.aggregate(stays, F.lit(1.0), lambda a, s: a * s).alias("staying"))
