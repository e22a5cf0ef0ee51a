"""Graph algorithms over club edges, as iterated DataFrame joins.

Both algorithms keep one row per node and one per edge as DataFrames; each
iteration is a join and an aggregation, and the lineage is cut with
``checkpoint()`` every few rounds so a long run stays cheap to recover.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """``(club, component, size)`` for every club on an edge ``(a, b)``.

    Labels start as the club's own name and repeatedly take the smallest label
    among a club and its neighbours until nothing changes, so a component is
    named by its smallest club name.
    """
    both = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct().checkpoint())
    labels = both.select(F.col("src").alias("club")).distinct().withColumn("label", F.col("club")).checkpoint()
    for round_no in count(1):
        offered = (both.join(labels.withColumnRenamed("club", "src"), "src")
                   .select(F.col("dst").alias("club"), F.col("label")))
        updated = (labels.unionByName(offered).groupBy("club").agg(F.min("label").alias("label")))
        changed = (updated.alias("u").join(labels.alias("l"), "club")
                   .where(F.col("u.label") != F.col("l.label")).limit(1).count())
        labels = updated.checkpoint() if round_no % CHECKPOINT_EVERY == 0 or not changed else updated.cache()
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("club", F.col("label").alias("component"), "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``(club, score)``: PageRank over weighted directed edges ``(src, dst, weight)``.

    Clubs without outgoing weight spread their score evenly over all clubs.
    That equals iterating without the dangling share and scaling the result
    to sum 1 (both solve the same linear system up to a constant factor), so
    a round is one join and one aggregation, with no action; convergence is
    checked every few rounds against the last checkpoint.
    """
    e = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
         .join(edges.groupBy("src").agg(F.sum("weight").alias("out")), "src")
         .select("src", "dst", (F.col("weight") / F.col("out")).alias("share")).checkpoint())
    nodes = (edges.select(F.col("src").alias("club")).unionByName(edges.select(F.col("dst").alias("club")))
             .distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    teleport = (1.0 - damping) / n
    ranks = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    last = ranks
    for round_no in count(1):
        incoming = (e.join(ranks.withColumnRenamed("club", "src"), "src")
                    .groupBy(F.col("dst").alias("club")).agg(F.sum(F.col("score") * F.col("share")).alias("_in")))
        ranks = nodes.join(incoming, "club", "left").select(
            "club", (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("score"))
        if round_no % (2 * CHECKPOINT_EVERY) == 0:
            ranks = ranks.checkpoint()
            delta = (ranks.alias("u").join(last.alias("r"), "club")
                     .agg(F.sum(F.abs(F.col("u.score") - F.col("r.score")))).first()[0])
            last = ranks
            if delta is not None and delta < tolerance:
                break
    total = ranks.agg(F.sum("score")).first()[0]
    return ranks.select("club", (F.col("score") / F.lit(total)).alias("score"))
