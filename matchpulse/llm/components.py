"""Connected components of a large graph of links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` ``(a, b)`` that is not the
    smallest of its component; ``root`` is that smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until each component is a star. Rounds grow with
    the logarithm of the component's size. Only a count and a checksum of the
    links reach the driver.
    """
    links = durable(_down(links.select("a", "b")))
    mark = _mark(links)
    while mark[0]:
        # Larger neighbours of each node go to its smallest neighbour.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Smaller neighbours and the node itself go to the smallest.
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        joined = wide.join(least, "a")
        links = durable(_down(joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))))
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.toDF("node", "root")


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller."""
    return (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
