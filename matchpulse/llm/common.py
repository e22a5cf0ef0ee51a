"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder, so that a lost
    executor costs no recomputation and later readers share the work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = 50_000, size: int = 64 << 20) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows that take at
    most ``size`` bytes as text, else as it is, so that the join shuffles."""
    width = F.length(F.to_json(F.struct("*"))).cast("long")
    count, total = df.limit(rows + 1).agg(F.count("*"), F.sum(width)).first()
    return F.broadcast(df) if count <= rows and (total or 0) <= size else df


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept away from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
