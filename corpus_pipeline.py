"""A training corpus from raw documents, in five stages.

Each stage gets what the one before kept, written as Parquet and read again, so
a stage that fails can start from its input.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.llm import contamination, language, mixture, secrets, simhash
from matchpulse.llm.common import held_out, read_table
from matchpulse.llm.queries import MIXTURE_WEIGHTS, mixture_levels
from matchpulse.session import checkpoint_root

# Less means that no language stands out.
LEAST_PROBABILITY = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; name the language where it is missing."""
    found = language.with_language(docs, ~held_out("doc_id", 3, 1), "_language")
    kept = found.where((F.col("_language.lang_pred") != language.UNKNOWN) & (F.col("_language.score") >= LEAST_PROBABILITY))
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Overwrite passwords, tokens and keys with stars."""
    return secrets.mask_secrets(docs)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the weights of domains, languages and sources."""
    return mixture.mix(docs, mixture_levels(), MIXTURE_WEIGHTS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixture", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``; results stay in the
    shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
