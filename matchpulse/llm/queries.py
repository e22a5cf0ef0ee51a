"""The corpus operators applied to whole tables, with production settings.

Each function takes a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.llm import (
    contamination, identifiers, language, lattice_lm, lexical_search, mixture, secrets, simhash, spans, toxicity, url_rules, vector_search,
)
from matchpulse.llm.common import held_out, read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that decides it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two of three documents."""
    documents, held = read_table(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    return language.with_language(documents, ~held, "found").select("doc_id", held.alias("held_out"), "found.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from four of five labelled documents."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held = held_out("doc_id", 5, 0)
    return toxicity.score_toxicity(documents, labels, ~held).withColumn("held_out", held)


def text_likelihoods(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log probabilities of each document, learnt from four of five documents.

    ``vocabulary`` is a SentencePiece model file; by default the one named
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    documents, held = read_table(spark, data_dir, "documents"), held_out("doc_id", 5, 1)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_lm.score_texts(documents, ~held, path).withColumn("held_out", held)


def secret_spans(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Where each document holds passwords, tokens and keys.

    With ``ledger``, a folder kept between runs, only texts and rules that are new
    since the last run are scanned.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.findings(documents, secrets.scan_stored(documents, ledger) if ledger else secrets.scan(documents))
    return found.select("doc_id", *spans.digest(F.col("_spans"), ["assign", "access", "hex"]))


def identifier_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal addresses and numbers."""
    found = identifiers.find_identifiers(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *spans.digest(F.col("spans"), ["email", "ip", "card", "phone"]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, which must not be trained on."""
    documents, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return contamination.contaminated(documents, items).drop("_hash")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source; the first five sources are forums."""
    forum = F.col("source").isin([f"src{i}" for i in range(5)])
    return {"domain": F.when(forum, "forum").when(F.col("source").isNotNull(), "web"), "lang": F.col("lang"), "source": F.col("source")}


MIXTURE_WEIGHTS = [{"forum": 1, "web": 3, "": 0.1}, {"en": 4, "de": 2, "fr": 2, "es": 2, "": 0.1}, {}]


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, by epoch, that make a training set of half of all tokens with
    the weights wanted for domains, languages and sources."""
    drawn = mixture.mix(read_table(spark, data_dir, "documents"), mixture_levels(), MIXTURE_WEIGHTS)
    return drawn.select("doc_id", "lang", "source", "epoch")
