"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps column types stable whatever the files
say, lets Spark skip schema inference, and keeps column pruning and filter
push-down intact because the scan is a plain Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLUBS = _schema(("club_id", LongType()), ("club", StringType()), ("handle", StringType()),
                ("league_id", IntegerType()), ("country", StringType()))

LEXICON = _schema(("token", StringType()), ("valence", DoubleType()))

CAPTURES = _schema(("capture_id", LongType()), ("url", StringType()), ("snapshot_no", IntegerType()),
                   ("fetched_at", TimestampType()), ("html", StringType()))

# Raw tweet zone: display strings as read from the page.
RAW_TWEETS = _schema(("club", StringType()), ("followers", StringType()),
                     ("request_time", TimestampType()), ("posting_time", StringType()),
                     ("tweet", StringType()), ("retweet", StringType()), ("likes", StringType()),
                     ("replies", StringType()), ("views", StringType()), ("run_date", DateType()))

PLAYER_PAGES = _schema(("fetch_id", LongType()), ("endpoint", StringType()), ("league", StringType()),
                       ("season", StringType()), ("page", IntegerType()), ("fetched_at", TimestampType()),
                       ("http_status", IntegerType()), ("payload", StringType()))

# The 22 flattened player columns, in order, as the raw player zone stores them.
PLAYER_FIELDS = (
    ("ID", LongType()), ("name", StringType()), ("club", StringType()), ("position", StringType()),
    ("taille", StringType()), ("matchs", IntegerType()), ("titulaire", IntegerType()),
    ("minutes", IntegerType()), ("note_moy", StringType()), ("buts", IntegerType()),
    ("penalty", IntegerType()), ("passe_de", IntegerType()), ("dribbles_tentes", IntegerType()),
    ("dribbles_reussis", IntegerType()), ("tirs", IntegerType()), ("passes", IntegerType()),
    ("passes_cles", IntegerType()), ("contres", IntegerType()), ("interceptions", IntegerType()),
    ("tacles", IntegerType()), ("duels", IntegerType()), ("duels_gagnes", IntegerType()),
)
PLAYER_COLUMNS = tuple(name for name, _ in PLAYER_FIELDS)

PLAYER_SNAPSHOTS = _schema(*PLAYER_FIELDS, ("run_date", DateType()))

RATIO_FIELDS = (("ratio_but", DoubleType()), ("assist_ratio", DoubleType()), ("decisive", IntegerType()),
                ("ratio_passes_cles", DoubleType()), ("ratio_interceptions", DoubleType()))

RAW_PLAYERS = _schema(*PLAYER_FIELDS, *RATIO_FIELDS, ("run_date", DateType()))

FORMATTED_TWEETS = _schema(("club", StringType()), ("followers", LongType()),
                           ("request_time", TimestampType()), ("posting_time", TimestampType()),
                           ("tweet", StringType()), ("retweet", LongType()), ("likes", LongType()),
                           ("replies", LongType()), ("views", LongType()), ("fidelity", DoubleType()),
                           ("elapsed_h", DoubleType()), ("sentiment", DoubleType()),
                           ("reaction_per_hour", DoubleType()), ("run_date", DateType()))


def _formatted_player_fields():
    out = []
    for name, dtype in PLAYER_FIELDS:
        if name == "taille":
            dtype = IntegerType()
        elif name == "note_moy":
            dtype = FloatType()
        out.append((name, dtype))
    return tuple(out)


FORMATTED_PLAYER_FIELDS = _formatted_player_fields()
FORMATTED_PLAYERS = _schema(*FORMATTED_PLAYER_FIELDS, *RATIO_FIELDS, ("run_date", DateType()))

COMBINED = _schema(
    *[(f.name, f.dataType) for f in FORMATTED_TWEETS.fields if f.name not in ("tweet", "run_date")],
    *[(f.name, f.dataType) for f in FORMATTED_PLAYERS.fields if f.name not in ("club", "run_date")],
    ("run_date", DateType()),
)

RECOVERED = StructType([*COMBINED.fields, StructField("api_club", StringType())])

SENTIMENT_TERMS = _schema(("term", StringType()), ("kind", StringType()), ("value", DoubleType()), ("description", StringType()))

STORED_PAYLOADS = _schema(("league", StringType()), ("season", StringType()), ("page", IntegerType()),
                          ("fetch_id", LongType()), ("fetched_at", TimestampType()),
                          ("http_status", IntegerType()), ("payload", StringType()))

TABLE_SCHEMAS = {
    "clubs": CLUBS,
    "lexicon": LEXICON,
    "sentiment_terms": SENTIMENT_TERMS,
    "captures": CAPTURES,
    "tweet_snapshots": RAW_TWEETS,
    "player_pages": PLAYER_PAGES,
    "player_snapshots": PLAYER_SNAPSHOTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
