"""Player rows: zero-fill, per-match ratios, typing, and the latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.functions.metrics import ratio_or_zero
from matchpulse.functions.parsing import parse_height, parse_rating
from matchpulse.sources.tables import FORMATTED_PLAYERS, PLAYER_FIELDS, RAW_PLAYERS

PLAYER_STRING_COLUMNS = tuple(n for n, t in PLAYER_FIELDS if t.typeName() == "string")
PLAYER_NUMBER_COLUMNS = tuple(n for n, t in PLAYER_FIELDS if t.typeName() != "string")
RAW_PLAYER_COLUMNS = tuple(f.name for f in RAW_PLAYERS.fields)
FORMATTED_PLAYER_COLUMNS = tuple(f.name for f in FORMATTED_PLAYERS.fields)


def zero_fill(players: DataFrame, columns=None) -> DataFrame:
    """Missing values become 0 in number columns and "0" in text columns."""
    columns = set(columns or (*PLAYER_STRING_COLUMNS, *PLAYER_NUMBER_COLUMNS))
    fills = {n: F.coalesce(F.col(n), F.lit("0")) for n in PLAYER_STRING_COLUMNS if n in columns}
    fills.update({n: F.coalesce(F.col(n), F.lit(0)) for n in PLAYER_NUMBER_COLUMNS if n in columns})
    return players.withColumns(fills)


def add_per_match_ratios(players: DataFrame) -> DataFrame:
    """ratio_but, assist_ratio, decisive, ratio_passes_cles, ratio_interceptions.

    Ratios are 0.0 for a player with no appearance.
    """
    m = F.col("matchs")
    return players.withColumns({
        "ratio_but": ratio_or_zero(F.col("buts"), m),
        "assist_ratio": ratio_or_zero(F.col("passe_de"), m),
        "decisive": (F.col("buts") + F.col("passe_de")).cast("int"),
        "ratio_passes_cles": ratio_or_zero(F.col("passes_cles"), m),
        "ratio_interceptions": ratio_or_zero(F.col("interceptions"), m),
    })


def format_players(raw: DataFrame) -> DataFrame:
    """Raw player rows to formatted rows.

    Zero-fill, keep rows with appearances, add per-match ratios, and parse
    height to int and mean rating to float. Zeros that stand for a missing
    height or rating stay 0.
    """
    filled = zero_fill(raw).where(F.col("matchs") != 0)
    typed = add_per_match_ratios(filled).withColumns({
        "taille": parse_height(F.col("taille")),
        "note_moy": parse_rating(F.col("note_moy")),
    })
    return typed.select(*FORMATTED_PLAYER_COLUMNS)
