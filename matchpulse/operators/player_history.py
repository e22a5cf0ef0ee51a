"""A player's rows over run dates: current state, club spells, transfers, form.

Every reduction to "one row per player" or "one row per player and day" is an
aggregation with ``min_by`` over a preference key, which Spark combines
map-side; ordered windows run per player only, whose history is one row per
run date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.operators.players import zero_fill
from matchpulse.sources.tables import PLAYER_COLUMNS

LATEST_COLUMNS = ("ID", "name", "club", "position", "taille", "matchs", "minutes", "note_moy", "buts",
                  "passe_de", "tirs", "dribbles_tentes", "dribbles_reussis", "duels", "duels_gagnes",
                  "run_date", "source")


def _preference(extra: list[Column]) -> Column:
    """Smaller is better: later date, more matches, more minutes, smaller club."""
    return F.struct(
        (-F.unix_date(F.col("run_date"))).alias("d"),
        (-F.col("matchs")).alias("m"),
        (-F.col("minutes")).alias("n"),
        F.col("club").alias("c"),
        *extra)


FULL_LATEST_COLUMNS = (*PLAYER_COLUMNS, "run_date", "source")


def latest_per_player(rows: DataFrame, columns: tuple[str, ...] = LATEST_COLUMNS) -> DataFrame:
    """One row per ID: latest run_date, then more matches, more minutes, the
    smaller club, then source "pages" before "snapshots". Rows are zero-filled
    first. The same function merges a stored current table with new rows.
    ``columns`` chooses the width of the current row."""
    filled = zero_fill(rows.select(*columns), columns)
    src_rank = F.when(F.col("source") == "pages", 0).otherwise(1)
    tie_break = [c for c in columns if c not in ("ID", "club", "run_date", "matchs", "minutes", "source")]
    pref = _preference([src_rank.alias("s"), *[F.col(c) for c in tie_break]])
    best = F.min_by(F.struct(*[F.col(c) for c in columns if c != "ID"]), pref)
    return (filled.groupBy("ID").agg(best.alias("_b"))
            .select("ID", *[F.col(f"_b.{c}").alias(c) for c in columns if c != "ID"]))


def player_days(snapshots: DataFrame) -> DataFrame:
    """One row per ID and run_date: the day's row with most matches, then most
    minutes, then the smallest club; nulls read as 0."""
    filled = zero_fill(snapshots.select(*PLAYER_COLUMNS, "run_date"))
    others = [c for c in PLAYER_COLUMNS if c not in ("ID", "club", "matchs", "minutes")]
    pref = F.struct((-F.col("matchs")).alias("m"), (-F.col("minutes")).alias("n"), F.col("club").alias("c"),
                    *[F.col(c) for c in others])
    best = F.min_by(F.struct(*[F.col(c) for c in PLAYER_COLUMNS if c != "ID"]), pref)
    return (filled.groupBy("ID", "run_date").agg(best.alias("_b"))
            .select("ID", "run_date", *[F.col(f"_b.{c}").alias(c) for c in PLAYER_COLUMNS if c != "ID"]))


def _with_previous(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("ID").orderBy("run_date")
    return days.withColumns({
        "prev_run_date": F.lag("run_date").over(w),
        "prev_club": F.lag("club").over(w),
        "prev_matchs": F.lag("matchs").over(w),
        "prev_minutes": F.lag("minutes").over(w),
        "prev_buts": F.lag("buts").over(w),
        "prev_passe_de": F.lag("passe_de").over(w),
    })


def transfers(days: DataFrame) -> DataFrame:
    """Consecutive days of a player with different clubs."""
    d = _with_previous(days)
    return (d.where(F.col("prev_run_date").isNotNull() & (F.col("club") != F.col("prev_club")))
            .select("ID", F.col("run_date").alias("first_new"), "name", F.col("prev_club").alias("from_club"),
                    F.col("club").alias("to_club"), F.col("prev_run_date").alias("last_old")))


def form_delta(days: DataFrame) -> DataFrame:
    """What a player added since their previous day; null across a club change."""
    d = _with_previous(days).where(F.col("prev_run_date").isNotNull())
    same = F.col("club") == F.col("prev_club")

    def delta(c: str) -> Column:
        return F.when(same, F.col(c) - F.col(f"prev_{c}")).cast("int").alias(f"d_{c}")

    return d.select("ID", "run_date", "prev_run_date", "club", delta("matchs"), delta("minutes"),
                    delta("buts"), delta("passe_de"))


def club_spells(days: DataFrame) -> DataFrame:
    """Maximal runs of a player's consecutive days at one club, with validity dates."""
    w = Window.partitionBy("ID").orderBy("run_date")
    starts = days.select("ID", "run_date", "club",
                         F.when(F.lag("club").over(w).eqNullSafe(F.col("club")), 0).otherwise(1).alias("_new"))
    numbered = starts.withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spells = numbered.groupBy("ID", "_spell").agg(F.min_by("club", "run_date").alias("club"),
                                                 F.min("run_date").alias("valid_from"),
                                                 F.count(F.lit(1)).alias("days"))
    ws = Window.partitionBy("ID").orderBy("_spell")
    return spells.select("ID", "club", "valid_from", F.lead("valid_from").over(ws).alias("valid_to"),
                         F.lead("valid_from").over(ws).isNull().alias("is_current"), "days")


def extend_spells(history: DataFrame, new_days: DataFrame) -> DataFrame:
    """Add player-days later than the stored history without rewriting closed spells.

    Only each player's open spell is combined with their new days; closed
    spells pass through unchanged.
    """
    closed = history.where(~F.col("is_current"))
    open_spells = history.where(F.col("is_current"))
    # The open spell stands for its first day; its other days only add to the count.
    seed = open_spells.select("ID", F.col("valid_from").alias("run_date"), "club",
                              F.col("days").alias("_weight"))
    fresh = new_days.select("ID", "run_date", "club", F.lit(1).alias("_weight"))
    w = Window.partitionBy("ID").orderBy("run_date")
    rows = seed.unionByName(fresh)
    starts = rows.withColumn("_new", F.when(F.lag("club").over(w).eqNullSafe(F.col("club")), 0).otherwise(1))
    numbered = starts.withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spells = numbered.groupBy("ID", "_spell").agg(F.min_by("club", "run_date").alias("club"),
                                                 F.min("run_date").alias("valid_from"),
                                                 F.sum("_weight").cast("bigint").alias("days"))
    ws = Window.partitionBy("ID").orderBy("_spell")
    renewed = spells.select("ID", "club", "valid_from", F.lead("valid_from").over(ws).alias("valid_to"),
                            F.lead("valid_from").over(ws).isNull().alias("is_current"), "days")
    return closed.unionByName(renewed)
