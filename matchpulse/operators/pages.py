"""Operators over statistics API fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.operators.players import RAW_PLAYER_COLUMNS, add_per_match_ratios, zero_fill
from matchpulse.sources import api_pages as api

STORED_PAYLOAD_COLUMNS = ("league", "season", "page", "fetch_id", "fetched_at", "http_status", "payload")


def listed_clubs(clubs: DataFrame) -> DataFrame:
    """Distinct club names of the caller's list: a small, fixed-size table."""
    return clubs.select("club").where(F.col("club").isNotNull()).distinct()


def raw_players_from_pages(parsed: DataFrame, clubs: DataFrame, season: str | None = "2026") -> DataFrame:
    """Raw player rows from the latest usable page of each league, season,
    page and fetch date: one row per response entry whose first statistics
    team is on the club list (exact match), zero-filled, with per-match ratios.
    Entries repeated across pages stay repeated."""
    pages = api.latest_usable_pages(parsed, season)
    flat = api.flatten_first_statistics(api.response_entries(pages))
    listed = flat.join(listed_clubs(clubs), "club", "left_semi")
    return add_per_match_ratios(zero_fill(listed)).select(*RAW_PLAYER_COLUMNS)


def latest_payloads(pages: DataFrame) -> DataFrame:
    """Per league, season and page, the fetch with the greatest fetched_at,
    then fetch_id, whatever its status or body."""
    order = F.struct("fetched_at", "fetch_id")
    best = F.max_by(F.struct("fetch_id", "fetched_at", "http_status", "payload"), order)
    return (pages.groupBy("league", "season", "page").agg(best.alias("_f"))
            .select("league", "season", "page", "_f.fetch_id", "_f.fetched_at", "_f.http_status", "_f.payload"))


def count_players_per_page(parsed: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per usable page: its entries and those whose first team is listed."""
    pages = api.latest_usable_pages(parsed)
    entries = (pages.select(*api.PAGE_KEY, F.explode_outer(F.col("doc")["response"]).alias("e"))
               .withColumn("club", F.get(F.col("e")["statistics"], 0)["team"]["name"]))
    names = listed_clubs(clubs).withColumn("_listed", F.lit(True))
    flagged = entries.join(names, "club", "left")
    return (flagged.groupBy("run_date", "league", "season", "page")
            .agg(F.count("e").alias("entries"),
                 F.count_if(F.col("e").isNotNull() & F.coalesce(F.col("_listed"), F.lit(False))).alias("listed")))


def all_spells(parsed: DataFrame) -> DataFrame:
    """Every statistics entry of every player on the usable pages of a date.

    A player on several pages of one date takes the entry list of the page
    with the lowest league, then page.
    """
    pages = api.latest_usable_pages(parsed)
    entries = pages.select("run_date", "league", "page", F.inline(F.col("doc")["response"]))
    rank = F.struct(F.col("league").try_cast("bigint").alias("league_no"), F.col("league"), F.col("page"))
    chosen = (entries.where(F.col("player")["id"].isNotNull())
              .groupBy("run_date", F.col("player")["id"].alias("player_id"))
              .agg(F.min_by(F.col("statistics"), rank).alias("statistics")))
    spells = chosen.select("run_date", "player_id", F.size("statistics").alias("spells"),
                           F.posexplode("statistics").alias("spell_no", "s"))
    s = F.col("s")
    return spells.select(
        "run_date", "player_id", F.col("spell_no").cast("int").alias("spell_no"),
        s["team"]["id"].alias("team_id"), s["team"]["name"].alias("team_name"),
        s["league"]["id"].alias("league_id"), s["games"]["appearences"].alias("appearances"),
        s["games"]["minutes"].alias("minutes"), s["goals"]["total"].alias("goals"),
        s["goals"]["assists"].alias("assists"), s["games"]["rating"].alias("rating"),
        F.col("spells").cast("int").alias("spells"))


def page_coverage(parsed: DataFrame) -> DataFrame:
    """Requested pages 1..T without a usable fetch, per league, season and fetch date.

    T is the greatest ``paging.total`` among the usable pages of that group.
    """
    pages = api.latest_usable_pages(parsed)
    group = ("league", "season", "run_date")
    totals = pages.groupBy(*group).agg(F.max(F.col("doc")["paging"]["total"]).alias("T"))
    expected = totals.where(F.col("T") >= 1).select(
        *group, F.explode(F.sequence(F.lit(1), F.col("T"))).alias("page"))
    missing = expected.join(pages.select(*group, "page"), [*group, "page"], "left_anti")
    attempts = (parsed.groupBy(*group, "page")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status")))
    return (missing.join(attempts, [*group, "page"], "left")
            .select(*group, F.col("page").cast("int").alias("page"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last_status").cast("int").alias("last_status")))
