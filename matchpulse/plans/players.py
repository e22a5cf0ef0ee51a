"""Jobs over player rows: stored snapshots and freshly fetched API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchpulse.functions.metrics import ratio_or_null
from matchpulse.functions.parsing import parse_height, parse_rating
from matchpulse.functions.text import surname, text_form, tokens
from matchpulse.operators import pages as pg
from matchpulse.operators import player_history as ph
from matchpulse.operators import posts as ps
from matchpulse.operators import record_linkage as rl
from matchpulse.operators.neighbours import nearest_in_group
from matchpulse.operators.skew import top_k_per_group
from matchpulse.operators.survival import spell_survival
from matchpulse.plans.context import JobContext
from matchpulse.session import checkpoint_root
from matchpulse.sources import api_pages as api
from matchpulse.sources.tables import PLAYER_COLUMNS

SEASON = "2026"


def player_sources(ctx: JobContext) -> DataFrame:
    """Stored snapshot rows and rows ingested from API pages, with their source."""
    snaps = ctx.table("player_snapshots").select(*PLAYER_COLUMNS, "run_date").withColumn("source", F.lit("snapshots"))
    fetched = pg.raw_players_from_pages(api.parse_fetches(ctx.table("player_pages")), ctx.table("clubs"), SEASON)
    return snaps.unionByName(fetched.select(*PLAYER_COLUMNS, "run_date").withColumn("source", F.lit("pages")))


def latest(ctx: JobContext) -> DataFrame:
    return ph.latest_per_player(player_sources(ctx))


def latest_full(ctx: JobContext) -> DataFrame:
    """The current row of each player with all 22 statistics columns."""
    return ph.latest_per_player(player_sources(ctx), ph.FULL_LATEST_COLUMNS)


def player_latest_stats(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """One current row per player from snapshots and fetched pages, latest
    run date winning; kept as the current-player table in the lake."""
    ctx = JobContext(spark, data_dir, lake_root)
    path, rows = ctx.lake.path("current", "players"), player_sources(ctx)
    if stored := ctx.lake.latest_version(path):
        rows = rows.select(*ph.LATEST_COLUMNS).unionByName(spark.read.parquet(stored).select(*ph.LATEST_COLUMNS))
    return spark.read.parquet(ctx.lake.write_version(ph.latest_per_player(rows), path))


SPELLS = "ID long, club string, valid_from date, valid_to date, is_current boolean, days long"


def player_club_history(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per continuous club spell of each player, with validity dates.

    Closed spells are stored once, in a folder for the run date that closed
    them. The table of open spells is small and replaced each time; it also says
    which run date it covers and how many player-days there were up to then.
    Later run dates extend or close open spells. If the player-days up to the
    covered date changed (a late or corrected date), a new history is built.
    """
    ctx = JobContext(spark, data_dir, lake_root)
    checkpoint_root(spark)
    opened, closed = ctx.lake.path("current", "open_spells"), ctx.lake.path("current", "closed_spells")
    days = ph.player_days(ctx.table("player_snapshots")).checkpoint()
    last, count = days.agg(F.max("run_date"), F.count(F.lit(1))).first()
    if last is None:
        return ph.club_spells(days)
    stored = ctx.lake.latest_version(opened)
    state = spark.read.parquet(stored).select("history", "covered", "counted").first() if stored else None
    history, covered, counted = state or (0, None, None)
    known = state is not None and days.where(F.col("run_date") <= F.lit(covered)).count() == counted
    if not known or last != covered:
        if known:
            spells = ph.extend_spells(spark.read.parquet(stored).drop("history", "covered", "counted"), days.where(F.col("run_date") > F.lit(covered)))
        else:
            spells, history = ph.club_spells(days), history + 1
        spells = spells.checkpoint()
        spells.where("NOT is_current").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{closed}/history={history}/closed_on={last}")
        # This write makes the new state valid.
        stored = ctx.lake.write_version(spells.where("is_current").withColumns(
            {"history": F.lit(history), "covered": F.lit(last).cast("date"), "counted": F.lit(count)}), opened)
    # Folders after the covered date are left from a run that stopped.
    done = (spark.read.schema(f"{SPELLS}, closed_on date").option("basePath", f"{closed}/history={history}")
            .parquet(f"{closed}/history={history}").where(F.col("closed_on") <= F.lit(last).cast("date")))
    columns = ["ID", "club", "valid_from", "valid_to", "is_current", "days"]
    return done.select(*columns).unionByName(spark.read.parquet(stored).select(*columns))


def club_spell_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of players still at a club after each number of days."""
    days = ph.player_days(JobContext(spark, data_dir).table("player_snapshots"))
    last = days.groupBy("ID").agg(F.max("run_date").alias("_last"))
    spells = ph.club_spells(days).join(last, "ID")
    return spell_survival(spells.select("club", F.date_diff(F.coalesce("valid_to", "_last"), "valid_from").alias("days"),
                                        F.col("valid_to").isNotNull().alias("ended")))


def detect_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose club differs between consecutive run dates."""
    return ph.transfers(ph.player_days(JobContext(spark, data_dir).table("player_snapshots")))


def player_form_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, minutes, goals and assists added since a player's previous run date."""
    return ph.form_delta(ph.player_days(JobContext(spark, data_dir).table("player_snapshots")))


def top_scorers_per_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three leading scorers of each club by their latest statistics."""
    players = latest(JobContext(spark, data_dir))
    order = [F.col("buts").desc(), F.col("passe_de").desc(), F.col("ID").asc()]
    ranked = top_k_per_group(players.select("club", "ID", "name", "buts", "passe_de"), ["club"], order, 3)
    return ranked.select("club", F.col("rank").cast("int").alias("rank"), "ID", "name", "buts", "passe_de")


def decisive_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty players with most goals plus assists per 90 minutes (900 minutes or more)."""
    players = latest(JobContext(spark, data_dir)).where(F.col("minutes") >= 900)
    scored = players.select("ID", "name", "club", (F.col("buts") + F.col("passe_de")).cast("int").alias("decisive"),
                            "minutes")
    scored = scored.withColumn("per90", F.col("decisive") * F.lit(90.0) / F.col("minutes"))
    top = scored.orderBy(F.col("per90").desc(), F.col("decisive").desc(), F.col("ID").asc()).limit(20)
    # Twenty rows at most: a global window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("per90").desc(), F.col("decisive").desc(), F.col("ID").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ID", "name", "club", "decisive", "minutes", "per90")


def squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and position: squad size, mean height and rating, goals and minutes."""
    players = latest(JobContext(spark, data_dir))
    h = parse_height(F.col("taille"))
    r = parse_rating(F.col("note_moy")).cast("double")
    return (players.groupBy("club", "position")
            .agg(F.count(F.lit(1)).alias("players"), F.avg(F.when(h > 0, h)).alias("mean_height"),
                 F.avg(F.when(r > 0, r)).alias("mean_rating"), F.sum("buts").cast("bigint").alias("goals"),
                 F.sum("minutes").cast("bigint").alias("minutes")))


def player_efficiency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: dribble success, duel wins, shot conversion, minutes per goal."""
    p = latest(JobContext(spark, data_dir))
    return p.select("ID", "club",
                    ratio_or_null(F.col("dribbles_reussis"), F.col("dribbles_tentes")).alias("dribble_success"),
                    ratio_or_null(F.col("duels_gagnes"), F.col("duels")).alias("duel_win"),
                    ratio_or_null(F.col("buts"), F.col("tirs")).alias("shot_conversion"),
                    ratio_or_null(F.col("minutes"), F.col("buts")).alias("minutes_per_goal"))


def people(ctx: JobContext) -> DataFrame:
    """The personal data of every player on a usable page."""
    pages = api.latest_usable_pages(api.parse_fetches(ctx.table("player_pages")))
    return rl.people(pages.select("fetched_at", F.inline(F.col("doc")["response"])))


def player_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of player ids that belong to one person, such as a second id after a move."""
    return rl.link_people(people(JobContext(spark, data_dir)))


STYLE = ("buts", "passe_de", "tirs", "dribbles_tentes", "dribbles_reussis", "duels", "duels_gagnes")


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player with 900 minutes or more, the five of the same position whose
    statistics per 90 minutes are nearest, each in units of its standard deviation."""
    players = latest(JobContext(spark, data_dir)).where((F.col("minutes") >= 900) & (F.col("position") != "0"))
    rates = players.select("ID", F.col("position").alias("group"), *((F.col(c) * F.lit(90.0) / F.col("minutes")).alias(c) for c in STYLE))
    spread = rates.agg(*(F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in STYLE)).first().asDict()
    kept = {c: s for c, s in spread.items() if s is not None}
    features = F.array(*(F.col(c) / F.lit(s) for c, s in kept.items())).cast("array<double>")
    return nearest_in_group(rates.select("ID", "group", features.alias("features")), 5, len(kept))


def shared_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player names carried by more than one player id."""
    ctx = JobContext(spark, data_dir)
    snaps = ctx.table("player_snapshots").select("name", "ID", "club")
    parsed = api.parse_fetches(ctx.table("player_pages")).where(F.col("doc").isNotNull())
    entries = parsed.select(F.inline(F.col("doc")["response"])).select(
        F.col("player")["name"].alias("name"), F.col("player")["id"].alias("ID"),
        F.get(F.col("statistics"), 0)["team"]["name"].alias("club"))
    both = snaps.unionByName(entries).where(F.col("name").isNotNull())
    return (both.groupBy("name").agg(F.count_distinct("ID").alias("ids"), F.count_distinct("club").alias("clubs"))
            .where(F.col("ids") >= 2))


def player_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each club's posts name one of its own players, and their engagement."""
    ctx = JobContext(spark, data_dir)
    posts = ps.with_reactions(ps.latest_counts(ps.sightings(ctx.table("tweet_snapshots"))))
    words = posts.select("club", "posting_time", "tweet", "reactions",
                         F.explode_outer(F.array_distinct(tokens(F.col("tweet")))).alias("word"))
    name = F.col("name")
    players = latest(ctx).where(name.isNotNull()).select("ID", "name", "club", surname(name).alias("word"))
    hits = words.join(players, ["club", "word"])
    return (hits.groupBy("ID", "name", "club")
            .agg(F.count(F.lit(1)).alias("mentions"), F.avg("reactions").alias("mean_reactions")))


def player_snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date of the raw player zone: repeats, conflicting ids and missing or placeholder values."""
    snaps = JobContext(spark, data_dir).table("player_snapshots")
    c = F.col
    per_date = snaps.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("matchs").isNull()).alias("null_matchs"),
        F.count_if(c("taille").isNull()).alias("null_taille"),
        F.count_if(c("note_moy").isNull()).alias("null_note_moy"),
        F.count_if(c("taille") == "0").alias("zero_taille"),
        F.count_if(c("note_moy") == "0").alias("zero_note_moy"),
        F.count_if(c("matchs") == 0).alias("zero_matchs"))
    distinct_rows = snaps.select(*PLAYER_COLUMNS, "run_date").distinct()
    per_id = distinct_rows.groupBy("run_date", "ID").agg(F.count(F.lit(1)).alias("_versions"))
    shape = per_id.groupBy("run_date").agg(F.sum("_versions").alias("_distinct"),
                                           F.count_if(c("_versions") >= 2).alias("conflicting_ids"))
    joined = per_date.join(shape, "run_date", "left")
    return joined.select("run_date", "rows", (c("rows") - F.coalesce(c("_distinct"), F.lit(0))).alias("repeated"),
                         F.coalesce(c("conflicting_ids"), F.lit(0)).cast("bigint").alias("conflicting_ids"),
                         "null_matchs", "null_taille", "null_note_moy", "zero_taille", "zero_note_moy", "zero_matchs")


def club_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club names in tweets, player rows and API pages that miss the club list,
    with the listed club they match after normalising case, spacing and Unicode form."""
    ctx = JobContext(spark, data_dir)
    tweets = ctx.table("tweet_snapshots").groupBy(F.col("club").alias("name")).count().withColumn("source", F.lit("tweets"))
    players = (ctx.table("player_snapshots").groupBy(F.col("club").alias("name")).count()
               .withColumn("source", F.lit("players")))
    pages = api.latest_usable_pages(api.parse_fetches(ctx.table("player_pages")))
    stats = (api.response_entries(pages).select(F.explode("statistics").alias("s"))
             .groupBy(F.col("s")["team"]["name"].alias("name")).count().withColumn("source", F.lit("pages")))
    names = tweets.unionByName(players).unionByName(stats).where(F.col("name").isNotNull())
    clubs = ctx.table("clubs").select("club", "club_id")
    unmatched = names.join(clubs.select(F.col("club").alias("name")), "name", "left_anti")
    forms = (clubs.select(text_form(F.col("club")).alias("_form"), "club", "club_id")
                        .groupBy("_form").agg(F.min_by("club", "club_id").alias("candidate")))
    keyed = unmatched.withColumn("_form", text_form(F.col("name")))
    return (keyed.join(forms, "_form", "left")
            .select("source", "name", F.col("count").cast("bigint").alias("rows"), "candidate"))
