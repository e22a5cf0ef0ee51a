"""Streaming jobs: inputs read as file streams, handled per micro-batch.

Each job keeps its progress in a checkpoint under the lake and writes every
micro-batch into its own ``batch_id`` partition (see
:mod:`matchpulse.streaming.batches`), so stops and restarts neither lose nor
duplicate rows. Aggregations are stored as per-batch partial results and
combined when read, so a row that arrives late is still counted without
keeping unbounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from matchpulse.functions.parsing import parse_compact_count
from matchpulse.functions.sentiment import with_sentiment
from matchpulse.operators import pages as pg
from matchpulse.operators import player_history as ph
from matchpulse.operators.tweets import RAW_TWEET_COLUMNS
from matchpulse.plans.context import FETCHED, RAW_TWEETS_ZONE, JobContext
from matchpulse.sources import api_pages as api
from matchpulse.sources import captures as cap
from matchpulse.sources.lake import on_dates
from matchpulse.sources.tables import CAPTURES, PLAYER_PAGES, PLAYER_SNAPSHOTS, RAW_TWEETS, table_path
from matchpulse.streaming.batches import BATCH, read_batches, run_stream, write_batch


# Partial results as stored, by batch.
WINDOWS = f"club string, window_start timestamp, window_end timestamp, rows long, reactions long, max_followers long, {BATCH} long"
SENTIMENTS = f"club string, window_start timestamp, rows long, total decimal(20,4), {BATCH} long"


def _paths(ctx: JobContext, name: str) -> tuple[str, str]:
    base = ctx.lake.path("streams", name)
    return base, f"{base}/_checkpoint"


def _same_row(left: DataFrame, right: DataFrame, cols) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def _new_rows(spark: SparkSession, rows: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Rows of this batch (distinct) not stored by any other batch; the run
    dates of the batch prune the stored rows that are compared."""
    rows = rows.select(*RAW_TWEET_COLUMNS).dropDuplicates()
    seen = read_batches(spark, seen_path, RAW_BATCHES)
    if seen is None:
        return rows
    dates = rows.select("run_date").distinct()
    earlier = (seen.where(F.col(BATCH) != batch_id).join(dates, "run_date", "left_semi")
               .select(*RAW_TWEET_COLUMNS))
    return rows.join(earlier, _same_row(rows, earlier, RAW_TWEET_COLUMNS), "left_anti")


# -- exact deduplication ----------------------------------------------------------
def stream_dedup_sightings(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Drop exact repeated raw tweet rows from the stream, keeping the first copy."""
    ctx = JobContext(spark, data_dir, lake_root)
    base, checkpoint = _paths(ctx, "dedup_sightings")
    out = f"{base}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_rows(spark, batch, out, batch_id).checkpoint()
        write_batch(fresh, out, batch_id, ("run_date",))

    run_stream(spark, table_path(data_dir, "tweet_snapshots"), RAW_TWEETS, checkpoint, handle)
    return read_batches(spark, out, RAW_BATCHES).select(*RAW_TWEET_COLUMNS)


# -- windowed aggregates ------------------------------------------------------------
def stream_club_engagement_windows(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Hourly reaction totals per club by the time each card was read."""
    ctx = JobContext(spark, data_dir, lake_root)
    base, checkpoint = _paths(ctx, "club_engagement_windows")
    out = f"{base}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        r, l, p = (parse_compact_count(F.col(c)) for c in ("retweet", "likes", "replies"))
        partial = (batch.groupBy("club", F.window("request_time", "1 hour").alias("w"))
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.coalesce(F.sum(r + l + p), F.lit(0)).alias("reactions"),
                        F.max(parse_compact_count(F.col("followers"))).alias("max_followers"))
                   .select("club", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "rows", "reactions", "max_followers"))
        write_batch(partial, out, batch_id)

    run_stream(spark, table_path(data_dir, "tweet_snapshots"), RAW_TWEETS, checkpoint, handle)
    return (read_batches(spark, out, WINDOWS).groupBy("club", "window_start", "window_end")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("reactions").cast("bigint").alias("reactions"),
                 F.max("max_followers").alias("max_followers")))


def stream_sentiment_alerts(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                            min_rows: int = 5, threshold: float = -0.3) -> DataFrame:
    """Club-hours whose distinct rows are clearly negative: at least
    ``min_rows`` scored rows and a mean sentiment of ``threshold`` or lower.

    Each batch stores the alerts of the club-hours it changed, under ``alerts``.
    Returns those that hold over all rows received.
    """
    ctx = JobContext(spark, data_dir, lake_root)
    base, checkpoint = _paths(ctx, "sentiment_alerts")
    seen, out, sent = f"{base}/rows", f"{base}/partials", f"{base}/alerts"
    lexicon = ctx.table("lexicon")

    def alerts(partials: DataFrame) -> DataFrame:
        windows = (partials.groupBy("club", "window_start")
                   .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("total").alias("total")))
        # Scores have four places, so decimals add up exactly.
        negative = F.col("total") <= F.lit(threshold).cast("decimal(10,4)") * F.col("rows")
        return (windows.where((F.col("rows") >= min_rows) & negative)
                .select("club", "window_start", "rows", (F.col("total").cast("double") / F.col("rows")).alias("mean_sentiment")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_rows(spark, batch, seen, batch_id).checkpoint()
        write_batch(fresh, seen, batch_id, ("run_date",))
        scored = with_sentiment(fresh.where(F.col("tweet").isNotNull()), lexicon)
        partial = (scored.groupBy("club", F.window("request_time", "1 hour")["start"].alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("sentiment").cast("decimal(10,4)")).alias("total")))
        write_batch(partial, out, batch_id)
        stored = read_batches(spark, out, SENTIMENTS)
        changed = stored.where(F.col(BATCH) == batch_id).select("club", "window_start")
        write_batch(alerts(stored.join(changed, ["club", "window_start"], "left_semi")), sent, batch_id)

    run_stream(spark, table_path(data_dir, "tweet_snapshots"), RAW_TWEETS, checkpoint, handle)
    return alerts(read_batches(spark, out, SENTIMENTS))


# -- upserts into keyed tables ---------------------------------------------------------
_BUCKETS = 64


def _upsert(spark: SparkSession, table: str, batch_rows: DataFrame, key_bucket, reduce, batch_id: int) -> None:
    """Merge a batch into a keyed table stored by bucket: only the buckets the
    batch touches are read, merged with it and replaced."""
    rows = batch_rows.withColumn("_bucket", key_bucket)
    stored = read_batches(spark, table, rows.schema)
    if stored is not None:
        touched = rows.select("_bucket").distinct()
        rows = rows.unionByName(stored.join(touched, "_bucket", "left_semi").select(*rows.columns))
    merged = reduce(rows.drop("_bucket"))
    merged = merged.withColumn("_bucket", key_bucket).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(table))


PLAYER_UPSERT_COLUMNS = ("ID", "name", "club", "position", "taille", "matchs", "minutes", "note_moy", "buts",
                         "passe_de", "run_date")


def stream_player_upserts(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw player rows applied as upserts to a current-player table keyed by ID;
    an older row arriving late never replaces a newer one."""
    ctx = JobContext(spark, data_dir, lake_root)
    base, checkpoint = _paths(ctx, "player_upserts")
    table = f"{base}/current"
    bucket = F.pmod(F.xxhash64("ID"), F.lit(_BUCKETS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ph.LATEST_COLUMNS[:-1]).withColumn("source", F.lit("snapshots"))
        _upsert(spark, table, rows, bucket, ph.latest_per_player, batch_id)

    run_stream(spark, table_path(data_dir, "player_snapshots"), PLAYER_SNAPSHOTS, checkpoint, handle)
    return spark.read.parquet(table).select(*PLAYER_UPSERT_COLUMNS)


def stream_payload_landing(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land API fetches: keep the latest body per page, quarantine unusable fetches."""
    ctx = JobContext(spark, data_dir, lake_root, FETCHED)
    base, checkpoint = _paths(ctx, "payload_landing")
    table, quarantine = f"{base}/latest", f"{base}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = api.parse_fetches(batch)
        write_batch(parsed.where(F.col("verdict") != "ok").select(*pg.STORED_PAYLOAD_COLUMNS, "verdict"),
                    quarantine, batch_id)
        rows = batch.select(*pg.STORED_PAYLOAD_COLUMNS)
        _upsert(spark, table, rows, F.col("page"), pg.latest_payloads, batch_id)

    run_stream(spark, table_path(data_dir, "player_pages"), PLAYER_PAGES, checkpoint, handle)
    return spark.read.parquet(table).select(*pg.STORED_PAYLOAD_COLUMNS)


# -- captures: hold each visit until it is complete --------------------------------------
SNAPSHOTS_PER_VISIT = 3
# How long after its first snapshot a visit waits for the others, by the latest
# capture received.
WAIT = "INTERVAL 1 HOUR"
# The rows of visits that still wait when the input ends; each run replaces them.
PENDING = -1
SEEN = StructType([*CAPTURES.fields, StructField(BATCH, LongType())])
VISITS = f"url string, visit_id long, snapshots array<int>, first timestamp, batches array<long>, {BATCH} long"
RAW_BATCHES = StructType([*RAW_TWEETS.fields, StructField(BATCH, LongType())])
VISIT = ["url", "visit_id"]
VISIT_ROWS = StructType([*RAW_TWEETS.fields, StructField("url", StringType()), StructField("visit_id", LongType()), StructField(BATCH, LongType())])


def stream_ingest_captures(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Profile captures ingested as a stream into the raw tweet zone, by run date.

    A visit is held until all its snapshots have arrived or an hour has passed since
    the first, or until the input ends. A snapshot that arrives later brings the whole
    visit again, whose new rows replace the earlier ones. A batch reads the visits that
    wait and its own, and writes the run dates of those it releases. A date counts as
    complete once an hour of the next day has been received.
    """
    ctx = JobContext(spark, data_dir, lake_root, FETCHED)
    base, checkpoint = _paths(ctx, "ingest_captures")
    seen, waiting, done, out = (f"{base}/{t}" for t in ("captures", "visits_waiting", "visits_done", "raw_tweets"))
    zone, clubs = ctx.zone(RAW_TWEETS_ZONE), ctx.table("clubs")

    def stored(path: str, schema: StructType | str) -> DataFrame:
        found = read_batches(spark, path, schema)
        return spark.createDataFrame([], schema) if found is None else found

    def publish(visits: DataFrame, batch_id: int) -> None:
        """Write the rows of these visits and then the zone's dates that they touch."""
        batches = [r[0] for r in visits.select(F.explode("batches")).distinct().collect()]
        captures = stored(seen, SEEN).where(F.col(BATCH).isin(batches)).drop(BATCH)
        rows = cap.raw_tweets_from_captures(captures, clubs, visits=visits.select(*VISIT), more=tuple(VISIT))
        before = stored(out, VISIT_ROWS).where(F.col(BATCH) == batch_id).select("run_date").distinct().collect()
        write_batch(rows, out, batch_id, ("run_date",))
        every = stored(out, VISIT_ROWS)
        changed = every.join(visits.select(*VISIT), VISIT, "left_semi").select("run_date").distinct().collect()
        dates = {r[0] for r in [*before, *changed]}
        # Of a visit released more than once, the last rows count.
        last = stored(done, VISITS).groupBy(*VISIT).agg(F.max(BATCH).alias("_last"))
        rows = every.where(on_dates(dates)).join(last, VISIT, "left").where(F.col(BATCH) == F.coalesce("_last", F.lit(PENDING)))
        if dates:
            ctx.lake.write_dates(rows.select(*(f.name for f in RAW_TWEETS.fields)), zone, dates, complete=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, seen, batch_id)
        own = (batch.groupBy("url", (F.col("capture_id") - F.col("snapshot_no")).alias("visit_id"))
               .agg(F.collect_set("snapshot_no").alias("snapshots"), F.min("fetched_at").alias("first"))
               .withColumn("batches", F.array(F.lit(batch_id).cast("long"))))
        earlier = stored(waiting, VISITS).where(F.col(BATCH) == batch_id - 1)
        again = stored(done, VISITS).where(F.col(BATCH) < batch_id).join(own.select(*VISIT), VISIT, "left_semi")
        union = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        # The row without a url keeps the time of the latest capture.
        latest = batch.agg(F.max("fetched_at").alias("first")).unionByName(earlier.where("url IS NULL").select("first")).agg(F.max("first")).first()[0]
        visits = (own.unionByName(earlier.where("url IS NOT NULL").drop(BATCH)).unionByName(again.drop(BATCH))
                  .groupBy(*VISIT).agg(union("snapshots"), F.min("first").alias("first"), union("batches")).checkpoint())
        late = F.coalesce(F.col("first") + F.expr(WAIT) < F.lit(latest).cast("timestamp"), F.lit(False))
        ready = (F.size("snapshots") >= SNAPSHOTS_PER_VISIT) | late
        clock = spark.createDataFrame([(None, None, None, latest, None)], VISITS.rsplit(",", 1)[0])
        write_batch(visits.where(~ready).unionByName(clock), waiting, batch_id)
        write_batch(visits.where(ready), done, batch_id)
        publish(visits.where(ready), batch_id)

    run_stream(spark, table_path(data_dir, "captures"), CAPTURES, checkpoint, handle)
    last = stored(waiting, VISITS).agg(F.max(BATCH)).first()[0]
    if last is None:
        return spark.createDataFrame([], RAW_TWEETS)
    left = stored(waiting, VISITS).where(F.col(BATCH) == last).drop(BATCH)
    publish(left.where("url IS NOT NULL"), PENDING)
    over = left.where("url IS NULL").select(F.to_date(F.col("first") - F.expr(WAIT))).first()[0]
    closed = {d for d in ctx.lake.dates(zone) if d and over and d < over}
    ctx.lake.mark_complete(zone, closed - ctx.lake.complete_dates(zone))
    dates = [r[0] for r in stored(out, VISIT_ROWS).select("run_date").distinct().collect()]
    return ctx.lake.read(zone, RAW_TWEETS, dates)


# -- profiles without captures ---------------------------------------------------------
STRETCHES = f"url string, since timestamp, until timestamp, {BATCH} long"
SILENT_AFTER = "INTERVAL 24 HOURS"


def _stretches(spans: DataFrame) -> DataFrame:
    """Join the spans (``url``, ``since``, ``until``) of a profile that are at most 24
    hours apart."""
    before = Window.partitionBy("url").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("since") > F.max("until").over(before) + F.expr(SILENT_AFTER)
    number = F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_number", number)
            .groupBy("url", "_number").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_number"))


def stream_silent_profiles(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Listed club profiles without a capture for more than 24 hours, with the time of
    the last capture before each silence, or null if there never was one.

    The state of a profile is the stretches of time in which its captures are at most
    24 hours apart, so captures may come in any order, and a late one joins the
    stretches around it. Time is the latest capture of any page. Once it is 24 hours
    past a stretch, that batch stores an alert under ``alerts``, without waiting for
    the profile's next capture. Returns the silences that hold over all captures.
    """
    ctx = JobContext(spark, data_dir, lake_root)
    base, checkpoint = _paths(ctx, "silent_profiles")
    state, sent = f"{base}/stretches", f"{base}/alerts"
    profiles = ctx.table("clubs").select("club_id", "club", F.concat(F.lit(cap.PROFILE_BASE), "handle").alias("url"))

    def silences(stretches: DataFrame) -> DataFrame:
        now = stretches.where("url IS NULL").select(F.col("until").alias("_now"))
        after = Window.partitionBy("url").orderBy("since")
        ended = (stretches.where("url IS NOT NULL").withColumn("_next", F.lead("since").over(after)).join(F.broadcast(now))
                 .where(F.coalesce("_next", "_now") > F.col("until") + F.expr(SILENT_AFTER)))
        return profiles.join(ended, "url").select("club_id", "club", F.col("until").alias("silent_since"))

    def of_batch(stored: DataFrame | None, batch_id: int) -> DataFrame:
        return (spark.createDataFrame([], STRETCHES) if stored is None else stored).where(F.col(BATCH) == batch_id).drop(BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = of_batch(read_batches(spark, state, STRETCHES), batch_id - 1)
        times = batch.where(F.col("fetched_at").isNotNull()).select("url", "fetched_at")
        span = [F.min("fetched_at").alias("since"), F.max("fetched_at").alias("until")]
        # An hour's captures never part, so each task first makes one span of them.
        spans = (times.join(profiles.select("url").distinct(), "url", "left_semi")
                 .groupBy("url", F.date_trunc("hour", "fetched_at").alias("_hour")).agg(*span).drop("_hour"))
        clock = times.agg(*span).select(F.lit(None).cast("string").alias("url"), "since", "until").where("until IS NOT NULL")
        clock = clock.unionByName(earlier.where("url IS NULL")).agg(F.min("since").alias("since"), F.max("until").alias("until"))
        merged = _stretches(spans.unionByName(earlier.where("url IS NOT NULL")))
        write_batch(merged.unionByName(clock.select(F.lit(None).cast("string").alias("url"), "*").where("until IS NOT NULL")), state, batch_id)
        known = read_batches(spark, sent, f"club_id long, club string, silent_since timestamp, {BATCH} long")
        found = silences(of_batch(read_batches(spark, state, STRETCHES), batch_id))
        if known is not None:
            found = found.join(known.where(F.col(BATCH) < batch_id), ["club_id", "silent_since"], "left_anti")
        write_batch(found.select("club_id", "club", "silent_since"), sent, batch_id)

    run_stream(spark, table_path(data_dir, "captures"), CAPTURES, checkpoint, handle)
    stored = read_batches(spark, state, STRETCHES)
    last = stored.agg(F.max(BATCH)).first()[0] if stored is not None else None
    stretches = of_batch(stored, -1 if last is None else last)
    never = profiles.join(stretches, "url", "left_anti").select("club_id", "club", F.lit(None).cast("timestamp").alias("silent_since"))
    return silences(stretches).unionByName(never)
