"""Zones, reruns, CSV round trips and streams over split inputs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchpulse.plans import captures, daily
from matchpulse.session import default_lake_root
from matchpulse.sources.lake import Lake, read_csv, write_csv
from matchpulse.streaming import jobs as streams
from oracle import canon


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_rewriting_a_date_with_no_rows_empties_it(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    path = lake.path("raw", "t")
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    df = spark.createDataFrame([(1, d1), (2, d2)], "x int, run_date date")
    lake.write_dates(df, path)
    assert lake.complete_dates(path) == {d1, d2}
    lake.write_one_date(df.where("x = 99"), path, d1)
    schema = df.schema
    assert sorted(_rows(lake.read(path, schema))) == [(2, d2)]
    assert lake.is_complete(path, d1)


def test_dynamic_write_replaces_only_written_dates(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    path = lake.path("raw", "t")
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    lake.write_dates(spark.createDataFrame([(1, d1), (2, d2)], "x int, run_date date"), path)
    lake.write_dates(spark.createDataFrame([(3, d1)], "x int, run_date date"), path, [d1])
    got = sorted(_rows(lake.read(path, spark.createDataFrame([], "x int, run_date date").schema)))
    assert got == [(2, d2), (3, d1)]


def test_every_date_given_is_replaced(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    path = lake.path("raw", "t")
    d1, d2, d3 = (dt.date(2026, 9, d) for d in (1, 2, 3))
    df = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "x int, run_date date")
    lake.write_dates(df, path)
    lake.write_dates(df.where("x = 3").withColumn("x", F.lit(4)), path, [d1, d3])
    assert sorted(_rows(lake.read(path, df.schema))) == [(2, d2), (4, d3)]
    assert lake.complete_dates(path) == {d1, d2, d3}


def test_lake_has_the_same_place_in_every_session(spark, tmp_path):
    root = default_lake_root(spark, str(tmp_path))
    assert root.rsplit("/", 1)[0] == spark.conf.get("spark.checkpoint.dir")
    assert root == default_lake_root(spark.newSession(), f"{tmp_path}/")
    assert root != default_lake_root(spark, str(tmp_path / "other"))


def test_late_snapshots_complete_their_visits(spark, sf01, tmp_path):
    """Each snapshot number comes in a file of its own, the last in a later run."""
    folder = tmp_path / "in" / "captures.parquet"
    folder.mkdir(parents=True)
    pq.write_table(pq.read_table(f"{sf01}/clubs.parquet"), tmp_path / "in" / "clubs.parquet")
    table, lake = pq.read_table(f"{sf01}/captures.parquet"), str(tmp_path / "lake")
    want = canon(_rows(captures.ingest_tweets(spark, sf01, lake_root=str(tmp_path / "batch"))))
    spark.conf.set("spark.matchpulse.stream.maxFilesPerTrigger", "1")
    try:
        for numbers in ((0, 1), (2,)):
            for n in numbers:
                pq.write_table(table.filter(pc.equal(table["snapshot_no"], n)), folder / f"part-{n}.parquet")
            got = canon(_rows(streams.stream_ingest_captures(spark, str(tmp_path / "in"), lake_root=lake)))
            assert (got == want) == (2 in numbers)
    finally:
        spark.conf.unset("spark.matchpulse.stream.maxFilesPerTrigger")


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values that need quoting: commas, quotes, line breaks, empty and null text.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "two\nlines", "", None, dt.datetime(2026, 9, 1, 10, 0, 0, 123456))],
        "a string, b string, c string, d string, e string, t timestamp")
    folder = str(tmp_path / "csv")
    write_csv(df, folder)
    back = read_csv(spark, folder, df.schema)
    assert _rows(back) == _rows(df)
    first = next(f for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    with open(os.path.join(folder, first)) as fh:
        assert fh.readline().strip() == "a,b,c,d,e,t"


def test_reruns_return_the_same_rows(spark, sf001, lake_root):
    first = _rows(daily.backfill_history(spark, sf001, lake_root=lake_root))
    again = _rows(daily.backfill_history(spark, sf001, lake_root=lake_root))
    assert canon(first) == canon(again)
    one = _rows(daily.daily_run(spark, sf001, lake_root=lake_root))
    assert canon(one) == canon(_rows(daily.daily_run(spark, sf001, lake_root=lake_root)))
    tweets = _rows(captures.ingest_tweets(spark, sf001, lake_root=lake_root))
    assert canon(tweets) == canon(_rows(captures.ingest_tweets(spark, sf001, lake_root=lake_root)))


@pytest.fixture()
def split_dir(tmp_path, sf01):
    """The sf0.01 tables, with the streamed ones split into three files each
    in reverse row order (a different arrival order and split)."""
    out = tmp_path / "split"
    out.mkdir()
    for name in ("clubs", "lexicon", "captures", "tweet_snapshots", "player_pages", "player_snapshots"):
        table = pq.read_table(f"{sf01}/{name}.parquet")
        folder = out / f"{name}.parquet"
        folder.mkdir()
        n = table.num_rows
        rev = table.take(list(range(n - 1, -1, -1)))
        for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
            pq.write_table(rev.slice(lo, hi - lo), folder / f"part-{i}.parquet")
    return str(out)


def test_streams_equal_batch_results_in_any_split(spark, sf01, split_dir, tmp_path):
    spark.conf.set("spark.matchpulse.stream.maxFilesPerTrigger", "1")
    try:
        lake = str(tmp_path / "lake")
        got = _rows(streams.stream_dedup_sightings(spark, split_dir, lake_root=lake))
        raw = spark.read.parquet(f"{sf01}/tweet_snapshots.parquet").distinct()
        assert canon(got) == canon(_rows(raw))

        got = _rows(streams.stream_ingest_captures(spark, split_dir, lake_root=lake))
        want = _rows(captures.ingest_tweets(spark, sf01, lake_root=str(tmp_path / "batch")))
        assert canon(got) == canon(want)

        got = _rows(streams.stream_payload_landing(spark, split_dir, lake_root=lake))
        want = _rows(core_latest_payloads(spark, sf01))
        assert canon(got) == canon(want)
    finally:
        spark.conf.unset("spark.matchpulse.stream.maxFilesPerTrigger")


def core_latest_payloads(spark, data_dir):
    from matchpulse.operators.pages import latest_payloads

    return latest_payloads(spark.read.parquet(f"{data_dir}/player_pages.parquet"))


def test_windowed_engagement_counts_every_row(spark, sf01, lake_root):
    out = streams.stream_club_engagement_windows(spark, sf01, lake_root=lake_root)
    total = out.agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(f"{sf01}/tweet_snapshots.parquet").count()
