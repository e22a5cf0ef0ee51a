"""Dated Parquet zones: write, mark complete, read back, export as CSV.

A zone is one Parquet table partitioned by ``run_date`` under
``<root>/<zone>/<table>``. A date is complete when its partition folder holds
a ``_SUCCESS`` marker, which is written only after the date's data committed.

* Many dates at once use Spark's dynamic partition overwrite: only the
  partitions present in the data are replaced, each atomically at job
  commit, which also removes the old marker of a replaced date.
* One date at a time overwrites the date's folder directly, so an empty
  result really empties it, and Spark's own ``_SUCCESS`` is the marker.

Markers are plain files reached through the Hadoop file system of the session,
so they work on any shared store that Spark writes to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_SUCCESS"
# Tells which folders a write has left as they were.
NOTE = "_BEFORE_WRITE"


# The folder name Spark gives to rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _date_text(d) -> str:
    if isinstance(d, str):
        return dt.date.fromisoformat(d).isoformat()
    return NO_DATE if d is None else d.isoformat()


def _date(text: str) -> dt.date | None:
    return None if text == NO_DATE else dt.date.fromisoformat(text)


def on_dates(dates: Iterable, column: str = "run_date") -> Column:
    """Whether a row is of one of ``dates``; None stands for rows without a date."""
    wanted = {_date(_date_text(d)) for d in dates}
    known = F.col(column).isin(sorted(wanted - {None}))
    return known | F.col(column).isNull() if None in wanted else known


class Lake:
    """Zones of one installation, rooted at a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and file system -------------------------------------------------
    def path(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return jvm, fs, jpath

    def exists(self, path: str) -> bool:
        _, fs, jpath = self._hadoop(path)
        return bool(fs.exists(jpath))

    def _touch(self, path: str) -> None:
        _, fs, jpath = self._hadoop(path)
        fs.create(jpath, True).close()

    # -- completion markers ----------------------------------------------------
    def complete_dates(self, table_path: str) -> set[dt.date]:
        """Dates of the zone whose partition carries a completion marker."""
        jvm, fs, _ = self._hadoop(table_path)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_path}/run_date=*/{MARKER}"))
        out = set()
        for status in found or []:
            folder = status.getPath().getParent().getName()
            out.add(_date(folder.split("=", 1)[1]))
        return out

    def is_complete(self, table_path: str, d) -> bool:
        return self.exists(f"{table_path}/run_date={_date_text(d)}/{MARKER}")

    def mark_complete(self, table_path: str, dates: Iterable) -> None:
        """Create the markers; one metadata call per date, issued concurrently."""
        paths = [f"{table_path}/run_date={_date_text(d)}/{MARKER}" for d in dates]
        if len(paths) <= 1:
            for p in paths:
                self._touch(p)
            return
        with ThreadPoolExecutor(max_workers=min(16, len(paths))) as pool:
            list(pool.map(self._touch, paths))

    # -- writes ------------------------------------------------------------------
    def dates(self, table_path: str) -> set[dt.date | None]:
        """Dates of the zone that have a folder."""
        jvm, fs, _ = self._hadoop(table_path)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_path}/run_date=*")) or []
        return {_date(status.getPath().getName().split("=", 1)[1]) for status in found}

    def _noted(self, table_path: str, dates: list[dt.date]) -> list[dt.date]:
        """Those of ``dates`` that have a folder, each now with a note in it. A
        write that replaces the folder also removes the note."""
        known = self.dates(table_path)
        stored = [d for d in dates if d in known]
        for d in stored:
            self._touch(f"{table_path}/run_date={_date_text(d)}/{NOTE}")
        return stored

    def write_dates(self, df: DataFrame, table_path: str, dates: Iterable | None = None,
                    partition_col: str = "run_date", rebalance: bool = True, complete: bool = True) -> list[dt.date]:
        """Replace the partitions of ``dates`` (all dates in ``df`` if None) and mark them.

        A date of None stands for the rows without one. Rows are rebalanced by
        date before the write so that each date lands in a few large files, and
        adaptive execution splits a date that is much larger than the rest.
        Without ``rebalance`` they are written as they are distributed. Without
        ``complete`` the dates are left unmarked, as more rows may come.
        """
        if dates is None:
            # Only the distinct dates reach the driver: one value per day.
            dates = [r[0] for r in df.select(partition_col).distinct().collect()]
        dates = sorted({_date(_date_text(d)) for d in dates}, key=_date_text)
        df = df.where(on_dates(dates, partition_col)) if dates else df.limit(0)
        stored = self._noted(table_path, dates)
        ((df.hint("rebalance", partition_col) if rebalance else df)
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition_col)
           .parquet(table_path))
        # A folder that still has its note got no new rows: its date is empty now.
        for d in stored:
            if self.exists(f"{table_path}/run_date={_date_text(d)}/{NOTE}"):
                self.write_one_date(df.limit(0), table_path, d, partition_col)
        if complete:
            self.mark_complete(table_path, dates)
        return list(dates)

    def write_one_date(self, df: DataFrame, table_path: str, d, partition_col: str = "run_date") -> None:
        """Overwrite one date's folder with ``df``'s rows of that date, even if none."""
        (df.where(on_dates([d], partition_col)).drop(partition_col)
           .write.mode("overwrite").parquet(f"{table_path}/run_date={_date_text(d)}"))

    # -- tables replaced as a whole ------------------------------------------------
    def latest_version(self, table_path: str) -> str | None:
        """The folder of the table's last complete version, or None."""
        jvm, fs, _ = self._hadoop(table_path)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_path}/version=*/{MARKER}")) or []
        done = [(status.getModificationTime(), status.getPath().getParent().toString()) for status in found]
        return max(done)[1] if done else None

    def write_version(self, df: DataFrame, table_path: str, **options: str) -> str:
        """Write ``df`` as the table's new version and return its folder. Two
        folders take turns, so ``df`` may read the version before, which stays
        the latest if the write stops."""
        latest = self.latest_version(table_path)
        folder = f"{table_path}/version={int(bool(latest and latest.endswith('0')))}"
        df.write.mode("overwrite").options(partitionOverwriteMode="static", **options).parquet(folder)
        return folder

    # -- reads -------------------------------------------------------------------
    def read(self, table_path: str, schema: StructType, dates: Iterable | None = None) -> DataFrame:
        """Read a zone with its declared schema; ``dates`` prunes partitions.
        A zone never written reads as empty."""
        if not self.exists(table_path):
            return self.spark.createDataFrame([], schema)
        df = (self.spark.read.schema(schema).option("basePath", table_path)
              .parquet(table_path))
        if dates is not None:
            ds = list(dates)
            df = df.where(on_dates(ds)) if ds else df.limit(0)
        return df


# -- CSV export -----------------------------------------------------------------
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# Written: an empty string as "" so that it stays apart from null (an empty field).
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# Read: quoted fields may span lines; an unquoted empty field is null and a
# quoted "" an empty string (a null marker that never occurs keeps them apart).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


def write_csv(df: DataFrame, folder: str) -> None:
    """CSV part files with a header line, replacing an earlier export.

    Values with a comma, quote or line break are quoted, quotes doubled,
    null is an empty field and timestamps are UTC with microseconds.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export back with its header, typed by ``schema``."""
    return (spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false")
            .schema(schema).csv(folder))
