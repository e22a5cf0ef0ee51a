"""What every job needs: the session, the input folder and the zones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchpulse.session import default_lake_root
from matchpulse.sources.lake import Lake
from matchpulse.sources.tables import read_table

# Zone and table names of the lake.
RAW_TWEETS_ZONE = ("raw", "tweets")
RAW_PLAYERS_ZONE = ("raw", "players")
FORMAT_TWEETS_ZONE = ("format", "tweets")
FORMAT_PLAYERS_ZONE = ("format", "players")
COMBINED_ZONE = ("combine", "combined")

FETCHED = "fetched"


@dataclass
class JobContext:
    """Input tables of ``data_dir`` and the lake that jobs write to."""

    spark: SparkSession
    data_dir: str
    lake_root: str | None = None
    # Zones built from fetched captures and API pages ("fetched") are kept
    # apart from zones built from the stored snapshot tables ("snapshots").
    namespace: str = "snapshots"

    @cached_property
    def lake(self) -> Lake:
        root = self.lake_root or default_lake_root(self.spark, self.data_dir)
        return Lake(self.spark, f"{root}/{self.namespace}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def zone(self, zone_table: tuple[str, str]) -> str:
        return self.lake.path(*zone_table)
