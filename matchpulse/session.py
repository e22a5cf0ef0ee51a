"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the few vectorised Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment, because every
    executor has to reach it. Only a local-mode session without one gets a
    fresh private folder, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running matchpulse jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchpulse-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def default_lake_root(spark: SparkSession, data_dir: str) -> str:
    """Zones of one input folder, in the same place for every session.

    The place is ``spark.matchpulse.lake.root`` or else ``spark.checkpoint.dir``,
    so a restarted job finds its completed dates and stream progress. Each
    input folder has a sub-folder of its own. Only a local session that names
    neither gets a private folder, which ends with it.
    """
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    root = (spark.conf.get("spark.matchpulse.lake.root", None) or spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_root(spark))
    # Checkpoints of Spark itself need the folder to be set as well.
    checkpoint_root(spark)
    return f"{root.rstrip('/')}/matchpulse-lake-{digest}"
