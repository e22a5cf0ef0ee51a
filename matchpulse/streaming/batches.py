"""Micro-batch plumbing shared by the streaming jobs.

Every job reads its input as a file stream and handles each micro-batch in
``foreachBatch``. A batch's output is written into its own partition
``batch_id=N`` of an output table, which the write replaces, so a batch
replayed after a failure replaces what it wrote before instead of adding to
it; the stream's checkpoint records which batches are done, so a restart
resumes without loss. Results are read back as ordinary tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Replace batch ``batch_id``'s partition of the table at ``path``, also by no rows."""
    (df.drop(BATCH).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(f"{path}/{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """All batches written so far (with ``batch_id``), or None before the first.
    The schema is given, as batches may have written no file yet."""
    from matchpulse.sources.lake import Lake

    if not Lake(spark, path).exists(path):
        return None
    return spark.read.option("basePath", path).schema(schema).parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    from matchpulse.sources.lake import Lake

    _, fs, jpath = Lake(spark, path)._hadoop(path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def run_stream(spark: SparkSession, source_path: str, schema: StructType, checkpoint: str,
               handle: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Process everything now available in ``source_path`` and stop.

    ``source_path`` is a folder of Parquet files, or one ``.parquet`` file, in
    which case its folder is watched for files of that name.
    ``handle(batch_df, batch_id)`` must be idempotent per batch id.
    """
    reader = spark.readStream.schema(schema)
    max_files = max_files or spark.conf.get("spark.matchpulse.stream.maxFilesPerTrigger", None)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = source_path.rstrip("/"), None
    if folder.endswith(".parquet") and not _is_folder(spark, folder):
        folder, name = folder.rsplit("/", 1)
    if name:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
