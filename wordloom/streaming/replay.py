"""Replay stored tables as streams, to backfill a streaming job or incrementally process new data."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wordloom import folders
from wordloom.cluster import task_count
from wordloom.sources.tables import SCHEMAS, read_table, table_path
from wordloom.sources.versions import VersionStore

DEFAULT_NUM_BATCHES = 3
# Cap each task's input per micro-batch, regardless of table size.
MAX_FILES_PER_TASK = 4
MAX_ROWS_PER_FILE = 1_000_000
ALL_FILES = 2**31 - 1


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = ALL_FILES
) -> DataFrame:
    """Stream Parquet files from a directory, using the schema of the named table."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a full table in ``num_batches`` micro-batches, or more if they would be too large.

    A table that starts with enough files is streamed in place, and new data must arrive as new files.
    Otherwise it is split into smaller files in the ``inbox`` staging directory, where each call stages
    new or modified files. The job in ``job_dir`` always keeps the source chosen on its first run.
    """
    path, files = (
        table_path(data_dir, name),
        read_table(spark, data_dir, name).inputFiles(),
    )
    staging = VersionStore(spark, f"{job_dir}/inbox", SCHEMAS[name])
    has_checkpoint = folders.exists(spark, f"{job_dir}/checkpoint")
    if staging.complete() or (len(files) < num_batches and not has_checkpoint):
        _stage_files(staging, [unquote(uri) for uri in files], num_batches)
        path, files = (
            f"{staging.path}/version=*",
            staging.read(staging.complete()[-1:]).inputFiles(),
        )
    return read_stream(
        spark,
        path,
        name,
        min(max(len(files) // num_batches, 1), MAX_FILES_PER_TASK * task_count(spark)),
    )


def _stage_files(staging: VersionStore, files: list[str], min_files: int) -> None:
    """Stage the files not yet listed in a manifest, targeting at least ``min_files`` output files."""
    versions = staging.complete()
    staged = {
        file_id
        for version in versions
        for file_id in staging.manifest(version)["files"]
    }
    pending = {
        file_id: file
        for file in files
        if (file_id := folders.file_fingerprint(staging.spark, file)) not in staged
    }
    if pending or not versions:
        df = staging.spark.read.schema(staging.schema).parquet(*pending.values())
        writer = df.write.option(
            "maxRecordsPerFile",
            min(math.ceil(df.count() / min_files), MAX_ROWS_PER_FILE),
        )
        writer.parquet(staging.folder(len(versions)), mode="overwrite")
        staging.finish(len(versions), {"files": sorted(pending)})
