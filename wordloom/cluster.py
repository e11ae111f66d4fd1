"""Cluster utilities for shared storage, checkpointing, repartitioning and shipping this package to executors."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.wordloom.output.dir"
# Number of narrow rows a task can sort or group without spilling.
ROWS_PER_TASK = 1 << 20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wordloom-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under ``spark.wordloom.output.dir``.

    If neither is set, the output is treated as scratch data and placed under the checkpoint directory.
    """
    return (
        output_dir
        or f"{spark.conf.get(OUTPUT_DIR_KEY, None) or get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: one per core, or more on a cluster that may scale up."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def task_count_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the task count to sort or group ``num_rows`` narrow rows: one if they fit, else ``task_count`` or more."""
    return (
        1
        if num_rows <= ROWS_PER_TASK
        else max(task_count(spark), -(-num_rows // ROWS_PER_TASK))
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    The keys are hashed first. Otherwise Spark would skip the repartition after a shuffle on the same keys,
    and then coalesce that shuffle's small partitions.
    """
    return df.repartition(task_count(df.sparkSession), F.xxhash64(*keys))


def repartition_for_grouping(
    df: DataFrame, *keys: str, max_tasks: int | None = None
) -> DataFrame:
    """Like ``repartition_for_compute``, but partition directly on ``keys`` so grouping by them adds no shuffle."""
    num_tasks = task_count(df.sparkSession)
    return df.repartition(min(num_tasks, max_tasks or num_tasks), *keys)


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition only if there are too few input files to use all cores, to avoid shuffling large tables."""
    if len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return repartition_for_compute(df, *keys)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive has already been distributed via --py-files.
        if package_dir.is_dir():
            zip_path = (
                f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            )
            folders.write_bytes(spark, zip_path, _zip_sources(package_dir))
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Ship this package and broadcast one of its objects. The caller must check the object's size."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _zip_sources(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
