"""File utilities built on the Hadoop FileSystem API, for any storage Spark can read and write."""

import time
import uuid

from pyspark.sql import SparkSession

RUN_DIR_PREFIX = "OUT-"
WRITE_CHUNK_BYTES = 4 << 20


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file's path, size and modification time, to detect overwritten files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{path} {status.getLen()} {status.getModificationTime()}"


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, excluding hidden ones."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories as needed. Fail if ``target`` exists."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_run_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create an ``OUT-<Unix seconds>`` directory, incrementing the timestamp until the name is unused."""
    timestamp = int(time.time())
    while exists(spark, run_dir := f"{parent_dir}/{RUN_DIR_PREFIX}{timestamp}"):
        timestamp += 1
    make_dir(spark, run_dir)
    return run_dir


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        for start in range(0, len(content), WRITE_CHUNK_BYTES):
            stream.write(content[start : start + WRITE_CHUNK_BYTES])
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class ManagedDirectories:
    """Track the directories the caller created in this run, and allow only those to be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, set()

    def add(self, path: str) -> None:
        """Track a newly created directory."""
        self._paths.add(path)

    def discard(self, path: str) -> None:
        """Recursively delete a tracked directory. Untracked paths are ignored."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
