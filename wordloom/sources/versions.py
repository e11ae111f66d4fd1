"""Versioned Parquet directories, each committed by writing a manifest."""

import io
import json
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordloom import folders
from wordloom.sources.tables import from_records

MANIFEST_FILE = "_manifest.json"


class VersionStore:
    """Manages the ``version=<n>`` directories under a base path. Assumes a single writer at a time.

    The manifest is written last, so partial output from an interrupted job stays uncommitted and is
    overwritten on retry.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, version: int) -> str:
        """Return the data directory of a version."""
        return f"{self.path}/version={version}"

    def complete(self) -> list[int]:
        """Return the committed versions in ascending order."""
        manifest_paths = folders.glob_paths(
            self.spark, f"{self.path}/version=*/{MANIFEST_FILE}"
        )
        return sorted(
            int(path.split("/")[-2].removeprefix("version=")) for path in manifest_paths
        )

    def manifest(self, version: int) -> dict:
        """Read the manifest of a committed version."""
        path = f"{self.folder(version)}/{MANIFEST_FILE}"
        if not folders.exists(self.spark, path):
            raise FileNotFoundError(f"{self.path} has no finished version {version}")
        return json.loads(folders.read_bytes(self.spark, path))

    def write(self, version: int, data: DataFrame | pa.Table, manifest: dict) -> None:
        """Write and commit a version, overwriting it if it exists. Other versions are unaffected."""
        version_dir = self.folder(version)
        if isinstance(data, DataFrame):
            data.write.parquet(version_dir, mode="overwrite")
        elif folders.exists(self.spark, version_dir):
            self.spark.createDataFrame(data).write.parquet(
                version_dir, mode="overwrite"
            )
        else:
            # Skip the Spark job: the data is already in memory and there is nothing to overwrite.
            buffer = io.BytesIO()
            pq.write_table(data, buffer, use_dictionary=False)
            folders.write_bytes(
                self.spark, f"{version_dir}/part-00000.parquet", buffer.getvalue()
            )
        self.finish(version, manifest)

    def finish(self, version: int, manifest: dict) -> None:
        """Commit a version by writing its manifest. Its data files must already be in place."""
        folders.write_bytes(
            self.spark,
            f"{self.folder(version)}/{MANIFEST_FILE}",
            json.dumps(manifest).encode(),
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, with a ``version`` column."""
        schema = f"{self.schema}, version int"
        if not versions:
            return from_records(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, versions))
        )
