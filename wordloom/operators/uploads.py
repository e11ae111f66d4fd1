"""Ingest uploaded text files into tables with one row per line."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.cluster import materialize
from wordloom.functions.text import drop_byte_order_mark, split_lines, trim
from wordloom.sources.keyed_table import KeyedTable
from wordloom.sources.tables import store
from wordloom.sources.text_files import read_lines, write_files

logger = logging.getLogger(__name__)

FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
PATH_LINES_SCHEMA = (
    "path string, file_id bigint, uploaded_at timestamp, line_no bigint, line string"
)


def unpack_uploads(uploads: DataFrame, folder: str) -> None:
    """Write each upload with non-null ``content`` to ``<file_id>.txt``."""
    files = uploads.selectExpr(
        "concat(file_id, '.txt') AS file", "0 AS position", "content AS text"
    )
    write_files(files.filter("text IS NOT NULL"), folder)


def load_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Overwrite ``table`` with the trimmed, non-empty lines of a folder's ``<file_id>.txt`` files and log the row count."""
    file_id = F.substring_index(F.substring_index("file", "/", -1), ".", 1).cast(
        "bigint"
    )
    lines = (
        read_lines(spark, folder)
        .withColumns({"file_id": file_id, "line": trim("line")})
        .filter("line != ''")
    )
    stored_lines = store(lines.to(StructType.fromDDL(FILE_LINES_SCHEMA)), table)
    logger.info("stored %d lines in %s", stored_lines.count(), table)
    return stored_lines


class UploadedLinesTable:
    """Stores the lines of the latest upload for each path, regardless of upload order or batching into loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = KeyedTable(
            spark, f"{folder}/lines", PATH_LINES_SCHEMA, key=["path"]
        )

    def merge(self, load_id: str, uploads: DataFrame) -> None:
        """Upsert (file_id, path, content, uploaded_at) rows. Failed uploads (null content) are quarantined."""
        if self._table.has_load(load_id):
            return
        store(
            uploads.filter("content IS NULL").drop("content"),
            f"{self._folder}/failed_uploads/load={load_id}",
        )
        self._table.upsert(
            load_id, lambda: self._winning_lines(uploads.filter("content IS NOT NULL"))
        )

    def read(self) -> DataFrame:
        """Return the current (path, line_no, file_id, line) rows."""
        return (
            self._table.read()
            .filter("line != ''")
            .select("path", "line_no", "file_id", "line")
        )

    def _winning_lines(self, uploads: DataFrame) -> DataFrame:
        latest_version = F.max(F.struct("uploaded_at", "file_id"))
        incoming_versions = materialize(
            uploads.groupBy("path").agg(latest_version.alias("offered"))
        )
        stored_versions = (
            self._table.read_keys(incoming_versions)
            .groupBy("path")
            .agg(latest_version.alias("stored"))
        )
        newer_versions = incoming_versions.join(stored_versions, "path", "left").filter(
            "stored IS NULL OR offered > stored"
        )
        lines = split_lines(drop_byte_order_mark(F.col("content")))
        # Store line 0 even when blank, so that an empty upload still replaces older versions.
        return (
            uploads.join(
                newer_versions.select("offered.file_id"), "file_id", "left_semi"
            )
            .select(
                "path",
                "file_id",
                "uploaded_at",
                F.posexplode(lines).alias("line_no", "line"),
            )
            .withColumns(
                {"line_no": F.col("line_no").cast("bigint"), "line": trim("line")}
            )
            .filter("line != '' OR line_no = 0")
        )
