"""Input table schemas and helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_lines": (
        "doc_id bigint, line_no bigint, line string, source string, written_at timestamp, arrived_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "text_files": "file_id bigint, path string, content string, uploaded_at timestamp",
    "prompts": "prompt_id bigint, text string, submitted_at timestamp",
    "saved_vocab": "word string, token bigint, embedding array<float>",
    "saved_model": "layer int, unit int, bias float, weights array<float>",
    "training_runs": (
        "run_id bigint, env string, started_at timestamp, epochs int, base_rate double, rate_decay double, "
        "window_size int, batch_size int, n_lines bigint"
    ),
    "batch_log": (
        "run_id bigint, epoch int, shard int, attempt int, iteration int, samples int, correct int, "
        "loss double, took_ms int, logged_at timestamp"
    ),
    "shard_weights": "run_id bigint, epoch int, shard int, chunk_no int, samples bigint, weights array<float>",
    "gradient_log": "run_id bigint, epoch int, shard int, iteration int, chunk_no int, gradient array<float>",
    "prediction_log": "sample_id bigint, run_id bigint, epoch int, label bigint, probs array<float>, draw double",
    "sampled_tokens": "sequence_id bigint, run_id bigint, prompt_id bigint, tokens array<bigint>",
    "metrics_files": "path string, content string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without deduplicating."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    return _overwrite(df, path, partition_by, "static")


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full Parquet table."""
    return _overwrite(df, path, partition_by, "dynamic")


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per epoch. Keys not in the schema are ignored."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(fields)), fields
    )


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], scope: str
) -> DataFrame:
    df.write.option("partitionOverwriteMode", scope).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    # Spark puts partition columns last on read, so restore the original column order.
    return stored_df.select(*df.columns) if partition_by else stored_df
