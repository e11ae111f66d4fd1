"""DataFrame utilities shared by the operators."""

import json
import string
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordloom.cluster import materialize, ship_package
from wordloom.llm.words import text_chunks

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        # A DataFrame captures this setting at creation, so create a new one.
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def group_count(spark: SparkSession, total_size: int, target_group_size: int) -> int:
    """Return the number of hash groups for ``total_size``, rounded up to a multiple of the shuffle partition count."""
    n_partitions = _num_shuffle_partitions(spark)
    return n_partitions * max(1, -(-total_size // (target_group_size * n_partitions)))


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group rows by a zero-based ID, assigning groups to partitions round-robin to avoid hash partitioning skew."""
    return df.repartitionById(
        _num_shuffle_partitions(df.sparkSession), group_col
    ).groupBy(group_col)


def unique_column_name() -> str:
    """Generate a column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left-join a lookup table with one row per key. ``join_keys`` maps its key columns to expressions over ``df``.

    The lookup table's non-key columns replace any columns of the same name.
    """
    aliases = {name: unique_column_name() for name in lookup_df.columns}
    conditions = [F.col(aliases[name]) == value for name, value in join_keys.items()]
    joined_df = df.join(lookup_df.toDF(*aliases.values()), conditions, "left")
    return joined_df.withColumns(
        {name: F.col(aliases[name]) for name in aliases if name not in join_keys}
    ).drop(*aliases.values())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    schema: str,
    *extra_cols: str,
    text: Column | None = None,
) -> Column:
    """Compute a struct from ``text`` (by default the column of that name) with an Arrow UDF, in 1 MB chunks.

    ``func`` receives whole texts as bytes, with nulls as empty, followed by ``extra_cols`` as Arrow arrays.
    It returns one sequence for each field of ``schema``.
    """
    fields = list(arrow_schema(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice, texts in text_chunks(columns[0]):
            results = func(texts, *(column[row_slice] for column in columns[1:]))
            arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    ship_package(spark)
    text = F.col("text") if text is None else text
    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(
        text.cast("binary"), *extra_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or a loop inside it references it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a constant of a nested type from a single JSON string, which the optimizer folds into a literal."""
    return F.from_json(
        F.lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
