"""Lookup table joins for heavily skewed keys, such as words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wordloom.cluster import materialize

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of strings, numbers, numeric arrays and structs of these types."""
    size_exprs = (
        _value_bytes_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(" + ".join([f"{ROW_OVERHEAD_BYTES}L", *size_exprs]))


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a table's size in bytes. This triggers a scan, so ``df`` should be stored or materialized."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a table's estimated size is within the broadcast threshold."""
    return estimate_table_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table. Larger tables are shuffled, relying on AQE to handle skew."""
    return F.broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Left-join ``rows`` to a stored lookup table of any size that has one row per join key.

    A small table is broadcast in full. Otherwise only hot keys are broadcast: those whose share of ``rows``
    exceeds their share of the broadcast budget, which guarantees that together they fit within it. Rows
    with a hot or null key skip the join shuffle, so only the long tail is shuffled.

    ``weight`` names a lookup column holding each key's frequency in ``rows``, and is dropped from the result.
    Pass it only if the lookup contains all frequent keys. If omitted, frequencies are computed from ``rows``.
    """
    key = list(key)
    lookup_values = lookup.drop(weight) if weight else lookup
    if is_broadcastable(lookup_values):
        return rows.join(F.broadcast(lookup_values), key, "left")

    rows = materialize(rows)
    if weight is None:
        weight = "_uses"
        lookup = materialize(
            rows.groupBy(*key)
            .agg(F.count("*").alias(weight))
            .join(lookup.hint("merge"), key, "left")
        )
    total_weight = lookup.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) * float(BROADCAST_BYTES) > estimate_row_bytes(
        lookup_values
    ) * float(total_weight)
    hot_lookup = lookup.filter(is_hot).drop(weight)
    cold_lookup = lookup.filter(~is_hot).drop(weight)

    joined = rows.join(
        F.broadcast(hot_lookup.withColumn("_hot", F.lit(True))), key, "left"
    )
    is_hot_or_null = F.expr(
        " OR ".join(["_hot IS NOT NULL", *(f"`{name}` IS NULL" for name in key)])
    )
    cold_rows = joined.filter(~is_hot_or_null).select(*rows.columns)
    return (
        joined.filter(is_hot_or_null)
        .drop("_hot")
        .unionByName(cold_rows.join(cold_lookup.hint("merge"), key, "left"))
    )


def _value_bytes_expr(col_expr: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            _value_bytes_expr(f"{col_expr}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, StringType):
        return f"8 + coalesce(octet_length({col_expr}), 0)"
    if isinstance(kind, ArrayType):
        return f"8 + coalesce(8L * array_size({col_expr}), 0)"
    return "8"
