"""Distributed running totals and row numbers that avoid moving a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.cluster import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    per: str | None = None,
) -> DataFrame:
    """Add a running total, including the current row, for each named measure. Measures must not be null.

    ``order_by`` must be unique within each ``per`` group. Rows are evenly range-partitioned, which
    spreads a large group across tasks. Each partition computes local running totals and offsets its
    first group by that group's total in the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*([per] if per else []), *order_by).withColumns(
            {"_group": F.struct(per or F.lit(0)), "_range": F.spark_partition_id()}
        )
    )
    partition_cols = ["_group", "_range"]
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in measures}
    # At most one group spans each partition boundary, so this has fewer rows than there are partitions.
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(preceding_window).alias(offset_col)
                for name, offset_col in offset_cols.items()
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), "_range"
        )
        .withColumns(
            {
                name: F.sum(measure).over(local_window)
                for name, measure in measures.items()
            }
        )
        .join(F.broadcast(offsets), partition_cols, "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce({offset_col}, 0)")
                for name, offset_col in offset_cols.items()
            }
        )
        .drop(*partition_cols, *offset_cols.values())
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` must be unique. The result is materialized.

    After a distributed sort, rows are numbered within each partition and offset by the preceding partitions' row counts.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - min_id
        start += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.withColumn(
        output_col, F.expr(f"{output_col} + {offset_expr}")
    ).drop("_range")
