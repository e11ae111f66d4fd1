"""Element-wise array sums using built-in aggregates.

Arrays are split into blocks with one ``sum`` per element. Spark partially aggregates these before the
shuffle and holds one block of state per group, regardless of the group's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 32


def block_sum(vector_col: str, offset: str = "0", factor: str = "1") -> Column:
    """Sum the block of ``vector_col`` at ``offset`` element-wise, scaled by ``factor``. Out-of-bounds elements are null."""
    sum_exprs = (
        f"sum(double(get({vector_col}, {offset} + {index})) * {factor})"
        for index in range(BLOCK_SIZE)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def sum_vectors(
    df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    counters: Sequence[str] = (),
    factor: str = "1",
) -> DataFrame:
    """For each key, sum ``vector_col`` element-wise, scaled by ``factor``, and sum each column in ``counters``.

    Rows with a null vector contribute only to the counters.
    """
    offsets = F.expr(f"sequence(0, greatest(size({vector_col}) - 1, 0), {BLOCK_SIZE})")
    blocks = (
        df.withColumn("_offset", F.explode(offsets))
        .groupBy(*key, "_offset")
        .agg(
            block_sum(vector_col, "_offset", factor).alias("_block"),
            *(F.sum(name).alias(name) for name in counters),
        )
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("_offset", "_block")))[
        "_block"
    ]
    return blocks.groupBy(*key).agg(
        F.array_compact(F.flatten(sorted_blocks)).alias(vector_col),
        *(F.min_by(name, "_offset").alias(name) for name in counters),
    )
