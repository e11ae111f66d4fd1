"""Validation and arithmetic expressions for numeric and array columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.network.attention import positional_wavelengths


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_between(values: Column | str, low: float, high: float) -> Column:
    """Return whether an array is non-empty with all elements in [low, high]. Null and NaN fail the check."""
    # array_contains returns null rather than false when there is no match and the array contains a null.
    has_no_null_or_nan = ~F.array_contains(values, F.lit(math.nan).cast("float"))
    in_range = (F.array_min(values) >= low) & (F.array_max(values) <= high)
    return F.coalesce(has_no_null_or_nan & in_range, F.lit(False))


def all_finite(values: Column | str) -> Column:
    """Return whether an array is non-empty and all its elements are finite."""
    max_double = math.nextafter(math.inf, 0)
    return all_between(values, -max_double, max_double)


def collect_ordered(order_col: str, value: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``order_col``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]


def total(values: Column | str) -> Column:
    """Sum an array in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return F.array_position(values, F.array_max(values)) - 1


def weighted_choice(weights: Column | str, draw: Column) -> Column:
    """Return the first index whose normalized cumulative weight reaches ``draw``, or 0 if there is none."""

    def accumulate(acc: Column, weight: Column) -> Column:
        cumulative_prob = acc["reached"] + F.try_divide(weight, acc["total"])
        index = acc["passed"] + (cumulative_prob < draw).cast("bigint")
        return F.struct(
            acc["total"].alias("total"),
            cumulative_prob.alias("reached"),
            index.alias("passed"),
        )

    initial_state = F.struct(
        total(weights).alias("total"),
        F.lit(0.0).alias("reached"),
        F.lit(0).cast("bigint").alias("passed"),
    )
    index = F.aggregate(weights, initial_state, accumulate)["passed"]
    return F.coalesce(index % F.size(weights), F.lit(0))


def add_positional_encoding(embedding: str, position: str, size: int) -> Column:
    """Add sinusoidal positional encoding to an embedding: sine at even indices, cosine at odd ones.

    ``position`` is a column name or a SQL literal. The elements are unrolled because a
    higher-order function would fall back from codegen to interpreted evaluation.
    """
    elements = (
        f"{embedding}[{index}] + {'cos' if index % 2 else 'sin'}({position} / {wavelength!r}D)"
        for index, wavelength in enumerate(positional_wavelengths(size).tolist())
    )
    return F.expr(f"array({', '.join(elements)})")
