"""Approximate aggregations using Spark's mergeable sketches, whose memory use is independent of corpus size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.cluster import materialize
from wordloom.functions.times import utc_day
from wordloom.operators.corpus import (
    union_with_total,
    explode_words,
    explode_words_with_context,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Large sketches are partially merged across this many tasks before the final single-task merge.
MERGE_TASKS = 64


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Count ``words`` exactly and estimate ``distinct_words`` and ``distinct_pairs``, per source and in total."""
    per_source = materialize(
        explode_words_with_context(lines)
        .groupBy("source")
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("next_word", HLL_LG_CONFIG_K).alias("word_sketch"),
            F.hll_sketch_agg(
                F.concat("context", F.lit(" "), "next_word"), HLL_LG_CONFIG_K
            ).alias("pair_sketch"),
        )
    )
    total = per_source.selectExpr(
        "coalesce(sum(words), 0) AS words",
        "hll_union_agg(word_sketch) AS word_sketch",
        "hll_union_agg(pair_sketch) AS pair_sketch",
    )
    return union_with_total(per_source, total).selectExpr(
        "is_total",
        "source",
        "words",
        "hll_sketch_estimate(word_sketch) AS distinct_words",
        "hll_sketch_estimate(pair_sketch) AS distinct_pairs",
    )


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Build a ``words`` count and a HyperLogLog ``sketch`` of distinct words for each ``arrival_day``."""
    return (
        explode_words(lines.withColumn("arrival_day", utc_day("arrived_at")))
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("word", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_vocabulary_growth(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts using only the output of ``build_daily_sketches``.

    The unpartitioned window contains only one row per calendar day.
    """
    cumulative_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    estimates = daily_sketches.select(
        "arrival_day",
        "words",
        F.hll_sketch_estimate("sketch").alias("day_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_distinct"
        ),
    )
    # Estimates are noisy, but the true cumulative count never decreases and is never below a daily count.
    return estimates.withColumn(
        "total_distinct",
        F.max(F.greatest("total_distinct", "day_distinct")).over(cumulative_window),
    )


def find_frequent_words(lines: DataFrame, one_in: int) -> DataFrame:
    """Return (word, n, total_words) for all words with relative frequency >= 1 / ``one_in``, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. Sizing it for an error
    of a quarter of the threshold and filtering at three quarters of the threshold satisfies both guarantees.
    """
    num_counters = 1 << math.ceil(math.log2(3.5 * 4 * one_in))
    max_items_tracked = num_counters * 3 // 4
    sketches = (
        explode_words(lines)
        .groupBy((F.spark_partition_id() % MERGE_TASKS).alias("task"))
        .agg(
            F.count("*").alias("words"),
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
        )
    )
    # Spark cannot combine an empty set of sketches. Grouping by a constant avoids this, as empty input has no groups.
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.sum("words").alias("total_words"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "total_words",
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, n)",
        )
        .filter(f"n >= 0.75D * total_words / {one_in}")
        .select("word", "n", "total_words")
    )


def estimate_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count: str,
) -> DataFrame:
    """Estimate percentiles of ``value_col``, returning one row per key and ``pct`` with the key's exact row ``count``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias(count),
            F.percentile_approx(value_col, quantiles, PERCENTILE_ACCURACY).alias(
                value_col
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*key, count, F.inline(F.arrays_zip("pct", value_col)))
        .select(*key, "pct", count, value_col)
    )
