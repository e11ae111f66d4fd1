"""Model averaging across shards, whose local models arrive as chunks of a flat parameter vector.

A shard's row is valid if its weights are all finite and its length matches the longest row for that chunk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import materialize
from wordloom.functions.vectors import all_finite
from wordloom.scaling.joins import lookup_join
from wordloom.scaling.repeats import deduplicate
from wordloom.scaling.vector_sums import sum_vectors

CHUNK_KEY = ["run_id", "epoch", "chunk_no"]
ROW_KEY = [*CHUNK_KEY, "shard"]
MEAN_WEIGHTS_EXPR = "transform(sums, value -> value / shards) AS weights"


def prepare_shard_weights(shard_weights: DataFrame) -> DataFrame:
    """Deduplicate rows and add the ``length`` and ``finite`` validation columns. Supports streaming input."""
    validation_columns = {
        "length": F.expr("coalesce(array_size(weights), 0)"),
        "finite": all_finite("weights"),
    }
    return deduplicate(shard_weights.withColumns(validation_columns), ROW_KEY)


def sum_chunks(shard_weights: DataFrame) -> DataFrame:
    """Aggregate each chunk to its number of ``rows``, maximum ``length`` and ``sums`` over valid ``shards``.

    Summing per length and then keeping the longest group avoids a second pass over the input.
    """
    summands = shard_weights.selectExpr(
        *CHUNK_KEY,
        "length",
        "if(finite, weights, NULL) AS sums",
        "int(finite) AS shards",
        "1 AS rows",
    )
    return (
        sum_vectors(
            summands, [*CHUNK_KEY, "length"], "sums", counters=["shards", "rows"]
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("max_by(struct(length, shards, sums), length) AS longest"),
        )
        .select(*CHUNK_KEY, "rows", "longest.*")
    )


def merge_chunk_sums(new_sums: DataFrame, stored_sums: DataFrame) -> DataFrame:
    """Merge new ``sum_chunks`` results with the stored ones. If the lengths differ, keep the longer sums."""
    previous = stored_sums.select(
        *CHUNK_KEY, F.struct("rows", "length", "shards", "sums").alias("earlier")
    )
    merged_sums_expr = "zip_with(sums, earlier.sums, (new, old) -> coalesce(new, 0) + coalesce(old, 0))"
    longest_expr = f"""
        CASE WHEN earlier.length > length THEN struct(earlier.length, earlier.shards, earlier.sums)
             WHEN earlier.length = length THEN struct(length, shards + earlier.shards AS shards, {merged_sums_expr} AS sums)
             ELSE struct(length, shards, sums) END
    """
    return (
        new_sums.join(previous, CHUNK_KEY, "left")
        .selectExpr(
            *CHUNK_KEY,
            "rows + coalesce(earlier.rows, 0) AS rows",
            f"{longest_expr} AS longest",
        )
        .select(*CHUNK_KEY, "rows", "longest.*")
    )


def average_chunks(chunk_sums: DataFrame) -> DataFrame:
    """Compute the unweighted mean ``weights`` of each chunk that has valid ``shards``."""
    return chunk_sums.filter("shards > 0").selectExpr(
        *CHUNK_KEY, "int(shards) AS shards", MEAN_WEIGHTS_EXPR
    )


def find_invalid_rows(shard_weights: DataFrame, chunk_sums: DataFrame) -> DataFrame:
    """Return the rows excluded from averaging, each with a ``reason``. ``chunk_sums`` should be materialized."""
    max_lengths = chunk_sums.selectExpr(*CHUNK_KEY, "rows", "length AS longest")
    reason_expr = """
        CASE WHEN weights IS NULL THEN 'no weights' WHEN length = 0 THEN 'empty'
             WHEN NOT finite THEN 'not finite' WHEN length < longest THEN 'cut short' END
    """
    return (
        lookup_join(shard_weights, max_lengths, CHUNK_KEY, weight="rows")
        .selectExpr(*ROW_KEY, "samples", "weights", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def average_chunks_weighted(shard_weights: DataFrame) -> DataFrame:
    """Average each chunk weighted by shard ``samples``, or unweighted if no valid row has samples."""
    # Rows with and without samples are summed separately. The latter are only used as a fallback.
    summands = shard_weights.selectExpr(
        *CHUNK_KEY,
        "length",
        "finite",
        "if(finite, weights, NULL) AS sums",
        "if(finite, greatest(samples, 0), 0) AS samples",
    ).selectExpr(
        "*",
        "samples > 0 AS has_samples",
        "double(greatest(samples, int(finite))) AS share",
    )
    group_key = [*CHUNK_KEY, "length", "has_samples"]
    return (
        sum_vectors(
            summands, group_key, "sums", counters=["samples", "share"], factor="share"
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            F.expr(
                "max_by(struct(samples, share, sums), struct(length, has_samples)) AS best"
            )
        )
        .filter("best.share > 0")
        .selectExpr(
            *CHUNK_KEY,
            "best.samples",
            "transform(best.sums, value -> value / best.share) AS weights",
        )
    )


def compute_shard_drift(shard_weights: DataFrame) -> DataFrame:
    """Compute the Euclidean distance and maximum absolute deviation of each shard's valid weights from the mean."""
    chunk_sums = materialize(
        sum_chunks(shard_weights).withColumnRenamed("length", "longest")
    )
    return (
        lookup_join(shard_weights, chunk_sums, CHUNK_KEY, weight="rows")
        .filter("finite AND length = longest")
        .selectExpr(*ROW_KEY, "sums", "shards", "posexplode(weights) AS (pos, weight)")
        .withColumn("gap", F.expr("abs(weight - sums[pos] / shards)"))
        .groupBy("run_id", "epoch", "shard")
        .agg(
            F.count("*").alias("n_weights"),
            F.expr("sqrt(sum(gap * gap)) AS distance"),
            F.max("gap").alias("max_gap"),
        )
    )


def find_resume_points(shard_weights: DataFrame, runs: DataFrame) -> DataFrame:
    """Find each run's resume epoch, which follows the last epoch with a valid row for every shard and chunk."""
    shard_weights = materialize(shard_weights.select(*ROW_KEY, "length", "finite"))
    per_epoch = (
        shard_weights.groupBy(*CHUNK_KEY, "length")
        .agg(F.count_if("finite").alias("usable"))
        .groupBy(*CHUNK_KEY)
        .agg(F.max_by("usable", "length").alias("usable"))
        .groupBy("run_id", "epoch")
        .agg(F.sum("usable").alias("usable"))
    )
    expected_counts = shard_weights.groupBy("run_id").agg(
        F.expr("count(DISTINCT shard) * count(DISTINCT chunk_no) AS expected")
    )
    run_progress = (
        per_epoch.groupBy("run_id", "usable")
        .agg(F.count("*").alias("epochs"), F.max("epoch").alias("last_epoch"))
        .join(expected_counts, "run_id")
        .groupBy("run_id")
        .agg(
            F.expr("int(sum(epochs)) AS epochs_stored"),
            F.expr("int(sum(if(usable = expected, epochs, 0))) AS epochs_complete"),
            F.expr("max(if(usable = expected, last_epoch + 1, NULL)) AS resume_epoch"),
        )
    )
    counters = ["epochs_stored", "epochs_complete", "resume_epoch"]
    return (
        run_progress.join(runs.select("run_id", "epochs"), "run_id", "full")
        .fillna(0, counters)
        .selectExpr(
            "run_id",
            *counters,
            "if(epochs IS NULL, NULL, greatest(epochs, resume_epoch) - resume_epoch) AS epochs_left",
        )
    )
