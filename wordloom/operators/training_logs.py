"""Reports built from training logs. A retried shard restarts its epoch, so only its latest attempt counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.cluster import materialize
from wordloom.defaults import (
    BASE_LEARNING_RATE,
    EPOCHS,
    MONITOR_INTERVAL,
    LEARNING_RATE_DECAY,
)
from wordloom.functions.vectors import is_finite
from wordloom.scaling.joins import lookup_join
from wordloom.scaling.ordering import with_running_totals
from wordloom.scaling.repeats import deduplicate

EPOCH_KEY = ["run_id", "epoch"]
ATTEMPT_KEY = [*EPOCH_KEY, "shard", "attempt"]
GRADIENT_KEY = [*EPOCH_KEY, "shard", "iteration"]
# Mean losses are rounded to this many decimals for comparison, so that summation order cannot break a tie.
LOSS_DECIMALS = 12


def compute_learning_rates(runs: DataFrame) -> DataFrame:
    """Compute the decayed ``learning_rate`` for each planned epoch and the ``end_rate`` after the final epoch."""
    settings = runs.selectExpr(
        "run_id",
        f"coalesce(epochs, {EPOCHS}) AS epochs",
        f"coalesce(base_rate, {BASE_LEARNING_RATE}D) AS base_rate",
        f"coalesce(rate_decay, {LEARNING_RATE_DECAY}D) AS rate_decay",
    )
    return (
        settings.filter("epochs > 0")
        .selectExpr("*", "explode(sequence(0, epochs - 1)) AS epoch")
        .selectExpr(
            *EPOCH_KEY,
            "base_rate * pow(rate_decay, epoch) AS learning_rate",
            "base_rate * pow(rate_decay, epochs) AS end_rate",
        )
    )


def aggregate_attempts(batch_log: DataFrame) -> DataFrame:
    """Deduplicate logged batches and aggregate their metrics per attempt. Supports streaming DataFrames."""
    batches = deduplicate(batch_log, [*ATTEMPT_KEY, "iteration"]).withColumn(
        "scored", is_finite("loss")
    )
    return batches.groupBy(*ATTEMPT_KEY).agg(
        F.count("*").alias("batches"),
        F.sum("samples").alias("predictions"),
        F.sum("correct").alias("correct"),
        F.expr("count_if(scored) AS scored_batches"),
        F.expr("sum(if(scored, samples, 0)) AS scored_samples"),
        F.expr("sum(if(scored, loss, 0)) AS loss_sum"),
        F.expr("sum(if(scored, loss * samples, 0)) AS sample_loss_sum"),
        F.sum("took_ms").alias("busy_ms"),
        F.expr("min(unix_micros(logged_at) - took_ms * 1000L) AS start_micros"),
        F.expr("max(unix_micros(logged_at)) AS end_micros"),
    )


def aggregate_epochs(attempts: DataFrame) -> DataFrame:
    """Aggregate loss, accuracy, counts and duration per epoch. Only the loss metrics exclude batches without a finite loss."""
    return (
        _flag_latest_attempt(attempts)
        .filter("kept")
        .groupBy(*EPOCH_KEY)
        .agg(
            F.expr("int(count(*)) AS shards"),
            F.sum("batches").alias("batches"),
            F.sum("predictions").alias("predictions"),
            F.sum("correct").alias("correct"),
            F.expr(
                "coalesce(try_divide(sum(correct), sum(predictions)), 0) AS accuracy"
            ),
            F.expr("sum(batches - scored_batches) AS bad_batches"),
            F.expr("try_divide(sum(loss_sum), sum(scored_batches)) AS loss"),
            F.expr(
                "try_divide(sum(sample_loss_sum), sum(scored_samples)) AS sample_loss"
            ),
            F.expr("int(count_if(attempt > 0)) AS retried_shards"),
            F.expr("(max(end_micros) - min(start_micros)) div 1000 AS epoch_ms"),
            F.expr("timestamp_micros(max(end_micros)) AS updated_at"),
        )
    )


def compute_epoch_timing(attempts: DataFrame) -> DataFrame:
    """Compute each epoch's wall time across all attempts, throughput, slowest shard and time lost to retries."""
    return (
        _flag_latest_attempt(attempts)
        .groupBy(*EPOCH_KEY)
        .agg(
            F.expr("(max(end_micros) - min(start_micros)) div 1000 AS epoch_ms"),
            F.expr("sum(if(kept, predictions, 0)) AS samples"),
            F.expr("min(if(kept, struct(-busy_ms AS lead, shard), NULL)) AS slowest"),
            F.expr("sum(if(kept, 0, busy_ms)) AS wasted_ms"),
        )
        .selectExpr(
            *EPOCH_KEY,
            "epoch_ms",
            "try_divide(1000D * samples, epoch_ms) AS samples_per_second",
            "slowest.shard AS slowest_shard",
            "-slowest.lead AS slowest_ms",
            "wasted_ms",
        )
    )


def get_latest_scores(batch_log: DataFrame) -> DataFrame:
    """Return each shard's latest batch with its ``score``, and the latest ``finite_score``. Duplicate rows have no effect."""
    batch_struct = F.struct(
        "epoch", "attempt", "iteration", F.col("loss").alias("score")
    )
    return (
        batch_log.groupBy("run_id", "shard")
        .agg(
            F.max(batch_struct).alias("last"),
            F.max(F.when(is_finite("loss"), batch_struct))["score"].alias(
                "finite_score"
            ),
        )
        .select("run_id", "shard", "last.*", "finite_score")
    )


def compare_runs(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's first, last and best loss, and its rank (``place``) among runs with the same window size."""
    per_run = (
        epochs.filter("loss IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.expr("int(count(*)) AS epochs_scored"),
            F.min_by("loss", "epoch").alias("first_loss"),
            F.max_by("loss", "epoch").alias("last_loss"),
            F.expr(
                f"min(struct(round(loss, {LOSS_DECIMALS}) AS level, epoch, loss)) AS best"
            ),
        )
        .join(runs.select("run_id", "window_size"), "run_id", "left")
    )
    # Wrap the window size in a struct to make the join key null-safe.
    scored_runs = materialize(
        per_run.selectExpr("*", "struct(window_size) AS field", "best.level")
    )
    runs_per_loss = scored_runs.groupBy("field", "level").agg(
        F.count("*").alias("runs")
    )
    ranks = with_running_totals(
        runs_per_loss, ["level"], {"reached": F.col("runs")}, per="field"
    ).selectExpr("field", "level", "runs", "reached - runs + 1 AS place")
    return lookup_join(
        scored_runs, materialize(ranks), ["field", "level"], weight="runs"
    ).selectExpr(
        "run_id",
        "window_size",
        "epochs_scored",
        "first_loss",
        "last_loss",
        "best.epoch AS best_epoch",
        "best.loss AS best_loss",
        "place",
    )


def explode_gradients(gradient_log: DataFrame) -> DataFrame:
    """Explode gradients to one row per ``value``, with null for non-finite values. An empty chunk yields a null ``pos``."""
    return (
        gradient_log.dropDuplicates([*GRADIENT_KEY, "chunk_no"])
        .select(*GRADIENT_KEY, F.posexplode_outer("gradient").alias("pos", "value"))
        .withColumn("value", F.when(is_finite("value"), F.col("value").cast("double")))
    )


def compute_gradient_stats(
    gradient_log: DataFrame, interval: int = MONITOR_INTERVAL
) -> DataFrame:
    """Compute the mean, min, max and L2 norm of the full gradient every ``interval`` iterations."""
    return (
        explode_gradients(gradient_log.filter(F.col("iteration") % interval == 0))
        .groupBy(*GRADIENT_KEY)
        .agg(
            F.count("value").alias("n_values"),
            F.expr("count(pos) - count(value) AS n_bad"),
            F.avg("value").alias("grad_mean"),
            F.max("value").alias("grad_max"),
            F.min("value").alias("grad_min"),
            F.expr("sqrt(sum(value * value)) AS grad_norm"),
        )
    )


def _flag_latest_attempt(attempts: DataFrame) -> DataFrame:
    latest_attempt = F.max("attempt").over(Window.partitionBy(*EPOCH_KEY, "shard"))
    return attempts.withColumn("kept", F.col("attempt") == latest_attempt)
