"""Evaluate and sample from logged network outputs, where each sample has a ``probs`` array indexed by token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.cluster import map_batches
from wordloom.defaults import TEMPERATURE, UNKNOWN_TOKEN
from wordloom.functions.vectors import all_between, argmax, weighted_choice
from wordloom.network.arrays import flatten_lists, to_list_array, get_list_lengths
from wordloom.operators.training_logs import EPOCH_KEY
from wordloom.scaling.vector_sums import sum_vectors

# The temperature search covers 1 / MAX_TEMPERATURE to MAX_TEMPERATURE, expressed as MAX_TEMPERATURE ** x.
MAX_TEMPERATURE = 4.0
# Chebyshev points for x, including both endpoints and the midpoint (temperature 1).
CURVE_POINTS = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 127))
BISECTION_ITERATIONS = 40


def has_valid_probs() -> Column:
    """Check that ``probs`` is non-empty and all its values are in [0, 1]."""
    return all_between("probs", 0.0, 1.0)


def get_valid_outputs(prediction_log: DataFrame) -> DataFrame:
    """Filter to outputs with valid probabilities and deduplicate by ``sample_id``."""
    return prediction_log.filter(has_valid_probs()).dropDuplicates(["sample_id"])


def get_predicted_labels(prediction_log: DataFrame) -> DataFrame:
    """Return each sample's ``label`` and ``predicted`` token. The prediction is null if the output is invalid."""
    # Take the argmax before deduplicating, so the probability arrays are never shuffled.
    return prediction_log.select(
        "sample_id",
        *EPOCH_KEY,
        F.coalesce("label", F.lit(UNKNOWN_TOKEN)).alias("label"),
        F.when(has_valid_probs(), argmax("probs")).alias("predicted"),
    ).distinct()


def compute_accuracy(prediction_log: DataFrame) -> DataFrame:
    """Compute top-1 accuracy per epoch."""
    return (
        get_predicted_labels(prediction_log)
        .groupBy(*EPOCH_KEY)
        .agg(
            F.count("predicted").alias("predictions"),
            F.expr("count_if(predicted IS NULL) AS skipped"),
            F.expr("count_if(predicted = label) AS correct"),
        )
        .selectExpr("*", "coalesce(try_divide(correct, predictions), 0) AS accuracy")
    )


def compute_token_metrics(prediction_log: DataFrame) -> DataFrame:
    """Compute per-epoch precision, recall and F1 for every token that appears as a prediction or a label."""
    return (
        get_predicted_labels(prediction_log)
        .filter("predicted IS NOT NULL")
        .withColumn("hit", F.col("label") == F.col("predicted"))
        .selectExpr(
            *EPOCH_KEY,
            "hit",
            "stack(2, true, label, false, predicted) AS (is_label, token)",
        )
        .groupBy(*EPOCH_KEY, "token")
        .agg(
            F.expr("count_if(is_label) AS labelled"),
            F.expr("count_if(NOT is_label) AS predicted"),
            F.expr("count_if(is_label AND hit) AS hits"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, predicted) AS token_precision",
            "try_divide(hits, labelled) AS token_recall",
            "2 * hits / (labelled + predicted) AS f1",
        )
    )


def compute_confusion_matrix(prediction_log: DataFrame) -> DataFrame:
    """Compute each epoch's sparse confusion matrix as (label, predicted, n), omitting zero counts."""
    valid_predictions = get_predicted_labels(prediction_log).filter(
        "predicted IS NOT NULL"
    )
    return valid_predictions.groupBy(*EPOCH_KEY, "label", "predicted").agg(
        F.count("*").alias("n")
    )


def apply_temperature(
    prediction_log: DataFrame, temperature: float = TEMPERATURE
) -> DataFrame:
    """Return one row per sample and token, with ``prob`` proportional to exp(p / temperature) and its cumulative sum."""
    sample_window = Window.partitionBy("sample_id").orderBy("token")
    total = F.sum("weight").over(
        sample_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_total = F.sum("weight").over(
        sample_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        get_valid_outputs(prediction_log)
        .select("sample_id", F.posexplode("probs").alias("token", "p"))
        .select(
            "sample_id",
            F.col("token").cast("bigint"),
            F.exp(F.col("p") / temperature).alias("weight"),
        )
        .select(
            "sample_id",
            "token",
            (F.col("weight") / total).alias("prob"),
            (running_total / total).alias("cumulative"),
        )
    )


def sampled_tokens(
    prediction_log: DataFrame, temperature: float = TEMPERATURE
) -> DataFrame:
    """Use each sample's ``draw`` to select one token with weights exp(p / T) and one with weights p ** (1 / T)."""
    weighted = get_valid_outputs(
        prediction_log.filter("draw IS NOT NULL AND NOT isnan(draw)")
    ).select(
        "sample_id",
        "draw",
        F.transform("probs", lambda p: F.exp(p / temperature)).alias("exp"),
        F.transform("probs", lambda p: F.pow(p, 1 / temperature)).alias("power"),
    )
    token_cols = (
        weighted_choice(mode, F.col("draw")).alias(f"{mode}_token")
        for mode in ("exp", "power")
    )
    return weighted.select("sample_id", *token_cols)


def fit_temperature(prediction_log: DataFrame) -> DataFrame:
    """Find the temperature T with the lowest cross-entropy loss for each run, using weights p ** (1 / T).

    An iterative search would scan the log once per candidate. Instead, a single scan sums the loss at
    fixed temperatures. The loss is smooth enough that the interpolating polynomial matches it to about
    1e-12, so the minimum is found on that polynomial.
    """
    label_prob_expr = "if(label >= 0 AND label < size(probs), probs[label], 0)"
    labelled = get_valid_outputs(
        prediction_log.filter(f"{label_prob_expr} > 0")
    ).select("run_id", "label", "probs")
    curves = map_batches(
        labelled,
        _compute_loss_curves,
        "run_id bigint, samples bigint, losses array<double>",
    )
    return map_batches(
        sum_vectors(curves, ["run_id"], "losses", counters=["samples"]),
        _find_curve_minima,
        "run_id bigint, samples bigint, loss_before double, loss_after double, temperature double",
    )


def _compute_loss_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each batch's losses by run, at the temperature for each of ``CURVE_POINTS``."""
    for batch in batches:
        lengths = get_list_lengths(batch["probs"])
        offsets = lengths.cumsum() - lengths
        with np.errstate(divide="ignore"):
            log_probs = np.log(flatten_lists(batch["probs"]).astype(np.float64))
        log_probs -= np.maximum.reduceat(log_probs, offsets).repeat(lengths)
        label_log_probs = log_probs[offsets + batch["label"].to_numpy()]
        run_ids, run_indices, sample_counts = np.unique(
            batch["run_id"].to_numpy(), return_inverse=True, return_counts=True
        )
        weights, loss_sums = np.empty_like(log_probs), []
        for temperature in MAX_TEMPERATURE**CURVE_POINTS:
            np.exp(np.divide(log_probs, temperature, out=weights), out=weights)
            loss_sums.append(
                np.bincount(
                    run_indices,
                    np.log(np.add.reduceat(weights, offsets))
                    - label_log_probs / temperature,
                )
            )
        yield pa.record_batch(
            {
                "run_id": run_ids,
                "samples": sample_counts,
                "losses": to_list_array(np.column_stack(loss_sums)),
            }
        )


def _find_curve_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each run's minimum loss by bisection. The loss is unimodal, so its minimum is next to the lowest sampled point."""
    for batch in batches:
        losses = (
            flatten_lists(batch["losses"]).reshape(len(batch), -1).T
            / batch["samples"].to_numpy()
        )
        coeffs = chebyshev.chebfit(CURVE_POINTS, losses, len(CURVE_POINTS) - 1)
        derivative_coeffs, min_indices = chebyshev.chebder(coeffs), losses.argmin(
            axis=0
        )
        low, high = (
            CURVE_POINTS.take(min_indices + offset, mode="clip") for offset in (-1, 1)
        )
        for _ in range(BISECTION_ITERATIONS):
            midpoint = (low + high) / 2
            is_increasing = (
                chebyshev.chebval(midpoint, derivative_coeffs, tensor=False) > 0
            )
            low = np.where(is_increasing, low, midpoint)
            high = np.where(is_increasing, midpoint, high)
        yield pa.record_batch(
            {
                "run_id": batch["run_id"],
                "samples": batch["samples"],
                "loss_before": losses[len(CURVE_POINTS) // 2],
                "loss_after": chebyshev.chebval(low, coeffs, tensor=False).clip(
                    0, losses.min(axis=0)
                ),
                "temperature": MAX_TEMPERATURE**low,
            }
        )
