"""Reports on past training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.cluster import materialize, resolve_output_dir
from wordloom.operators import reports, sketches, training_logs
from wordloom.operators.training_logs import EPOCH_KEY
from wordloom.sources.tables import read_table, store
from wordloom.sources.text_files import read_small_files

GRADIENT_PERCENTILES = (50, 90, 99)


def _read_attempt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_logs.aggregate_attempts(read_table(spark, data_dir, "batch_log"))


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decayed learning rate for each run and epoch."""
    return training_logs.compute_learning_rates(
        read_table(spark, data_dir, "training_runs")
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per epoch without double-counting retries."""
    return training_logs.aggregate_epochs(_read_attempt_totals(spark, data_dir)).select(
        *EPOCH_KEY,
        "shards",
        "batches",
        "predictions",
        "correct",
        "accuracy",
        "bad_batches",
        "loss",
        "sample_loss",
    )


def epoch_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each epoch's wall time, throughput, slowest shard and retry overhead."""
    return training_logs.compute_epoch_timing(_read_attempt_totals(spark, data_dir))


def last_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training score for each shard."""
    return training_logs.get_latest_scores(read_table(spark, data_dir, "batch_log"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's loss trend and identify the best runs per window size."""
    epochs = training_logs.aggregate_epochs(_read_attempt_totals(spark, data_dir))
    return training_logs.compare_runs(
        epochs, read_table(spark, data_dir, "training_runs")
    )


def gradient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient's mean, min, max and norm at every tenth iteration."""
    return training_logs.compute_gradient_stats(
        read_table(spark, data_dir, "gradient_log")
    )


def approx_gradient_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gradient magnitude percentiles per epoch, to diagnose vanishing or exploding gradients."""
    gradients = training_logs.explode_gradients(
        read_table(spark, data_dir, "gradient_log")
    ).filter("value IS NOT NULL")
    magnitudes = gradients.withColumn("magnitude", F.abs("value"))
    return sketches.estimate_percentiles(
        magnitudes, EPOCH_KEY, "magnitude", GRADIENT_PERCENTILES, count="n_values"
    )


def metrics_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``reports/OUT-<start>/run-<run_id>/training_metrics.csv`` for each run, and read the lines back."""
    reports_dir = f"{resolve_output_dir(spark, output_dir)}/reports"
    epochs = training_logs.aggregate_epochs(_read_attempt_totals(spark, data_dir))
    lines = materialize(
        reports.report_lines(epochs, read_table(spark, data_dir, "training_runs"))
    )
    reports.write_reports(lines, reports_dir, F.expr("concat(folder, '/run-', run_id)"))
    return (
        read_small_files(spark, reports_dir)
        .filter(F.col("line") != reports.HEADER)
        .selectExpr(
            "bigint(substr(split_part(file, '/', -2), 5)) AS run_id",
            "int(substring_index(line, ',', 1)) AS epoch",
            "split_part(file, '/', -3) AS folder",
            "line AS csv_line",
        )
    )


def metrics_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived reports into the ``metrics`` table, routing malformed lines to ``quarantine``."""
    output_root = resolve_output_dir(spark, output_dir)
    parsed = materialize(
        reports.parse_reports(read_table(spark, data_dir, "metrics_files"))
    )
    valid = store(
        parsed.filter("ok").to(StructType.fromDDL(reports.IMPORT_SCHEMA)),
        f"{output_root}/metrics",
    )
    malformed = store(
        parsed.filter("NOT ok").select("path", "line_no", "started_at", "ok", "raw"),
        f"{output_root}/quarantine",
    )
    return valid.unionByName(malformed.drop("raw"), allowMissingColumns=True)
