"""Jobs that initialize, save and average model parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import materialize, resolve_output_dir, task_count
from wordloom.operators import averaging
from wordloom.operators.initialization import standard_layers, start_units
from wordloom.sources.model_store import ModelStore
from wordloom.sources.tables import read_table, overwrite_partitions, store


def _read_shard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return averaging.prepare_shard_weights(read_table(spark, data_dir, "shard_weights"))


def model_init(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write initial weights for each window size in use to ``networks/window_size=<n>/version=0``."""
    window_sizes = (
        read_table(spark, data_dir, "training_runs")
        .filter("window_size > 0")
        .select("window_size")
        .distinct()
    )
    units = start_units(standard_layers(window_sizes)).withColumn("version", F.lit(0))
    stored = store(
        units,
        f"{resolve_output_dir(spark, output_dir)}/networks",
        partition_by=["window_size", "version"],
    )
    return stored.select("window_size", "layer", "unit", "n_inputs", "bias", "weights")


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the saved model as version 0, verify that it round-trips unchanged, and return its chunks."""
    model_store = ModelStore(spark, f"{resolve_output_dir(spark, output_dir)}/versions")
    units = read_table(spark, data_dir, "saved_model")
    model_store.save_units(0, units)
    unmatched = (
        units.union(model_store.restore_units(0))
        .groupBy(*units.columns)
        .count()
        .filter("count != 2")
    )
    if not unmatched.isEmpty():
        raise ValueError("the restored network differs from the saved one")
    return model_store.chunks(0)


def average_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each epoch's averaged shard weights to ``models/run_id=<n>/epoch=<n>`` and invalid rows to ``unusable``.

    A rerun overwrites only the model partitions it computes.
    """
    output_root = resolve_output_dir(spark, output_dir)
    shard_weights = materialize(_read_shard_weights(spark, data_dir))
    chunk_sums = materialize(averaging.sum_chunks(shard_weights))
    store(
        averaging.find_invalid_rows(shard_weights, chunk_sums),
        f"{output_root}/unusable",
    )
    # Range partitioning keeps a small model version in one file and splits a large one across tasks.
    chunk_means = averaging.average_chunks(
        chunk_sums.repartitionByRange(task_count(spark), *averaging.CHUNK_KEY)
    )
    return overwrite_partitions(
        chunk_means, f"{output_root}/models", partition_by=["run_id", "epoch"]
    )


def average_parameters_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average shard parameters per run and epoch, weighted by each shard's sample count."""
    return averaging.average_chunks_weighted(_read_shard_weights(spark, data_dir))


def shard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each shard's parameters and the epoch average."""
    return averaging.compute_shard_drift(_read_shard_weights(spark, data_dir))


def checkpoint_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch at which each run can resume from its shard checkpoints."""
    return averaging.find_resume_points(
        _read_shard_weights(spark, data_dir),
        read_table(spark, data_dir, "training_runs"),
    )
