"""Streaming jobs for logs and weights from training runs. Each accepts all late data and returns its output table."""

from pyspark.sql import DataFrame

from wordloom.cluster import materialize
from wordloom.operators import averaging
from wordloom.operators.training_logs import (
    ATTEMPT_KEY,
    EPOCH_KEY,
    aggregate_attempts,
    aggregate_epochs,
)
from wordloom.sources.keyed_table import KeyedTable
from wordloom.streaming.runner import for_each_batch


def update_epoch_metrics(batch_log: DataFrame, job_dir: str) -> DataFrame:
    """Upsert per-epoch metrics into the ``epochs`` table.

    The stream aggregates per attempt. Each affected epoch is then recomputed from its stored attempts,
    so a retry replaces the contribution of earlier attempts.
    """
    spark = batch_log.sparkSession
    running_totals = aggregate_attempts(batch_log)
    attempts = KeyedTable(
        spark,
        f"{job_dir}/attempts",
        running_totals.schema.toNullable().toDDL(),
        ATTEMPT_KEY,
    )
    schema = aggregate_epochs(attempts.read()).schema.toNullable().toDDL()
    epochs = KeyedTable(spark, f"{job_dir}/epochs", schema, EPOCH_KEY)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        attempts.upsert(batch_id, lambda: updates)
        epochs.upsert(
            batch_id,
            lambda: aggregate_epochs(attempts.read_keys(updates.select(*EPOCH_KEY))),
        )

    for_each_batch(running_totals, job_dir, upsert_batch)
    return epochs.read()


def update_parameter_averages(shard_weights: DataFrame, job_dir: str) -> DataFrame:
    """Update the ``model`` table with each chunk's running mean ``weights`` and the underlying sums."""
    schema = (
        "run_id bigint, epoch int, chunk_no int, rows bigint, length int, shards bigint, "
        "sums array<double>, weights array<double>"
    )
    table = KeyedTable(
        shard_weights.sparkSession, f"{job_dir}/model", schema, averaging.CHUNK_KEY
    )

    def merge_chunks(batch_df: DataFrame) -> DataFrame:
        sums = materialize(averaging.sum_chunks(batch_df))
        return averaging.merge_chunk_sums(sums, table.read_keys(sums)).selectExpr(
            "*", averaging.MEAN_WEIGHTS_EXPR
        )

    deduped_weights = averaging.prepare_shard_weights(shard_weights)
    for_each_batch(
        deduped_weights,
        job_dir,
        lambda df, batch_id: table.upsert(batch_id, lambda: merge_chunks(df)),
    )
    return (
        table.read()
        .filter("shards > 0")
        .selectExpr(*averaging.CHUNK_KEY, "int(shards) AS shards", "weights")
    )
