"""Streaming jobs, backfilled from stored tables. Rerun with the same ``output_dir`` to resume a stopped job."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.cluster import resolve_output_dir
from wordloom.operators.training_logs import EPOCH_KEY
from wordloom.sources.models import read_model
from wordloom.sources.tables import read_table
from wordloom.streaming import text, training
from wordloom.streaming.online_training import OnlineTrainer
from wordloom.streaming.replay import replay_table


def stream_training_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert incoming lines to training samples, appending each exactly once."""
    output_root = resolve_output_dir(spark, output_dir)
    vocab = read_table(spark, data_dir, "saved_vocab")
    return text.append_training_samples(
        replay_table(spark, data_dir, "corpus_lines", output_root), vocab, output_root
    )


def stream_vocab_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the saved vocabulary as text arrives. Token IDs never change once assigned."""
    output_root = resolve_output_dir(spark, output_dir)
    vocab = read_table(spark, data_dir, "saved_vocab")
    return text.update_vocabulary(
        replay_table(spark, data_dir, "corpus_lines", output_root), vocab, output_root
    )


def stream_next_word_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each word's most frequent successor as text arrives."""
    output_root = resolve_output_dir(spark, output_dir)
    return text.update_top_successors(
        replay_table(spark, data_dir, "corpus_lines", output_root), output_root
    )


def stream_hourly_model_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the saved model's hourly loss on incoming text to monitor data drift."""
    output_root = resolve_output_dir(spark, output_dir)
    return text.update_hourly_model_loss(
        replay_table(spark, data_dir, "corpus_lines", output_root),
        *read_model(spark, data_dir),
        output_root
    )


def stream_generate_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete each incoming prompt exactly once with the saved model."""
    output_root = resolve_output_dir(spark, output_dir)
    return text.append_completions(
        replay_table(spark, data_dir, "prompts", output_root),
        *read_model(spark, data_dir),
        output_root
    )


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each epoch's loss and accuracy as batch results and retries arrive."""
    output_root = resolve_output_dir(spark, output_dir)
    return training.update_epoch_metrics(
        replay_table(spark, data_dir, "batch_log", output_root), output_root
    ).select(
        *EPOCH_KEY,
        "batches",
        "predictions",
        "accuracy",
        "loss",
        "retried_shards",
        "updated_at"
    )


def stream_parameter_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update parameter averages as shard weights arrive."""
    output_root = resolve_output_dir(spark, output_dir)
    return training.update_parameter_averages(
        replay_table(spark, data_dir, "shard_weights", output_root), output_root
    )


def stream_online_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the saved model incrementally on each day's text and compare its loss with the frozen baseline."""
    output_root = resolve_output_dir(spark, output_dir)
    trainer = OnlineTrainer(*read_model(spark, data_dir), output_root)
    trainer.consume(replay_table(spark, data_dir, "corpus_lines", output_root))
    return trainer.losses()
