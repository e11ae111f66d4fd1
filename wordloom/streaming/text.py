"""Streaming jobs for corpus lines and prompts. Each returns its output table.

Duplicates can arrive arbitrarily late and must be dropped, so all deduplication keys stay in the
state store with no watermark to evict them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import materialize
from wordloom.functions.times import DAY_SECONDS, utc_hour
from wordloom.network.model import Network
from wordloom.operators import generation
from wordloom.operators.corpus import (
    LINE_KEY,
    clean_lines,
    tokenize,
    with_words,
    explode_words,
    explode_bigrams,
)
from wordloom.operators.samples import build_sliding_windows
from wordloom.operators.scoring import scored_words
from wordloom.scaling.ordering import with_row_numbers
from wordloom.sources.keyed_table import KeyedTable
from wordloom.sources.tables import store
from wordloom.streaming.runner import (
    adaptive_execution,
    append_to_table,
    for_each_batch,
)

MAX_LATENESS_MICROS = DAY_SECONDS * 1_000_000


def append_training_samples(
    corpus: DataFrame, vocab: DataFrame, job_dir: str
) -> DataFrame:
    """Append each line's training samples to the ``samples`` table."""
    samples = build_sliding_windows(tokenize(corpus.select(*LINE_KEY, "line")), vocab)
    return append_to_table(
        samples.select(*LINE_KEY, "win", "ctx", "label", "held_out"), job_dir, "samples"
    )


def append_completions(
    prompts: DataFrame, vocab: DataFrame, network: Network, job_dir: str
) -> DataFrame:
    """Append each prompt's completion to the ``answers`` table."""
    completions = generation.continue_prompts(prompts, vocab, network)
    return append_to_table(
        completions.select("prompt_id", "submitted_at", "generated"), job_dir, "answers"
    )


def update_vocabulary(corpus: DataFrame, vocab: DataFrame, job_dir: str) -> DataFrame:
    """Seed the ``vocabulary`` table from ``vocab`` and upsert incoming words with their running counts."""
    schema = "word string, token bigint, is_new boolean, n bigint, first_seen timestamp"
    table = KeyedTable(
        corpus.sparkSession,
        f"{job_dir}/vocabulary",
        schema,
        key=["word"],
        tracked="token",
    )
    initial_vocab = vocab.selectExpr(
        "word", "token", "false AS is_new", "0L AS n", "timestamp(NULL) AS first_seen"
    )
    table.upsert("start", lambda: initial_vocab)

    def assign_token_ids(counts: DataFrame) -> DataFrame:
        words = materialize(
            counts.join(
                table.read_keys(counts).select("word", "token", "is_new"),
                "word",
                "left",
            )
        )
        new_words = (
            words.filter("token IS NULL")
            .drop("token")
            .withColumn("is_new", F.lit(True))
        )
        next_id = 0 if table.highest() is None else table.highest() + 1
        return words.filter("token IS NOT NULL").unionByName(
            with_row_numbers(new_words, ["first_seen", "word"], "token", next_id)
        )

    def upsert_batch(counts: DataFrame, batch_id: int) -> None:
        # Without AQE, every task writes a small file to every bucket, and each later batch has to open them all.
        with adaptive_execution(corpus, counts):
            table.upsert(batch_id, lambda: assign_token_ids(counts))

    running_counts = (
        explode_words(tokenize(corpus.select(*LINE_KEY, "line", "arrived_at")))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.min("arrived_at").alias("first_seen"))
    )
    for_each_batch(running_counts, job_dir, upsert_batch)
    return table.read()


def update_top_successors(corpus: DataFrame, job_dir: str) -> DataFrame:
    """Update the ``next_words`` table with each word's most frequent successor so far.

    Counts only increase, so a context's top bigram is either the previous one or one that just changed.
    This avoids rescanning its other bigrams, which are numerous for common words.
    """
    schema = "context string, context_n bigint, next_word string, n bigint, updated_at timestamp"
    table = KeyedTable(
        corpus.sparkSession, f"{job_dir}/next_words", schema, key=["context"]
    )

    def get_top_successors(counts: DataFrame) -> DataFrame:
        is_bigram = F.col("ngram").contains(" ")
        updates = counts.select(
            F.substring_index("ngram", " ", 1).alias("context"),
            F.when(is_bigram, F.substring_index("ngram", " ", -1)).alias("next_word"),
            F.when(~is_bigram, F.col("n")).alias("context_n"),
            "n",
            "updated_at",
        )
        previous_top = table.read_keys(updates.filter("next_word IS NULL")).select(
            "context", "next_word", "n"
        )
        return (
            updates.unionByName(previous_top, allowMissingColumns=True)
            .groupBy("context")
            .agg(
                F.max("context_n").alias("context_n"),
                F.expr(
                    "min(if(next_word IS NULL, NULL, struct(-n AS rarity, next_word))) AS best"
                ),
                F.max("updated_at").alias("updated_at"),
            )
            .selectExpr(
                "context",
                "context_n",
                "best.next_word",
                "-best.rarity AS n",
                "updated_at",
            )
        )

    # Also count each bigram under its context alone to get context totals. Most bigrams are too rare for map-side
    # aggregation, so keep their shuffle rows narrow: a single key (words never contain spaces) and no timestamp.
    running_counts = (
        explode_bigrams(tokenize(corpus.select(*LINE_KEY, "line", "arrived_at")))
        .selectExpr(
            "context", "explode(array(next_word, NULL)) AS next_word", "arrived_at"
        )
        .groupBy(F.concat_ws(" ", "context", "next_word").alias("ngram"))
        .agg(
            F.count("*").alias("n"),
            F.expr("max(if(next_word IS NULL, arrived_at, NULL)) AS updated_at"),
        )
    )
    for_each_batch(
        running_counts,
        job_dir,
        lambda df, batch_id: table.upsert(batch_id, lambda: get_top_successors(df)),
    )
    return table.read()


def update_hourly_model_loss(
    corpus: DataFrame, vocab: DataFrame, network: Network, job_dir: str
) -> DataFrame:
    """Update the ``hours`` table with the out-of-vocabulary rate and model loss per event-time hour.

    Lines that have no ``written_at``, or arrive over a day after it, are quarantined in the ``set_aside`` table.
    Lateness is computed from each line's own timestamps, so it does not depend on arrival order.
    """
    schema = (
        "hour_start timestamp, lines bigint, words bigint, unknown_words bigint, loss_sum double, "
        "unknown_share double, loss double"
    )
    table = KeyedTable(
        corpus.sparkSession, f"{job_dir}/hours", schema, key=["hour_start"]
    )
    is_on_time = F.expr(
        f"coalesce(unix_micros(arrived_at) - unix_micros(written_at) <= {MAX_LATENESS_MICROS}, false)"
    )

    def merge_hourly_metrics(lines: DataFrame) -> DataFrame:
        on_time_lines = with_words(
            lines.filter(is_on_time).select(
                utc_hour("written_at").alias("hour_start"), "line"
            )
        )
        hourly_metrics = materialize(
            scored_words(on_time_lines, vocab, network)
            .groupBy("hour_start")
            .agg(
                F.count_if("starts_line").alias("lines"),
                F.count("*").alias("words"),
                F.expr("count_if(NOT known) AS unknown_words"),
                F.sum("loss").alias("loss_sum"),
            )
        )
        return (
            hourly_metrics.unionByName(
                table.read_keys(hourly_metrics).select(*hourly_metrics.columns)
            )
            .groupBy("hour_start")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("lines", "words", "unknown_words", "loss_sum")
                )
            )
            .selectExpr(
                "*",
                "unknown_words / words AS unknown_share",
                "try_divide(loss_sum, words - lines) AS loss",
            )
        )

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        store(lines.filter(~is_on_time), f"{job_dir}/set_aside/load={batch_id}")
        table.upsert(batch_id, lambda: merge_hourly_metrics(lines))

    for_each_batch(clean_lines(corpus), job_dir, upsert_batch)
    return table.read().drop("unknown_words", "loss_sum")
