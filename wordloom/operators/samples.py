"""Build training samples: a token context ``ctx`` and the ``label`` that follows it. Samples never span lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import materialize
from wordloom.defaults import BATCH_SIZE, UNKNOWN_TOKEN, WINDOW
from wordloom.network.arrays import NO_TOKEN
from wordloom.operators.corpus import LINE_KEY, explode_bigrams, explode_word_positions
from wordloom.operators.encoding import lookup_tokens
from wordloom.scaling.ordering import with_running_totals


def samples_per_line(window: int = WINDOW) -> Column:
    """Return the number of samples per line. A line too short for a full window still yields one."""
    return F.expr(f"greatest(size(words) - {window}, 1)")


def build_sliding_windows(
    lines: DataFrame, vocab: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Build one (win, ctx, label) row per sample, keeping the line's other columns. Supports streaming DataFrames.

    A short line yields one sample with a shorter context; a single-word line yields one with an empty context.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    column_map = {f"_word_{index}": f"_token_{index}" for index in range(window)}
    with_word_cols = (
        lines.withColumn(
            "win", F.explode(F.sequence(F.lit(0), samples_per_line(window) - 1))
        )
        .withColumn("_length", F.expr(f"least(size(words) - 1, {window})"))
        .selectExpr(
            "*",
            "words[win + _length] AS _next_word",
            *(
                f"get(words, win + {index}) AS {word_col}"
                for index, word_col in enumerate(column_map)
            ),
        )
    )
    tokens_sql = ", ".join(
        f"coalesce({token_col}, {UNKNOWN_TOKEN})" for token_col in column_map.values()
    )
    return lookup_tokens(
        with_word_cols, vocab, {**column_map, "_next_word": "label"}
    ).selectExpr(
        *(name for name in lines.columns if name != "words"),
        "win",
        f"slice(array({tokens_sql}), 1, _length) AS ctx",
        f"coalesce(label, {UNKNOWN_TOKEN}) AS label",
    )


def build_bigram_samples(
    lines: DataFrame, vocab: DataFrame, unknown: int = UNKNOWN_TOKEN
) -> DataFrame:
    """Build a (win, ctx, label) sample for each bigram, keeping the original word columns."""
    bigrams = lookup_tokens(
        explode_bigrams(lines), vocab, {"context": "ctx", "next_word": "label"}
    )
    return bigrams.withColumns(
        {
            "ctx": F.expr(f"array(coalesce(ctx, {unknown}))"),
            "label": F.expr(f"coalesce(label, {unknown})"),
        }
    )


def build_next_word_samples(
    lines: DataFrame, vocab: DataFrame, window: int
) -> DataFrame:
    """Build a (ctx, label) sample for every word except the first in a line, using up to ``window`` preceding words."""
    return build_samples_at_positions(
        explode_word_positions(lines).filter("pos > 0"), vocab, window
    ).drop("known", "after_known")


def build_samples_at_positions(
    word_positions: DataFrame, vocab: DataFrame, window: int
) -> DataFrame:
    """Build the (ctx, label) sample that predicts the word at index ``pos`` of ``words``.

    Also flags whether that word (``known``) and the preceding word (``after_known``) are in the vocabulary.
    """
    column_map = {f"_word_{lag}": f"_token_{lag}" for lag in range(window, 0, -1)}
    with_word_cols = word_positions.selectExpr(
        "*", *(f"get(words, pos - {lag}) AS _word_{lag}" for lag in range(window + 1))
    )
    tokens_sql = ", ".join(
        f"coalesce({token_col}, {UNKNOWN_TOKEN})" for token_col in column_map.values()
    )
    return lookup_tokens(
        with_word_cols, vocab, {**column_map, "_word_0": "_token_0"}
    ).selectExpr(
        *(name for name in word_positions.columns if name != "words"),
        f"slice(array({tokens_sql}), greatest({window} - pos, 0) + 1, {window}) AS ctx",
        f"coalesce(_token_0, {UNKNOWN_TOKEN}) AS label",
        "_token_0 IS NOT NULL AS known",
        "_token_1 IS NOT NULL AS after_known",
    )


def count_samples(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Count identical samples as (ctx, label, n). With a window of one, the vocabulary size bounds the row count."""
    return samples.groupBy(*group_cols, "ctx", "label").agg(F.count("*").alias("n"))


def build_mini_batches(
    lines: DataFrame, vocab: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each document's samples (window size 1) into mini-batches in document order. Batches can span lines."""
    with_offsets = with_running_totals(
        lines.select(*LINE_KEY, "words"),
        ["line_no"],
        {"line_end": samples_per_line()},
        per="doc_id",
    ).withColumn("line_start", F.col("line_end") - samples_per_line())
    batched_samples = build_sliding_windows(with_offsets, vocab, window=1).selectExpr(
        *LINE_KEY,
        "win",
        "label",
        f"coalesce(get(ctx, 0), {NO_TOKEN}) AS context",
        f"(line_start + win) div {batch_size} AS batch",
        f"(line_start + win) % {batch_size} AS slot",
    )

    # One aggregate per slot lets Spark use hash aggregation, which collecting and sorting lists would prevent.
    def build_slot_expr(col_name: str, slot: int) -> str:
        return f"max({col_name}) FILTER (WHERE slot = {slot})"

    def build_array_expr(col_name: str) -> str:
        return f"slice(array({', '.join(build_slot_expr(col_name, slot) for slot in range(batch_size))}), 1, int(count(*)))"

    return batched_samples.groupBy("doc_id", "batch").agg(
        F.count("*").cast("int").alias("samples"),
        F.expr(build_slot_expr("line_no", 0)).alias("first_line_no"),
        F.expr(build_slot_expr("win", 0)).alias("first_win"),
        F.expr(build_array_expr("context")).alias("contexts"),
        F.expr(build_array_expr("label")).alias("labels"),
    )


def compute_shard_loads(
    lines: DataFrame, num_shards: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the corpus at line boundaries into contiguous shards with nearly equal sample counts, and return their sizes."""
    sample_counts = materialize(
        lines.select(*LINE_KEY, samples_per_line().alias("samples"))
    )
    total_samples = sample_counts.agg(F.sum("samples")).first()[0] or 1
    shard_loads = (
        with_running_totals(sample_counts, LINE_KEY, {"line_end": F.col("samples")})
        .groupBy(
            F.expr(
                f"int({num_shards}BD * (line_end - samples) div {total_samples})"
            ).alias("shard")
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum("samples").alias("samples"),
            F.min(F.struct(*LINE_KEY)).alias("first"),
        )
    )
    all_shards = lines.sparkSession.range(num_shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    return (
        all_shards.join(shard_loads, "shard", "left")
        .fillna(0, ["lines", "samples"])
        .selectExpr(
            "shard",
            "lines",
            "samples",
            f"(samples + {batch_size - 1}) div {batch_size} AS batches",
            "first.doc_id AS first_doc_id",
            "first.line_no AS first_line_no",
        )
    )
