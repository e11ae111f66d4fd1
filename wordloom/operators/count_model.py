"""Count-based n-gram models: the baseline for the neural network, with no limit on vocabulary size.

Occurrences are counted first, and all later steps use those counts. Per-word statistics use
aggregations rather than window functions, so very frequent words do not cause task skew.
Frequency ties are broken by the words' byte order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.cluster import materialize, task_count, task_count_for_rows
from wordloom.defaults import SMOOTHING
from wordloom.operators.corpus import (
    LINE_KEY,
    count_words,
    explode_bigrams,
    explode_words_with_context,
)
from wordloom.scaling.joins import is_broadcastable, lookup_join
from wordloom.sources.tables import from_records

BIGRAM_KEY = ["context", "next_word"]
# Selects the most frequent next word in training, with its held-out count; null if there are no training counts.
TOP_TRAIN_SUCCESSOR_EXPR = (
    "min(if(trained > 0, struct(-trained, next_word, held), NULL))"
)


def count_ngrams(lines: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Count n-grams as (window_size, context, next_word, n). A line too short for a window yields one shorter context.

    Long n-grams rarely repeat, so aggregation barely reduces their size. Input too large for one task is
    partitioned, with the partition count scaling with the corpus size both before and after the shuffle.
    """
    key = ["window_size", *BIGRAM_KEY]
    num_partitions = task_count_for_rows(
        lines.sparkSession, count_words(lines) * len(window_sizes)
    )
    if num_partitions == 1:
        return (
            _explode_ngrams(lines, window_sizes)
            .groupBy(*key)
            .agg(F.count("*").alias("n"))
        )
    partitioned = lines.select(
        "words", F.pmod(F.hash(*LINE_KEY), F.lit(num_partitions)).alias("part")
    ).repartitionById(num_partitions, "part")
    partial_counts = (
        _explode_ngrams(partitioned, window_sizes).groupBy("part", *key).count()
    )
    return (
        partial_counts.repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(F.sum("count").alias("n"))
    )


def pair_counts(lines: DataFrame) -> DataFrame:
    """Count bigrams as (context, next_word, n)."""
    return explode_bigrams(lines).groupBy(*BIGRAM_KEY).agg(F.count("*").alias("n"))


def compute_bigram_probabilities(
    lines: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Each seen pair's smoothed ``prob``, and the ``unseen_prob`` of any other word after its context."""
    counts = materialize(
        explode_words_with_context(lines)
        .groupBy(*BIGRAM_KEY)
        .agg(F.count("*").alias("n"))
    )
    vocab_size = counts.select("next_word").distinct().count()
    bigrams = counts.filter("context IS NOT NULL")
    context_counts = bigrams.groupBy("context").agg(
        F.sum("n").alias("context_n"), F.count("*").alias("successors")
    )
    denominator = F.col("context_n") + smoothing * vocab_size
    return lookup_join(
        bigrams, materialize(context_counts), ["context"], weight="successors"
    ).withColumns(
        {
            "prob": (F.col("n") + smoothing) / denominator,
            "unseen_prob": smoothing / denominator,
        }
    )


def get_top_successors(counts: DataFrame) -> DataFrame:
    """Return each context's most frequent successor and the entropy of its successor distribution."""
    return (
        counts.groupBy("context")
        .agg(
            F.sum("n").alias("context_n"),
            F.count("*").alias("successors"),
            F.expr("min(struct(-n AS rarity, next_word)) AS best"),
            F.expr("sum(n * ln(n)) AS n_log_n"),
        )
        .selectExpr(
            "context",
            "context_n",
            "successors",
            "best.next_word",
            "-best.rarity AS n",
            "if(successors = 1, 0D, ln(context_n) - n_log_n / context_n) AS entropy",
        )
    )


def evaluate_holdout(lines: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Fit the bigram model on the training lines and return one row of metrics for the held-out bigrams.

    A bigram's loss is ln(smoothed context count) - ln(smoothed bigram count), so both terms are summed
    per context, which avoids a bigram-level join.
    """
    counts = _count_bigrams_by_split(lines)
    per_word = counts.groupBy("next_word").agg(
        F.expr("sum(trained) > 0 AS known"),
        F.expr("sum(if(context IS NULL, 0, trained)) AS trained"),
        F.expr("sum(if(context IS NULL, 0, held)) AS held"),
    )
    vocab_size, unknown_count, majority_hits = per_word.selectExpr(
        "count_if(known)",
        "coalesce(sum(if(known, 0, held)), 0)",
        f"coalesce({TOP_TRAIN_SUCCESSOR_EXPR}.held, 0)",
    ).first()
    per_context = (
        counts.filter("context IS NOT NULL")
        .groupBy("context")
        .agg(
            F.sum("trained").alias("trained"),
            F.sum("held").alias("held"),
            F.expr(f"sum(held * ln(trained + {smoothing}D)) AS log_pair_mass"),
            F.expr(f"coalesce({TOP_TRAIN_SUCCESSOR_EXPR}.held, 0) AS hits"),
        )
    )
    smoothing_mass = smoothing * (vocab_size + 1)
    return per_context.selectExpr(
        "coalesce(sum(held), 0) AS pairs",
        f"try_divide(sum(held * ln(trained + {smoothing_mass}D) - log_pair_mass), sum(held)) AS loss",
        "sum(hits) AS hits",
    ).selectExpr(
        "pairs",
        "loss",
        "exp(loss) AS perplexity",
        "try_divide(hits, pairs) AS accuracy",
        f"try_divide({majority_hits}, pairs) AS majority_accuracy",
        f"try_divide({unknown_count}, pairs) AS unknown_share",
    )


def compute_item_losses(
    lines: DataFrame, test_lines: DataFrame, key: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Fit the bigram model on ``lines`` and return the ``pairs`` count and mean ``loss`` per ``key`` of ``test_lines``."""
    test_counts = materialize(
        explode_bigrams(test_lines)
        .groupBy(key, *BIGRAM_KEY)
        .agg(F.count("*").alias("occurrences"))
    )
    words = lines.selectExpr(
        "words", "posexplode_outer(words) AS (pos, context)"
    ).selectExpr(
        "context",
        "get(words, pos + 1) AS next_word",
        "int(pos + 1 < size(words)) AS starts_pair",
    )
    if is_broadcastable(test_counts):
        # Bigrams absent from the test set only contribute to their context's total.
        test_bigrams = F.broadcast(
            test_counts.selectExpr(*BIGRAM_KEY, "true AS wanted").distinct()
        )
        words = words.join(test_bigrams, BIGRAM_KEY, "left").withColumn(
            "next_word", F.expr("if(wanted, next_word, NULL)")
        )
    counts = materialize(
        words.groupBy(*BIGRAM_KEY).agg(F.sum("starts_pair").alias("n"))
    )
    context_counts = materialize(
        counts.groupBy("context").agg(F.sum("n").alias("context_n"))
    )
    smoothing_mass = smoothing * (context_counts.count() + 1)
    loss_expr = f"ln(coalesce(context_n, 0) + {smoothing_mass}D) - ln(coalesce(n, 0) + {smoothing}D)"
    return (
        lookup_join(
            lookup_join(
                test_counts, counts.filter("next_word IS NOT NULL"), BIGRAM_KEY
            ),
            context_counts,
            ["context"],
        )
        .groupBy(key)
        .agg(
            F.sum("occurrences").alias("pairs"),
            F.expr(f"sum(occurrences * ({loss_expr})) / sum(occurrences) AS loss"),
        )
    )


def compute_backoff_accuracy(lines: DataFrame, max_window: int) -> DataFrame:
    """Compute held-out accuracy per window size, backing off to the longest context seen in training.

    Every suffix of a seen context was also seen. Extending the window by one word therefore only affects
    targets whose longer context was seen: that context's hits replace the hits of its suffix.

    Each word is shuffled once with its longest context, partitioned by the two preceding words. Counts are
    then rolled up by context length within each partition, and only the bigram counts are shuffled again.
    """
    spark = lines.sparkSession
    max_length = max(max_window, 2)
    word_positions = lines.selectExpr(
        "words",
        "bigint(NOT held_out) AS trained",
        "bigint(held_out) AS held",
        "posexplode_outer(words) AS (pos, word)",
    ).withColumnRenamed("word", "next_word")
    unigram_stats = (
        _summed(word_positions.drop("words", "pos"), ["next_word"])
        .selectExpr(
            "coalesce(sum(trained + held), 0) AS words",
            f"{TOP_TRAIN_SUCCESSOR_EXPR}.next_word AS guess",
            "coalesce(sum(held), 0) AS seen_0",
            f"coalesce({TOP_TRAIN_SUCCESSOR_EXPR}.held, 0) AS gain_0",
        )
        .first()
    )
    lag_cols = {
        f"back_{lag}": F.get("words", F.col("pos") - lag)
        for lag in range(1, max_length + 1)
    }
    counts = word_positions.filter("pos > 0").withColumns(lag_cols).drop("words", "pos")
    counts = counts.repartition(
        max(
            task_count_for_rows(spark, unigram_stats.words * max_length),
            task_count(spark),
        ),
        "back_2",
        "back_1",
    )
    for length in range(max_length, 1, -1):
        counts = _score_contexts(counts, length)

    higher_order_cols = [
        f"{name}_{length}"
        for name in ("seen", "gain")
        for length in range(2, max_length + 1)
    ]
    per_context = (
        _summed(counts, ["back_1", "next_word"])
        .groupBy("back_1")
        .agg(
            F.expr(
                "min(if(trained > 0, struct(-trained, next_word, held, seen_2), NULL)) AS best"
            ),
            F.sum(
                F.when(
                    F.col("next_word") == unigram_stats.guess, F.col("held")
                ).otherwise(0)
            ).alias("ending_hits"),
            *(F.sum(name).alias(name) for name in ["held", *higher_order_cols]),
        )
        .withColumns(
            {
                "seen_1": F.expr("if(best IS NULL, 0, held)"),
                "gain_1": F.expr("best.held - ending_hits"),
                "gain_2": F.expr("gain_2 - best.seen_2"),
            }
        )
    )
    sums = per_context.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ["seen_1", "gain_1", *higher_order_cols]
        )
    )
    totals = unigram_stats.asDict() | sums.first().asDict()
    records = (
        {
            "window_size": size,
            "targets": totals["seen_0"],
            "full_context": totals[f"seen_{size}"],
            "correct": sum(totals[f"gain_{length}"] for length in range(size + 1)),
        }
        for size in range(max_window + 1)
    )
    schema = "window_size int, targets bigint, full_context bigint, correct bigint"
    return from_records(spark, records, schema).withColumn(
        "accuracy", F.try_divide("correct", "targets")
    )


def fit_interpolation_weights(lines: DataFrame, iterations: int) -> DataFrame:
    """Fit uniform, unigram and bigram interpolation weights on held-out bigrams by expectation-maximisation."""
    counts = _count_bigrams_by_split(lines)
    bigrams = counts.filter("context IS NOT NULL")
    join_weight = F.expr("count_if(held > 0) AS uses")
    word_counts = materialize(
        counts.groupBy("next_word").agg(F.sum("trained").alias("word_n"), join_weight)
    )
    context_counts = materialize(
        bigrams.groupBy("context")
        .agg(F.sum("trained").alias("context_n"), join_weight)
        .filter("uses > 0")
    )
    vocab_size, total_words = word_counts.selectExpr(
        "count_if(word_n > 0)", "coalesce(sum(word_n), 0)"
    ).first()
    holdout_bigrams = lookup_join(
        bigrams.filter("held > 0"),
        word_counts.filter("uses > 0"),
        ["next_word"],
        weight="uses",
    )
    probabilities = materialize(
        lookup_join(holdout_bigrams, context_counts, ["context"], weight="uses")
        .groupBy(
            F.lit(1 / (vocab_size + 1)).alias("uniform"),
            F.expr(f"coalesce(try_divide(word_n, {total_words}), 0)").alias("word"),
            F.expr("coalesce(try_divide(trained, context_n), 0)").alias("pair"),
        )
        .agg(F.sum("held").alias("held"))
    )
    weights, history = dict.fromkeys(["uniform", "word", "pair"], 1 / 3), []
    for iteration in range(iterations + 1):
        components = [f"{weight!r}D * {name}" for name, weight in weights.items()]
        mixture = " + ".join(components)
        terms = [
            f"-ln({mixture})",
            *(f"{component} / ({mixture})" for component in components),
        ]
        loss, *new_weights = probabilities.selectExpr(
            *(f"sum(held * ({term})) / sum(held)" for term in terms)
        ).first()
        if loss is None:
            break
        history.append(
            {
                "round_no": iteration,
                "loss": loss,
                **{f"w_{name}": weights[name] for name in weights},
            }
        )
        weights = dict(zip(weights, new_weights))
    schema = "round_no int, w_uniform double, w_word double, w_pair double, loss double"
    return from_records(lines.sparkSession, history, schema)


def _explode_ngrams(lines: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    return (
        lines.withColumn("window_size", F.explode(F.lit(list(window_sizes))))
        .withColumn("length", F.expr("least(window_size, size(words) - 1)"))
        .withColumn("pos", F.expr("explode(sequence(length, size(words) - 1))"))
        .withColumn(
            "context", F.expr("concat_ws(' ', slice(words, pos - length + 1, length))")
        )
        .withColumn("next_word", F.expr("words[pos]"))
    )


def _score_contexts(counts: DataFrame, length: int) -> DataFrame:
    """Add the ``seen`` target count and hit ``gain`` for contexts of ``length`` words, then drop their first word."""
    context_cols = [f"back_{lag}" for lag in range(length, 0, -1)]
    # Each window partition has one row per distinct successor, regardless of context frequency.
    rank_window = Window.partitionBy(*context_cols).orderBy(
        F.desc("trained"), "next_word"
    )
    max_train_count = F.first("trained").over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_seen = F.col(context_cols[0]).isNotNull() & (max_train_count > 0)
    is_best = (is_seen & (F.row_number().over(rank_window) == 1)).cast("bigint")
    scores = {
        f"seen_{length}": is_seen.cast("bigint") * F.col("held"),
        f"gain_{length}": is_best * F.col("held"),
    }
    if (higher_order_gain_col := f"gain_{length + 1}") in counts.columns:
        scores[higher_order_gain_col] = F.col(higher_order_gain_col) - is_best * F.col(
            f"seen_{length + 1}"
        )
    return (
        _summed(counts, [*context_cols, "next_word"])
        .withColumns(scores)
        .drop(context_cols[0])
    )


def _summed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in key)
    )


def _count_bigrams_by_split(lines: DataFrame) -> DataFrame:
    """Count each bigram in the training (``trained``) and held-out (``held``) splits. Line starts have a null context."""
    return materialize(
        explode_words_with_context(lines)
        .groupBy(*BIGRAM_KEY)
        .agg(
            F.expr("count_if(NOT held_out) AS trained"),
            F.expr("count_if(held_out) AS held"),
        )
    )
