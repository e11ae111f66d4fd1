"""Tests for the skew-handling utilities and the physical plans built from them."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import by_hand, made_up_tables
from tests.by_hand import group_by
from tests.comparing import assert_same_rows
from wordloom.cluster import (
    materialize,
    get_shared_dir,
    repartition_for_compute,
    task_count,
)
from wordloom.operators import count_model
from wordloom.plans import count_models, metrics
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.scaling.joins import lookup_join
from wordloom.scaling.ordering import with_running_totals
from wordloom.scaling.vector_sums import sum_vectors


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def few_words_dir(tmp_path_factory):
    """Write a synthetic corpus with a vocabulary small enough that every context repeats."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("few_words")
    other_fields = made_up_tables.edge_case_rows()["corpus_lines"][0][3:]
    lines = [
        (doc_id, 0, " ".join(rng.choices(["the", "cat", "sat"], k=10)), *other_fields)
        for doc_id in range(2000)
    ]
    return made_up_tables.write(data_dir, {"corpus_lines": lines})


def count_runs(df, column):
    return sum(1 for _ in groupby(row[column] for row in df.collect()))


def test_running_totals_split_skewed_group_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 > 0, NULL, id % 4) AS team", "id % 7 AS amount"
    )
    totals = with_running_totals(
        df, [F.desc("id")], {"total": F.col("amount")}, per="team"
    )
    teams = group_by(sorted(df.collect(), reverse=True), lambda row: row.team).values()
    expected = [
        (*row, total)
        for team in teams
        for row, total in zip(team, accumulate(row.amount for row in team))
    ]
    assert_same_rows(totals, expected)
    hot_tasks = {
        row.task
        for row in totals.withColumn("task", F.spark_partition_id()).collect()
        if row.team is None
    }
    assert len(hot_tasks) > 2


@pytest.mark.parametrize(
    ("hot_key", "weight"), [("0", "n"), ("0", None), ("5000", None), ("NULL", None)]
)
def test_lookup_join_does_not_shuffle_hot_keys(
    spark, tight_broadcasts, set_option, hot_key, weight
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        f"nullif(if(id % 2 = 0, {hot_key}, id), 1) AS key", "id"
    )
    key_stats = df.groupBy("key").agg(
        F.count("*").alias("n"), F.max("id").alias("value")
    )
    lookup = materialize(key_stats.filter("key < 2000"))
    joined = lookup_join(df, lookup, ["key"], weight).drop("n")
    assert_same_rows(joined, df.join(lookup.drop("n"), "key", "left").toArrow())
    rows_by_task = group_by(
        joined.withColumn("task", F.spark_partition_id()).collect(),
        lambda row: row.task,
    )
    assert max(map(len, rows_by_task.values())) <= 300


def test_sum_vectors_handles_variable_lengths(spark):
    ones_expr = "if(id = 70, NULL, array_repeat(1F, int(id))) AS ones"
    df = spark.range(1, 71).selectExpr("id = 70 AS key", ones_expr, "1 AS n")
    assert_same_rows(
        sum_vectors(df, ["key"], "ones", ["n"]),
        [(False, list(range(69, 0, -1)), 69), (True, [], 1)],
    )


def test_repartition_is_preserved_after_shuffle_on_same_key(spark):
    df = repartition_for_compute(
        spark.range(1000).selectExpr("id % 500 AS key").distinct(), "key"
    )
    assert df.select(F.spark_partition_id()).distinct().count() == task_count(spark)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(count_models.ngram_counts, 2)],
)
def test_text_jobs_prune_columns_and_run_in_jvm(
    spark, tiny_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, tiny_dir))
    assert "struct<doc_id:bigint,line_no:bigint,line:string>" in plan
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert not re.search(
        "Python|Arrow|SortMergeJoin|NestedLoop|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize("max_window", [0, 1, 6])
def test_each_word_is_shuffled_once_for_all_window_sizes(
    spark, few_words_dir, plan_of, monkeypatch, max_window
):
    def iter_ngrams(held_out):
        for words in (
            line["words"]
            for line in by_hand.read_corpus_lines(few_words_dir)
            if line["held_out"] == held_out
        ):
            for pos, word in enumerate(words):
                yield [
                    tuple(words[pos - length : pos]) for length in range(pos + 1)
                ], word

    successors = defaultdict(Counter)
    targets = list(iter_ngrams(held_out=True))
    expected = []
    for contexts, word in iter_ngrams(held_out=False):
        for context in contexts:
            successors[context][word] += 1
    predictions = {
        context: max(sorted(counts), key=counts.get)
        for context, counts in successors.items()
    }
    for size in range(max_window + 1):
        pairs = [
            (max(predictions.keys() & contexts[: size + 1], key=len), word)
            for contexts, word in targets
        ]
        correct = sum(predictions[context] == word for context, word in pairs)
        expected.append(
            (
                size,
                len(pairs),
                sum(len(ctx) == size for ctx, _ in pairs),
                correct,
                correct / len(pairs),
            )
        )
    monkeypatch.setattr(count_model, "_summed", Mock(wraps=count_model._summed))
    assert_same_rows(
        count_model.compute_backoff_accuracy(
            read_tokenized_corpus(spark, few_words_dir), max_window
        ),
        expected,
    )
    plan = plan_of(count_model._summed.call_args.args[0])
    assert (len(re.findall(r"\bExchange", plan)), plan.count("Generate")) == (2, 1)


def test_ngram_counts_respect_rows_per_task_limit(spark, tiny_dir, monkeypatch):
    expected = count_models.ngram_counts(spark, tiny_dir).toArrow()
    monkeypatch.setattr("wordloom.cluster.ROWS_PER_TASK", len(expected) // 20)
    counts = materialize(count_models.ngram_counts(spark, tiny_dir))
    assert_same_rows(counts, expected)
    rows_per_task = Counter(
        task for (task,) in counts.select(F.spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) <= len(expected) // 20


def test_gradient_stats_pushes_iteration_filter_to_scan(spark, tiny_dir, plan_of):
    assert re.search(
        r"DataFilters: \[.*% 10", plan_of(metrics.gradient_stats(spark, tiny_dir))
    )
