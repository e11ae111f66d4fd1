"""Test that approximations stay within their error bounds and random values have the expected variance."""

import datetime
from collections import Counter
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand, made_up_tables
from tests.by_hand import group_by, read_corpus_lines, pairs, words
from wordloom.plans import evaluation, metrics, models, text, vocabulary


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_percentiles(rows, values_by_key, percentiles):
    assert Counter(row[:-2] for row in rows) == {
        (*key, pct): 1 for key in values_by_key for pct in percentiles
    }
    for *key, pct, count, estimate in rows:
        values = np.array(values_by_key[tuple(key)])
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct + 0.5) / 100 * count + 1
        assert (values <= estimate).sum() >= (pct - 0.5) / 100 * count - 1


def test_approx_vocab_size(spark, data_dir):
    groups = {
        **group_by(read_corpus_lines(data_dir), lambda line: (False, line["source"])),
        (True, None): read_corpus_lines(data_dir),
    }
    expected = {
        key: (
            len(words(lines)),
            approx_count(len(set(words(lines)))),
            approx_count(len(set(pairs(lines)))),
        )
        for key, lines in groups.items()
    }
    assert {
        row[:2]: row[2:]
        for row in vocabulary.approx_vocab_size(spark, data_dir).collect()
    } == expected


def exact_vocabulary_growth(data_dir):
    seen = set()
    for day, lines in sorted(
        group_by(
            read_corpus_lines(data_dir), lambda line: line["arrived_at"].date()
        ).items()
    ):
        seen.update(words(lines))
        yield day, len(words(lines)), approx_count(
            len(set(words(lines)))
        ), approx_count(len(seen))


def test_approx_vocab_growth(spark, data_dir):
    daily_rows = sorted(
        map(tuple, vocabulary.approx_vocab_growth(spark, data_dir).collect())
    )
    assert daily_rows == list(exact_vocabulary_growth(data_dir))
    assert [row[-1] for row in daily_rows] == sorted(row[-1] for row in daily_rows)


def test_vocab_growth_updates_incrementally_without_historical_input(
    spark, odd_dir, tmp_path_factory
):
    rows = made_up_tables.corpus_lines()
    output_dir = str(tmp_path_factory.mktemp("output"))
    midnight = datetime.datetime(2025, 3, 6, tzinfo=datetime.UTC)
    rows_before_noon = [
        row for row in rows if row[-1] < midnight + datetime.timedelta(hours=12)
    ]
    for batch in (rows_before_noon, [row for row in rows if row[-1] >= midnight]):
        data_dir = made_up_tables.write(
            tmp_path_factory.mktemp("input"), {"corpus_lines": batch}
        )
        growth_df = vocabulary.approx_vocab_growth(spark, data_dir, output_dir)
    assert sorted(map(tuple, growth_df.collect())) == list(
        exact_vocabulary_growth(odd_dir)
    )


def assert_frequent_words(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n >= total / 3000} <= {
        row.word for row in rows
    }
    for row in rows:
        assert row.total_words == total and exact_counts[row.word] >= total / 6000
        assert abs(row.n - exact_counts[row.word]) <= total / 6000


def test_approx_frequent_words(spark, data_dir, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_frequent_words(
        vocabulary.approx_frequent_words(spark, data_dir).collect(),
        Counter(words(read_corpus_lines(data_dir))),
    )


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    sampled_lines = (
        np.random.default_rng(0).zipf(1.1, size=(30_000, 20)).astype(str).tolist()
    )
    rows = [(0, line_no, " ".join(line)) for line_no, line in enumerate(sampled_lines)]
    data_dir = made_up_tables.write(tmp_path, {"corpus_lines": rows})
    exact_counts = Counter(word for line in sampled_lines for word in line)
    assert len(exact_counts) > 200_000
    assert_frequent_words(
        vocabulary.approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_approx_line_lengths(spark, data_dir):
    lines_by_source = group_by(
        read_corpus_lines(data_dir), lambda line: (line["source"],)
    )
    lengths = {
        key: [len(line["words"]) for line in lines]
        for key, lines in lines_by_source.items()
    }
    assert_percentiles(
        text.approx_line_lengths(spark, data_dir).collect(),
        lengths,
        (10, 25, 50, 75, 90, 99),
    )


def test_approx_gradient_percentiles(spark, data_dir):
    chunks = {
        tuple(row.values())[:5]: row["gradient"] or []
        for row in by_hand.rows(data_dir, "gradient_log")
    }
    magnitudes = {}
    for key, values in chunks.items():
        for value in values:
            if value is not None and isfinite(value):
                magnitudes.setdefault(key[:2], []).append(abs(value))
    assert_percentiles(
        metrics.approx_gradient_percentiles(spark, data_dir).collect(),
        magnitudes,
        (50, 90, 99),
    )


def test_approx_model_loss(spark, data_dir):
    model, expected = by_hand.Model.read(data_dir), {}
    for source, lines in group_by(
        read_corpus_lines(data_dir), lambda line: line["source"]
    ).items():
        if count := len(pairs(lines)):
            loss = pytest.approx(
                model.loss(pairs(lines)), abs=0.15 if count > 10_000 else 1e-9
            )
            expected[source] = (count, min(count, 10_000), loss)
    assert {
        row[0]: row[1:]
        for row in evaluation.approx_model_loss(spark, data_dir).collect()
    } == expected


def test_initial_weights_have_xavier_variance_and_are_deterministic(spark, odd_dir):
    units = sorted(models.model_init(spark, odd_dir).collect())
    layers = group_by(units, lambda row: (row.window_size, row.layer))
    shapes = {
        key: np.array([row.weights for row in layer_rows]).shape
        for key, layer_rows in layers.items()
    }
    assert shapes == {
        (window, layer): shape
        for window in (1, 2)
        for layer, shape in enumerate([(128, 32 * window), (128, 128), (3000, 128)])
    }
    for layer_rows in layers.values():
        weights = np.array([row.weights for row in layer_rows])
        expected_std = (2 / sum(weights.shape)) ** 0.5
        assert abs(
            weights.mean()
        ) < 0.1 * expected_std and weights.std() == pytest.approx(
            expected_std, rel=0.06
        )
        assert len(np.unique(weights, axis=0)) == len(layer_rows)
        assert [row[2:5] for row in layer_rows] == [
            (unit, weights.shape[1], 0.0) for unit in range(len(layer_rows))
        ]
    assert (
        sorted(models.model_init(spark, odd_dir).filter(F.col("layer") == 0).collect())
        == layers[1, 0] + layers[2, 0]
    )
