"""Tests for model training: learned behaviour, data leakage and reproducibility."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.by_hand import Model, mean, pairs, read_split
from wordloom.cluster import materialize
from wordloom.operators.samples import count_samples, build_bigram_samples
from wordloom.plans import streams
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.models import read_model
from wordloom.sources.tables import from_records
from wordloom.training import large_vocabulary


def labels(data_dir, held_out, skip=1):
    token_ids = by_hand.build_top_vocabulary(data_dir)
    return [
        token_ids.get(word, 0)
        for line in read_split(data_dir, held_out)
        for word in line["words"][skip:]
    ]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture(scope="module")
def small_problem(spark, odd_dir):
    """Return the small saved network and the bigram sample counts of the edge-case corpus."""
    vocab, network = read_model(spark, odd_dir)
    return network, materialize(
        count_samples(
            build_bigram_samples(read_tokenized_corpus(spark, odd_dir), vocab)
        )
    )


def test_two_level_probabilities_sum_to_one(spark, odd_dir):
    model = large_vocabulary.fit(
        read_tokenized_corpus(spark, odd_dir),
        max_words=22,
        common_words=3,
        group_words=6,
    )
    classes = [row.word for row in model.vocab.collect()] + ["any other word"]
    assert len(classes) == 23
    lines = ({"words": [context, target]} for context in classes for target in classes)
    scored = model.with_probabilities(from_records(spark, lines, "words array<string>"))
    totals = scored.groupBy("context").agg(F.sum("prob"), F.min("prob") > 0).collect()
    assert [row[1:] for row in totals] == [(pytest.approx(1), True)] * 23


def test_stream_online_training(spark, tiny_dir):
    daily = sorted(streams.stream_online_training(spark, tiny_dir).collect())
    model = Model.read(tiny_dir)
    by_day = sorted(
        by_hand.group_by(
            by_hand.read_corpus_lines(tiny_dir), lambda line: line["arrived_at"].date()
        ).items()
    )
    expected = [
        (day, len(pairs(rows)), pytest.approx(model.loss(pairs(rows)), rel=1e-9))
        for day, rows in by_day
        if pairs(rows)
    ]
    assert [row[:3] for row in daily] == expected
    assert daily[0].online_loss == daily[0].frozen_loss
    assert sum(
        row.pairs * (row.frozen_loss - row.online_loss) for row in daily
    ) > 0.1 * sum(row.pairs for row in daily)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (streams.stream_online_training, 0),
    ],
)
def test_training_handles_empty_corpus(spark, empty_dir, job, rows):
    assert job(spark, empty_dir).count() == rows
