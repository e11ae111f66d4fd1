"""Tests for small synthetic cases with hand-computed results, and for the shared text pipeline's query plans."""

import itertools
import math
import re

from tests import by_hand, made_up_tables
from tests.comparing import assert_same_rows
from tests.made_up_tables import at
from wordloom.plans import count_models, evaluation, metrics


def write_corpus(data_dir, train_lines, validation_lines):
    """Write a corpus, choosing line numbers that hash each line into its intended split."""
    rows = []
    for lines, is_held_out in ((train_lines, False), (validation_lines, True)):
        line_numbers = (
            n
            for n in itertools.count()
            if (by_hand.md5_hash32(1, n) % 100 >= 80) == is_held_out
        )
        rows += [
            (1, line_no, line, None, None, at())
            for line, line_no in zip(lines, line_numbers)
        ]
    return made_up_tables.write(data_dir, {"corpus_lines": rows})


def test_token_confusion(spark, tmp_path):
    # Ties resolve to the lower token ID, and a null label is treated as token 0.
    outputs = [
        (0, [0.9, 0.1]),
        (0, [0.5, 0.5]),
        (0, [0.2, 0.8]),
        (1, [0.3, 0.7]),
        (None, [0.3, 0.7]),
    ]
    log = [
        (sample_id, 1, 0, label, probs, None)
        for sample_id, (label, probs) in enumerate(outputs)
    ]
    confusion = evaluation.token_confusion(
        spark, made_up_tables.write(tmp_path, {"prediction_log": log + log[:1]})
    )
    assert_same_rows(confusion, [(1, 0, 0, 0, 2), (1, 0, 0, 1, 2), (1, 0, 1, 1, 1)])


def test_window_size_comparison(spark, tmp_path):
    # The model predicts "b" with no context, "b" after "x", "c" after "b", and "d" after "x b".
    data_dir = write_corpus(tmp_path, ["a b c", "a b c", "x b d"], ["x b d"])
    expected = [
        (0, 3, 3, 1, 1 / 3),
        (1, 3, 2, 1, 1 / 3),
        (2, 3, 1, 2, 2 / 3),
        (3, 3, 0, 2, 2 / 3),
        (4, 3, 0, 2, 2 / 3),
    ]
    assert_same_rows(count_models.window_size_comparison(spark, data_dir), expected)


def test_interpolation_weights(spark, tmp_path):
    # The only held-out bigram has probabilities 1/4, 1/4 and 1/2, so each step doubles the relative bigram weight.
    data_dir = write_corpus(tmp_path, ["a b", "a c"], ["a b"])
    weights = [1 / (2 + 2**step) for step in range(11)]
    expected = [
        (step, w, w, 1 - 2 * w, -math.log((1 - w) / 2))
        for step, w in enumerate(weights)
    ]
    assert_same_rows(count_models.interpolation_weights(spark, data_dir), expected)


def test_run_comparison(spark, tmp_path):
    # Tuples are (run, epoch, attempt, loss). The 0.1 loss in run 1 is superseded by a retry.
    batches = [
        (1, 0, 0, 4.0),
        (1, 0, 0, 2.0),
        (1, 1, 0, 0.1),
        (1, 1, 1, 2.0),
        (1, 2, 0, 2.5),
        (1, 3, 0, math.nan),
    ]
    batches += [(2, 0, 0, 1.0), (3, 0, 0, 9.0)]
    tables = {
        "batch_log": [
            (run, epoch, 0, attempt, n, 16, 1, loss, 1, at())
            for n, (run, epoch, attempt, loss) in enumerate(batches)
        ],
        "training_runs": [
            (run, "test", at(), 4, 0.1, 0.9, 1, 16, 10) for run in (1, 2)
        ],
    }
    expected = [
        (1, 1, 3, 3.0, 2.5, 1, 2.0, 2),
        (2, 1, 1, 1.0, 1.0, 0, 1.0, 1),
        (3, None, 1, 9.0, 9.0, 0, 9.0, 1),
    ]
    assert_same_rows(
        metrics.run_comparison(spark, made_up_tables.write(tmp_path, tables)), expected
    )
