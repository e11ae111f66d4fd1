"""Tests that streams process each row exactly once when restarted between or during micro-batches."""

import shutil
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, made_up_tables
from tests.comparing import assert_same_rows, run_sql
from wordloom.plans import sql, streams
from wordloom.sources.models import read_model
from wordloom.sources.tables import read_table
from wordloom.sources.versions import VersionStore
from wordloom.streaming import text
from wordloom.streaming.online_training import OnlineTrainer
from wordloom.streaming.replay import read_stream


@pytest.fixture
def crash_after_write(monkeypatch):
    """Inject a single failure after the n-th table write, before the stream commits the micro-batch."""

    def inject_failure(fail_on_write):
        original_finish = VersionStore.finish
        write_counter = iter(range(1, 1000))

        def finish_then_fail(store, *args):
            original_finish(store, *args)
            if (
                not store.path.endswith("/inbox")
                and next(write_counter) == fail_on_write
            ):
                raise OSError("made-up crash")

        monkeypatch.setattr(VersionStore, "finish", finish_then_fail)

    return inject_failure


def stream_rows(spark, input_dir, rows, table="corpus_lines"):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        made_up_tables.arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return read_stream(spark, str(input_dir), table)


@cache
def run_batch_job(spark, job, data_dir):
    return job(spark, data_dir).toArrow()


@pytest.mark.parametrize(
    ("job", "statement", "writes"),
    [
        (streams.stream_next_word_table, "stream_next_word_table", 2),
        (streams.stream_parameter_average, "average_parameters", 2),
        (streams.stream_epoch_metrics, "stream_epoch_metrics", 3),
    ],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, crash_after_write, job, statement, writes
):
    crash_after_write(writes)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)),
        run_sql(sql.load_statement(statement), odd_dir),
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 3


def test_bigram_state_has_single_key_and_no_timestamp(spark, tmp_path):
    lines = [(1, 0, "the cat the cat", None, None, made_up_tables.at())]
    text.update_top_successors(
        stream_rows(spark, tmp_path / "inbox", lines), str(tmp_path)
    )
    state = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert_same_rows(
        state.select("key.*", "value.*"),
        [
            ("the", 2, made_up_tables.at()),
            ("cat", 1, made_up_tables.at()),
            ("the cat", 2, None),
            ("cat the", 1, None),
        ],
    )


def test_top_successors_handle_null_blank_duplicate_and_late_lines(spark, tmp_path):
    # Synthetic lines, including control characters and spaces that are not word delimiters.
    early = made_up_tables.at()
    late = made_up_tables.at(days=1)
    nbsp_word = f"a{made_up_tables.NO_BREAK_SPACE}b"
    first_batch = [
        (1, 0, "a c a c", late),
        (1, 1, None, late),
        (1, 2, " \t", late),
        (1, 3, "alone", late),
    ]
    first_batch += [(None, None, f" {nbsp_word}\t \x01\x0bz ", None)] * 2 + [
        (2, None, "k x k x", early)
    ]
    second_batch = [
        *first_batch,
        (3, 0, "a b", early),
        (3, 1, "a\fb", None),
        (3, 2, "k w", late),
    ]
    for batch in (first_batch, second_batch, first_batch, []):
        lines = [
            (*key, line, None, None, arrived_at) for *key, line, arrived_at in batch
        ]
        result = text.update_top_successors(
            stream_rows(spark, tmp_path / "inbox", lines), str(tmp_path)
        )
    expected = [
        ("a", 4, "b", 2, late),
        ("c", 1, "a", 1, late),
        ("k", 3, "x", 2, late),
        ("x", 1, "k", 1, early),
    ]
    assert_same_rows(
        result, [*expected, (nbsp_word, 1, "\x01", 1, None), ("\x01", 1, "z", 1, None)]
    )


def assert_extended_vocabulary(rows, data_dir):
    saved = by_hand.Model.read(data_dir).token
    counts = Counter(by_hand.words(by_hand.read_corpus_lines(data_dir)))
    newest_first = sorted(
        by_hand.read_corpus_lines(data_dir),
        key=lambda line: line["arrived_at"],
        reverse=True,
    )
    first_seen = {
        word: line["arrived_at"] for line in newest_first for word in line["words"]
    }
    assert sorted(
        (row["word"], row["is_new"], row["n"], row["first_seen"]) for row in rows
    ) == [
        (word, word not in saved, counts[word], first_seen.get(word))
        for word in sorted(saved.keys() | counts.keys())
    ]
    assert sorted(row["token"] for row in rows) == list(range(len(rows)))
    assert {row["word"]: row["token"] for row in rows if not row["is_new"]} == saved


def test_stream_vocab_extend(spark, tiny_dir):
    assert_extended_vocabulary(
        streams.stream_vocab_extend(spark, tiny_dir).toArrow().to_pylist(), tiny_dir
    )


def test_token_ids_are_stable_across_restarts(spark, odd_dir, tmp_path):
    rows = made_up_tables.corpus_lines()
    vocab = read_table(spark, odd_dir, "saved_vocab")
    snapshots = []
    for batch in (rows[:60], rows[30:]):
        result = text.update_vocabulary(
            stream_rows(spark, tmp_path / "inbox", batch), vocab, str(tmp_path)
        )
        snapshots.append(set(result.select("word", "token").collect()))
    assert snapshots[0] < snapshots[1]
    assert_extended_vocabulary(result.toArrow().to_pylist(), odd_dir)


def test_small_vocabulary_batch_writes_one_file_per_bucket(spark, odd_dir, tmp_path):
    lines = [
        (1, line_no, f"the word{line_no}", None, None, made_up_tables.at())
        for line_no in range(500)
    ]
    vocab = read_table(spark, odd_dir, "saved_vocab")
    text.update_vocabulary(
        stream_rows(spark, tmp_path / "inbox", lines), vocab, str(tmp_path)
    )
    files_per_bucket = Counter(
        file.parent for file in tmp_path.glob("vocabulary/version=1/*/*.parquet")
    )
    assert set(files_per_bucket.values()) == {1}


def test_vocabulary_handles_null_blank_duplicate_and_late_lines(spark, tmp_path):
    # Synthetic lines; some have a null key, text or timestamp.
    early = made_up_tables.at()
    late = made_up_tables.at(days=1)
    first_batch = [
        (1, 0, "b the a", late),
        (1, 1, None, late),
        (1, 2, " \t", late),
        (2, None, "y", early),
    ]
    first_batch += [(None, None, " z\tz ", None)] * 2
    second_batch = [*first_batch, (3, 0, "c b", early), (3, 1, "the", None)]
    vocab = spark.createDataFrame(
        [("the", 0), ("unused", 4)], "word string, token bigint"
    )
    for batch in ([], first_batch, second_batch, first_batch):
        lines = [
            (*key, line, None, None, arrived_at) for *key, line, arrived_at in batch
        ]
        result = text.update_vocabulary(
            stream_rows(spark, tmp_path / "inbox", lines), vocab, str(tmp_path)
        )
    saved_rows = [("the", 0, False, 2, late), ("unused", 4, False, 0, None)]
    new_rows = [
        ("z", 5, True, 2, None),
        ("y", 6, True, 1, early),
        ("a", 7, True, 1, late),
        ("b", 8, True, 2, early),
    ]
    assert_same_rows(result, [*saved_rows, *new_rows, ("c", 9, True, 1, early)])


@pytest.mark.parametrize(
    ("job", "table", "file_counts"),
    [
        (streams.stream_training_samples, "corpus_lines", (1, 2, 3, 4)),
        (streams.stream_training_samples, "corpus_lines", (3, 4)),
        (streams.stream_vocab_extend, "corpus_lines", (1, 2)),
        (streams.stream_next_word_table, "corpus_lines", (2, 3)),
        (streams.stream_hourly_model_loss, "corpus_lines", (1, 2)),
        (streams.stream_generate_text, "prompts", (2, 3)),
        (streams.stream_epoch_metrics, "batch_log", (3, 4)),
        (streams.stream_parameter_average, "shard_weights", (1, 2)),
    ],
)
def test_resumed_stream_processes_new_files(
    spark, odd_dir, tmp_path, job, table, file_counts
):
    rows = made_up_tables.edge_case_rows()[table]
    data_dir = tmp_path / "growing tables"
    shutil.copytree(
        odd_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    for file_index in range(file_counts[-1]):
        stream_rows(
            spark,
            data_dir / f"{table}.parquet",
            rows[file_index :: file_counts[-1]],
            table,
        )
        if file_index + 1 in file_counts:
            result = job(spark, str(data_dir), str(tmp_path / "job"))
    if job is streams.stream_vocab_extend:
        assert_extended_vocabulary(result.toArrow().to_pylist(), odd_dir)
    else:
        assert_same_rows(result, run_batch_job(spark, job, odd_dir))


def test_hourly_loss_recovers_from_crash(spark, odd_dir, tmp_path, crash_after_write):
    expected = run_batch_job(spark, streams.stream_hourly_model_loss, odd_dir)
    crash_after_write(2)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        streams.stream_hourly_model_loss(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        streams.stream_hourly_model_loss(spark, odd_dir, str(tmp_path)), expected
    )


def test_uncommitted_batch_does_not_duplicate_generated_text(spark, odd_dir, tmp_path):
    expected = streams.stream_generate_text(spark, odd_dir, str(tmp_path)).toArrow()
    # Simulate a crash: the output is written, but the checkpoint has no committed batches.
    for log_file in [
        *tmp_path.glob("checkpoint/commits/*"),
        *tmp_path.glob("checkpoint/offsets/*[12]*"),
    ]:
        log_file.unlink()
    assert_same_rows(
        streams.stream_generate_text(spark, odd_dir, str(tmp_path)), expected
    )


def test_online_training_processes_each_line_exactly_once(
    spark, odd_dir, tmp_path, crash_after_write
):
    sorted_rows = sorted(made_up_tables.corpus_lines(), key=lambda row: row[-1])
    rows = [row for row in sorted_rows if row[-1] < made_up_tables.at(days=3)]
    model = read_model(spark, odd_dir)
    baseline = OnlineTrainer(*model, str(tmp_path / "at once"))
    baseline.consume(stream_rows(spark, tmp_path / "everything", rows))

    # The second batch overlaps the last day of the first batch and also contains new days.
    assert rows[99][-1].date() == rows[100][-1].date() < rows[-1][-1].date()
    output_dir = str(tmp_path / "in parts")
    OnlineTrainer(*model, output_dir).consume(
        stream_rows(spark, tmp_path / "inbox", rows[:100])
    )
    crash_after_write(2)
    stream = stream_rows(spark, tmp_path / "inbox", rows[100:])
    with pytest.raises(OSError, match="made-up crash"):
        OnlineTrainer(*model, output_dir).consume(stream)
    incremental = OnlineTrainer(*model, output_dir)
    for _ in range(2):
        incremental.consume(stream)
    assert incremental.store.versions() == [1, 2, 3, 4]
    assert_same_rows(incremental.losses(), baseline.losses().toArrow())

    # A late line is attributed to its own day, scored by the model version preceding that day, and trained on.
    incremental.consume(
        stream_rows(
            spark,
            tmp_path / "inbox",
            [(99, 0, "the cat", None, None, made_up_tables.at())],
        )
    )
    (first, *middle, last), (first_before, *middle_before, last_before) = (
        sorted(trainer.losses().collect()) for trainer in (incremental, baseline)
    )
    assert (
        first.pairs == first_before.pairs + 1
        and first.online_loss == first.frozen_loss != first_before.frozen_loss
    )
    assert [row.online_loss for row in middle] == pytest.approx(
        [row.online_loss for row in middle_before]
    )
    assert last.pairs == last_before.pairs and last.online_loss != pytest.approx(
        last_before.online_loss
    )


def test_online_training_processes_new_day_after_restart(spark, tmp_path):
    for num_days in (2, 3):
        lines = [
            (day, 0, "the cat sat", None, None, made_up_tables.at(days=day))
            for day in range(num_days)
        ]
        losses = streams.stream_online_training(
            spark,
            made_up_tables.write(tmp_path, {"corpus_lines": lines}),
            str(tmp_path / "job"),
        )
        assert_same_rows(
            losses.select("arrival_day", "pairs"),
            [(line[-1].date(), 2) for line in lines],
        )
