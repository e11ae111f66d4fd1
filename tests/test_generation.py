"""Test text generation against reference implementations that sample one word at a time."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tests import by_hand, made_up_tables
from tests.by_hand import Model
from tests.comparing import assert_same_rows, read_part_files
from wordloom.operators import count_generation
from wordloom.operators.count_model import pair_counts
from wordloom.plans import generation, streams
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.tables import read_table


@pytest.fixture(params=["tiny_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_generated_texts(data_dir):
    model = Model.read(data_dir)
    for prompt in sorted(
        by_hand.prompts(data_dir), key=lambda prompt: prompt["prompt_id"]
    ):
        yield prompt, model.text(
            model.continuation(prompt, lambda p: np.exp(p / 0.7))[0]
        )


def test_generate_text(spark, data_dir, tmp_path):
    expected = [
        (prompt["prompt_id"], text, f"Generated text:{prompt['text'] or ''} {text}")
        for prompt, text in reference_generated_texts(data_dir)
    ]
    assert_same_rows(generation.generate_text(spark, data_dir, str(tmp_path)), expected)
    output_bytes = b"".join(
        file.read_bytes() for file in tmp_path.glob("OUT-*/generated-data/part-*")
    )
    assert Counter(output_bytes.decode().split("\n")) == Counter(
        "".join(f"{row[-1]}\n" for row in expected).split("\n")
    )


def test_stream_generate_text(spark, data_dir):
    expected = [
        (prompt["prompt_id"], prompt["submitted_at"], text)
        for prompt, text in reference_generated_texts(data_dir)
    ]
    assert_same_rows(streams.stream_generate_text(spark, data_dir), expected)


def test_generate_temperature_sweep(spark, data_dir):
    model, expected = Model.read(data_dir), []
    for prompt in by_hand.prompts(data_dir):
        for temperature_pct in (30, 70, 100):
            tokens, loss = model.continuation(
                prompt, lambda p, pct=temperature_pct: p ** (100 / pct)
            )
            expected.append(
                (
                    prompt["prompt_id"],
                    temperature_pct,
                    model.text(tokens),
                    len(set(tokens)),
                    loss,
                )
            )
    assert_same_rows(generation.generate_temperature_sweep(spark, data_dir), expected)


def test_generate_greedy(spark, data_dir, tight_broadcasts):
    model, expected = Model.read(data_dir), []
    for prompt in by_hand.prompts(data_dir):
        tokens, loss = model.continuation(prompt, weigh=None)
        first_repeat = next(
            (step for step, token in enumerate(tokens) if token in tokens[:step]), None
        )
        expected.append((prompt["prompt_id"], model.text(tokens), first_repeat, loss))
    assert_same_rows(generation.generate_greedy(spark, data_dir), expected)


def test_next_word_suggestions(spark, data_dir):
    model, expected = Model.read(data_dir), []
    for prompt in by_hand.prompts(data_dir):
        probs = model.probs(*model.encode(prompt["words"][-1:] or [None]))
        top_tokens = np.argsort(-probs, kind="stable")[:5].tolist()
        for rank, token in enumerate(top_tokens, start=1):
            expected.append(
                (prompt["prompt_id"], rank, token, model.word[token], probs[token])
            )
    assert_same_rows(generation.next_word_suggestions(spark, data_dir), expected)


def test_multi_token_context_window_slides_during_generation(spark, tmp_path):
    tables = {
        **made_up_tables.small_model(window=3),
        "prompts": [(1, "the cat sat on"), (2, "x new y")],
    }
    data_dir = made_up_tables.write(tmp_path, tables)
    model = Model.read(data_dir)
    expected = [
        (
            prompt["prompt_id"],
            model.text(model.continuation(prompt, lambda p: p, window=3)[0]),
        )
        for prompt in by_hand.prompts(data_dir)
    ]
    generated_df = generation.generate_temperature_sweep(spark, data_dir).filter(
        "temperature_pct = 100"
    )
    assert_same_rows(generated_df.select("prompt_id", "generated"), expected)


def test_generates_from_raw_prompts_with_supplied_network(spark, odd_dir, tmp_path):
    model_dir = made_up_tables.write(tmp_path, made_up_tables.small_model(window=3))
    model, expected = Model.read(model_dir), []
    for prompt in by_hand.read_raw_prompts(odd_dir):
        tokens, _ = model.continuation(prompt, lambda p: np.exp(p / 0.7), window=3)
        expected.append(
            (
                prompt["prompt_id"],
                f"Generated text:{prompt['one_line']} {model.text(tokens)}",
            )
        )
    model_df = read_table(spark, model_dir, "saved_model")
    assert_same_rows(
        generation.generate_with_attention(spark, odd_dir, model_df, str(tmp_path)),
        expected,
    )
    (output_dir,) = tmp_path.glob("OUT-*/generated-data")
    assert sorted(read_part_files(output_dir).split("\n")[:-1]) == sorted(
        output for _, output in expected
    )


def test_generates_once_per_null_blank_or_duplicate_prompt(spark, tmp_path):
    prompts = [
        (1, None),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "the cat\n"),
        (4, "the cat\n"),
        (5, "the cat\n"),
    ]
    data_dir = made_up_tables.write(
        tmp_path, {**made_up_tables.small_model(window=4), "prompts": prompts}
    )
    model, expected = Model.read(data_dir), []
    for prompt in by_hand.read_raw_prompts(data_dir):
        tokens, _ = model.continuation(prompt, lambda p: np.exp(p / 0.7), window=4)
        expected.append(
            (
                prompt["prompt_id"],
                f"Generated text:{prompt['one_line']} {model.text(tokens)}",
            )
        )
    generated_df = generation.generate_with_attention(
        spark, data_dir, read_table(spark, data_dir, "saved_model")
    )
    assert len(expected) == 5
    assert_same_rows(generated_df, expected)


def reference_markov_walks(data_dir, length):
    counts = Counter(by_hand.pairs(by_hand.read_corpus_lines(data_dir)))
    successors = by_hand.group_by(sorted(counts), lambda pair: pair[0])
    for prompt in by_hand.prompts(data_dir) if counts else []:
        fallback_word = max(
            successors, key=lambda word: sum(counts[pair] for pair in successors[word])
        )
        sequence = prompt["words"][-1:] or [None]
        n_fallbacks = 0
        for step in range(length):
            n_fallbacks += sequence[-1] not in successors
            candidates = successors.get(sequence[-1], successors[fallback_word])
            weights = np.array([counts[pair] for pair in candidates]) ** (1 / 0.7)
            sequence.append(
                candidates[
                    by_hand.weighted_choice(
                        weights, by_hand.md5_hash32(prompt["prompt_id"], step) / 2**32
                    )
                ][1]
            )
        yield prompt["prompt_id"], " ".join(sequence[1:]), n_fallbacks


def test_generate_from_counts(spark, data_dir):
    assert_same_rows(
        generation.generate_from_counts(spark, data_dir),
        reference_markov_walks(data_dir, 200),
    )


@pytest.mark.parametrize(
    ("folder", "budget", "length"),
    [("tiny_dir", 0, 12), ("odd_dir", 0, 12), ("odd_dir", 7_400, 200)],
)
def test_output_is_unchanged_when_counts_exceed_broadcast_budget(
    spark, request, monkeypatch, folder, budget, length
):
    data_dir = request.getfixturevalue(folder)
    broadcast_spy = Mock(wraps=count_generation.share)
    join_spy = Mock(wraps=count_generation._take_step)
    monkeypatch.setattr(count_generation, "share", broadcast_spy)
    monkeypatch.setattr(count_generation, "_take_step", join_spy)
    prompts_df = read_table(spark, data_dir, "prompts")
    counts_df = pair_counts(read_tokenized_corpus(spark, data_dir))
    generated_df = count_generation.continue_prompts(
        prompts_df, counts_df, length, broadcast_bytes=budget
    )
    assert_same_rows(generated_df, reference_markov_walks(data_dir, length))
    assert join_spy.call_count >= 10
    assert (
        sum(array.nbytes for array in vars(broadcast_spy.call_args.args[1]).values())
        <= budget + 100
    )


def test_rare_successors_of_a_common_word_do_not_force_a_join_at_every_step(
    spark, tmp_path, monkeypatch
):
    line_metadata = made_up_tables.edge_case_rows()["corpus_lines"][0][3:]
    texts = ["the cat " * 3000, *(f"the rare{i}" for i in range(300))]
    lines = [(doc_id, 0, text, *line_metadata) for doc_id, text in enumerate(texts)]
    data_dir = made_up_tables.write(
        tmp_path, {"corpus_lines": lines, "prompts": [(n, "the") for n in range(50)]}
    )
    join_spy = Mock(wraps=count_generation._take_step)
    monkeypatch.setattr(count_generation, "_take_step", join_spy)
    prompts_df = read_table(spark, data_dir, "prompts")
    counts_df = pair_counts(read_tokenized_corpus(spark, data_dir))
    texts = count_generation.continue_prompts(
        prompts_df, counts_df, 40, broadcast_bytes=2000
    )
    assert_same_rows(texts, reference_markov_walks(data_dir, 40))
    assert 0 < join_spy.call_count <= 3
