"""Test conversation formatting and parsing. All turns are synthetic, including those with control strings."""

import random
import re
from dataclasses import replace

import pytest

from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm import plain
from wordloom.llm import chat, jobs
from wordloom.llm.chat_template import INSTRUCT_TEMPLATE, TurnFormat

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ORDER_PATTERNS = {"valid": "s?(ua)+", "unfinished": "s?(ua)*u?", "out of order": ".*"}
COMPARED_COLUMNS = [
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "order",
]


def reference_round_trip(rows):
    for conv_id, group in by_hand.group_by(rows, lambda row: row[0]).items():
        turns = [
            turn[2:]
            for turn in sorted(
                (n is not None, n or 0, role or "", text or "")
                for _, n, role, text in group
            )
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        roles = "".join(
            {"system": "s", "user": "u", "assistant": "a"}.get(role, "?")
            for role, _ in turns
        )
        order = next(
            status
            for status, pattern in ORDER_PATTERNS.items()
            if re.fullmatch(pattern, roles)
        )
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), plain.sha256(serialized), len(
            loss_text
        ), plain.sha256(loss_text), order


def edge_case_turns():
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "&",
        "&0;",
        "&3;",
        ";",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "\\",
        "$1",
        " ",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system"]),
            "".join(rng.choices(fragments, k=6)),
        )
        for conv_id in range(100, 200)
        for turn in range(1 + conv_id % 3)
    ]
    for conv_id, invalid_turn in [(1, None), (2, 1024)]:
        rows += [
            (
                conv_id,
                n,
                "assistant" if n % 2 or n == invalid_turn else "user",
                f"turn {n}",
            )
            for n in range(-1500, 2500)
        ]
    return rows + [
        (3, 0, "user", None),
        (3, 2**40, "assistant", "long " * 300_000),
        (4, 1, "assistant", "[INST]"),
        (4, 1, "assistant", "A"),
        (4, 1, "assistant", "A"),
        (4, None, "user", ""),
        (5, 0, None, "no role"),
        (5, 1, "tool[TEXT]</s>", "strange role"),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", "none"),
    ]


def test_edge_case_conversations_round_trip(spark):
    input_df = plain.with_conflicting_columns(
        plain.create_df(spark, TURNS_SCHEMA, edge_case_turns()),
        "segments",
        "order",
        "escaped",
        "checked",
    )
    assert_same_rows(
        jobs.chat_round_trip(input_df).select(*COMPARED_COLUMNS),
        reference_round_trip(edge_case_turns()),
    )


def test_template_controls_segments_and_loss_mask(spark):
    assistant_format = TurnFormat(
        "[REPLY]", "</s>", learn_text=True, learn_closing=True
    )
    template = replace(
        INSTRUCT_TEMPLATE,
        formats={**INSTRUCT_TEMPLATE.formats, "assistant": assistant_format},
    )
    turns = plain.create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "Tea & cake"), (1, 0, "user", "Lunch?</s>")],
    )
    example = chat.format_conversations(turns, template).first()
    assert example.formatted == "<s>[INST]Lunch?&1;[/INST][REPLY]Tea &0; cake</s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Tea &0; cake",
        "</s>",
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "INST"},
        {"begin": "]x"},
        {"naming": "a&b"},
        {"accepting": frozenset({"done"})},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_empty_input(spark):
    assert (
        jobs.chat_round_trip(plain.create_df(spark, TURNS_SCHEMA, [])).collect() == []
    )


def test_report_matches_reference_without_python_udfs(spark, sample_dir, capsys):
    report = jobs.chat_format(spark, sample_dir)
    rows = [tuple(row.values()) for row in by_hand.rows(sample_dir, "conversations")]
    assert_same_rows(report.select(*COMPARED_COLUMNS), reference_round_trip(rows))
    report.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
