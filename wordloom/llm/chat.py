"""Format conversations for fine-tuning using only Spark's built-in functions.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, nulls
first, with ties broken by role and text. A null role or text is treated as an empty string. Duplicate rows
count as separate turns, and rows with a null ``conv_id`` form one conversation. Texts are never truncated,
other columns are ignored regardless of name, and empty input produces empty output.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, TurnFormat
from wordloom.llm.frames import nested_literal

TURNS_PER_CHUNK = 1024
VALID = "valid"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out of order"


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Validate each conversation's roles against the template's state machine, returning ``conv_id`` and ``order``.

    ``order`` is ``valid``, ``unfinished`` if the final state is not accepting, or ``out of order`` if a role
    has no transition. Each chunk of turns is evaluated from every possible start state and the results are
    composed, so even a very large conversation is distributed across tasks.
    """
    states = list(template.transitions)
    dead_state = len(states)
    transitions = [
        {role: states.index(dst) for role, dst in template.transitions[state].items()}
        for state in states
    ]
    table = nested_literal([*transitions, {}], "array<map<string, int>>")
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"]

    def run_from(start_state: Column) -> Column:
        return F.aggregate(
            "roles",
            start_state,
            lambda state, role: F.coalesce(table[state][role], F.lit(dead_state)),
        )

    chunks = (
        _normalize_turns(turns)
        .groupBy("conv_id", F.expr(f"turn div {TURNS_PER_CHUNK}").alias("stretch"))
        .agg(roles.alias("roles"))
        .withColumn(
            "outcomes", F.transform(F.sequence(F.lit(0), F.lit(dead_state)), run_from)
        )
    )
    chunk_transitions = F.sort_array(F.collect_list(F.struct("stretch", "outcomes")))[
        "outcomes"
    ]
    statuses = F.lit(
        [
            *(VALID if state in template.accepting else UNFINISHED for state in states),
            OUT_OF_ORDER,
        ]
    )
    final_state = F.aggregate(
        chunk_transitions, F.lit(0), lambda state, end_states: end_states[state]
    )
    return chunks.groupBy("conv_id").agg(statuses[final_state].alias("order"))


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format each turn without a shuffle, returning ``conv_id``, ``turn``, ``role`` and ``segments``.

    Each segment has a ``text``, with control strings escaped, and a ``loss`` mask flag. Combined with
    ``validate_turn_order``, this handles conversations of any size, since none has to fit in one row or task.
    """

    def build_segments(fmt: TurnFormat, role_prefix: Column) -> Column:
        parts = [
            (F.concat(role_prefix, F.lit(fmt.opening)), False),
            (F.col("escaped"), fmt.learn_text),
            (F.lit(fmt.closing), fmt.learn_closing),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in parts
            )
        )

    cases = (
        F.when(F.col("role") == role, build_segments(fmt, F.lit("")))
        for role, fmt in template.formats.items()
    )
    fallback = build_segments(
        template.other, F.concat(F.lit(template.naming), template.escape(F.col("role")))
    )
    escaped_turns = _normalize_turns(turns).withColumn(
        "escaped", template.escape(F.col("text"))
    )
    return escaped_turns.select(
        "conv_id", "turn", "role", F.coalesce(*cases, fallback).alias("segments")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation: ``conv_id``, ``order``, ``segments`` and ``formatted`` text.

    Invalid conversations are still formatted. Each example must fit in one row; to split a very long
    conversation, give each part its own id, or use ``format_turns``.
    """
    bos_segment = F.array(
        F.struct(F.lit(template.begin).alias("text"), F.lit(False).alias("loss"))
    )

    def with_sort_key(turn: Column) -> Column:
        text = template.unescape(turn["segments"][1]["text"])
        return F.struct(
            turn["turn"], turn["role"], text, turn["segments"].alias("segments")
        )

    sorted_turns = F.sort_array(
        F.transform(F.collect_list(F.struct("turn", "role", "segments")), with_sort_key)
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("key")
    return (
        format_turns(turns, template)
        .groupBy(join_key)
        .agg(
            F.concat(bos_segment, F.flatten(sorted_turns["segments"])).alias("segments")
        )
        .join(
            validate_turn_order(turns, template).select(join_key, "conv_id", "order"),
            "key",
        )
        .select(
            "conv_id",
            "order",
            "segments",
            F.array_join("segments.text", "").alias("formatted"),
        )
    )


def parse_conversation(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and its original ``text``."""
    role_by_opening = {fmt.opening: role for role, fmt in template.formats.items()}
    openings = "|".join(map(re.escape, [*role_by_opening, template.other.opening]))
    closings = "|".join(
        re.escape(fmt.closing) for fmt in [*template.formats.values(), template.other]
    )
    pattern = F.lit(
        f"(?s)(?:{re.escape(template.naming)}(.*?))?({openings})(.*?)(?:{closings})"
    )
    group_names = {1: "name", 2: "opening", 3: "text"}
    groups = (
        F.regexp_extract_all(formatted, pattern, idx).alias(name)
        for idx, name in group_names.items()
    )
    roles = nested_literal(role_by_opening, "map<string, string>")

    def parse_turn(turn: Column) -> Column:
        role = F.coalesce(roles[turn["opening"]], template.unescape(turn["name"]))
        return F.struct(
            role.alias("role"), template.unescape(turn["text"]).alias("text")
        )

    return F.transform(F.arrays_zip(*groups), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the training target: the segments included in the loss, concatenated and unescaped."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
