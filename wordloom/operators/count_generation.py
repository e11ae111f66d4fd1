"""Prompt continuation using a random walk over bigram counts.

The transition table stays partitioned. Only the transitions with the highest weight per byte are broadcast, up to
the broadcast budget. A walk advances locally within its task while its draws hit these hot transitions, and takes
one step via a join on each miss. Most bigrams in a corpus are rare and seldom sampled, so few steps need the join.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import (
    map_batches,
    materialize,
    share,
    repartition_for_compute,
    repartition_for_grouping,
)
from wordloom.defaults import GENERATED_WORDS, TEMPERATURE
from wordloom.functions.randomness import uniform_draw
from wordloom.functions.text import split_raw_words
from wordloom.functions.vectors import collect_ordered
from wordloom.network.prediction import searchsorted_segments
from wordloom.scaling.joins import BROADCAST_BYTES, lookup_join, estimate_row_bytes
from wordloom.scaling.ordering import with_running_totals

# A context's successors are bucketed into slots of about this size, so each draw joins against only one slot.
SUCCESSORS_PER_SLOT = 16
# Each context gets at least its proportional share of this many slots, which reduces join skew on frequent words.
SHARED_SLOTS = 1 << 14
# Transitions are ranked for broadcast in log-scale bins, with this many bins per doubling of weight per byte.
GRADES = 64
# Draws this close to either end of a transition's interval go to the join, so rounding cannot affect the result.
MARGIN = 1e-10
# place: current state. fell_back: whether it was reached by fallback. leg: words generated since the last checkpoint.
WALKS_SCHEMA = (
    "prompt_id bigint, step int, place struct<context: string, total: double, slots: bigint>, fell_back int, "
    "fallbacks int, leg string"
)


def continue_prompts(
    prompts: DataFrame,
    counts: DataFrame,
    length: int = GENERATED_WORDS,
    temperature: float = TEMPERATURE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return (prompt_id, generated, fallbacks), sampling successors with weights n ** (1 / temperature).

    A walk that reaches a word without successors falls back to the most frequent context word.
    """
    initial_contexts = prompts.select(
        "prompt_id",
        F.try_element_at(split_raw_words("text"), F.lit(-1)).alias("context"),
    ).distinct()
    counts = materialize(counts.withColumn("weight", F.pow("n", 1 / temperature)))
    if counts.isEmpty():
        return initial_contexts.filter("false").selectExpr(
            "prompt_id", "'' AS generated", "0 AS fallbacks"
        )
    model = _BigramModel(counts)
    hot_transitions = share(
        prompts.sparkSession,
        _HotTransitions(model.hottest_moves(broadcast_bytes).toArrow()),
    )

    def advance_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (hot_transitions.value.stride(walks, length) for walks in batches)

    slots = model.slotted_moves().persist()
    checkpoints = []
    walks = model.with_place(initial_contexts).selectExpr(
        "prompt_id",
        "0 AS step",
        "place",
        "fell_back",
        "0 AS fallbacks",
        "string(NULL) AS leg",
    )
    try:
        while True:
            checkpoints.append(
                materialize(
                    map_batches(
                        repartition_for_compute(walks, "prompt_id"),
                        advance_walks,
                        WALKS_SCHEMA,
                    )
                )
            )
            pending_walks = checkpoints[-1].filter(F.col("step") < length)
            if pending_walks.isEmpty():
                break
            walks = _take_step(pending_walks, slots)
    finally:
        slots.unpersist()
    return (
        reduce(DataFrame.union, checkpoints)
        .groupBy("prompt_id")
        .agg(
            F.array_join(collect_ordered("step", "leg"), " ").alias("generated"),
            F.sum("fallbacks").cast("int").alias("fallbacks"),
        )
    )


class _BigramModel:
    """Transition table: each row goes from ``origin`` to ``place``, emits ``next_word`` and has cumulative weight ``upper``."""

    def __init__(self, counts: DataFrame):
        cumulative_weights = materialize(
            with_running_totals(
                counts, ["next_word"], {"upper": F.col("weight")}, per="context"
            )
        )
        total_count = counts.agg(F.sum("n")).first()[0]
        num_slots_expr = f"ceil(greatest(count(*) / {SUCCESSORS_PER_SLOT}, sum(n) / {total_count} * {SHARED_SLOTS}))"
        self._contexts = materialize(
            cumulative_weights.groupBy("context").agg(
                F.max("upper").alias("total"),
                F.expr(num_slots_expr).alias("slots"),
                F.sum("n").alias("visits"),
            )
        )
        self._spare = self._contexts.orderBy(F.desc("visits"), "context").first()
        transitions = lookup_join(
            cumulative_weights, self._contexts, ["context"], weight="visits"
        ).selectExpr(
            "context AS origin",
            "next_word AS context",
            "next_word",
            "weight",
            "upper",
            "total AS origin_total",
            "slots / total AS scale",
        )
        self._moves = materialize(self.with_place(transitions))

    def with_place(self, rows: DataFrame) -> DataFrame:
        """Replace ``context`` with the walk state ``place``, setting ``fell_back`` where the fallback is used."""
        fields = ["context", "total", "slots"]
        fell_back = F.col("total").isNull()
        state = F.struct(
            *(
                F.when(fell_back, self._spare[name]).otherwise(F.col(name)).alias(name)
                for name in fields
            )
        )
        joined = lookup_join(rows, self._contexts.drop("visits"), ["context"])
        return joined.withColumns(
            {"place": state, "fell_back": fell_back.cast("int")}
        ).drop(*fields)

    def hottest_moves(self, max_bytes: int) -> DataFrame:
        """Return the top transitions by weight per byte within ``max_bytes``, with draw intervals ``low`` to ``high``."""
        transitions = self._moves.select(
            "origin",
            ((F.col("upper") - F.col("weight")) / F.col("origin_total") + MARGIN).alias(
                "low"
            ),
            (F.col("upper") / F.col("origin_total") - MARGIN).alias("high"),
            "next_word",
            "place",
            "weight",
        )
        row_bytes = estimate_row_bytes(transitions.drop("weight"))
        bin_id = F.floor(F.log2(F.col("weight") / row_bytes) * GRADES)
        bins = sorted(
            transitions.groupBy(bin_id.alias("grade"))
            .agg(F.sum(row_bytes).alias("size"))
            .collect(),
            reverse=True,
        )
        cumulative_bytes = accumulate(row.size for row in bins)
        selected_bins = [
            row.grade
            for row, total_bytes in zip(bins, cumulative_bytes)
            if total_bytes <= max_bytes
        ]
        return transitions.filter(
            bin_id >= selected_bins[-1] if selected_bins else F.lit(False)
        ).drop("weight")

    def slotted_moves(self) -> DataFrame:
        """Return the transitions partitioned by (origin, slot), the join key in ``_take_step``."""
        # Replicate each successor into every slot its cumulative weight interval overlaps, with a margin
        # for rounding. Within a slot, each interval then starts exactly where the previous one ends.
        slotted_transitions = self._moves.selectExpr(
            "*",
            "explode(sequence(floor((upper - weight) * scale - 1e-3), floor(upper * scale + 1e-3))) AS slot",
        )
        lower_bound_expr = "lag(upper, 1, -1D) OVER (PARTITION BY origin, slot ORDER BY upper) AS lower"
        return repartition_for_grouping(
            slotted_transitions, "origin", "slot"
        ).selectExpr(
            "origin",
            "slot",
            lower_bound_expr,
            "upper",
            "next_word",
            "place AS next_place",
            "fell_back AS falls_back",
        )


class _HotTransitions:
    """Broadcast transitions. Origin ``o`` has rows ``bounds[o]:bounds[o + 1]``; omitted transitions leave interval gaps."""

    def __init__(self, transitions: pa.Table):
        transitions = transitions.sort_by(
            [("origin", "ascending"), ("high", "ascending")]
        )
        origins, self._words, self._places = (
            transitions[name].combine_chunks()
            for name in ("origin", "next_word", "place")
        )
        self._origins = origins.unique()
        self._bounds = self._number(origins).searchsorted(
            np.arange(len(self._origins) + 1)
        )
        self._targets = self._number(self._places.field("context"))
        self._lows = transitions["low"].to_numpy()
        self._highs = transitions["high"].to_numpy()
        self._falls_back = np.array(
            pc.not_equal(self._words, self._places.field("context"))
        )

    def stride(self, walks: pa.RecordBatch, length: int) -> pa.RecordBatch:
        """Advance each walk until it is complete or samples a transition that was not broadcast."""
        columns = ("prompt_id", "step", "fell_back", "fallbacks")
        prompt_ids, steps, fell_back, fallbacks = (
            np.array(walks[name]) for name in columns
        )
        context_ids = self._number(walks["place"].field("context"))
        paths = np.full((len(walks), length), -1)
        active = np.arange(len(walks))
        last_transition = np.full(len(walks), -1)
        while len(
            active := active[(context_ids[active] >= 0) & (steps[active] < length)]
        ):
            starts = self._bounds[context_ids[active]]
            stops = self._bounds[context_ids[active] + 1]
            draws = _compute_step_draws(prompt_ids[active], steps[active])
            transitions = searchsorted_segments(self._highs, starts, stops, draws)
            is_hit = (self._lows[transitions] < draws) & (
                draws <= self._highs[transitions]
            )
            active = active[is_hit]
            transitions = transitions[is_hit]
            last_transition[active] = paths[active, steps[active]] = transitions
            fallbacks[active] += fell_back[active]
            context_ids[active], fell_back[active] = (
                self._targets[transitions],
                self._falls_back[transitions],
            )
            steps[active] += 1
        offsets = np.append(0, (paths >= 0).sum(axis=1).cumsum()).astype(np.int32)
        new_text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._words.take(paths[paths >= 0])), " "
        )
        extended_text = pc.binary_join_element_wise(
            walks["leg"], new_text, " ", null_handling="skip"
        )
        new_state = self._places.take(
            pa.array(last_transition, mask=last_transition < 0)
        )
        text = pc.if_else(last_transition < 0, walks["leg"], extended_text)
        state = pc.if_else(
            last_transition < 0, walks["place"].cast(new_state.type), new_state
        )
        return pa.record_batch(
            [prompt_ids, steps, state, fell_back, fallbacks, text],
            names=walks.schema.names,
        )

    def _number(self, contexts: pa.Array) -> np.ndarray:
        return np.array(pc.index_in(contexts, self._origins).fill_null(-1))


def _compute_step_draws(prompt_ids: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Compute the same values as ``uniform_draw`` for walks that may be at different steps."""
    keys = (b"%d:%d" % key for key in zip(prompt_ids.tolist(), steps.tolist()))
    return (
        np.frombuffer(b"".join(hashlib.md5(key).digest()[:4] for key in keys), ">u4")
        / 2**32
    )


def _take_step(walks: DataFrame, slots: DataFrame) -> DataFrame:
    """Advance each walk one step by joining with the transition table, starting a new text segment (``leg``)."""
    return (
        walks.withColumn("draw", uniform_draw("prompt_id", F.col("step")))
        .selectExpr(
            "*",
            "place.context AS origin",
            "floor(draw * place.slots) AS slot",
            "draw * place.total AS target",
        )
        .join(slots.hint("merge"), ["origin", "slot"])
        .filter("lower < target AND target <= upper")
        .selectExpr(
            "prompt_id",
            "step + 1 AS step",
            "next_place AS place",
            "falls_back AS fell_back",
            "fell_back AS fallbacks",
            "next_word AS leg",
        )
    )
