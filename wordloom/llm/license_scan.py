"""Detection of license and rights notices in documents, using only Spark built-in functions and no shuffle.

A keyword prefilter eliminates most texts. In the rest, each word is prefixed with its index, as in
``#7:mit#8:license``, so that the position of a match can be parsed from the matched text.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import let, nested_literal, lower_ascii, with_struct_fields
from wordloom.llm.license_rules import Signature, load_standard_signatures

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES_SCHEMA = "array<struct<label: string, keyword: string, regex: string, priority: int, base: boolean, rule: int>>"
MAX_PRIORITY = 100


def scan_licenses(
    docs_df: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Match the rules against the ASCII-lowercased words of ``text`` and resolve overlaps.

    A detection is suppressed by an overlapping one of higher priority, or by one of equal priority that
    contains it; for identical spans, the earlier rule takes precedence. Adds:

    - ``n_words``, and ``detections``: unsuppressed matches, each with a half-open word span ``[start, end)``;
    - ``n_base``, ``first_word``, ``last_word``: the count and min and max start of all base rule matches;
    - ``base_labels``, and ``labels``, which also includes the detections' labels: distinct, sorted, comma-separated;
    - ``score``: the highest priority found, scaled to [0, 1].

    Null and empty texts have no words, no labels and null starts. Texts are never truncated. Each row is
    scanned independently, including duplicates, and empty input yields empty output. Other columns pass
    through, nulls included, unless a result column of the same name overwrites them.
    """
    signatures = load_standard_signatures() if signatures is None else signatures
    rule_records = [
        {**asdict(rule), "regex": _indexed_words_pattern(rule.pattern), "rule": index}
        for index, rule in enumerate(signatures)
    ]
    rules = nested_literal(rule_records, RULES_SCHEMA)
    keywords = nested_literal(
        sorted({rule.keyword for rule in signatures}), "array<string>"
    )

    def scan(words: Column) -> Column:
        def detect(matched_keywords: Column) -> Column:
            candidate_rules = F.filter(
                rules, lambda rule: F.array_contains(matched_keywords, rule["keyword"])
            )
            return F.when(
                F.size(matched_keywords) > 0, _find_detections(words, candidate_rules)
            ).otherwise(F.array())

        detections = let(F.array_intersect(words, keywords), detect)
        return let(
            detections,
            lambda detections: let(
                _suppress_overlaps(detections),
                lambda retained: _summarize_detections(words, detections, retained),
            ),
        )

    words = F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return with_struct_fields(docs_df, let(words, scan))


def _indexed_words_pattern(pattern: str) -> str:
    pattern = (
        re.sub(r"\((?!\?)", "(?:", pattern).replace(" ", r"#\d+:").replace("_", "[^#]+")
    )
    return rf"#\d+:(?:{pattern})(?![^#])"


def _find_detections(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by start position."""

    def match_rule(indexed_text: Column, rule: Column) -> Column:
        def to_detection(match: Column) -> Column:
            start = F.substr(F.substring_index(match, ":", 1), F.lit(2)).cast("int")
            end = start + F.regexp_count(match, F.lit("#"))
            rule_fields = (
                rule[name].alias(name) for name in ("label", "priority", "rule", "base")
            )
            return F.struct(start.alias("start"), end.alias("end"), *rule_fields)

        return F.transform(
            F.regexp_extract_all(indexed_text, rule["regex"], 0), to_detection
        )

    indexed_words = F.transform(
        words,
        lambda word, index: F.concat(
            F.lit("#"), index.cast("string"), F.lit(":"), word
        ),
    )
    matches_by_rule = let(
        F.array_join(indexed_words, ""),
        lambda text: F.transform(rules, lambda rule: match_rule(text, rule)),
    )
    return F.sort_array(F.flatten(matches_by_rule))


def _suppress_overlaps(detections: Column) -> Column:
    """Drop suppressed detections, comparing each only with its neighbours so runtime is linear in their number."""

    def suppresses(other: Column, current: Column) -> Column:
        overlaps = (other["start"] < current["end"]) & (current["start"] < other["end"])
        contains = (other["start"] <= current["start"]) & (
            current["end"] <= other["end"]
        )
        wins_tie = (
            other["end"] - other["start"] > current["end"] - current["start"]
        ) | (other["rule"] < current["rule"])
        priority_diff = other["priority"] - current["priority"]
        return (overlaps & (priority_diff > 0)) | (
            contains & (priority_diff == 0) & wins_tie
        )

    def drop_suppressed(radius: Column) -> Column:
        def is_retained(current: Column, index: Column) -> Column:
            neighbours = F.sequence(
                F.greatest(index - radius, F.lit(0)),
                F.least(index + radius, F.size(detections) - 1),
            )
            return ~F.exists(
                neighbours,
                lambda other_index: suppresses(detections[other_index], current),
            )

        return F.filter(detections, is_retained)

    # Overlapping detections start fewer than max_length words apart, and each rule starts at most one match per word.
    max_length = F.array_max(
        F.transform(detections, lambda detection: detection["end"] - detection["start"])
    )
    return let(
        max_length * F.size(F.array_distinct(detections["rule"])), drop_suppressed
    )


def _summarize_detections(
    words: Column, detections: Column, retained: Column
) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(detections, lambda detection: detection["base"])
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], retained["label"])).alias(
            "labels"
        ),
        (F.coalesce(F.array_max(retained["priority"]), F.lit(0)) / MAX_PRIORITY).alias(
            "score"
        ),
        retained.alias("detections"),
    )
