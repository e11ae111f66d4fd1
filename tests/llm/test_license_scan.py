"""Test the license scan against brute-force rule matching and pairwise overlap resolution. Notices are synthetic."""

import random
import re

import pytest

from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm import plain
from wordloom.llm import jobs
from wordloom.llm.license_rules import Signature, load_standard_signatures
from wordloom.llm.license_scan import scan_licenses

SUMMARY_COLUMNS = [
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
]
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "GNU Affero General Public License v3": "agpl-3.0,gpl",
    "GNU General Public License as published by the Free Software Foundation; either version 2": "gpl,gpl-2.0",
    "https://creativecommons.org/licenses/by-nd/3.0/": "cc-by-nd",
    "Copyright (c) 2001 Nobody. ALL RIGHTS\nRESERVED": "copyright,reserved",
    "Tous droits réservés.": "reserved",
    "No part of this little book may be reproduced.": "no-copying",
    "Tee mit Milch, acc by the general public, all rights reservedé": "",
}


def reference_scan(text, rules):
    words = plain.split_alphanumeric(text)
    normalized = "".join(f" {word}" for word in words)
    detections = []
    for index, rule in enumerate(rules):
        for match in re.finditer(
            f" (?:{rule.pattern.replace('_', '[^ ]+')})(?![^ ])", normalized
        ):
            detections.append(
                (
                    set(
                        range(
                            normalized.count(" ", 0, match.start()),
                            normalized.count(" ", 0, match.end()),
                        )
                    ),
                    index,
                    rule,
                )
            )

    def is_suppressed(span, index, rule):
        return any(
            (other_rule.priority > rule.priority and other_span & span)
            or (
                other_rule.priority == rule.priority
                and (other_span > span or (other_span == span and other_index < index))
            )
            for other_span, other_index, other_rule in detections
        )

    retained_rules = [
        detection[2] for detection in detections if not is_suppressed(*detection)
    ]
    starts = [min(span) for span, _, rule in detections if rule.base]
    base_labels = {rule.label for *_, rule in detections if rule.base}
    labels = (
        ",".join(sorted(group))
        for group in (
            base_labels,
            base_labels | {rule.label for rule in retained_rules},
        )
    )
    score = max((rule.priority for rule in retained_rules), default=0) / 100
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def generate_matching_text(rule, rng):
    """Generate random text that matches the rule's pattern."""

    def expand_group(match):
        min_repeats, max_repeats = {"?": (0, 1), None: (1, 1)}.get(match[2]) or map(
            int, match[2][1:-1].split(",")
        )
        return "".join(
            rng.choices(match[1].split("|"), k=rng.randint(min_repeats, max_repeats))
        )

    text = re.sub(r"\[(\w)[^]]*]", r"\1", rule.pattern)
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\?|\{\d+,\d+})?", expand_group, text)
    return text.replace("?", "").replace("_", "word")


def test_detects_known_notices(spark):
    actual = scan_licenses(
        plain.create_df(spark, plain.DOCUMENTS_SCHEMA, enumerate(NOTICES))
    ).collect()
    assert {row.text: row.labels for row in actual} == NOTICES
    (detection,) = min(actual).detections
    assert detection[:3] == (2, 6, "cc-by-nc-sa")


def test_all_rules_match_reference_on_single_mixed_and_edge_case_texts(spark):
    rules = load_standard_signatures()
    rng = random.Random(0)
    examples = [generate_matching_text(rule, rng) for rule in rules]
    mixed = [
        "; ".join(rng.choices(examples + list(NOTICES), k=5)).title()
        for _ in range(150)
    ]
    edge_cases = [None, "", "#1:cc#2:by", "cc by " * 200, "filler " * 100_000 + "cc_by"]
    rows = [
        *enumerate(examples + mixed + edge_cases),
        (None, "CC BY"),
        (0, examples[0]),
    ]
    expected = [(doc_id, *reference_scan(text, rules)) for doc_id, text in rows]
    assert len(rules) > 200 and all(
        row[-1] >= rule.priority / 100 for row, rule in zip(expected, rules)
    )
    input_df = plain.with_conflicting_columns(
        plain.create_df(spark, plain.DOCUMENTS_SCHEMA, rows),
        "labels",
        "score",
        "words",
        "x",
    )
    assert_same_rows(scan_licenses(input_df).select(*SUMMARY_COLUMNS), expected)


@pytest.mark.parametrize(
    "pattern",
    ["other words", "(key|other) words", "key words|other", "some( key)? words"],
)
def test_rejects_pattern_that_can_match_without_keyword(pattern):
    with pytest.raises(ValueError, match="keyword"):
        Signature("label", "key", pattern, 50)


def test_empty_input(spark):
    assert (
        scan_licenses(plain.create_df(spark, plain.DOCUMENTS_SCHEMA, [])).collect()
        == []
    )


def test_report_matches_reference_without_python_udfs(spark, tiny_dir, capsys):
    report = jobs.license_scan(spark, tiny_dir)
    rules = load_standard_signatures()
    assert_same_rows(
        report,
        [
            (row["doc_id"], *reference_scan(row["text"], rules))
            for row in by_hand.rows(tiny_dir, "documents")
        ],
    )
    report.explain()
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
