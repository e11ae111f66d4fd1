"""Test the glob automaton against regexes and the URL rules against a Python reference. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm import plain
from wordloom.llm import jobs
from wordloom.llm.globs import GlobAutomaton, escape
from wordloom.llm.url_filter import (
    BLOCKLIST_RULES,
    UrlRule,
    classify_urls,
    build_site_rules,
)

PAGES_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://ORG/",
    "http://Sub.EXAMPLE.org/es/x?next=http://a.com/de/",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org?x=/es/",
    "http://a.net/b.example.org/es/",
    "http://a.net#.org/",
    "http://ÉCOLE.example.com/fr/é\nmore",
    "http://x.example.org/en/1",
    "http://x.example.org/en/21",
    "a://b://c.com/de/",
    "http://a.com/de/" + "long/" * 3000,
]


def reference_verdict(url):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path, host = (
        re.split("[?#]", after_scheme[len(host) :])[0],
        host.encode().lower().decode(),
    )
    matching_rules = [
        (site + prefix, verdict)
        for verdict, site, prefix in jobs.SITE_RULES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def matches_glob(pattern, text):
    wildcard_regexes = {"*": "[^/]*", "?": "[^/]"}
    regex_parts = (
        (
            ".*"
            if token.startswith("**")
            else wildcard_regexes.get(token, re.escape(token))
        )
        for token in re.findall(r"\*+|.", pattern)
    )
    return re.fullmatch("".join(regex_parts), text, re.DOTALL)


@settings(deadline=None)
@given(
    st.lists(st.text("ab/é*?", max_size=7), max_size=60),
    st.lists(st.text("ab/é😀", max_size=6), max_size=20),
)
def test_returns_first_matching_pattern(patterns, texts):
    actual = GlobAutomaton(patterns).first_match([text.encode() for text in texts])
    assert actual.tolist() == [
        next((i for i, glob in enumerate(patterns) if matches_glob(glob, text)), -1)
        for text in texts
    ]


def test_matches_patterns_spanning_multiple_machine_words():
    hosts = [f"{'sub.' * (i % 40)}host{i}.invalid" for i in range(600)]
    automaton = GlobAutomaton([f"*{host}/**" for host in hosts] + [escape("a*?\\b")])
    texts = [f"www.{host}/a/b" for host in hosts] + ["a*?\\b", "axy\\b"]
    assert automaton.first_match([text.encode() for text in texts]).tolist() == [
        *range(601),
        -1,
    ]


def test_classifies_edge_case_and_duplicate_urls(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[5]),
        (5, EDGE_CASE_URLS[5]),
    ]
    pages_df = plain.with_conflicting_columns(
        plain.create_df(spark, PAGES_SCHEMA, rows), "host", "Verdict", "text"
    )
    classified_df = classify_urls(
        pages_df, build_site_rules(jobs.SITE_RULES), default="block"
    )
    expected = [
        (
            page_id,
            *(reference := reference_verdict(url))[:3],
            reference[3] or "block",
            "mine",
        )
        for page_id, url in rows
    ]
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict", "text"),
        expected,
    )


def test_block_wins_ties_and_blocklist_has_lowest_precedence(spark):
    sites = [
        ("allow", "a.invalid", "/x"),
        ("block", "A.invalid", "/x"),
        ("allow", "casino.invalid", ""),
    ]
    urls = [
        "h://a.invalid/x",
        "h://casino.invalid",
        "h://my-casino.invalid",
        "h://b.invalid/casino",
        "h://b.invalid/a.exe",
    ]
    classified_df = classify_urls(
        plain.create_df(spark, PAGES_SCHEMA, enumerate(urls)),
        [*build_site_rules(sites), *BLOCKLIST_RULES],
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"),
        enumerate(["block", "allow", "block", "allow", "block"]),
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "*")


def test_handles_empty_input_and_empty_rules(spark):
    assert (
        classify_urls(
            plain.create_df(spark, PAGES_SCHEMA, []), BLOCKLIST_RULES
        ).collect()
        == []
    )
    assert (
        classify_urls(plain.create_df(spark, PAGES_SCHEMA, [(1, "h://a/b")]), [])
        .first()
        .verdict
        == "allow"
    )


def test_report_matches_reference(spark, sample_dir):
    report_df = jobs.url_filter(spark, sample_dir).selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(
        report_df,
        [
            (page["page_id"], *reference_verdict(page["url"]))
            for page in by_hand.rows(sample_dir, "pages")
        ],
    )
