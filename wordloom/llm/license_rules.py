"""Ordered signature rules for the license scan. See ``license_signatures.txt`` for the rules and their format."""

import re
from dataclasses import dataclass
from importlib import resources

BASE_PRIORITY = 50


@dataclass(frozen=True)
class Signature:
    """A regular expression over normalized words, with a keyword that every match must contain.

    Matches of a ``base`` rule are always counted and labelled, even when a higher-priority rule overlaps them.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False

    def __post_init__(self):
        required_text = self.pattern
        while (
            stripped := re.sub(r"\([^()]*\)(\?|\{[\d,]+\})?", " ", required_text)
        ) != required_text:
            required_text = stripped
        if "|" in required_text or self.keyword not in required_text.split():
            raise ValueError(
                f"{self.pattern!r} can match without its keyword {self.keyword!r}"
            )


BASE_SIGNATURES = (
    Signature("cc-by", "cc", "cc by", BASE_PRIORITY, base=True),
    Signature("gpl", "license", "general public license", BASE_PRIORITY, base=True),
    Signature("reserved", "reserved", "all rights reserved", BASE_PRIORITY, base=True),
)


def parse_signatures(rules_text: str) -> list[Signature]:
    """Parse rules in the ``license_signatures.txt`` format."""
    rules, priority = [], BASE_PRIORITY
    for line in rules_text.splitlines():
        if header := re.match(r"\[(\d+)\]", line):
            priority = int(header[1])
        elif line.strip() and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            rules.append(
                Signature(
                    label,
                    keyword,
                    re.sub(r"<(\d+)\.(\d+)>", _version_pattern, pattern),
                    priority,
                )
            )
    return rules


def load_standard_signatures() -> list[Signature]:
    """Return the base rules followed by those in ``license_signatures.txt``."""
    rules_text = (
        resources.files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
    )
    return [*BASE_SIGNATURES, *parse_signatures(rules_text)]


def _version_pattern(version: re.Match) -> str:
    major, minor = version.groups()
    return f"(version |ver |v |v)?{major}" + ("( 0)?" if minor == "0" else f" {minor}")
