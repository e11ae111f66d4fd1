"""Allow or block pages by URL, evaluating all rules in a single pass over each URL."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import share
from wordloom.llm import globs
from wordloom.llm.frames import lower_ascii, apply_text_udf, with_struct_fields

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# The automaton uses 64 bytes per pattern byte, so this caps the broadcast at 64 MiB.
MAX_PATTERN_BYTES = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose concatenated host and path match a glob. ``site`` identifies a site rule."""

    verdict: str
    pattern: str
    site: str | None = None

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


# Block hosts containing spam keywords and paths with no prose content.
BLOCKLIST_RULES = tuple(
    UrlRule(BLOCK, pattern)
    for pattern in (
        *(
            f"*{word}*{path}"
            for word in ("casino", "porn", "viagra", "-pills", "spam-")
            for path in ("", "/**")
        ),
        *(
            f"*/**.{extension}"
            for extension in ("apk", "dmg", "exe", "iso", "msi", "torrent")
        ),
        *(f"**/{folder}/**" for folder in ("cgi-bin", "wp-admin", "checkout")),
        "**/wp-login.php",
    )
)


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Convert ``(verdict, host, path prefix)`` tuples into rules for each host and all its subdomains.

    Rules are sorted by precedence: longest site first, with block rules winning ties.
    """
    rules = [
        UrlRule(
            verdict,
            f"{subdomain_glob}{globs.escape(host.encode().lower().decode())}{path_glob}",
            host + path,
        )
        for verdict, host, path in sites
        for subdomain_glob in ("", "*.")
        for path_glob in ([f"{globs.escape(path)}**"] if path else ["", "/**"])
    ]
    return sorted(rules, key=lambda rule: (-len(rule.site), rule.verdict != BLOCK))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each ``url`` by the first matching rule. Requires no shuffle.

    Adds ``host`` (after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased), ``path``
    (from there up to ``?`` or ``#``), and the matching rule's site as ``rule``, its ``verdict`` and its
    ``pattern``. If no rule matches, the verdict is ``default`` and ``rule`` and ``pattern`` are null.

    A URL that is null, empty or missing ``://`` has an empty host and path. Long URLs are never truncated.
    Rows are classified independently, including duplicates. Empty input gives empty output. Other
    columns pass through, nulls included, unless a result column has the same name.
    """
    if sum(len(rule.pattern.encode()) + 1 for rule in rules) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the patterns exceed {MAX_PATTERN_BYTES} bytes; join long lists of plain hosts as a table"
        )
    outcomes = [
        *((rule.site, rule.verdict, rule.pattern) for rule in rules),
        (None, default, None),
    ]
    columns = [pa.array(column, pa.string()) for column in zip(*outcomes)]
    broadcast_rules = share(
        pages.sparkSession,
        (globs.GlobAutomaton([rule.pattern for rule in rules]), columns),
    )

    def match_rules(urls: list[bytes]) -> list[pa.Array]:
        automaton, rule_columns = broadcast_rules.value
        rule_indices = automaton.first_match(urls)
        return [column.take(rule_indices % len(column)) for column in rule_columns]

    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    schema = "rule string, verdict string, pattern string"
    return with_struct_fields(
        pages,
        apply_text_udf(
            pages.sparkSession, match_rules, schema, text=F.concat("host", "path")
        ),
    )
