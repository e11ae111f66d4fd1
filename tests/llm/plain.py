"""Synthetic data helpers and naive text-processing reference implementations that share no code with the library."""

import hashlib
import random
import re
import zlib

from wordloom.sources.tables import from_records

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def create_df(spark, schema, rows):
    """Create a three-partition DataFrame from tuples."""
    columns = re.findall(r"(?:^|, )(\w+) ", schema)
    return from_records(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    ).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))


def random_words(seed, count, vocabulary=5000):
    """Generate ``count`` synthetic words from the given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def covered_positions(spans):
    return {pos for span in spans for pos in range(span.start, span.end)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
