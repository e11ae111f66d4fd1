"""Small edge-case tables for tests. All texts, paths, log lines and corrupt records are synthetic."""

import datetime
import random
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wordloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<bigint>": pa.list_(pa.int64()),
}
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
# FULLWIDTH_LETTER sorts before ASTRAL_LETTER in UTF-8, but after it in UTF-16.
FULLWIDTH_LETTER = "\N{FULLWIDTH LATIN SMALL LETTER A}"
ASTRAL_LETTER = "\N{MATHEMATICAL BOLD SMALL A}"
WORDS = [
    "the",
    "a",
    "b",
    "c",
    "cat",
    "Cat",
    "sat",
    "on",
    "mat.",
    FULLWIDTH_LETTER,
    ASTRAL_LETTER,
    'q"\\',
    "it's",
    "x",
    "y",
]
START_TIME = datetime.datetime(2025, 3, 2, 23, 0, tzinfo=datetime.UTC)


def at(**offset):
    return START_TIME + datetime.timedelta(**offset)


def arrow_table(name, rows):
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(data_dir: Path, rows_by_table: dict) -> str:
    """Write all input tables as Parquet. Model tables default to `small_model()`; all others default to empty."""
    rows_by_table = {**small_model(), **rows_by_table}
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def small_model(window=1):
    rng = np.random.default_rng(1)
    layer_shapes = [(12, 32 * window), (10, 12), (len(WORDS), 10)]
    return {
        "saved_vocab": [
            (word, token_id, rng.normal(size=32).tolist())
            for token_id, word in enumerate(WORDS)
        ][::-1],
        "saved_model": [
            (
                layer,
                unit,
                rng.normal(scale=0.2),
                rng.normal(scale=1.5 / n_inputs**0.5, size=n_inputs).tolist(),
            )
            for layer, (n_units, n_inputs) in enumerate(layer_shapes)
            for unit in range(n_units)
        ][::-1],
    }


def edge_case_rows():
    return {
        "corpus_lines": corpus_lines(),
        "documents": [(doc_id, text) for doc_id, text in enumerate(TEXTS + TEXTS[-2:])],
        "benchmark": [
            (item_id, text)
            for item_id, text in enumerate([*TEXTS, "never seen words a b"])
        ],
        "text_files": text_files(),
        "prompts": [
            (i - 2, text, at(hours=i) if i else None) for i, text in enumerate(TEXTS)
        ]
        * 2,
        "training_runs": TRAINING_RUNS,
        "batch_log": BATCH_LOG + BATCH_LOG[:3],
        "shard_weights": SHARD_WEIGHTS + SHARD_WEIGHTS[:2],
        "gradient_log": GRADIENT_LOG + GRADIENT_LOG[:2],
        "prediction_log": PREDICTION_LOG + PREDICTION_LOG[:2],
        "sampled_tokens": SAMPLED_TOKENS + SAMPLED_TOKENS[:2],
        "metrics_files": METRICS_FILES,
    }


LINES = [
    None,
    "",
    " \t\x0b\x00",
    "one",
    "  the  cat\tsat\x0bon\x0cthe mat. \x1f",
    f"a{NO_BREAK_SPACE}b {NO_BREAK_SPACE}",
    f"a \x01 b {LINE_SEPARATOR}",
    f"tie {FULLWIDTH_LETTER} tie {ASTRAL_LETTER}",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}",
    "a b c x",
    "a b c x y",
    "a\r\nb",
    "long" * 2000,
    " ".join(["the", "cat"] * 300),
]
TEXTS = [
    None,
    "",
    " \t\n",
    "\n",
    "cat",
    " the cat ",
    "a b\r\nc x\ry the\n\n sat on \r\n",
    "the cat\n\n",
    f"the mat.{LINE_SEPARATOR}",
    "cat unheard-of",
    "a \x01",
    " ".join(["a", "b", "cat"] * 400),
]


def corpus_lines():
    rng = random.Random(3)
    sources = ["news", "News", None]
    rows = [
        (
            doc_id,
            line_no * stride,
            line,
            sources[line_no % 3],
            at(hours=line_no),
            at(hours=line_no, minutes=59),
        )
        for doc_id, stride in [(-5, 1), (2, 10**12), (2**62, 3)]
        for line_no, line in enumerate(LINES)
    ]
    rows += [
        (7, 0, " ", "only blanks", None, at()),
        (8, 0, "single", "no pairs", at(), at(days=30)),
        (9, 0, "a b", "news", None, at()),
        (9, 1, "a c", "news", at(), at(hours=24)),
        (9, 2, "a x", "news", at(), at(hours=24, microseconds=1)),
    ]
    for line_no in range(150):
        choices = [*WORDS, f"rare{line_no}", "unheard-of"]
        line = " ".join(
            rng.choices(choices, range(len(choices), 0, -1), k=rng.randint(1, 12))
        )
        rows.append(
            (
                4,
                line_no,
                line,
                "dump",
                at(hours=line_no),
                at(hours=line_no + rng.choice([0, 0, 60])),
            )
        )
    rows += rows[::7] + [rows[4]] * 80
    rng.shuffle(rows)
    return rows


def text_files():
    contents = [
        *TEXTS,
        BOM,
        f"{BOM}a\n{BOM}b",
        f"{BOM}{BOM}twice",
        "x\r\r\ny\x00\n\x0c",
        "line\r\n" * 500,
    ]
    dir_name = "caf\N{LATIN SMALL LETTER E WITH ACUTE} menus"
    return [
        (i - 1, f"{dir_name}/{i}", text, at()) for i, text in enumerate(contents)
    ] + [
        (100, "late but older", "newer\nupload", at(hours=2)),
        (101, "emptied", "gone\nsoon", at()),
        (102, "failed", "stays", at()),
        (103, "tied", "one\ntwo\nthree", at()),
        (104, "Tied", "other path", at()),
        (200, "emptied", "", at(hours=2)),
        (201, "failed", None, at(hours=1)),
        (202, "tied", "\nshorter", at()),
        (300, "late but older", "older", at(hours=1)),
        (301, "emptied", "older than the empty one", at(hours=1)),
    ]


TRAINING_RUNS = [
    (1, "local", at(microseconds=999_999), 3, 0.005, 0.9, 1, 16, 100),
    (2, "cloud", at(), None, None, None, None, None, None),
    (3, None, at(hours=1), 0, 0.0000125, 1.0, 1, 16, 0),
    (4, "other", at(hours=2), -1, 0.1, 0.0, 0, 16, 5),
    (5, "test", at(hours=3), 10, 0.1, 0.5, 2, 16, 5),
]
BATCH_LOG = [
    (1, 0, 0, 0, 0, 16, 1, 9.0, 100, at(seconds=1)),
    (1, 0, 0, 0, 1, 16, 2, 8.0, 100, at(seconds=2)),
    (1, 0, 0, 2, 0, 16, 1, 2.00005, 50, at(seconds=5, microseconds=999)),
    (1, 0, 1, 0, 0, 16, 0, nan, 25, at(seconds=3, microseconds=1)),
    (1, 0, 1, 0, 1, 0, 0, None, 25, at(seconds=2)),
    (1, 2, 0, 0, 0, 3, 3, 0.5, 10, at(seconds=9)),
    (1, 3, 0, 0, 0, 3, 3, 0.5, 10, at(seconds=10)),
    (1, 3, 0, 0, 5, 3, 3, inf, 10, at(seconds=8)),
    (2, 0, 0, 0, 0, 0, 0, -inf, 0, at()),
    (2, 1, 0, 0, 0, 0, 0, 1.5, 0, at()),
    (3, 0, 4, 1, 0, 8, 1, 0.5, 7, at()),
    (4, 1, 0, 0, 0, 8, 1, None, 7, at()),
    (99, 0, 0, 0, 0, 2**31 - 1, 2**31 - 1, 3.0, 2**31 - 1, at()),
    (99, 0, 0, 0, 1, 2**31 - 1, 0, 1.0, 2**31 - 1, at()),
    (1, 0, 0, 1, 7, 16, 16, 0.1, 100, at(days=3)),
]
SHARD_WEIGHTS = [
    (1, 0, 0, 0, 10, [1.0, 2.0]),
    (1, 0, 0, 1, 10, [0.1] * 70),
    (1, 1, 0, 0, None, [1.0]),
    (1, 1, 0, 1, 5, [1.0]),
    (1, 0, 1, 0, 30, [3.0, -0.0]),
    (1, 0, 1, 1, 0, [0.3] * 70),
    (1, 2, 0, 0, 0, [3e38, 1.0]),
    (1, 2, 1, 0, -4, [3e38, 2.0]),
    (2, 0, 0, 0, 1, None),
    (2, 0, 1, 0, 1, []),
    (2, 1, 0, 0, 9, [1.0, None]),
    (2, 1, 1, 0, None, [1.0, 2.0]),
    (3, 4, 0, 0, 1, [7.0]),
    (98, 0, 0, 0, 1, [inf]),
    (1, 1, 1, 0, 5, [5.0, 6.0]),
    (1, 1, 1, 1, 5, [1.0, nan]),
]
GRADIENT_LOG = [
    (1, 0, 0, 0, 0, [1.0, -3.0, nan]),
    (1, 0, 0, 0, 1, [0.0, None, inf, 3e38]),
    (1, 0, 0, 5, 0, [9.0]),
    (1, 0, 0, 10, 0, None),
    (1, 0, 0, 10, 1, []),
    (2, 0, 0, 20, 0, [-inf]),
]
PREDICTION_LOG = [
    (1, 1, 0, 1, [0.2, 0.4, 0.4], 0.5),
    (2, 1, 0, None, [0.25] * 4, 0.0),
    (3, 1, 0, 2**40, [0.0, 1.0], 0.999999),
    (4, 1, 0, -1, [0.0, 0.0], 0.7),
    (5, 1, 0, 0, [0.5, nan], 0.1),
    (6, 1, 1, 0, [0.5, None], 0.1),
    (7, 1, 1, 0, [], 0.1),
    (8, 1, 1, 0, None, 0.1),
    (9, 1, 1, 0, [1.5, -0.5], 0.1),
    (10, 2, 0, 1, [0.0, 1.0], None),
    (11, 3, 0, 0, [0.9, 0.1], nan),
    (12, 4, 0, 1, [0.9, 1e-30], 2.0),
    (13, 5, 0, 0, [0.8, 0.2], 0.95),
    (14, 5, 1, 0, [0.8, 0.2], 0.3),
    (15, 5, 1, 1, [0.8, 0.2], 0.8),
]
SAMPLED_TOKENS = [
    (1, 1, 3, [0, 4, 6]),
    (2, 1, 4, [-1, 4, None, 2**40, 11, 3000]),
    (3, 1, None, [-7, -7]),
    (4, 1, 777, [99]),
    (-5, 2, -2, []),
    (6, 3, 3, None),
    (7, 1, 3, [1, 2] * 50),
]
MEMORY_LOG_ENTRY = "w.invalid:1: Max Memory = 9, Remaining Memory = 8"
METRICS_FILES = [
    ("archive/a/OUT-1700000000/training_metrics.csv", None),
    ("archive/b/OUT-1700000000/training_metrics.csv", ""),
    (
        "archive/c/OUT-9999999999/training_metrics.csv",
        f"Epoch,\tLoss\r\n0, 0.005000, NaN, 1.50, 3, 48, 900, 2, 10, {MEMORY_LOG_ENTRY}\r\n{MEMORY_LOG_ENTRY}\r\n \t\r\n\tEpoch \r"
        f"0,\t0.005000 , 7.1, 1.50, 003, 48, 900, 2, {'9' * 18}, {MEMORY_LOG_ENTRY}\n1, 0.005000, 7.1",
    ),
    (
        "archive/OUT-x/OUT-17/training_metrics.csv",
        f"1,0.1,7.5,3.7,1,2,3,{MEMORY_LOG_ENTRY}\n1,0,1,7,5,3.7,1,2,3,{MEMORY_LOG_ENTRY}\n1,0.1,7.5,3.7,1,2,3,4,{MEMORY_LOG_ENTRY}\n,\nEpochs",
    ),
    (
        "archive/d/OUT-12345678901/training_metrics.csv",
        f"{'9' * 19},0.1,7.5,3.7,1,2,3,{MEMORY_LOG_ENTRY}\n1,0.1,-7.5,3.7,1,2,3,{MEMORY_LOG_ENTRY}\n1,1,7.5,3.7,1,2,3,{MEMORY_LOG_ENTRY}\n"
        f"1,0.1,7.5,3.7,1,2,3\n1,0.1,7.5,3.7,1,2,3,{LINE_SEPARATOR}Max Memory\n{BOM}Epoch,Loss",
    ),
]
