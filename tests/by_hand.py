"""Naive reference implementations that share no code with the library."""

import hashlib
import math
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

WHITESPACE_RE = re.compile("[ \t-\r]+")


def rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def md5_hash32(first, second):
    return int(hashlib.md5(f"{first}:{second}".encode()).hexdigest()[:8], 16)


@cache
def read_corpus_lines(data_dir):
    """Return the distinct non-blank ``corpus_lines`` rows in document and line order, with ``words`` and ``held_out``."""
    rows_by_key = {
        (row["doc_id"], row["line_no"]): row for row in rows(data_dir, "corpus_lines")
    }
    return [
        {
            **row,
            "words": WHITESPACE_RE.split(line),
            "held_out": md5_hash32(*key) % 100 >= 80,
        }
        for key, row in sorted(rows_by_key.items())
        if (line := (row["line"] or "").strip(bytes(range(33)).decode()))
    ]


def read_split(data_dir, held_out):
    return [
        line for line in read_corpus_lines(data_dir) if line["held_out"] == held_out
    ]


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def words(lines):
    return [word for line in lines for word in line["words"]]


def pairs(lines):
    return [bigram for line in lines for bigram in pairwise(line["words"])]


def build_top_vocabulary(data_dir, size=3000):
    counts = Counter(words(read_corpus_lines(data_dir)))
    top_words = {word for word, _ in counts.most_common(size)}
    return {
        word: token
        for token, word in enumerate(word for word in counts if word in top_words)
    }


def frequency_baseline_loss(training_labels, held_out_labels, n_classes):
    """Return the held-out loss of a baseline that predicts add-one smoothed training label frequencies."""
    counts = Counter(training_labels)
    return mean(
        -math.log((counts[label] + 1) / (len(training_labels) + n_classes))
        for label in held_out_labels
    )


def mean(values):
    values = list(values)
    return math.fsum(values) / len(values) if values else None


def prompts(data_dir):
    """Return the prompts deduplicated by id, each with its non-empty ``words``."""
    by_id = {row["prompt_id"]: row for row in rows(data_dir, "prompts")}
    return [
        {
            **row,
            "words": [word for word in WHITESPACE_RE.split(row["text"] or "") if word],
        }
        for row in by_id.values()
    ]


def read_raw_prompts(data_dir):
    """Yield ``prompts`` with single-line text in ``one_line``. Leading whitespace becomes an empty first word."""
    for prompt in prompts(data_dir):
        text = prompt["text"] or ""
        one_line = re.sub(r"\r\n?", "\n", text).removesuffix("\n").replace("\n", " ")
        yield {
            **prompt,
            "words": [""] * bool(WHITESPACE_RE.match(text)) + prompt["words"],
            "one_line": one_line,
        }


def weighted_choice(weights, random_value):
    indices = np.flatnonzero(np.cumsum(weights / weights.sum()) >= random_value)
    return int(indices[0]) if len(indices) else 0


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def positional_encoding(position):
    return np.array(
        [
            (math.cos if i % 2 else math.sin)(position / 10000 ** (i / 16))
            for i in range(32)
        ]
    )


class Model:
    """Reference model built from vocabulary and unit rows, evaluated one context at a time."""

    def __init__(self, vocab, units):
        self.token = {row["word"]: row["token"] for row in vocab}
        self.word = {row["token"]: row["word"] for row in vocab}
        self.embedding = {row["token"]: np.array(row["embedding"]) for row in vocab}
        layers = group_by(
            sorted(units, key=lambda row: (row["layer"], row["unit"])),
            lambda row: row["layer"],
        ).values()
        # One matrix per layer: a row per unit, with the bias in the last column.
        self.layers = [
            np.array([[*row["weights"], row["bias"]] for row in layer])
            for layer in layers
        ]
        self.probs = cache(lambda *tokens: softmax(self.activations(tokens)[-1]))

    @classmethod
    def read(cls, model_dir):
        return cls(rows(model_dir, "saved_vocab"), rows(model_dir, "saved_model"))

    def encode(self, input_words):
        return [self.token.get(word, 0) for word in input_words]

    def attention(self, tokens):
        x = np.array(
            [
                self.embedding[token] + positional_encoding(position)
                for position, token in enumerate(tokens)
            ]
        )
        weights = softmax(x @ x.T / math.sqrt(32))
        return weights, weights @ x

    def activations(self, tokens):
        features = self.attention(tokens)[1].ravel() if tokens else []
        activations = [
            np.pad(features, (0, self.layers[0].shape[1] - 1 - len(features)))
        ]
        for layer in self.layers:
            output = layer @ np.append(activations[-1], 1)
            activations.append(
                output if layer is self.layers[-1] else np.maximum(output, 0)
            )
        return activations

    def loss(self, bigrams):
        return mean(
            -math.log(self.probs(token)[label])
            for token, label in map(self.encode, bigrams)
        )

    def window_predictions(self, lines, window):
        for line in lines:
            tokens = self.encode(line["words"])
            for start in range(max(len(tokens) - window, 1)):
                *context, label = tokens[start : start + window + 1]
                probs = self.probs(*context)
                yield line["doc_id"], line[
                    "line_no"
                ], start, label, probs.argmax(), probs[label]

    def gradient(self, bigrams):
        """Return the gradient of ``loss`` with respect to ``layers``."""
        pairs_by_token = group_by(map(self.encode, bigrams), lambda pair: pair[0])
        if not pairs_by_token:
            return [np.zeros_like(layer) for layer in self.layers]
        activations = [
            np.array(layer)
            for layer in zip(*(self.activations([token]) for token in pairs_by_token))
        ]
        error = softmax(activations[-1]) * [
            [len(group)] for group in pairs_by_token.values()
        ]
        for row, group in enumerate(pairs_by_token.values()):
            for _, label in group:
                error[row, label] -= 1
        gradient = []
        for layer, inputs in reversed(list(zip(self.layers, activations))):
            gradient.insert(
                0,
                error.T
                @ np.column_stack([inputs, np.ones(len(inputs))])
                / len(bigrams),
            )
            error = error @ layer[:, :-1] * (inputs > 0)
        return gradient

    def continuation(self, prompt, weigh, window=1, length=200):
        """Return the tokens generated for a prompt and their mean loss. Without ``weigh``, use greedy decoding."""
        history = self.encode(prompt["words"]) or [0]
        losses = []
        for step in range(length):
            probs = self.probs(*history[-window:])
            random_value = md5_hash32(prompt["prompt_id"], step) / 2**32
            history.append(
                weighted_choice(weigh(probs), random_value)
                if weigh
                else int(probs.argmax())
            )
            losses.append(-math.log(probs[history[-1]]))
        return history[-length:], mean(losses)

    def text(self, tokens):
        return " ".join(self.word[token] for token in tokens if token in self.word)
