"""Encode words as tokens and decode tokens back to words."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.defaults import UNKNOWN_TOKEN
from wordloom.functions.text import join_lines, last_items, split_raw_tokens
from wordloom.functions.vectors import collect_ordered
from wordloom.operators.corpus import LINE_KEY, explode_words
from wordloom.scaling.joins import is_broadcastable, lookup_join, estimate_row_bytes

# A vocabulary up to this size is inlined in the query as an array literal indexed by token.
WORD_LIST_BYTES = 1 << 20


def lookup_tokens(
    df: DataFrame, vocab: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Add the mapped token column for each word column in ``column_map``. Unknown words get a null token."""
    token_lookup = vocab.select("word", "token")
    can_broadcast = is_broadcastable(token_lookup)
    for word_col, token_col in column_map.items():
        if can_broadcast:
            df = df.join(
                F.broadcast(token_lookup.toDF(word_col, token_col)), word_col, "left"
            )
        elif df.isStreaming:
            df = df.join(token_lookup.toDF(word_col, token_col), word_col, "left")
        else:
            df = lookup_join(df, token_lookup.toDF(word_col, token_col), [word_col])
    return df


def encode_short_arrays(
    df: DataFrame, vocab: DataFrame, array_col: str, max_length: int
) -> DataFrame:
    """Replace an array of at most ``max_length`` words with its tokens, using one lookup per position.

    This avoids exploding the rows and aggregating them again.
    """
    column_map = {f"_word_{index}": f"_token_{index}" for index in range(max_length)}
    with_word_cols = df.selectExpr(
        "*",
        f"size({array_col}) AS _length",
        *(
            f"get({array_col}, {index}) AS {word_col}"
            for index, word_col in enumerate(column_map)
        ),
    )
    tokens_sql = ", ".join(
        f"coalesce({token_col}, {UNKNOWN_TOKEN})" for token_col in column_map.values()
    )
    return (
        lookup_tokens(with_word_cols, vocab, column_map)
        .withColumn(array_col, F.expr(f"slice(array({tokens_sql}), 1, _length)"))
        .select(*df.columns)
    )


def encode_lines(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Encode each line as ``tokens``, using a stored (word, token, n) vocabulary of any size fitted on these lines."""
    words = explode_words(lines.select(*LINE_KEY, "words"))
    return (
        lookup_join(words, vocab.select("word", "token", "n"), ["word"], weight="n")
        .groupBy(*LINE_KEY)
        .agg(
            collect_ordered("pos", F.coalesce("token", F.lit(UNKNOWN_TOKEN))).alias(
                "tokens"
            )
        )
    )


def decode(sequences: DataFrame, vocab: DataFrame, key: Sequence[str]) -> DataFrame:
    """Decode each row's ``tokens`` into a ``words`` array, with null for tokens missing from the vocabulary."""
    word_list = _collect_small_vocab(vocab)
    if word_list is not None:
        vocab_array = F.from_json(F.lit(json.dumps(word_list)), "array<string>")
        max_token = len(word_list) - 1
        return sequences.withColumn(
            "words",
            F.transform(
                "tokens",
                lambda token: F.when(token.between(0, max_token), vocab_array[token]),
            ),
        )
    token_positions = sequences.select(
        *key, F.posexplode("tokens").alias("pos", "token")
    )
    word_positions = lookup_join(
        token_positions, vocab.select("token", "word"), ["token"]
    )
    decoded = word_positions.groupBy(*key).agg(
        collect_ordered("pos", "word").alias("words")
    )
    return sequences.join(decoded, list(key), "left").withColumn(
        "words", F.expr("if(tokens IS NULL, NULL, coalesce(words, array()))")
    )


def build_prompt_contexts(
    prompts: DataFrame, vocab: DataFrame, window: int
) -> DataFrame:
    """Return each prompt as a single line, with its token count and its last ``window`` tokens as ``ctx``."""
    tokenized = prompts.dropDuplicates(["prompt_id"]).select(
        "prompt_id",
        join_lines(F.coalesce("text", F.lit(""))).alias("one_line"),
        split_raw_tokens("text").alias("pieces"),
    )
    contexts = tokenized.withColumns(
        {"n_tokens": F.size("pieces"), "ctx": last_items("pieces", window)}
    ).drop("pieces")
    return encode_short_arrays(
        contexts, vocab.filter("word != ''"), "ctx", window
    ).selectExpr(
        "prompt_id",
        "one_line",
        "n_tokens",
        "try_element_at(ctx, -1) AS last_token",
        "ctx",
    )


def compute_unknown_word_rates(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Compute each document's out-of-vocabulary rate, fully encodable line count and most frequent unknown word."""
    words = lookup_tokens(explode_words(lines), vocab, {"word": "token"})
    # Group all words by line, and unknown words by word as well, to compute both aggregates in one pass.
    line_and_word_counts = (
        words.selectExpr(
            "*",
            "explode(if(token IS NULL, array(true, false), array(true))) AS is_line",
        )
        .groupBy(
            "doc_id",
            "is_line",
            F.expr("if(is_line, line_no, 0)"),
            F.expr("if(is_line, '', word)").alias("word"),
        )
        .agg(F.count("*").alias("n"), F.expr("count_if(token IS NULL) AS unknown_n"))
    )
    return line_and_word_counts.groupBy("doc_id").agg(
        F.expr("count_if(is_line) AS lines"),
        F.expr("sum(n) FILTER (WHERE is_line) AS words"),
        F.expr("sum(unknown_n) FILTER (WHERE is_line) AS unknown_words"),
        F.expr(
            "sum(unknown_n) FILTER (WHERE is_line) / sum(n) FILTER (WHERE is_line) AS unknown_share"
        ),
        F.expr("count_if(unknown_n = 0) AS intact_lines"),
        F.expr("min(if(is_line, NULL, struct(-n, word))).word AS top_unknown"),
    )


def _collect_small_vocab(vocab: DataFrame) -> list[str | None] | None:
    """Collect the words into a list indexed by token, or return None unless the vocabulary is small and densely numbered."""
    words = vocab.select("token", "word")
    size_bytes, vocab_size, min_token, max_token = words.agg(
        F.sum(estimate_row_bytes(words)), F.count("*"), F.min("token"), F.max("token")
    ).first()
    if (
        not vocab_size
        or size_bytes > WORD_LIST_BYTES
        or min_token < 0
        or max_token >= 2 * vocab_size
    ):
        return None
    word_by_token = dict(words.collect())
    return [word_by_token.get(token) for token in range(max_token + 1)]
