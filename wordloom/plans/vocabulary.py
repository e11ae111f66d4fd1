"""Jobs that build vocabularies and use them to encode and decode text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import materialize, resolve_output_dir
from wordloom.defaults import ATTENTION_WINDOW, VOCAB_SIZE
from wordloom.functions.times import DAY_SECONDS
from wordloom.operators import encoding, sketches, vocabulary
from wordloom.operators.corpus import LINE_KEY, tokenize
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.keyed_table import KeyedTable
from wordloom.sources.tables import read_table, store


def vocab_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each distinct word a token ID in order of first occurrence and write the ``vocabulary`` table."""
    return store(
        vocabulary.fit(read_tokenized_corpus(spark, data_dir)),
        f"{resolve_output_dir(spark, output_dir)}/vocabulary",
    )


def vocab_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the most frequent words, capped at the network's output size."""
    return vocabulary.fit_commonest(read_tokenized_corpus(spark, data_dir))


def vocab_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new corpus words into the ``vocabulary`` table, which is seeded from ``saved_vocab``."""
    schema = "word string, token bigint, is_new boolean, n bigint"
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/vocabulary",
        schema,
        key=["word"],
    )
    saved_vocab = read_table(spark, data_dir, "saved_vocab")
    table.upsert(
        "start",
        lambda: saved_vocab.selectExpr("word", "token", "false AS is_new", "0L AS n"),
    )
    table.upsert(
        table.next_load(),
        lambda: vocabulary.extension(
            table.read(), read_tokenized_corpus(spark, data_dir)
        ),
    )
    return table.read()


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage for each vocabulary size, selecting words by frequency or by first occurrence."""
    return vocabulary.coverage(read_tokenized_corpus(spark, data_dir))


def encode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each line as token IDs using an uncapped vocabulary fitted on the whole corpus."""
    lines = materialize(
        read_tokenized_corpus(spark, data_dir).select(*LINE_KEY, "words")
    )
    return encoding.encode_lines(lines, vocabulary.fit(lines)).withColumn(
        "n_tokens", F.size("tokens")
    )


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode sampled token sequences to text. Unknown tokens become empty strings, with their separators preserved."""
    sequences = read_table(spark, data_dir, "sampled_tokens").dropDuplicates(
        ["sequence_id"]
    )
    return encoding.decode(
        sequences, read_table(spark, data_dir, "saved_vocab"), ["sequence_id"]
    ).selectExpr(
        "sequence_id",
        "array_join(words, ' ', '') AS text",
        "coalesce(array_size(words), 0) AS n_tokens",
        "coalesce(array_size(words) - array_size(array_compact(words)), 0) AS n_unknown",
    )


def prompt_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing context tokens of each raw prompt."""
    prompts, vocab = (
        read_table(spark, data_dir, name) for name in ("prompts", "saved_vocab")
    )
    return encoding.build_prompt_contexts(prompts, vocab, ATTENTION_WINDOW)


def unknown_word_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's out-of-vocabulary rates against the saved vocabulary."""
    return encoding.compute_unknown_word_rates(
        read_tokenized_corpus(spark, data_dir),
        read_table(spark, data_dir, "saved_vocab"),
    )


def approx_vocab_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words and bigrams, per source and overall."""
    return sketches.estimate_distinct_counts(read_tokenized_corpus(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words frequent enough to guarantee inclusion in a capped vocabulary, using bounded memory."""
    return sketches.find_frequent_words(
        read_tokenized_corpus(spark, data_dir), one_in=VOCAB_SIZE
    )


def approx_vocab_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily vocabulary growth from the ``summaries`` table, which holds one sketch per day.

    Subsequent runs are incremental. They start from the last stored day, since it may have been incomplete.
    """
    schema = "arrival_day date, words bigint, sketch binary"
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/summaries",
        schema,
        key=["arrival_day"],
    )
    corpus = read_table(spark, data_dir, "corpus_lines")
    last_day = table.history().agg(F.unix_date(F.max("arrival_day"))).first()[0]
    if last_day is not None:
        corpus = corpus.filter(
            F.col("arrived_at") >= F.timestamp_seconds(F.lit(last_day * DAY_SECONDS))
        )
    table.upsert(
        table.next_load(), lambda: sketches.build_daily_sketches(tokenize(corpus))
    )
    return sketches.estimate_vocabulary_growth(table.read())
