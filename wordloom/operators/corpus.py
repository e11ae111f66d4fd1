"""Corpus cleaning, tokenization and statistics.

A corpus has the columns (doc_id, line_no, line); rows sharing (doc_id, line_no) are duplicates from
retried writes. Reading order is always defined by these keys, never by the physical row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import repartition_if_few_files
from wordloom.functions.randomness import is_held_out
from wordloom.functions.text import (
    UNTRIMMED_CHARACTER,
    collapse_whitespace,
    split_lines,
    split_words,
    trim,
)
from wordloom.scaling.repeats import deduplicate

LINE_KEY = ["doc_id", "line_no"]


def drop_blank_lines(corpus: DataFrame) -> DataFrame:
    """Keep only the rows whose line is non-empty after trimming."""
    return corpus.filter(F.col("line").rlike(UNTRIMMED_CHARACTER))


def clean_lines(corpus: DataFrame) -> DataFrame:
    """Drop blank lines, then trim and deduplicate the rest. Supports streaming input."""
    lines = drop_blank_lines(corpus).withColumn("line", trim("line"))
    # In batch, adding the text to the key lets Spark hash rather than sort. Streaming keeps keys in state, so omit it.
    return deduplicate(lines, LINE_KEY if corpus.isStreaming else [*LINE_KEY, "line"])


def with_words(lines: DataFrame) -> DataFrame:
    """Replace each cleaned ``line`` with a ``words`` array."""
    return lines.withColumn("words", split_words("line")).drop("line")


def tokenize(corpus: DataFrame) -> DataFrame:
    """Clean lines, split them into ``words`` and flag the validation split as ``held_out``."""
    return with_words(clean_lines(corpus)).withColumn("held_out", is_held_out())


def normalize(corpus: DataFrame) -> DataFrame:
    """Clean lines and collapse whitespace, flagging those that differ from the raw line as ``changed``."""
    lines = drop_blank_lines(corpus).select(*LINE_KEY, "line").distinct()
    normalized = lines.select(
        *LINE_KEY,
        F.col("line").alias("raw"),
        collapse_whitespace(trim("line")).alias("line"),
    )
    return normalized.selectExpr(*LINE_KEY, "line", "line != raw AS changed")


def split_into_lines(
    texts: DataFrame, key: str, text: Column | str = "text"
) -> DataFrame:
    """Split texts into trimmed lines (key, line_no, line). Blank lines are dropped, leaving gaps in ``line_no``."""
    numbered_lines = texts.select(
        key, F.posexplode(split_lines(text)).alias("line_no", "line")
    )
    return (
        repartition_if_few_files(numbered_lines, key, "line_no")
        .withColumns({"line_no": F.col("line_no").cast("bigint"), "line": trim("line")})
        .filter("line != ''")
    )


def count_words(lines: DataFrame) -> int:
    """Return the total word count across all lines. Triggers a Spark job."""
    return lines.agg(F.sum(F.size("words"))).first()[0] or 0


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode lines into one (pos, word) row per word, keeping the other columns."""
    # No line is empty. The outer variant only stops Spark from splitting each line again to check for that.
    return lines.select("*", F.posexplode_outer("words").alias("pos", "word")).drop(
        "words"
    )


def explode_word_positions(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per word position ``pos``, keeping all input columns."""
    return lines.select("*", F.posexplode_outer("words").alias("pos", "_word")).drop(
        "_word"
    )


def explode_bigrams(lines: DataFrame) -> DataFrame:
    """Explode lines into one (win, context, next_word) row per bigram, keeping the other columns."""
    return (
        lines.selectExpr(
            "*", "posexplode(slice(words, 2, size(words))) AS (win, next_word)"
        )
        .withColumn("context", F.expr("words[win]"))
        .drop("words")
    )


def explode_words_with_context(lines: DataFrame) -> DataFrame:
    """Explode lines into one (context, next_word) row per word. A line's first word has a null context."""
    return (
        lines.select("*", F.posexplode_outer("words").alias("pos", "next_word"))
        .withColumn("context", F.expr("get(words, pos - 1)"))
        .drop("words", "pos")
    )


def union_with_total(per_source: DataFrame, total: DataFrame) -> DataFrame:
    """Union per-source rows with their total row. ``is_total`` distinguishes the total from a null source."""
    return per_source.selectExpr("false AS is_total", "*").unionByName(
        total.selectExpr("true AS is_total", "string(NULL) AS source", "*")
    )


def compute_corpus_stats(corpus: DataFrame) -> DataFrame:
    """Count raw rows, lines, documents, words, distinct words and samples, per source and in total."""
    line_counts = corpus.groupBy(*LINE_KEY, "source", trim("line").alias("line")).agg(
        F.count("*").alias("copies")
    )
    lines = line_counts.withColumn(
        "words", F.when(F.col("line") != "", split_words("line"))
    )
    # Explode each line into one document row plus one row per word, so all distinct counts can be
    # computed in a single pass over the text. The document row carries the line-level metrics.
    items = lines.selectExpr(
        "*",
        "size(words) AS length",
        "explode(concat(array(NULL), coalesce(words, array()))) AS word",
    )
    is_line = "word IS NULL AND words IS NOT NULL"
    per_item = items.groupBy(
        "source", "word", F.expr(f"if({is_line}, doc_id, NULL)").alias("doc")
    ).agg(
        F.expr("sum(if(word IS NULL, copies, 0)) AS raw_rows"),
        F.expr(f"count_if({is_line}) AS lines"),
        F.expr("count(word) AS words"),
        F.expr(f"sum(if({is_line}, greatest(length - 1, 1), 0)) AS samples"),
    )
    counters = ["raw_rows", "lines", "words", "samples"]
    item_rollup = (
        per_item.withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True))))
        .groupBy(
            "is_total",
            F.expr("if(is_total, NULL, source)").alias("source"),
            "word",
            "doc",
        )
        .agg(*(F.sum(name).alias(name) for name in counters))
    )
    placeholder_total = corpus.sparkSession.range(1, numPartitions=1).selectExpr(
        "true AS is_total"
    )
    return (
        item_rollup.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("is_total", "source")
        .agg(
            F.count("doc").alias("docs"),
            F.count("word").alias("distinct_words"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counters),
        )
        .select(
            "is_total",
            "source",
            "raw_rows",
            "lines",
            "docs",
            "words",
            "distinct_words",
            "samples",
        )
    )


def compute_partition_stats(corpus: DataFrame) -> DataFrame:
    """Count the raw rows, non-blank rows and text bytes in each input partition."""
    return corpus.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(trim("line") != "").alias("text_rows"),
        F.zeroifnull(F.sum(F.octet_length("line"))).alias("text_bytes"),
        F.zeroifnull(F.max(F.octet_length("line"))).alias("longest_line_bytes"),
    )
