"""Report jobs: each applies one operator to a whole table and summarizes the result for every row.

Large outputs such as texts and token lists appear as SHA-256 digests, so that runs can be compared cheaply.
Call the operators directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import repartition_if_few_files
from wordloom.llm import byte_bpe, chat, quality, toxicity
from wordloom.llm.decontamination import decontaminate
from wordloom.llm.embedding_dedup import embedding_components
from wordloom.llm.examples import is_held_out
from wordloom.llm.license_scan import scan_licenses
from wordloom.llm.near_dedup import near_duplicate_classes
from wordloom.llm.substring_dedup import remove_repeated_passages
from wordloom.llm.tables import read_table
from wordloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    classify_urls,
    build_site_rules,
)

SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path and verdict, using the longest match in ``SITE_RULES`` or else the blocklist."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"),
        [*build_site_rules(SITE_RULES), *BLOCKLIST_RULES],
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether the document is retained."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chat_round_trip`` on the conversations table."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"))


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then parse the turns back and extract the text that contributes to the training loss."""
    parsed_df = chat.format_conversations(turns_df).withColumns(
        {
            "turns": chat.parse_conversation(F.col("formatted")),
            "taught": chat.extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("taught").cast("bigint").alias("loss_chars"),
        _digest(F.col("taught")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "order",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbour count at cosine similarity >= 0.9, its component, and whether it is retained."""
    components_df = embedding_components(read_table(spark, data_dir, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and offending sentence count. Training excludes held-out labels."""
    docs_df = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs_df, read_training_labels(spark, data_dir, "toxic")
    )
    scored_df = toxicity.score_toxicity(_repartition_docs(docs_df), model)
    return scored_df.select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        F.size("offending").alias("n_offending")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token IDs and of the decoded bytes."""
    vocabulary = byte_bpe.read_vocabulary(spark, rank_file)
    docs_df = _repartition_docs(read_table(spark, data_dir, "documents"))
    return byte_bpe.encode(docs_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest(byte_bpe.decode(F.col("token_ids"), vocabulary)).alias(
            "decoded_sha256"
        ),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match a benchmark 10-gram or a whole item, and which items match."""
    docs_df = _repartition_docs(read_table(spark, data_dir, "documents"))
    return decontaminate(docs_df, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        F.col("n_removed").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_removed") > 0).alias("contaminated"),
        "longest_match",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of high quality and its predicted label. Training excludes held-out labels."""
    docs_df = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs_df, read_training_labels(spark, data_dir, "quality")
    )
    return quality.score_quality(_repartition_docs(docs_df), model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license and rights notices in each document."""
    scanned_df = scan_licenses(
        _repartition_docs(read_table(spark, data_dir, "documents"))
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a previously seen 20-gram, and a digest of the retained words."""
    kept_words = F.trim(F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _digest(kept_words).alias("kept_sha256")
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of the labels table as ``(doc_id, label)``, excluding held-out documents."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def _repartition_docs(docs_df: DataFrame) -> DataFrame:
    return repartition_if_few_files(docs_df.select("doc_id", "text"), "doc_id")


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("score"),
        predicted,
    ]


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)
