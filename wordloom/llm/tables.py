"""Input tables for the training-data jobs."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and validate that it has the required columns. Extra columns are kept."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"the table {name} lacks the columns {missing}")
    return df
