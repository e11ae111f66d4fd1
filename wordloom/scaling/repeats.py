"""Removal of duplicate rows caused by retried writes."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.cluster import map_batches


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame.

    In batch queries, Spark deduplicates both before and after the shuffle. In streaming queries it only does so
    after, which would send all duplicates of a key to one task, so each Arrow batch is deduplicated first.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(key).to_pandas().duplicated().to_numpy())

    if df.isStreaming:
        df = map_batches(df, deduplicate_batches, df.schema.toDDL())
    return df.dropDuplicates(key)
