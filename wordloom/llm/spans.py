"""Removal of word spans from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import with_struct_fields
from wordloom.llm.words import SPANS_SCHEMA, Words

REMOVALS_SCHEMA = (
    f"removed_spans {SPANS_SCHEMA}, n_words bigint, n_removed bigint, kept_text binary"
)


def remove_spans(words: Words, *span_arrays: pa.ListArray) -> tuple:
    """Remove half-open word intervals, given per text and possibly overlapping; return the ``REMOVALS_SCHEMA`` fields.

    The returned spans are merged and sorted. Text outside them is unchanged, except for the spaces right after a span.
    """
    merged = words.spans_by_text(
        *np.concatenate([words.intervals(spans) for spans in span_arrays], axis=1)
    )
    starts, ends = words.intervals(merged)
    n_removed = np.bincount(
        words.text_of(starts), ends - starts, len(words.counts)
    ).astype(np.int64)
    return merged, words.counts, n_removed, words.texts_without(starts, ends)


def with_removals(docs_df: DataFrame, removals: Column) -> DataFrame:
    """Add the fields of a struct that includes ``REMOVALS_SCHEMA``. ``kept_text`` is a string, or null for null ``text``."""
    kept_text = F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string"))
    return with_struct_fields(docs_df, removals).withColumn("kept_text", kept_text)
