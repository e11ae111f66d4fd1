"""Sample labelled documents for classifier training."""

import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import map_batches
from wordloom.sources.tables import from_records

NUM_FOLDS = 5

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample, regardless of corpus size. Scoring always covers the full corpus."""

    documents: int = 5000
    text_bytes: int = 16 << 20


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids return false."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % NUM_FOLDS == 0, F.lit(False))


def train_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    train_fn: Callable[[list[bytes], np.ndarray], Model],
) -> Model:
    """Run ``train_fn`` in a single task on full texts and labels sampled from ``docs`` and ``labels (doc_id, label)``.

    Documents that fit within ``limits`` are selected in hash order, so the sample is deterministic. Null
    ids, null and empty texts, and labels other than 0 and 1 are excluded, and rows are deduplicated.
    """
    hashed_docs = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("draw"),
        F.col("text").cast("binary"),
    )
    labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    candidates = (
        hashed_docs.select("doc_id", "draw", F.length("text").alias("size"))
        .filter(F.col("size") > 0)
        .join(labels, "doc_id")
        .distinct()
        .orderBy("draw", "label")
        .limit(limits.documents)
    )
    selected, remaining_bytes = [], limits.text_bytes
    for candidate in candidates.collect():
        if candidate.size <= remaining_bytes:
            selected.append(candidate.asDict())
            remaining_bytes -= candidate.size
    if not selected:
        return train_fn([], np.zeros(0, np.int32))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = pa.Table.from_batches(batches).sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
        model = train_fn(examples["text"].to_pylist(), np.asarray(examples["label"]))
        yield pa.record_batch({"model": [zlib.compress(pickle.dumps(model), level=1)]})

    sample_keys = F.broadcast(
        from_records(docs.sparkSession, selected, "draw bigint, label int")
    )
    sample = hashed_docs.join(sample_keys, "draw").distinct().repartition(1)
    (model_row,) = map_batches(sample, train_partition, "model binary").collect()
    return pickle.loads(zlib.decompress(model_row.model))
