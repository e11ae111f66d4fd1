"""Cluster near-duplicate embeddings by exact cosine similarity, comparing tiles along the principal axes.

Identical vectors are deduplicated first. The distinct vectors are sorted along the first principal axis and
split into equal-sized tiles regardless of skew. Tiles too far apart on that axis are never compared. Each
tile pair returns a neighbour count per vector and only enough edges to preserve connectivity, so dense
clusters never materialize all their pairs. Vectors are shuffled at their input precision and converted to
doubles inside the tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from wordloom.cluster import map_batches, share, task_count
from wordloom.llm.arrays import to_list_array
from wordloom.llm.components import connected_components, union_components
from wordloom.llm.cosine_tiles import TOLERANCE, Tile, find_similar_pairs
from wordloom.llm.frames import left_join_lookup, checkpoint_and_release
from wordloom.scaling.joins import broadcast_if_small
from wordloom.scaling.ordering import with_row_numbers
from wordloom.scaling.vector_sums import sum_vectors

TILE_VALUES = 1 << 21
MIN_TILE_VECTORS = 4096
# The axes are a square matrix of doubles, so this caps the broadcast size at 128 MiB.
MAX_ROTATED_DIMENSIONS = 4096


def embedding_components(
    vectors: DataFrame, threshold: float = 0.9, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links``, the number of direct neighbours; ``component_id``, the smallest id in the connected
    component; and ``kept``, whether that is the row's own id. A tile holds at most ``tile_values`` elements.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null id are never
    linked and are kept. Vectors of different dimensions are never linked. Rows with the same id and vector
    count as one vector and share its result. Empty input produces empty output. Other columns pass through
    unless an output column has the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    precision = (
        "float"
        if vectors.schema["embedding"].dataType.elementType == FloatType()
        else "double"
    )
    embedding = F.when(
        F.col("vec_id").isNotNull(), F.col("embedding").cast(f"array<{precision}>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    deduped = checkpoint_and_release(
        vectors.select(F.col("vec_id").cast("bigint"), embedding.alias("embedding"))
        .filter(is_finite & F.exists("embedding", lambda value: value != 0))
        .groupBy("embedding")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count_distinct("vec_id").alias("copies"),
        )
    )
    axes = share(vectors.sparkSession, _principal_axes(deduped))
    nodes = with_row_numbers(
        checkpoint_and_release(_with_projection(deduped, axes)),
        ["position", "first_id", "embedding"],
        "node",
    )
    nodes = nodes.withColumn(
        "tile",
        F.expr(f"node div {_tile_size(nodes, max(tile_values // len(axes.value), 1))}"),
    )
    tile_matches = checkpoint_and_release(
        _tile_pairs(nodes, threshold)
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: _compare_tile_pair(rows, axes.value, threshold),
            "node bigint, links bigint, root bigint",
        )
    )
    linked_nodes = checkpoint_and_release(
        nodes.select("node", "first_id", "copies")
        .join(
            tile_matches.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(
            connected_components(
                tile_matches.select("node", "root").toDF("left", "right")
            ),
            "node",
            "left",
        )
        .select(
            "node",
            "first_id",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    min_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = (
        linked_nodes.join(min_ids, "component")
        .join(nodes, "node")
        .select("embedding", "n_links", "component_id")
    )
    return (
        left_join_lookup(vectors, lookup, embedding=embedding)
        .withColumns(
            {
                "n_links": F.zeroifnull("n_links"),
                "component_id": F.coalesce("component_id", "vec_id"),
            }
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
    )


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalized vectors, as columns in descending eigenvalue order.

    Only vectors of the most common dimension are used; the others are left unrotated.
    """
    dim = vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
    if dim is None or dim > MAX_ROTATED_DIMENSIONS:
        return np.zeros((dim or 1, 0))

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            for _, matrix in _matrices_by_dimension(batch["embedding"]):
                moments += _l2_normalize(matrix).T @ _l2_normalize(matrix)
        yield pa.record_batch(
            {
                "row": np.arange(dim),
                "sums": to_list_array(moments.ravel(), dim * np.arange(dim + 1)),
            }
        )

    embeddings = vectors.filter(F.size("embedding") == dim).select("embedding")
    moments = sum_vectors(
        map_batches(embeddings, sum_second_moments, "row bigint, sums array<double>"),
        ["row"],
        "sums",
    )
    matrix = np.asarray(
        pc.list_flatten(moments.toArrow().sort_by("row")["sums"])
    ).reshape(dim, dim)
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _with_projection(vectors: DataFrame, axes: Broadcast) -> DataFrame:
    """Add ``position``, the projection of each normalized vector onto the first axis."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = np.zeros(len(batch))
            for rows, matrix in _matrices_by_dimension(batch["embedding"]):
                positions[rows] = _rotate(_l2_normalize(matrix), axes.value)[:, 0]
            yield batch.append_column("position", pa.array(positions))

    return map_batches(vectors, project, f"{vectors.schema.toDDL()}, position double")


def _tile_size(nodes: DataFrame, max_size: int) -> int:
    """Choose the largest tile size that fits in memory while still giving every task a tile pair.

    Each vector is shuffled once per tile it is compared with, so larger tiles reduce shuffle volume.
    """
    num_tiles = math.ceil(math.sqrt(2 * task_count(nodes.sparkSession)))
    return min(max(math.ceil(nodes.count() / num_tiles), MIN_TILE_VECTORS), max_size)


def _tile_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Replicate each vector for every tile within range of its own, keyed by the pair's ``low`` and ``high`` tile."""
    radius = math.sqrt(2 - 2 * threshold + TOLERANCE)
    # Small enough to collect to the driver: two values per tile of thousands of vectors.
    extents = (
        nodes.groupBy("tile")
        .agg(F.min("position"), F.max("position"))
        .toArrow()
        .sort_by("tile")
    )
    tiles, starts, ends = map(np.asarray, extents.columns)
    tile_ranges = {
        "first": np.searchsorted(ends + radius, starts),
        "last": np.searchsorted(starts, ends + radius, "right") - 1,
    }
    return (
        nodes.join(
            broadcast_if_small(
                nodes.sparkSession.createDataFrame(
                    pa.table({"tile": tiles, **tile_ranges})
                )
            ),
            "tile",
        )
        .withColumn("partner", F.explode(F.sequence("first", "last")))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .select("low", "high", "tile", "node", "copies", "embedding")
    )


def _compare_tile_pair(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the neighbour count and local component root of each linked vector in a tile pair."""
    nodes, copies, tile, low, high = (
        np.asarray(pair[name]) for name in ("node", "copies", "tile", "low", "high")
    )
    degrees = np.zeros(len(pair), np.int64)
    roots = np.arange(len(pair))
    for rows, matrix in _matrices_by_dimension(pair["embedding"]):
        rotated = _rotate(_l2_normalize(matrix), axes)
        low_rows = np.flatnonzero(tile[rows] == low[0])
        high_rows = np.flatnonzero(tile[rows] == high[0])
        low_tile = Tile(rotated[low_rows])
        for left, right, similarities in find_similar_pairs(
            low_tile,
            low_tile if low[0] == high[0] else Tile(rotated[high_rows]),
            threshold,
        ):
            left, right = low_rows[left], high_rows[right]
            # Rotation introduces rounding error, so recompute borderline pairs from the unrotated vectors.
            is_borderline = similarities < threshold + TOLERANCE
            similarities[is_borderline] = _cosine_similarities(
                matrix[left[is_borderline]], matrix[right[is_borderline]]
            )
            left = rows[left[similarities >= threshold]]
            right = rows[right[similarities >= threshold]]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_components(roots, left, right)
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _matrices_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per dimension. Rows are scaled by powers of two so squaring cannot overflow."""
    dims = np.asarray(pc.list_value_length(embeddings))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = np.asarray(pc.list_flatten(embeddings.take(rows)), np.float64).reshape(
            -1, dim
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return matrix @ axes if matrix.shape[1] == axes.shape[1] else matrix


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
