"""Test embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.comparing import assert_same_rows, run_sql
from tests.llm import plain
from wordloom.llm import jobs, sql
from wordloom.llm.cosine_tiles import Tile, find_similar_pairs
from wordloom.llm.embedding_dedup import embedding_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, size, seed=0):
    """Generate vectors with unevenly scaled dimensions and within-cluster cosine similarities above and below 0.9."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 10, size))
    noise = rng.uniform(0.1, 0.5, (count, 1)) * rng.normal(size=(count, size))
    skewed_cluster_ids = rng.integers(len(centroids), size=count) * (
        np.arange(count) % 3 > 0
    )
    return (centroids[skewed_cluster_ids] + noise) * np.geomspace(1, 4, size)


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_finds_all_similar_pairs(size):
    vectors = make_clustered_vectors(1200, size)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    tile = Tile(vectors)
    rows, columns, actual = map(
        np.concatenate, zip(*find_similar_pairs(tile, tile, 0.9))
    )
    np.testing.assert_array_equal(
        np.sort(rows * len(tile) + columns),
        np.flatnonzero(np.triu(similarities >= 0.9, 1)),
    )
    np.testing.assert_allclose(actual, similarities[rows, columns])


def reference_embedding_components(rows, threshold=0.9):
    valid_vectors = {
        vec_id: np.array(vector) / max(map(abs, vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    normalized = {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in valid_vectors.items()
    }
    edges = [
        (a, b)
        for a in normalized
        for b in normalized
        if a != b
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= threshold
    ]
    roots = plain.reference_components(edges)
    adjacency = by_hand.group_by(edges, lambda edge: edge[0])
    return [
        (
            node,
            len(adjacency.get(node, [])),
            roots.get(node, node),
            roots.get(node, node) == node,
        )
        for node, _ in rows
    ]


@pytest.mark.parametrize("tile_values", [1 << 19, 150])
def test_edge_cases_match_reference_across_tile_sizes(spark, tile_values):
    vectors = make_clustered_vectors(300, 6).tolist()
    invalid = [
        None,
        [],
        [0.0] * 6,
        [1.0, None, 0, 0, 0, 0],
        [math.nan] * 6,
        [math.inf, 1, 1, 1, 1, 1],
    ]
    scaled = [
        [value * factor for value in vectors[1]] for factor in (1e300, 1e-300, -1)
    ]
    rows = list(
        enumerate(
            [
                *vectors,
                *invalid,
                *invalid,
                *scaled,
                *[vectors[2]] * 40,
                [1.0, 2.0],
                [1.0, 2.1],
                [1.0, 2.0, 0.0],
            ],
            -9,
        )
    )
    rows += [rows[0], (None, vectors[0])]
    input_df = plain.with_conflicting_columns(
        plain.create_df(spark, VECTORS_SCHEMA, rows), "node", "n_links", "kept"
    )
    actual = embedding_components(input_df, tile_values=tile_values)
    expected = [(*row, "mine") for row in reference_embedding_components(rows)]
    assert_same_rows(
        actual.select("vec_id", "n_links", "component_id", "kept", "node"), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000000001]),
    ]
    actual = embedding_components(plain.create_df(spark, VECTORS_SCHEMA, rows))
    assert_same_rows(
        actual.select("vec_id", "n_links", "component_id"),
        [(1, 1, 1), (2, 1, 1), (3, 0, 3)],
    )


def test_float32_vectors_are_compared_in_float64(spark):
    # In float32, the cosine similarity of vectors 1 and 3 rounds to that of vectors 1 and 2.
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1 - 2**-23]),
    ]
    rows += [
        (4, [0.0, 3e38, 0.0, -3e38]),
        (5, [-0.0, 1e-45, 0.0, -1e-45]),
        (6, [0.0, 1e-45, 0.0, -1e-45]),
    ]
    actual = embedding_components(
        plain.create_df(spark, "vec_id int, embedding array<float>", rows)
    )
    expected = [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 2, 4), (5, 2, 4), (6, 2, 4)]
    assert_same_rows(actual.select("vec_id", "n_links", "component_id"), expected)


def test_empty_input(spark):
    assert (
        embedding_components(plain.create_df(spark, VECTORS_SCHEMA, [])).collect() == []
    )


def test_report_matches_reference(spark, tiny_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in by_hand.rows(tiny_dir, "embeddings")
    ]
    assert_same_rows(
        jobs.embedding_dedup(spark, tiny_dir), reference_embedding_components(rows)
    )


def test_report_matches_sql_on_float32_clusters(spark, tmp_path):
    vectors = pa.array(
        [*make_clustered_vectors(400, 64).tolist(), None, [0.0] * 64, [None] * 64],
        pa.list_(pa.float32()),
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    assert_same_rows(
        jobs.embedding_dedup(spark, str(tmp_path)),
        run_sql(sql.COSINE_COMPONENTS_SQL, str(tmp_path)),
    )
