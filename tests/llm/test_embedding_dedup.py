"""Tests for the epsilon grid order join against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, run_sql
from tests.llm.corpora import reference_components, with_conflicting_columns
from tillstar.definitions import definition
from tillstar.llm import embedding_dedup, queries
from tillstar.llm.embedding_dedup import near_duplicate_vectors

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_clustered_vectors(count: int, dim: int) -> pa.Table:
    """Generate clustered vectors, a third of which are near or exact duplicates of one vector."""
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(count // 6, dim))[rng.integers(count // 6, size=count)]
    centres[::3] = centres[0]
    vectors = (centres + rng.normal(size=centres.shape) * 0.14).astype(np.float32)
    vectors[::9] = vectors[0]
    columns = rng.permutation(count), list(vectors), rng.choice([0, 0, 0, 1], count)
    return pa.table(dict(zip(["vec_id", "embedding", "label"], columns)))


@pytest.mark.parametrize("width, block_size", [(3, 40), (32, 150), (4, 4096)])
def test_near_duplicates_match_brute_force(spark, width, block_size):
    table = make_clustered_vectors(1200, width)
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    ]
    actual = near_duplicate_vectors(
        spark.createDataFrame(table), 0.98, block_size=block_size
    )
    assert_same(actual, expected)


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(make_clustered_vectors(300, 16), tmp_path / "embeddings.parquet")
    expected = run_sql(definition("llm.near_duplicate_embeddings"), str(tmp_path))
    assert_same(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_distant_blocks_are_pruned(spark):
    collinear_points = spark.range(300).selectExpr(
        "0 AS label", "2 AS width", "id AS block", "array(id * 0.15D, 0D) AS point"
    )
    block_pairs = embedding_dedup._candidate_block_pairs(
        collinear_points, 2, 0.2
    ).select("a", "b")
    assert_same(
        block_pairs, [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    )


@pytest.mark.parametrize("epsilon", [1e-4, 0.2])
def test_only_rows_within_epsilon_are_candidates(epsilon):
    centres, directions = np.random.default_rng(1).normal(
        size=(2, 1000, embedding_dedup.GRID_AXES)
    )
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    boundary_points = (
        centres + epsilon * directions / np.linalg.norm(directions, axis=1)[:, None]
    )[::10]
    points = np.vstack([centres, boundary_points]).astype(np.float32)
    candidates = list(
        embedding_dedup._candidate_rows(points, range(1000), range(1000, 1100), epsilon)
    )
    assert sorted(np.concatenate([left for left, _ in candidates])) == list(
        range(0, 1000, 10)
    )
    assert all(np.array_equal(1000 + left // 10, right) for left, right in candidates)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singletons = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([*invalid_vectors, [1.0, 0.0, 0.0]])
    ]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        *[(32, [2.0, 0.1], 1)] * 2,
    ]
    schema = "vec_id long, embedding array<double>, label int"
    vectors = spark.createDataFrame(singletons + duplicates, schema)
    assert_same(
        near_duplicate_vectors(
            with_conflicting_columns(vectors, "vector", "digest", "kept"), 0.98
        ),
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates],
    )
