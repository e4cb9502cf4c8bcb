"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadsieve.llm.cover_tree import CoverTree, find_close_pairs
from roadsieve.llm.embedding_dedup import mark_similar_vectors, find_similar_pairs
from roadsieve.llm.reports import embedding_components
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_report_matches_sql,
    collect_and_check_passthrough,
    reference_component_ids,
)


@pytest.fixture
def vectors(spark):
    def build(rows):
        df = spark.createDataFrame(
            rows, "vec_id long, embedding array<double>, label int"
        )
        return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})

    return build


def generate_clustered_embeddings(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(count // 10, dimensions))
    points = centres[rng.integers(len(centres), size=count)] + rng.normal(
        scale=0.14, size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_tree_traversal_matches_brute_force(dimensions):
    left, right = np.split(generate_clustered_embeddings(900, dimensions), [400])
    left[:5] = left[5]
    blocks = find_close_pairs(CoverTree.build(left), CoverTree.build(right), 0.98)
    actual = sorted(
        pair
        for left_indices, right_indices, _ in blocks
        for pair in zip(left_indices, right_indices)
    )
    assert actual == list(zip(*np.nonzero(left @ right.T >= 0.98))) != []


def test_cover_tree_satisfies_nesting_and_radius_invariants():
    tree = CoverTree.build(generate_clustered_embeddings(500, 3))

    def check_subtree(node: int, max_radius: float) -> list[int]:
        if tree.first_child[node] == node:
            return [tree.centre[node]]
        leaves = [
            point
            for child in tree.children(np.array([node]))
            for point in check_subtree(child, max_radius / 2)
        ]
        assert leaves[0] == tree.centre[node]
        assert (
            np.linalg.norm(tree.points[leaves] - tree.points[leaves[0]], axis=1).max()
            <= tree.radius[node]
            <= max_radius
        )
        return leaves

    assert sorted(check_subtree(0, 2.0)) == list(range(500))


@pytest.mark.parametrize("dimensions", [3, 32])
def test_cell_partitioning_preserves_all_edges(vectors, as_if_large, dimensions):
    points = generate_clustered_embeddings(600, dimensions)
    points[400:] = points[7]
    labels = (np.arange(600) % 4 == 0).astype(int)
    adjacency = (
        (points @ points.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = reference_component_ids(range(600), zip(*np.nonzero(adjacency)))
    df = vectors(
        [
            (vec_id, point.tolist(), int(labels[vec_id]))
            for vec_id, point in enumerate(points)
        ]
    )
    rows = collect_and_check_passthrough(mark_similar_vectors(df, cell_rows=25))
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in rows} == {
        vec_id: (adjacency[vec_id].sum(), component_id, component_id == vec_id)
        for vec_id, component_id in component_ids.items()
    }


def test_pairs_include_cosine_similarity(vectors):
    points = generate_clustered_embeddings(200, 4)
    cosines = np.triu(points @ points.T, 1)
    pairs_df = find_similar_pairs(
        vectors([(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]),
        cell_rows=120,
    )
    expected = {
        (left_id, right_id): pytest.approx(cosines[left_id, right_id])
        for left_id, right_id in zip(*np.nonzero(cosines >= 0.98))
    }
    assert {
        (row.left_id, row.right_id): row.cosine for row in pairs_df.collect()
    } == expected


def test_edge_case_rows(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, -inf],
    ] * 2
    isolated_rows = [
        (100 + index, vector, 0) for index, vector in enumerate(invalid_vectors)
    ]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 0),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    isolated_rows += [(23, [1.0, 2.0], 1), (24, [-1.0, -2.0], 0)]
    similar_rows = [
        (4, [1.0, 2.0], 0),
        (4, [1.0, 2.0], 0),
        (3, [1e300, 2.1e300], 0),
        (5, [1e-300, 2e-300], 0),
    ]
    marked_rows = collect_and_check_passthrough(
        mark_similar_vectors(vectors(isolated_rows + similar_rows))
    )
    actual = [(row.vec_id, row.n_links, row.component_id) for row in marked_rows]
    assert Counter(actual) == Counter(
        [(row[0], 0, row[0]) for row in isolated_rows]
        + [(row[0], 3, 3) for row in similar_rows]
    )


def test_empty_input(vectors):
    assert mark_similar_vectors(vectors([])).collect() == []


def test_report_on_sample_corpus(spark, sample_corpus):
    assert_report_matches_sql(spark, embedding_components, sample_corpus)
