import math

import numpy as np
import pytest

from tallygrid.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from tallygrid.llm.embeddings import embedding_groups
from tallygrid.llm.jobs import cover_tree_dedup
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    find_connected_components,
    write_table,
)

SCHEMA = "vec_id bigint, embedding array<double>, label bigint"


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))[rng.integers(0, 6, count)]
    noise_scale = rng.choice([1e-9, 0.02, 0.14, 1.0], (count, 1))
    points = centres + noise_scale * rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_child_nodes_are_nested_with_halved_radii():
    tree, _ = CoverTree.build(make_clustered_vectors(1, 600, 4))
    for node in np.flatnonzero(tree.radii):
        children, _ = tree.descend(np.array([node]))
        members = tree.points[tree.starts[node] : tree.stops[node]]
        assert cosine_to_distance(members @ members[0]).max() <= tree.radii[node]
        assert tree.starts[children[0]] == tree.starts[node]
        assert (
            tree.radii[children].max()
            <= 2 ** math.ceil(math.log2(tree.radii[node])) / 2 + 1e-5
        )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_finds_each_similar_pair_once(dimensions):
    points = make_clustered_vectors(2, 900, dimensions)
    left = CoverTree.build(points[:500])[0]
    right = CoverTree.build(points[500:])[0]
    match_counts = np.zeros((500, 400), int)
    num_node_pairs = 0
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, 0.98):
        num_node_pairs += len(left_nodes)
        for a, b in zip(left_nodes, right_nodes):
            match_counts[
                left.starts[a] : left.stops[a], right.starts[b] : right.stops[b]
            ] += 1
    assert (match_counts == (left.points @ right.points.T >= 0.98)).all()
    assert num_node_pairs < match_counts.sum()


def test_groups_across_many_cells_match_brute_force(spark):
    points = make_clustered_vectors(3, 500, 8)
    points[:150] = points[0]
    labels = np.arange(500) % 3 // 2
    ids = np.random.default_rng(4).permutation(500) - 100
    adjacency = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in zip(ids.tolist(), degrees)
    ]

    scaled = points * np.resize([1, 3, 1e-200, 1e200, 0.7], (500, 1))
    df = documents(spark, zip(ids.tolist(), scaled.tolist(), labels.tolist()), SCHEMA)
    assert to_sorted_tuples(
        embedding_groups(df, cell_points=40).collect()
    ) == to_sorted_tuples(expected)


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark, tmp_path):
    unit = [1.0, 0.0, 0.0, 0.0]
    at_threshold = [49.0, 9.0, 3.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        *([1.0, 0.0, 0.0, value] for value in (None, math.nan, math.inf)),
    ]
    unmatched = [(vector, 1) for vector in invalid_vectors * 2]
    unmatched += [(unit, None)] * 2 + [(unit, 2), (unit[:3], 1)]
    rows = [(1, unit, 1), (1, unit, 1), (2, at_threshold, 1), (None, unit, 1)]
    rows += [(vec_id, *row) for vec_id, row in enumerate(unmatched, start=10)]
    write_table(
        tmp_path,
        "embeddings",
        **dict(zip(("vec_id", "embedding", "label"), zip(*rows)))
    )

    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows[3:]]
    assert to_sorted_tuples(
        cover_tree_dedup(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(documents(spark, [], SCHEMA)).isEmpty()
