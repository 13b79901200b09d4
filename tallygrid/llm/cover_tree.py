"""A cover tree over the unit vectors of one task, and dual-tree traversal for similarity search.

See Beygelzimer, Kakade and Langford (2006). A node consists of a centre and the points within its
covering radius. Its children cover those points with balls whose radius is the next lower power of
two. The first child has the same centre as its parent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallygrid.llm import arrays

# Added to every radius; well above the rounding error of a distance computed from a cosine.
DISTANCE_TOLERANCE = 1e-6

_MAX_LEAF_POINTS = 16
_NODES_PER_STEP = 256


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def split_node(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the covering radius around `points[0]` and each child's point indices, centre first."""
    radius = float(cosine_to_distance((points @ points[0]).min()))
    if len(points) <= _MAX_LEAF_POINTS or radius <= DISTANCE_TOLERANCE:
        return radius + DISTANCE_TOLERANCE, list(np.arange(len(points))[:, None])
    min_cosine = 1 - (2 ** np.ceil(np.log2(radius) - 1)) ** 2 / 2
    uncovered = np.ones(len(points), bool)
    children = []
    for centre in range(len(points)):
        if uncovered[centre]:
            in_ball = uncovered[centre:] & (
                points[centre:] @ points[centre] > min_cosine
            )
            in_ball[0] = True
            children.append(centre + in_ball.nonzero()[0])
            uncovered[children[-1]] = False
    return radius + DISTANCE_TOLERANCE, children


@dataclass(frozen=True)
class CoverTree:
    """Node `i` holds `points[starts[i]:stops[i]]`, centre first. A single-point leaf has radius 0."""

    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build the tree and return it with the permutation applied to `points`."""
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii = []
        child_bounds = [1]
        for start, stop in nodes:
            members = order[start:stop].copy()
            radius, children = (
                split_node(points[members]) if len(members) > 1 else (0.0, [])
            )
            for child in children:
                order[start : start + len(child)] = members[child]
                nodes.append((start, start + len(child)))
                start += len(child)
            radii.append(radius)
            child_bounds.append(len(nodes))
        starts, stops = np.array(nodes).T
        return (
            cls(points[order], starts, stops, np.array(radii), np.array(child_bounds)),
            order,
        )

    def descend(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' children and the child count per node. A leaf is its own child."""
        starts = self.child_bounds[nodes]
        counts = self.child_bounds[nodes + 1] - starts
        starts = np.where(counts > 0, starts, nodes)
        counts = np.maximum(counts, 1)
        return arrays.concat_ranges(starts, counts), counts


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover exactly the point pairs with cosine >= `min_cosine`, each once.

    A node pair is pruned if its centre distance minus both radii exceeds the distance threshold,
    and accepted if its centre distance plus both radii is within it. Only the rest are expanded.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, pair_mask = stack.pop()
        if len(left_nodes) > _NODES_PER_STEP:
            stack.append(
                (left_nodes[_NODES_PER_STEP:], right_nodes, pair_mask[_NODES_PER_STEP:])
            )
            left_nodes = left_nodes[:_NODES_PER_STEP]
            pair_mask = pair_mask[:_NODES_PER_STEP]
        cosines = (
            left.points[left.starts[left_nodes]]
            @ right.points[right.starts[right_nodes]].T
        )
        prune_distance = (max_distance + DISTANCE_TOLERANCE + left.radii[left_nodes])[
            :, None
        ] + right.radii[right_nodes]
        rows, columns = (pair_mask & (cosines >= 1 - prune_distance**2 / 2)).nonzero()

        cosines = cosines[rows, columns]
        radii = left.radii[left_nodes[rows]] + right.radii[right_nodes[columns]]
        accepted = np.where(
            radii > 0,
            cosine_to_distance(cosines) + radii <= max_distance,
            cosines >= min_cosine,
        )
        yield left_nodes[rows[accepted]], right_nodes[columns[accepted]]

        undecided = np.zeros(pair_mask.shape, bool)
        undecided[rows, columns] = ~accepted & (radii > 0)
        has_undecided = undecided.any(axis=1)
        is_leaf = left.radii[left_nodes] == 0
        for row in np.flatnonzero(has_undecided & ~is_leaf):
            left_children, _ = left.descend(left_nodes[[row]])
            right_children, _ = right.descend(right_nodes[undecided[row]])
            stack.append(
                (
                    left_children,
                    right_children,
                    np.ones((len(left_children), len(right_children)), bool),
                )
            )
        # Leaves cannot be expanded, so batch them and descend only the right tree.
        if len(undecided := undecided[has_undecided & is_leaf]):
            right_mask = undecided.any(axis=0)
            right_children, counts = right.descend(right_nodes[right_mask])
            pair_mask = undecided[:, right_mask].repeat(counts, axis=1)
            stack.append(
                (left_nodes[has_undecided & is_leaf], right_children, pair_mask)
            )
