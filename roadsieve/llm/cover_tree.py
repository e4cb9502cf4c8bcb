"""In-memory cover tree for the unit vectors in one task, and dual-tree traversal for similarity search.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Uses Euclidean distance, which
ranks pairs of unit vectors in the same order as cosine similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from roadsieve.llm.arrays import expand_group_indices

# Added to every distance bound. Much larger than floating-point error, so rounding never prunes a valid pair.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_max_distance(min_cosine: float) -> float:
    """Convert a cosine similarity threshold to an upper bound on the distance between unit vectors."""
    return (2 - 2 * min_cosine) ** 0.5 + DISTANCE_TOLERANCE


class CoverTree(NamedTuple):
    """Cover tree stored as parallel node arrays, root first. A leaf holds one point and is its own only child.

    All points in a node's subtree are within ``radius`` of its ``centre``. A node shares its centre with its first
    child. Sibling centres are separated by more than their covering radius, which halves at each level.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> Self:
        """Build the tree top down, skipping levels at which a node would be its own only child."""
        queue, nodes = [(np.arange(len(points)), 2.0)], []
        for node_id, (members, scale) in enumerate(queue):
            if len(members) == 1:
                nodes.append((members[0], 0.0, node_id, 1))
                continue
            subset = points[members]
            radius = np.linalg.norm(subset - subset[0], axis=1).max()
            scale /= 2
            while scale >= radius > DISTANCE_TOLERANCE:
                scale /= 2
            children = (
                _build_greedy_cover(subset, scale)
                if radius > DISTANCE_TOLERANCE
                else np.arange(len(subset))[:, None]
            )
            nodes.append((members[0], radius, len(queue), len(children)))
            queue += [(members[child], scale) for child in children]
        return cls(points, *map(np.array, zip(*nodes)))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of all the given nodes as one flat array."""
        parent_idx, child_offsets = expand_group_indices(self.n_children[nodes])
        return self.first_child[nodes][parent_idx] + child_offsets


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left indices, right indices, cosines) for all pairs with cosine >= ``min_cosine``.

    Each left node is traversed together with its remaining candidate nodes on the right. A pair of subtrees is
    pruned when the distance between their centres exceeds the distance threshold plus both radii.
    """
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        node, candidates = stack.pop()
        left_nodes = left.children(node)
        right_nodes = right.children(candidates)
        cosines = (
            left.points[left.centre[left_nodes]]
            @ right.points[right.centre[right_nodes]].T
        )
        max_distance = (
            cosine_to_max_distance(min_cosine)
            + left.radius[left_nodes, None]
            + right.radius[right_nodes]
        )
        rows, columns = np.nonzero(cosines >= 1 - max_distance**2 / 2)
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns]
        cosines = cosines[rows, columns]

        is_leaf_pair = (left.first_child[left_nodes] == left_nodes) & (
            right.first_child[right_nodes] == right_nodes
        )
        is_match = is_leaf_pair & (cosines >= min_cosine)
        yield left.centre[left_nodes[is_match]], right.centre[
            right_nodes[is_match]
        ], cosines[is_match]
        next_nodes, starts = np.unique(left_nodes[~is_leaf_pair], return_index=True)
        stack += zip(
            next_nodes[:, None], np.split(right_nodes[~is_leaf_pair], starts[1:])
        )


def _build_greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily partition points into balls centred on uncovered points. Return each ball's indices, centre first."""
    is_near = points @ points.T >= 1 - radius**2 / 2
    np.fill_diagonal(is_near, True)
    is_uncovered = np.ones(len(points), bool)
    balls = []
    for point_idx in range(len(points)):
        if is_uncovered[point_idx]:
            balls.append(np.flatnonzero(is_near[point_idx] & is_uncovered))
            is_uncovered[balls[-1]] = False
    return balls
