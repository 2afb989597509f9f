"""Vectorized construction and search of multiple Burkhard-Keller (BK) trees over 64-bit fingerprints.

A forest is stored as the concatenation of each tree's distinct values, plus each node's parent index. Children are
keyed by their Hamming distance to the parent. A root is the first node of its tree and is its own parent.
"""

from collections.abc import Iterator

import numpy as np

from corater.llm.ragged import lengths_to_offsets, slice_by_weight, concat_ranges

_NUM_DISTANCES = 65

# Number of (query, node) pairs per batch. A search never visits a node twice, so this bounds memory usage.
_PAIR_BATCH_SIZE = 1 << 22


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build all trees one level at a time, returning the same parent indices as inserting their values in order."""
    parent = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    pending = np.flatnonzero(parent != np.arange(len(values)))
    while len(pending):
        _, first_index, edge_index = np.unique(
            _compute_edge_keys(values, parent, pending),
            return_index=True,
            return_inverse=True,
        )
        child = pending[first_index[edge_index]]
        should_descend = child != pending
        pending = pending[should_descend]
        parent[pending] = child[should_descend]
    return parent


def search(
    values: np.ndarray,
    parent: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, value) pairs within Hamming distance `radius`, searching each query's own tree.

    By the triangle inequality, only edges within `radius` of the query's distance to a node can lead to a match.
    """
    children = np.flatnonzero(parent != np.arange(len(values)))
    children = children[np.argsort(_compute_edge_keys(values, parent, children))]
    edge_keys = _compute_edge_keys(values, parent, children)
    roots = lengths_to_offsets(sizes)
    for batch in slice_by_weight(sizes[tree_ids], _PAIR_BATCH_SIZE):
        query = queries[batch]
        node = roots[tree_ids[batch]]
        while len(query):
            distance = _hamming_distance(query, values[node])
            yield query[distance <= radius], values[node[distance <= radius]]
            start = np.searchsorted(
                edge_keys, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                edge_keys,
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            query = np.repeat(query, end - start)
            node = children[concat_ranges(start, end - start)]


def _compute_edge_keys(
    values: np.ndarray, parent: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return parent[nodes] * _NUM_DISTANCES + _hamming_distance(
        values[nodes], values[parent[nodes]]
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
