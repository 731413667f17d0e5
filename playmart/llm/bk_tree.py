"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it (Burkhard and Keller, 1973). By the
triangle inequality, a search with radius r that is at distance d from a node need only follow the
edges from d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from playmart.llm.tasks import concat_ranges

_NUM_DISTANCES = 65
# Sentinel edge value for a root, which has no parent.
_ROOT = -1
_PROBE_BATCH_SIZE = 1024


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per ``offsets`` slice of ``nodes``, rooted at the slice's first node.

    Returns each node's incoming edge, encoded as ``65 * parent + distance``, where ``parent`` is an
    index relative to the tree's root. Each iteration adds one level to all trees.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(nodes), _ROOT, np.int32)
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + hamming_distance(
            nodes[pending], nodes[parents]
        )
        unique_keys, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = unique_keys - roots[children] * _NUM_DISTANCES
        pending = np.delete(pending, first_idx)
        parents = np.delete(children[inverse], first_idx)
    return edges


def search_trees(
    nodes: np.ndarray,
    offsets: np.ndarray,
    edges: np.ndarray,
    probes: np.ndarray,
    probe_offsets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for its slice of ``probes``, yielding matching probe and node indices."""
    children = np.flatnonzero(edges != _ROOT)
    keys = (np.repeat(offsets[:-1], np.diff(offsets)) * _NUM_DISTANCES + edges)[
        children
    ]
    order = np.argsort(keys)
    children, keys = children[order], keys[order]
    roots = np.repeat(offsets[:-1], np.diff(probe_offsets))

    for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
        node_idx = roots[batch_start : batch_start + _PROBE_BATCH_SIZE]
        probe_idx = batch_start + np.arange(len(node_idx))
        while len(probe_idx):
            distance = hamming_distance(probes[probe_idx], nodes[node_idx])
            is_match = distance <= radius
            yield probe_idx[is_match], node_idx[is_match]
            start_idx = np.searchsorted(
                keys, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            stop_key = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius + 1, _NUM_DISTANCES
            )
            counts = np.searchsorted(keys, stop_key) - start_idx
            probe_idx = np.repeat(probe_idx, counts)
            node_idx = children[concat_ranges(start_idx, counts)]
