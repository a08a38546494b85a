"""A BK-tree over a bounded set of 64-bit fingerprints, built and searched one level at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64

# Probes traverse the tree in batches of this size, so search memory is bounded by the size of the tree.
_PROBE_BATCH_SIZE = 128


def build_bk_tree(values: np.ndarray) -> np.ndarray:
    """Insert distinct ``values`` in order and return their parent indices. The first is the root and its own parent.

    A value becomes a node's child unless an existing child has the same Hamming distance; then it descends into that.
    """
    parents = np.zeros(len(values), np.int32)
    pending = np.arange(1, len(values))
    while len(pending):
        edge_keys = parents[pending] * (BITS + 1) + np.bitwise_count(
            values[pending] ^ values[parents[pending]]
        )
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx[edge_idx]]
        should_descend = pending != children
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return parents


def search_within_radius(
    values: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for pairs within Hamming distance ``radius``.

    At a node with distance d, the triangle inequality prunes all edges except those keyed d - radius to d + radius.
    """
    children = np.zeros((len(values), BITS + 1 + 2 * radius), np.int32)
    children[parents, np.bitwise_count(values ^ values[parents]) + radius] = np.arange(
        len(values)
    )
    children_in_range = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_idx = np.arange(
            batch_start, min(batch_start + _PROBE_BATCH_SIZE, len(probes))
        )
        node_idx = np.zeros_like(probe_idx)
        while len(probe_idx):
            distance = np.bitwise_count(probes[probe_idx] ^ values[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            candidates = children_in_range[node_idx, distance]
            pair_idx, edge_idx = np.nonzero(candidates)
            probe_idx = probe_idx[pair_idx]
            node_idx = candidates[pair_idx, edge_idx]
