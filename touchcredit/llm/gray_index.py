"""A tree index over 64-bit fingerprints for Hamming distance search.

Fingerprints that are adjacent in Gray code order share most of their bits. Each tree node covers a
contiguous range in that order and stores the bits common to the range that no ancestor already
covers. A search accumulates the distance as it descends and prunes a subtree as soon as the
distance exceeds the radius. Based on Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", 2015.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_MAX_FRONTIER = 1 << 15


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


class GrayIndex:
    """An index over Gray-ordered leaves, each given as the bitwise AND and OR of its fingerprints."""

    def __init__(self, and_bits: np.ndarray, or_bits: np.ndarray):
        self.leaf_count = len(and_bits)
        # Node masks and patterns for each level, from the leaves up, with one row per parent.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(and_bits) > 1 or (len(and_bits) and not self.levels):
            patterns, unions = (
                np.pad(bits, (0, -len(bits) % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)
                for bits in (and_bits, or_bits)
            )
            and_bits, or_bits = np.bitwise_and.reduce(
                patterns, 1
            ), np.bitwise_or.reduce(unions, 1)
            masks = ~(patterns ^ unions)
            if len(and_bits) > 1:
                masks &= (and_bits ^ or_bits)[:, None]
            self.levels.append((masks, patterns))

    def search(
        self, probes: np.ndarray, radius: int, start_leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, leaf) indices within ``radius`` on the leaf's common bits.

        Each probe only searches leaves at or after its index in ``start_leaves``.
        """
        all_probe_idx = np.arange(len(probes))
        root_frontier = (
            all_probe_idx,
            np.zeros_like(all_probe_idx),
            np.zeros(len(probes), np.uint8),
        )
        stack = [(len(self.levels) - 1, root_frontier)] if self.levels else []
        while stack:
            height, frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER:
                stack.append((height, [values[_MAX_FRONTIER:] for values in frontier]))
            probe_idx, parent, parent_distances = (
                values[:_MAX_FRONTIER] for values in frontier
            )

            masks, patterns = (nodes.take(parent, 0) for nodes in self.levels[height])
            distances = np.bitwise_count((patterns ^ probes[probe_idx, None]) & masks)
            distances = (distances + parent_distances[:, None]).ravel()
            within_radius = np.flatnonzero(distances <= radius)
            row, child = np.divmod(within_radius, _FAN_OUT)
            probe_idx = probe_idx[row]
            node = parent[row] * _FAN_OUT + child
            leaf_span = _FAN_OUT**height
            in_range = ((node + 1) * leaf_span > start_leaves[probe_idx]) & (
                node * leaf_span < self.leaf_count
            )
            if height == 0:
                yield probe_idx[in_range], node[in_range]
            elif in_range.any():
                next_frontier = (
                    probe_idx[in_range],
                    node[in_range],
                    distances[within_radius[in_range]],
                )
                stack.append((height - 1, next_frontier))
