"""A hierarchical index of 64-bit fingerprints in Gray order, for Hamming distance similarity search.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Adjacent fingerprints in Gray order share most of their leading bits. Each node stores the bits common to all
fingerprints in its subtree, except those already stored by an ancestor. A search accumulates the Hamming distance
to those bits as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from newsloom.llm import batches

_FAN_OUT = 4
# Maximum number of (fingerprint, node) pairs a search expands at once, which bounds memory usage.
_FRONTIER_SIZE = 1 << 14


class TreeLevel(NamedTuple):
    """The nodes at one height. ``children`` are offsets into the level below; ``first`` is a node's first leaf."""

    masks: np.ndarray
    patterns: np.ndarray
    children: np.ndarray
    first: np.ndarray


class GrayIndex(NamedTuple):
    """One tree per shard. ``levels[0]`` holds the leaves, one per fingerprint, and ``levels[-1]`` holds the roots."""

    fingerprints: np.ndarray
    shards: np.ndarray
    levels: list[TreeLevel]

    def links(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield ``(2, n)`` index arrays of same-shard fingerprint pairs within ``max_distance``, without duplicates."""
        all_indices = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self.levels) - 1,
                all_indices,
                self.shards,
                np.zeros(len(all_indices), np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            if height < len(self.levels) - 1:
                children = self.levels[height + 1].children
                counts = children[nodes + 1] - children[nodes]
                queries = np.repeat(queries, counts)
                distances = np.repeat(distances, counts)
                nodes = batches.ranges(children[nodes], counts)
            level = self.levels[height]
            distances += np.bitwise_count(
                (self.fingerprints[queries] & level.masks[nodes])
                ^ level.patterns[nodes]
            )
            matches = np.flatnonzero(
                (distances <= max_distance) & (level.first[nodes] < queries)
            )
            if height == 0:
                yield np.stack([queries[matches], nodes[matches]])
                continue
            for start in range(0, len(matches), _FRONTIER_SIZE):
                batch = matches[start : start + _FRONTIER_SIZE]
                stack.append(
                    (height - 1, queries[batch], nodes[batch], distances[batch])
                )


def build_index(fingerprints: np.ndarray, offsets: np.ndarray) -> GrayIndex:
    """Index several shards of unsigned fingerprints at once. Every shard must be non-empty."""
    shards = batches.row_indices(offsets)
    leaves = fingerprints[np.lexsort((gray_rank(fingerprints), shards))]
    first = np.arange(len(leaves))
    children = np.empty(0, np.intp)
    widths = np.diff(offsets)
    common_bits = np.full(len(leaves), ~np.uint64(0))
    levels = []
    while len(first) > len(widths):
        starts = np.flatnonzero(batches.ranges(0, widths) % _FAN_OUT == 0)
        child_offsets = np.append(starts, len(first))
        parent_bits = ~(
            np.bitwise_and.reduceat(leaves, first[starts])
            ^ np.bitwise_or.reduceat(leaves, first[starts])
        )
        masks = common_bits & ~np.repeat(parent_bits, np.diff(child_offsets))
        levels.append(TreeLevel(masks, leaves[first] & masks, children, first))
        first = first[starts]
        children = child_offsets
        common_bits = parent_bits
        widths = -(-widths // _FAN_OUT)
    return GrayIndex(
        leaves,
        shards,
        [*levels, TreeLevel(common_bits, leaves[first] & common_bits, children, first)],
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes
