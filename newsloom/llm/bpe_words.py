"""Vectorised byte-pair encoding of words by generating and verifying candidate tokens.

Greedy longest match generates each word's candidates. A token sequence is a valid BPE encoding if and only if every
adjacent pair is (van Antwerpen and Neubeck, "So many tokens, so little time", 2024), which can be checked by undoing
the merges at the boundary between the two tokens. Only words with an invalid pair fall back to full BPE merging.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd

from newsloom.llm import batches

_NO_MERGE_RANK = np.iinfo(np.int32).max
# A vectorised iteration costs the same for one word as for thousands, so cap the iterations a single word can need.
_LONG_WORD_THRESHOLD = 256


class Tokens(NamedTuple):
    """Token ids in text order, with their starting byte positions."""

    positions: np.ndarray
    ids: np.ndarray


class MergeTable:
    """BPE merge rules. Row ``rank`` of ``rules`` holds the left, right and merged token ids."""

    def __init__(self, rules: np.ndarray, byte_ids: np.ndarray, size: int) -> None:
        self.byte_ids, self.size = byte_ids, size
        self.lefts, self.rights, self.made = (
            np.ascontiguousarray(column) for column in rules.T
        )
        self.pairs = pd.Index(self.lefts * size + self.rights)
        self.made_at = np.full(size, -1)
        self.made_at[self.made] = ranks = np.arange(len(rules))
        inputs_defined = (
            np.maximum(self.made_at[self.lefts], self.made_at[self.rights]) < ranks
        )
        if not (inputs_defined & (self.made_at[self.made] == ranks)).all():
            raise ValueError(
                "every token must be made by one merge, of tokens that are made before it"
            )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left * self.size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's bytes encode to that pair, i.e. no merge across the boundary takes priority."""
        result = np.ones(len(left), bool)
        active, rank_limit = np.arange(len(left)), np.full(len(left), _NO_MERGE_RANK)
        while len(active):
            crosses_boundary = self.rank(left, right) < rank_limit
            result[active[crosses_boundary]] = False
            left_rank, right_rank = self.made_at[left], self.made_at[right]
            undo = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            active, left, right, left_rank, right_rank = (
                x[undo] for x in (active, left, right, left_rank, right_rank)
            )
            # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie with the one on its right.
            left_is_later = left_rank > right_rank
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self.rights[left_rank], left)
            right = np.where(left_is_later, right, self.lefts[right_rank])
        return result

    def apply(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Run exact BPE on the words, writing each id to ``token_at`` at its first byte and -1 at its other bytes."""
        lengths = ends - starts
        token_at[batches.ranges(starts, lengths)] = -1
        is_long = lengths > _LONG_WORD_THRESHOLD
        self._merge_in_step(data, starts[~is_long], lengths[~is_long], token_at)
        if is_long.any():
            ranks = dict(zip(self.pairs.tolist(), range(len(self.pairs)), strict=True))
            for start, end in zip(starts[is_long], ends[is_long], strict=True):
                token_at[start:end] = self._merge_by_heap(
                    self.byte_ids[data[start:end]].tolist(), ranks
                )

    def _merge_in_step(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Merge the lowest-rank pair of every unfinished word on each iteration, taking the leftmost on ties."""
        positions = batches.ranges(starts, lengths)
        ids = self.byte_ids[data[positions]]
        ranks = self.rank(ids, np.roll(ids, -1))
        while len(lengths):
            offsets = batches.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            unfinished = best >> 32 < _NO_MERGE_RANK
            merge_idx = best[unfinished] & 0xFFFFFFFF
            keep = np.repeat(unfinished, lengths)
            token_at[positions[~keep]] = ids[~keep]
            ids[merge_idx] = self.made[ranks[merge_idx]]
            ranks[merge_idx] = self.rank(
                ids[merge_idx], ids.take(merge_idx + 2, mode="clip")
            )
            ranks[merge_idx - 1] = self.rank(ids[merge_idx - 1], ids[merge_idx])
            keep[merge_idx + 1] = False
            positions = positions[keep]
            ids = ids[keep]
            ranks = ranks[keep]
            lengths = lengths[unfinished] - 1

    def _merge_by_heap(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one long word in O(n log n) using a heap and a linked list. Removed tokens are set to -1."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and ids[pos] >= 0 and next_pos[pos] < len(ids)
            return (
                ranks.get(ids[pos] * self.size + ids[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.made[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return ids


class Trie:
    """A prefix tree over token bytes. Node 0 is the root, and the edge at index ``i`` leads to node ``i + 1``."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        nodes = {b"": 0}
        for token in tokens:
            for length in range(1, len(token) + 1):
                nodes.setdefault(token[:length], len(nodes))
        self.edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self.ids = np.array([tokens.get(prefix, -1) for prefix in nodes])

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenise each span by greedy longest match. Return each token id at its first byte and -1 elsewhere."""
        token_at = np.full(len(data), -1)
        while len(starts):
            match_ends = starts.copy()
            active = np.arange(len(starts))
            pos = starts
            node = np.zeros(len(starts), np.int64)
            while len(active):
                node = self.edges.get_indexer(node << 8 | data[pos]) + 1
                pos = pos + 1
                matched = np.flatnonzero(self.ids[node] >= 0)
                token_at[starts[active[matched]]], match_ends[active[matched]] = (
                    self.ids[node[matched]],
                    pos[matched],
                )
                remaining = np.flatnonzero((node > 0) & (pos < ends[active]))
                active = active[remaining]
                pos = pos[remaining]
                node = node[remaining]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return token_at


def encode_words(
    data: np.ndarray, offsets: np.ndarray, trie: Trie, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words and return the flattened token ids with per-word offsets. Words must be non-empty."""
    is_word_start = np.zeros(len(data), bool)
    is_word_start[offsets[:-1]] = True
    # Verification works for any candidate sequence, so long words can be matched in chunks.
    chunk_starts = np.flatnonzero(
        batches.ranges(0, np.diff(offsets)) % _LONG_WORD_THRESHOLD == 0
    )
    token_at = trie.longest_matches(
        data, chunk_starts, np.append(chunk_starts, len(data))[1:]
    )
    candidates = _collect_tokens(token_at)
    boundaries = np.flatnonzero(~is_word_start[candidates.positions])
    invalid_boundaries = boundaries[
        ~merges.compatible(candidates.ids[boundaries - 1], candidates.ids[boundaries])
    ]
    fallback_words = np.unique(
        np.searchsorted(offsets, candidates.positions[invalid_boundaries]) - 1
    )
    merges.apply(data, offsets[fallback_words], offsets[fallback_words + 1], token_at)
    encoded = _collect_tokens(token_at)
    return encoded.ids, np.searchsorted(encoded.positions, offsets)


def _collect_tokens(token_at: np.ndarray) -> Tokens:
    positions = np.flatnonzero(token_at >= 0)
    return Tokens(positions, token_at[positions])
