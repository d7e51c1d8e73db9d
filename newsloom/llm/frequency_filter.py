"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to that one.
A lookup probes successive levels until one misses. A level can be overestimated but never underestimated, and each
extra level of error requires another false positive. All bits of a probe lie in one 64-bit word.
"""

from typing import NamedTuple

import numpy as np

from newsloom.llm import batches

_BITS_PER_PROBE = 5


class Quantizer(NamedTuple):
    """Maps counts to levels. Level 0 is a count of zero; level ``j`` covers ``[floors[j], floors[j + 1])``."""

    floors: np.ndarray

    @classmethod
    def with_base(cls, base: float) -> "Quantizer":
        if base <= 1:
            raise ValueError("the base must be above 1")
        powers = base ** np.arange(np.log(2.0**63) / np.log(base) + 1)
        return cls(np.unique(np.append(np.ceil(powers), 0)))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.floors, counts, side="right") - 1

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return ((self.floors[:-1] + self.floors[1:] - 1) / 2).take(levels, mode="clip")


class FrequencyFilter(NamedTuple):
    """Concatenated shards, each built and sized independently. A shard alone gives the same results for its keys."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, levels: np.ndarray, bits_per_insert: int
    ) -> "FrequencyFilter":
        shard = cls.of_shard(
            np.zeros(int(levels.sum()) * bits_per_insert // 64 + 1, np.uint64)
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(
                shard.words, *_probe(keys, level, np.uint64(len(shard.words)))
            )
        return shard

    @classmethod
    def of_shard(cls, words: np.ndarray) -> "FrequencyFilter":
        return cls(words, np.array([0, len(words)]))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = assign_shards(keys, len(self.offsets) - 1)
        starts = self.offsets[shard_ids]
        sizes = np.diff(self.offsets).astype(np.uint64)[shard_ids]
        key_levels = np.zeros(len(keys), np.int16)
        active = np.flatnonzero(sizes)
        for level in range(1, np.iinfo(key_levels.dtype).max):
            word_indices, masks = _probe(keys[active], level, sizes[active])
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            key_levels[active] = level
        return key_levels


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also in shard order."""
    return _scale_to_range(keys, np.uint64(shard_count))


def _probe(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = batches.mix64(keys + np.full(1, level, np.uint64) * batches.GOLDEN_GAMMA)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> (6 * i) & 63)
    return _scale_to_range(hashes, sizes), masks


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * sizes >> 32).view(np.int64)
