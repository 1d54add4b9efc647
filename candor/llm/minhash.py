"""Word shingling and MinHash signatures, split into half keys for tensored LSH banding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import xxhash

from candor.functions.sampling import SEED
from candor.llm.tasks import run_start_mask

BITMAP_WORDS = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def _words(text: bytes) -> list[bytes]:
    """Lowercase and tokenize the text. On bytes, only ASCII letters and ASCII whitespace are recognized."""
    return text.lower().split()


def _extend_hashes(digest: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend 64-bit hashes of sequences by one more value each."""
    mixed = (digest + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap by flipping one bit per shingle. Hamming distance lower-bounds the symmetric difference size."""
    flips = np.bincount(
        (hashes % np.uint64(64 * BITMAP_WORDS)).view(np.int64),
        minlength=64 * BITMAP_WORDS,
    )
    return np.packbits(flips % 2).view(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Near-duplicate criterion: the Jaccard similarity of two texts' shingle sets is at least `min_percent`.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased. A shorter text is a single
    shingle. A text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must lie between 1 and 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = _words(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _words(text)), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = _extend_hashes(hashes, word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[run_start_mask(hashes)]

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )


@dataclass(frozen=True)
class LshBanding:
    """Tensored LSH banding: each pair of a document's half keys forms its key in one hash table.

    Two documents collide in a table if any two of their half keys match. For example, 28 half keys of 4 minhashes
    give 378 tables with 8-minhash keys, using 112 minhashes where independent bands would need 3,024.
    """

    n_half_keys: int
    hashes_per_half: int = 4
    seed: int = SEED

    @classmethod
    def for_similarity(
        cls, similarity: JaccardSimilarity, max_miss_rate: float = 1e-5
    ) -> LshBanding:
        """Choose the fewest half keys whose false negative rate at the threshold is at most `max_miss_rate`.

        Lower thresholds use shorter half keys to keep the number of tables in the hundreds.
        """
        threshold = similarity.min_percent / 100
        hashes_per_half = max(
            (n for n in range(1, 5) if threshold**n >= 0.4), default=1
        )
        bandings = (cls(n_half_keys, hashes_per_half) for n_half_keys in count(2))
        return next(
            banding
            for banding in bandings
            if banding.miss_probability(threshold) <= max_miss_rate
        )

    def miss_probability(self, jaccard: float) -> float:
        match_prob = jaccard**self.hashes_per_half
        return (1 - match_prob) ** (self.n_half_keys - 1) * (
            1 + (self.n_half_keys - 1) * match_prob
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, one per minhash. Multiplying by an odd number permutes the 64-bit hashes."""
        shape = (self.hashes_per_half * self.n_half_keys, 1)
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        ) | np.uint64(1)

    def half_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the half keys for a set of shingle hashes. An empty set produces no keys."""
        batches = [
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        ]
        if not batches:
            return np.zeros(0, np.int64)
        signature = np.minimum.reduce(
            [(self._multipliers * batch).min(axis=1) for batch in batches]
        )
        keys = np.arange(self.n_half_keys, dtype=np.uint64)
        for minhashes in signature.reshape(self.hashes_per_half, self.n_half_keys):
            keys = _extend_hashes(keys, minhashes)
        return keys.view(np.int64)
