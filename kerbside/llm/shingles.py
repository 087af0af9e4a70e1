"""Sets of word shingles and their MinHash signatures."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

WORDS = 5
# A signature holds one minimum for each place in each tree of the LSH forest
TREES, DEPTH = 16, 8
REMEMBERED_WORDS = 500_000

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


@lru_cache(maxsize=1)
def multipliers() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2 ** 63, (TREES * DEPTH, 1), np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Texts to sets of 64-bit shingle hashes; hashes of words are remembered from text to text."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            found = self.words[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted distinct hashes of the runs of five words; of all words where there are fewer; none without words.

        Words end at ASCII white space, and only A to Z are lower-cased.
        """
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(words) < WORDS:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
        each = np.fromiter(map(self._hash, words), np.uint64, len(words))
        count = len(each) - WORDS + 1
        mixed = each[:count] * MIX[0]
        for i in range(1, WORDS):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[i] + each[i:i + count]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[1]
        return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a non-empty set under TREES * DEPTH hash functions, 32 bits each."""
    least = np.full((TREES * DEPTH, 1), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, at:at + 4096] * multipliers()).min(1, keepdims=True))
    return (least[:, 0] >> np.uint64(32)).astype(np.uint32)


def set_print(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that agree for equal sets: two sums of mixed hashes."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * MIX[3]
    return int(shingles.sum(dtype=np.uint64).astype(np.int64)), int((mixed ^ (mixed >> np.uint64(30))).sum(dtype=np.uint64).astype(np.int64))
