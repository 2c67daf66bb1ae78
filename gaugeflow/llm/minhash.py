"""Word shingling, MinHash signatures, and pairwise signature and Jaccard comparison in a block."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from gaugeflow.llm.collisions import collision_threshold

# 2**64 divided by the golden ratio, an odd multiplier that mixes well.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling, MinHash and threshold settings for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``. Signatures have ``coordinates`` values. For a pair exactly at the threshold, the
    probability of a false negative (too few matching values) is at most ``miss``; it drops sharply
    for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                "These shingles and coordinates can't tell such a similarity"
            )

    @cached_property
    def min_matches(self) -> int:
        """The number of coordinates that must match to make a pair a candidate for verification."""
        return collision_threshold(self.coordinates, self.percent / 100, self.miss)

    @cached_property
    def _permutations(self) -> np.ndarray:
        multipliers = [
            xxh3_64_intdigest(b"%d" % coordinate) | 1
            for coordinate in range(self.coordinates)
        ]
        return np.array(multipliers, np.uint64)[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of ``text``.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * np.uint64(
                _HASH_MULTIPLIER
            )
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum shingle hash under each 64-bit permutation."""
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def colliding(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the signature pairs with at least ``min_matches`` collisions.

        Input signatures are reduced to one byte per coordinate, which can only add collisions.
        """
        values = (
            np.frombuffer(b"".join(signatures), np.uint8)
            .reshape(len(signatures), -1)
            .T.copy()
        )
        batch_size = max(1, 2**22 // len(signatures) ** 2)
        matches = np.zeros((len(signatures),) * 2, np.min_scalar_type(self.coordinates))
        for start in range(0, self.coordinates, batch_size):
            batch = values[start : start + batch_size]
            is_equal = (batch[:, :, None] == batch[:, None, :]).view(np.uint8)
            matches += is_equal.sum(axis=0, dtype=matches.dtype)
        return matches >= self.min_matches

    def alike(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets ``percent``."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)
        thresholds = self.percent * (sizes[:, None] + sizes)
        return ((100 + self.percent) * intersections >= thresholds) & (
            intersections > 0
        )


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying an incidence matrix by its transpose.

    Only shingles that occur in at least two sets get a column, and columns are processed in batches.
    """
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    equals_prev, equals_next = np.zeros((2, len(shingles)), bool)
    equals_prev[1:] = equals_next[:-1] = shingles[1:] == shingles[:-1]
    is_shared = equals_prev | equals_next
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    set_ids = set_ids[is_shared]

    intersections = np.zeros((len(shingle_sets),) * 2)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(*columns.searchsorted([start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), columns[batch][-1] - start + 1), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections
