"""Min-max hashing of shingle sets (Ji et al. 2013), and exact Jaccard comparison of small groups.

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both yields two values per permutation. They
are sampled from the union without replacement, so the fraction of matching values is an unbiased
similarity estimate, with lower variance than a MinHash signature of the same length.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarn.llm.arrays import Words, combine_hashes, lengths_to_offsets, hash_strings

SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding settings: `n_bands` bands of `band_size` values, two values per permutation.

    Minima fill the first half of the bands and maxima the second. With the defaults, the false
    negative rate is one in 170 million pairs at similarity 0.85, and one in 190,000 at 0.8.
    """

    n_bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.n_bands < 2 or self.n_bands % 2 or self.band_size < 1:
            raise ValueError("n_bands must be even, and both it and band_size positive")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in no band."""
        return (1 - similarity**self.band_size) ** self.n_bands

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: minima, then maxima. Empty sets get all zeros."""
        n_permutations = self.n_bands * self.band_size // 2
        sizes = np.array([len(shingles) for shingles in shingle_sets], int)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        extrema = np.zeros((2, n_permutations, len(shingle_sets)), np.uint32)
        if len(non_empty):
            values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
            permuted = np.empty_like(values)
            # The values are already hashed, and an odd multiplier permutes the 32-bit integers.
            multipliers = (
                np.random.default_rng(self.seed).integers(2**32, size=n_permutations)
                | 1
            )
            for i, multiplier in enumerate(multipliers.astype(np.uint32)):
                np.multiply(values, multiplier, out=permuted)
                extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
                extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * n_permutations, len(shingle_sets)).T

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH buckets per set: a 64-bit hash of each band's id and values."""
        bands = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.n_bands, self.band_size
        )
        band_ids = np.arange(1, self.n_bands + 1, dtype=np.uint64) + np.zeros_like(
            bands[:, :, 0]
        )
        return reduce(combine_hashes, np.moveaxis(bands, 2, 0), band_ids).view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A non-empty text with fewer than `shingle_words` words yields a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
    padding = shingle_words - 1
    hashes = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
    positions = np.arange(len(words.codes)) + padding * words.text_of
    hashes[positions] = hash_strings(words.distinct)[words.codes]
    shingles = reduce(
        combine_hashes, (np.roll(hashes, -shift) for shift in range(shingle_words))
    )
    counts = np.maximum(words.counts - padding, words.counts > 0)
    starts = lengths_to_offsets(words.counts + padding)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, n_left: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets whose Jaccard similarity is at least `threshold`.

    `shingles` holds the concatenated sets and `sizes` their lengths. The first `n_left` sets are
    compared with all remaining sets, or with each other if none remain. Intersection sizes are
    computed by multiplying 0/1 incidence matrices over the shingles that occur in multiple sets.
    """
    left_slice = slice(n_left)
    right_slice = slice(n_left if n_left < len(sizes) else 0, None)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.diff(shingles[order]) == 0
    eq_prev = np.append(False, is_repeat)
    eq_next = np.append(is_repeat, False)
    set_ids = set_ids[eq_prev | eq_next]
    shingle_ids = np.cumsum(~eq_prev[eq_prev | eq_next]) - 1

    intersections = np.zeros((n_left, len(sizes[right_slice])), np.int64)
    batch_bounds = np.flatnonzero(
        np.diff(shingle_ids // SHINGLE_BATCH_SIZE, prepend=-1, append=-1)
    )
    for start, end in pairwise(batch_bounds):
        columns = shingle_ids[start:end] - shingle_ids[start]
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], columns] = 1
        intersections += (incidence[left_slice] @ incidence[right_slice].T).astype(
            np.int64
        )
    unions = sizes[left_slice, None] + sizes[right_slice] - intersections
    left, right = np.nonzero(
        threshold.denominator * intersections >= threshold.numerator * unions
    )
    right += right_slice.start
    return left[left < right], right[left < right]
