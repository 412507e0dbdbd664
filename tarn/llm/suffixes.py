"""Minimizers, suffix arrays and longest previous factors over byte arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tarn.llm.arrays import HASH_MULTIPLIER, combine_hashes, concat_ranges, run_starts

# Windows per iteration, sized to fit the CPU cache. Positions within a batch, including the last
# window's minimizer candidates, must fit in 16 bits.
WINDOW_BATCH_SIZE = 1 << 14
MAX_CHOICES = 1 << 10
SUFFIX_BATCH_SIZE = 1 << 13


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each `length`-byte n-gram. `data` must be at least that long."""
    covered = min(length, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) - covered + 1, "<u8", padded, strides=(1,))
    hashes = (uint64_view & np.uint64(256**covered - 1)) * HASH_MULTIPLIER
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def max_run_length(window_size: int) -> int:
    """Return the maximum number of consecutive windows that can share a minimizer."""
    return min(window_size - (window_size - 1) // 3, MAX_CHOICES)


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share a minimizer.

    A window's minimizer is its lowest-hashing n-gram, with n about a third of `window_size` bytes,
    and the anchor is that hash. Identical windows have the same anchor at the same offset, so they
    fall in different runs. `offsets` delimits the texts, and every window that lies within a single
    text belongs to exactly one run.
    """
    n_candidates = max_run_length(window_size)
    crosses_boundary = np.zeros(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
    positions = np.arange(WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint32)
    runs = [(np.empty(0, np.int64),) * 3]
    for base in range(0, len(data) - window_size + 1, WINDOW_BATCH_SIZE):
        hashes = hash_ngrams(
            data[base : base + WINDOW_BATCH_SIZE + window_size - 1],
            window_size - n_candidates + 1,
        )
        minimizers = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | positions[
            : len(hashes)
        ]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        is_invalid = crosses_boundary[base : base + len(minimizers)]
        run_offsets = np.flatnonzero(run_starts(minimizers, is_invalid))
        counts = np.diff(run_offsets, append=len(minimizers))[~is_invalid[run_offsets]]
        run_offsets = run_offsets[~is_invalid[run_offsets]]
        runs.append(
            (
                base + run_offsets,
                counts,
                hashes[minimizers[run_offsets] & 0xFFFF].view(np.int64),
            )
        )
    starts, counts, anchors = map(np.concatenate, zip(*runs))
    return starts, counts, anchors


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least that long.

    Returns the sort order and the longest common prefix (LCP) array, which holds the length of the
    prefix that each sorted suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    lcp = np.zeros(len(order), np.int32)
    for batch_start in range(1, len(order), SUFFIX_BATCH_SIZE):
        rows = prefixes.take(
            order[batch_start - 1 : batch_start + SUFFIX_BATCH_SIZE], axis=0
        )
        mismatches = np.ones((len(rows) - 1, depth + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :depth])
        lcp[batch_start : batch_start + SUFFIX_BATCH_SIZE] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest earlier match, or 0 if it is below `at_least`.

    All arrays are in suffix order. The LCP never grows with distance in that order, so the best
    earlier match is the nearest suffix on either side that has a smaller position.
    """
    previous_lcp = _match_previous_smaller(positions, lcp, at_least)
    next_lcp = _match_previous_smaller(positions[::-1], np.roll(lcp[::-1], 1), at_least)
    return np.maximum(previous_lcp, next_lcp[::-1])


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= at_least)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointers[skipped],
        )
        active = active[lcp[active] >= at_least]
    return np.where(lcp >= at_least, lcp, 0)
