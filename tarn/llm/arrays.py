"""Flat byte and word arrays for vectorized processing of text batches."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# The odd 64-bit integer nearest to the golden ratio's fractional part, which mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at element offsets. Inverse of `flatten_bytes`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_in_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, n_bytes: int
) -> pa.Array:
    """Apply the row-wise `func` to slices of about `n_bytes` each. Longer rows are not split."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    slice_bounds = [0, *np.flatnonzero(np.diff(starts // n_bytes)) + 1, len(values)]
    return pa.concat_arrays(
        [func(values[start:end]) for start, end in pairwise(slice_bounds)]
    )


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy byte ranges from `data`. The ranges may overlap and should have similar lengths."""
    width = lengths.max(initial=1)
    windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return unflatten_bytes(
        windows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def objects(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert strings or bytes to a NumPy object array, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at zero."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. Row 0 is always set."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = objects(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MULTIPLIER
    return mixed


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, so each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Null texts have no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = codes != encoded.dictionary.index("").as_py()
        text_indices = word_lists.value_parent_indices().to_numpy()[is_nonempty]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, codes[is_nonempty], text_indices, counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one value per word occurrence in the batch."""
        return np.bincount(self.text_of, values, minlength=len(self.counts))
