"""Cached tokenization that encodes each distinct word once.

Byte-level BPE never merges across matches of its split pattern, and most matches are repeated
words. Texts are therefore split into pieces at guaranteed match boundaries, and only uncached
pieces are encoded.
"""

import os
import string
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from tarn.llm.arrays import unflatten_bytes, flatten_bytes, objects

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed into one binary value per text; read with `np.frombuffer(value, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Memory overhead per cache entry, excluding the bytes of the piece and its token ids.
CACHE_ENTRY_BYTES = 110

ALPHANUMERIC, PUNCTUATION, OTHER, SPACE, PERHAPS_SPACE = range(5)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = ALPHANUMERIC
BYTE_CLASSES[list(string.punctuation.encode())] = PUNCTUATION
BYTE_CLASSES[list(string.whitespace.encode())] = SPACE
# UTF-8 lead bytes of the non-ASCII whitespace characters.
BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3]] = PERHAPS_SPACE


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder of {filename}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, filename))


def find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets, including text boundaries, that preserve all `SPLIT_PATTERN` matches."""
    byte_classes = BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & (byte_classes[1:] <= OTHER)
    is_boundary[offsets - 1] = (
        False  # The lookahead from a text's last byte reads the next text.
    )
    is_boundary[1:-1] |= (byte_classes[:-1] <= PUNCTUATION) & (
        byte_classes[1:] == SPACE
    )
    is_boundary[1:-1] |= (byte_classes[:-1] == ALPHANUMERIC) & (
        byte_classes[1:] == PUNCTUATION
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class PieceEncoder:
    """Encodes batches of texts with `encode_pieces`, caching the packed token ids of each piece.

    When the cache exceeds `max_cache_bytes`, the newest entries are evicted until it is half full,
    since common words tend to be cached first.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
        max_cache_bytes: int,
    ):
        self._encode_pieces = encode_pieces
        self._limit = max_cache_bytes
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = find_piece_boundaries(data, offsets)
        pieces = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = self._look_up(objects(pieces.dictionary)).take(pieces.indices)
        packed, packed_offsets = flatten_bytes(encoded)
        return unflatten_bytes(
            packed, packed_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, pieces: np.ndarray) -> pa.Array:
        if self._memo_bytes > self._limit:
            while self._memo_bytes > self._limit // 2:
                piece, token_ids = self._memo.popitem()
                self._memo_bytes -= CACHE_ENTRY_BYTES + len(piece) + len(token_ids)
        encoded = np.fromiter(map(self._memo.get, pieces), object, len(pieces))
        is_miss = ~encoded.astype(bool)
        uncached = pieces[is_miss].tolist()
        encoded[is_miss] = new_ids = np.fromiter(
            self._encode_pieces(uncached), object, len(uncached)
        )
        self._memo.update(zip(uncached, new_ids))
        self._memo_bytes += CACHE_ENTRY_BYTES * len(uncached) + sum(
            map(len, chain(uncached, new_ids))
        )
        return pa.array(encoded, pa.large_binary())
