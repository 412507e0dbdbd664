"""Byte-level BPE encoding and decoding using a ranks file.

The lookup has two tiers. A minimal perfect hash resolves pre-tokens that exactly match a vocabulary
entry. The rest start as a linked list of bytes, with a min-heap selecting the next pair to merge.
"""

import base64
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import repeat
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tarn.llm.arrays import unflatten_bytes, flatten_bytes, map_in_slices
from tarn.llm.perfect_hash import PerfectHash
from tarn.llm.pieces import SPLIT_PATTERN, TOKEN_ID_DTYPE, PieceEncoder
from tarn.llm.tasks import add_columns, cache_per_worker

# Sentinel for both ends of the linked list and for nodes removed by a merge.
NO_ID = -1
# Per-piece and per-token offsets use about 30 times as much memory as the text itself.
SLICE_BYTES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file of `base64 rank` lines. All 256 single bytes must have a rank."""
    fields = Path(path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single byte")
    return ranks


class _TwoTierLookup:
    """Encodes each text piece in a list as packed token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._slot_of = PerfectHash(ranks)
        self._slots = sorted(ranks.items(), key=lambda entry: self._slot_of(entry[0]))
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        merges = defaultdict(dict)
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    merges[ranks[token[:split_pos]]][ranks[token[split_pos:]]] = rank
        # Merge ranks, indexed by left id and then right id. The last entry is for `NO_ID`.
        self._merges = list(map(merges.get, range(max(ranks.values()) + 2), repeat({})))

    def __call__(self, pieces: list[bytes]) -> Iterator[bytes]:
        for piece in pieces:
            ids = []
            for pre_token in map(str.encode, self._split(piece.decode())):
                token, rank = self._slots[self._slot_of(pre_token)]
                ids += [rank] if token == pre_token else self._merge(pre_token)
            yield struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair (leftmost on ties) until no merges remain."""
        merges = self._merges
        ids = [NO_ID, *map(self._byte_ids.__getitem__, pre_token), NO_ID]
        prev_links = list(range(-1, len(ids) - 1))
        next_links = list(range(1, len(ids) + 1))
        # Pack rank (high bits) and position (low bits) into one int; tuples are slower to compare.
        shift = len(ids).bit_length()
        position_mask = (1 << shift) - 1
        heap = [
            rank << shift | left
            for left in range(1, len(pre_token))
            if (rank := merges[ids[left]].get(ids[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left, rank = entry & position_mask, entry >> shift
            right = next_links[left]
            if merges[ids[left]].get(ids[right]) != rank:
                continue
            ids[left], ids[right] = rank, NO_ID
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (pair_rank := merges[ids[prev_pos]].get(rank)) is not None:
                heappush(heap, pair_rank << shift | prev_pos)
            if (pair_rank := merges[rank].get(ids[next_pos])) is not None:
                heappush(heap, pair_rank << shift | left)
        return [token for token in ids if token != NO_ID]


class BytePairCodec:
    """Encodes Arrow text arrays as packed token ids and decodes them back."""

    def __init__(self, ranks: Mapping[bytes, int], cache_bytes: int = 48 << 20):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._encode = PieceEncoder(_TwoTierLookup(ranks), cache_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return map_in_slices(self._encode, texts, SLICE_BYTES)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        return map_in_slices(self._decode, token_ids, SLICE_BYTES)

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        packed, offsets = flatten_bytes(token_ids)
        tokens = self._tokens.take(packed.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])


def _get_worker_codec(
    spark: SparkSession, ranks_file: str
) -> Callable[[], BytePairCodec]:
    ranks = read_ranks(ranks_file)
    return cache_per_worker(spark, lambda: BytePairCodec(ranks))


def encode(docs: DataFrame, ranks_file: str, with_decoded: bool = False) -> DataFrame:
    """Tokenize the full `text` into `token_ids`, packed as little-endian unsigned 32-bit integers.

    `with_decoded` also adds `decoded`, as `decode` would, but in the same pass. There are no
    special tokens, and null or empty text has no ids. Rows are processed independently with no
    shuffle, so duplicates are preserved. Existing columns are kept unless an output column has the
    same name. An empty input returns no rows.
    """
    get_codec = _get_worker_codec(docs.sparkSession, ranks_file)

    def encode_batch(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts)
        return {"token_ids": ids} | (
            {"decoded": get_codec().decode(ids)} if with_decoded else {}
        )

    schema = "token_ids binary, decoded binary" if with_decoded else "token_ids binary"
    return add_columns(docs, "text", encode_batch, schema)


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from `token_ids` (empty for null).

    The output is binary because a slice of token ids may end within a multi-byte character.
    An out-of-vocabulary id fails the job.
    """
    get_codec = _get_worker_codec(encoded_df.sparkSession, ranks_file)
    return add_columns(
        encoded_df,
        "token_ids",
        lambda ids: {"decoded": get_codec().decode(ids)},
        "decoded binary",
    )
