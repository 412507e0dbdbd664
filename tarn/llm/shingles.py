"""Shingle sets of a corpus, with the document frequency of each shingle.

There are as many shingles as words, far too many to shuffle as individual rows. Instead, distinct
texts are hash-partitioned into shards. Each shard sends its shingle counts in packed blocks to
reducer tasks, which sum them and return the totals in the same order. A shingle that occurs in
every text therefore costs only one entry per shard. Identical texts are counted once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.arrays import (
    Words,
    combine_hashes,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    hash_strings,
)
from tarn.llm.tasks import (
    Columns,
    arrow_schema,
    to_arrow_table,
    map_batches,
    map_groups,
)
from tarn.operators.frames import aggregate, derive
from tarn.session import get_parallelism

DIGEST_EXPR = "unhex(sha2(coalesce(text, ''), 256))"
SHARDS_PER_BUCKET = 3


@dataclass(frozen=True)
class ShingleSets:
    """Distinct (token, text index) pairs sorted by token, where a token is a shingle hash."""

    tokens: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from `texts`, lowercasing A-Z and splitting on ASCII whitespace.

        A non-empty text with fewer than `shingle_words` words yields a single shingle.
        """
        words = Words.split(pc.ascii_lower(texts.combine_chunks()))
        hashes = hash_strings(words.distinct)[words.codes]
        words_remaining = lengths_to_offsets(words.counts)[1:][
            words.text_of
        ] - np.arange(len(hashes))
        tokens = hashes.copy()
        for shift in range(1, shingle_words):
            extended = combine_hashes(tokens[:-shift], hashes[shift:])
            np.copyto(tokens[:-shift], extended, where=words_remaining[:-shift] > shift)
        valid_starts = np.flatnonzero(
            words_remaining >= np.minimum(words.counts, shingle_words)[words.text_of]
        )
        order = valid_starts[np.argsort(tokens[valid_starts], kind="stable")]
        tokens = tokens[order]
        text_ids = words.text_of[order]
        is_first = run_starts(tokens, text_ids)
        return cls(tokens[is_first], text_ids[is_first])

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct tokens and their document frequencies."""
        starts = np.flatnonzero(run_starts(self.tokens))
        return self.tokens[starts], np.diff(starts, append=len(self.tokens))


def map_shingle_sets(
    docs: DataFrame,
    n_bytes: int,
    shingle_words: int,
    shard_bytes: int,
    shard_fn: Callable[[pa.Table, ShingleSets, np.ndarray], Columns],
    output_schema: str,
) -> DataFrame:
    """Apply `shard_fn(texts, shingle_sets, frequencies)` to each shard of `docs`.

    `shard_fn` must return columns matching `output_schema`. `texts` is deduplicated, and holds each
    text's `digest`, minimum `doc_id` and number of `copies`. `frequencies` gives the corpus-wide
    document frequency for each entry of `shingle_sets`. Tokens are counted by truncated hash, so
    collisions may inflate a frequency, but do so consistently across shards. `n_bytes`, the total
    text size, determines the number of shards.
    """
    n_shards = max(math.ceil(n_bytes / shard_bytes), get_parallelism(docs.sparkSession))
    n_buckets = math.ceil(n_shards / SHARDS_PER_BUCKET)
    texts = _deduplicate_texts(docs, n_shards)

    def count_tokens(shard: pa.Table) -> dict:
        tokens, counts = ShingleSets.of(shard["text"], shingle_words).counts()
        buckets = (tokens >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        starts = np.flatnonzero(run_starts(buckets))
        offsets = np.append(starts, len(tokens))
        return {
            "shard": pa.repeat(shard["shard"][0], len(starts)),
            "bucket": buckets[starts],
            "tokens": unflatten_bytes(tokens.astype(np.uint32), offsets),
            "counts": unflatten_bytes(counts.astype(np.uint32), offsets),
        }

    schema = arrow_schema(output_schema)

    def process_shard(shard: pa.Table, blocks: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(shard["text"], shingle_words)
        totals, _ = _unpack_blocks(blocks.sort_by("bucket")["counts"])
        return to_arrow_table(
            shard_fn(shard, shingle_sets, np.repeat(totals, shingle_sets.counts()[1])),
            schema,
        )

    block_schema = "shard int, bucket int, tokens binary, counts binary"
    blocks = map_groups(texts, "shard", count_tokens, block_schema)
    totals = map_groups(
        blocks, "bucket", _sum_token_counts, "shard int, bucket int, counts binary"
    )
    return (
        texts.groupBy("shard")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(process_shard, output_schema)
    )


def _deduplicate_texts(docs: DataFrame, n_shards: int) -> DataFrame:
    """Deduplicate texts and partition by `shard`, pre-aggregating each batch before the shuffle."""

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.Table:
        rows = pa.table(batch).sort_by("doc_id")
        codes = rows["digest"].combine_chunks().dictionary_encode().indices
        _, first_indices, copies = np.unique(
            codes, return_index=True, return_counts=True
        )
        return rows.take(first_indices).append_column("copies", [copies])

    hashed_df = docs.selectExpr(f"{DIGEST_EXPR} AS digest", "doc_id", "text")
    hashed_df = map_batches(
        hashed_df,
        deduplicate_batch,
        "digest binary, doc_id bigint, text string, copies bigint",
    )
    shards = derive(
        hashed_df, shard=f"int(pmod(xxhash64(digest), {n_shards}))"
    ).repartition("shard")
    return aggregate(
        shards,
        ["shard", "digest"],
        doc_id="min(doc_id)",
        copies="sum(copies)",
        text="first(text)",
    )


def _sum_token_counts(blocks: pa.Table) -> dict:
    """Replace each count in one bucket's blocks with the token's total across all shards."""
    (tokens, offsets), (counts, _) = _unpack_blocks(blocks["tokens"]), _unpack_blocks(
        blocks["counts"]
    )
    _, token_idx = np.unique(tokens, return_inverse=True)
    totals = np.minimum(np.bincount(token_idx, counts), np.iinfo(np.uint32).max).astype(
        np.uint32
    )
    packed = unflatten_bytes(totals[token_idx], offsets)
    return {"shard": blocks["shard"], "bucket": blocks["bucket"], "counts": packed}


def _unpack_blocks(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(blocks)
    return data.view(np.uint32), offsets // 4
