"""Exact substring deduplication using longest previous factors (LPF).

A substring has an earlier occurrence if the LPF at its position is at least its length. The
underlying suffix array is built in independent partitions: suffixes that share their first
`min_bytes` bytes have the same minimizer, so they are partitioned by its hash (the anchor).
Adjacent suffixes usually share an anchor and are shuffled as one segment. A first pass counts the
anchors. Most occur only once, so they cannot have duplicates and their segments are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.arrays import flatten_bytes, concat_ranges, run_starts, substrings
from tarn.llm.expressions import merge_spans, map_gaps, total_length
from tarn.llm.suffixes import (
    hash_ngrams,
    longest_previous_factors,
    max_run_length,
    minimizer_runs,
    suffix_array,
)
from tarn.llm.tasks import map_batches, map_partitions
from tarn.operators.frames import aggregate, broadcast_if_small, derive
from tarn.session import checkpoint, checkpoint_with_counts

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor bigint, content binary"
SEGMENT_BATCH_SIZE = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, segments_per_part: int = 10_000
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that has an earlier occurrence.

    Texts are compared as UTF-8 and never truncated, and substrings never span documents. Earlier
    means a smaller `doc_id` or a smaller offset in the same text. Duplicates may overlap and are
    detected on the original input. Returns `doc_id`, `n_bytes`, `removed` (maximal [`start`, `end`)
    spans), `n_removed` and `kept`, which is binary because a removal may split a character.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep all their
    text. Identical rows do not match each other, and different texts with the same id are ordered
    by hash. Other columns are ignored, and empty input returns no rows. To limit skew, an anchor
    with more than `segments_per_part` occurrences is salted by substring hash into parts of at most
    roughly that size. This does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    content_expr = "binary(coalesce(text, '')) AS content"
    rows = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", content_expr)
    texts = rows.filter("doc_id IS NOT NULL")

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            yield from _extract_segments(batch, min_bytes)

    shared_anchors = _find_shared_anchors(texts, min_bytes, segments_per_part)
    segments = map_partitions(
        texts.join(shared_anchors, "doc_id"), segment_batches, SEGMENT_SCHEMA
    )
    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    spans = map_partitions(
        partitioned,
        lambda batches: _find_repeated_spans(batches, min_bytes),
        SPAN_SCHEMA,
    )

    # Use doc_id as the only join key, as above, so that both joins reuse one shuffle of the texts.
    spans_by_doc = aggregate(
        merge_spans(spans.repartition("doc_id"), DOCUMENT_KEY_COLUMNS),
        ["doc_id"],
        runs="map_from_entries(collect_list(struct(text_hash, removed)))",
    )
    annotated = texts.join(spans_by_doc, "doc_id", "left")
    annotated = annotated.unionByName(
        rows.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    kept_expr = map_gaps(
        "removed", "length(content)", "string(substr(content, {first}, {size}))"
    )
    return derive(annotated, removed="coalesce(runs[text_hash], array())").selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "removed",
        f"{total_length('removed')} AS n_removed",
        f"binary(array_join({kept_expr}, '')) AS kept",
    )


def _find_shared_anchors(
    texts: DataFrame, min_bytes: int, segments_per_part: int
) -> DataFrame:
    """Return each document's `anchors` that repeat anywhere in the corpus, with their `n_parts`."""

    def count_anchors(batch: pa.RecordBatch) -> dict:
        data, offsets = flatten_bytes(batch["content"])
        starts, _, anchors = minimizer_runs(data, offsets, min_bytes)
        doc_ids = batch["doc_id"].to_numpy()[
            np.searchsorted(offsets, starts, "right") - 1
        ]
        order = np.argsort(anchors, kind="stable")
        anchors, doc_ids = anchors[order], doc_ids[order]
        group_starts = np.flatnonzero(run_starts(anchors))
        counts = np.zeros(len(anchors), np.int32)
        counts[group_starts] = np.diff(group_starts, append=len(anchors))
        distinct = run_starts(anchors, doc_ids)
        return {
            "anchor": anchors[distinct],
            "doc_id": doc_ids[distinct],
            "n": counts[distinct],
        }

    # Within a batch, the first document with an anchor holds the batch's count. The others hold 0:
    # they are known to share the anchor and are also partitioned by doc_id, so hot anchors do not
    # cause skew. Sorting ensures that a retried task forms the same batches regardless of row order.
    schema = "anchor bigint, doc_id bigint, n int"
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).select(
        "doc_id", "content"
    )
    anchor_counts = map_batches(sorted_texts, count_anchors, schema)
    anchor_counts = derive(
        anchor_counts, n="sum(n) OVER (PARTITION BY anchor, IF(n = 0, doc_id, NULL))"
    )
    shared_anchors = checkpoint(anchor_counts.filter("n != 1"))
    n_parts_expr = f"ceil(max(n) * {max_run_length(min_bytes)} / {segments_per_part})"
    hot_anchors = aggregate(
        shared_anchors.filter(f"n > {segments_per_part}"),
        ["anchor"],
        n_parts=n_parts_expr,
    )
    hot_anchors, n_hot = checkpoint_with_counts(hot_anchors, "true")
    return aggregate(
        shared_anchors.join(
            broadcast_if_small(hot_anchors, n_hot), "anchor", "left"
        ).repartition("doc_id"),
        ["doc_id"],
        anchors="collect_list(anchor)",
        n_parts="collect_list(int(coalesce(n_parts, 1)))",
    )


def _extract_segments(batch: pa.RecordBatch, min_bytes: int) -> Iterator[pa.Table]:
    """Yield the segments for a batch's shared anchors. Null `content` marks a known duplicate."""
    data, offsets = flatten_bytes(batch["content"])
    starts, counts, anchors = minimizer_runs(data, offsets, min_bytes)
    anchor_indices = (
        pc.index_in(anchors, batch["anchors"].flatten()).fill_null(-1).to_numpy()
    )
    texts = pa.table(batch.select([*DOCUMENT_KEY_COLUMNS, "content"]))
    texts = texts.append_column("start", pa.array(np.zeros(len(texts), np.int64)))
    # Extract in chunks to bound memory: a text of one repeated character has a segment per byte.
    shared_runs = np.flatnonzero(anchor_indices >= 0)
    for chunk in np.split(
        shared_runs, range(SEGMENT_BATCH_SIZE, len(shared_runs), SEGMENT_BATCH_SIZE)
    ):
        segments = _slice_segments(texts, starts[chunk], counts[chunk] + min_bytes - 1)
        segments = segments.append_column("anchor", [anchors[chunk]])
        n_parts = batch["n_parts"].flatten().take(anchor_indices[chunk])
        yield from _prepare_for_shuffle(
            segments.append_column("n_parts", n_parts), min_bytes
        )


def _prepare_for_shuffle(segments: pa.Table, min_bytes: int) -> Iterator[pa.Table]:
    """Drop the content of duplicate segments and salt hot anchors before the shuffle."""
    segments, copies = _deduplicate_segments(segments)
    yield _scatter_known_repeats(copies)
    yield segments.filter(pc.field("n_parts") == 1)
    for hot_batch in segments.filter(pc.field("n_parts") > 1).to_batches(
        max_chunksize=1024
    ):
        # Segments of the same passage differ in surrounding text, but most of their windows match.
        windows, copies = _deduplicate_segments(
            _split_by_content(pa.table(hot_batch), min_bytes)
        )
        yield from (windows, _scatter_known_repeats(copies))


def _scatter_known_repeats(copies: pa.Table) -> pa.Table:
    """Convert duplicate spans to null-content segments, with synthetic anchors to avoid skew."""
    synthetic_anchors = copies["text_hash"].to_numpy() ^ copies["doc_id"].to_numpy()
    null_content = pa.nulls(len(copies), pa.binary())
    return copies.append_column("anchor", [synthetic_anchors]).append_column(
        "content", null_content
    )


def _split_by_content(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Explode segments into `min_bytes`-byte windows and salt each anchor by the window's hash."""
    data, offsets = flatten_bytes(segments["content"])
    counts = np.diff(offsets) - min_bytes + 1
    starts = concat_ranges(offsets[:-1], counts)
    anchor, n_parts = (
        np.repeat(segments[c].to_numpy(), counts) for c in ("anchor", "n_parts")
    )
    salt = (hash_ngrams(data, min_bytes)[starts] >> np.uint64(32)).astype(
        np.int64
    ) % n_parts
    windows = _slice_segments(segments, starts, np.full(len(starts), min_bytes))
    return windows.append_column("anchor", [anchor ^ salt])


def _slice_segments(
    rows: pa.Table, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Slice segments out of `rows`, where `starts` are offsets into their concatenated content."""
    data, offsets = flatten_bytes(rows["content"])
    row = np.searchsorted(offsets, starts, "right") - 1
    start = rows["start"].to_numpy()[row] + starts - offsets[row]
    content = substrings(data, starts, lengths)
    doc_keys = {name: rows[name].take(row) for name in DOCUMENT_KEY_COLUMNS}
    return pa.table(
        {**doc_keys, "start": start, "end": start + lengths, "content": content}
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Yield the duplicate spans in a stream of segments sorted by anchor."""
    pending = []
    for batch in batches:
        rows = pa.table(batch)
        yield rows.filter(pc.field("content").is_null())
        candidates = rows.filter(pc.field("content").is_valid())
        segments, copies = _deduplicate_segments(
            pa.concat_tables([*pending, candidates])
        )
        yield copies
        is_last_anchor = pc.field("anchor") == batch["anchor"][-1]
        yield _previous_factor_spans(segments.filter(~is_last_anchor), min_bytes)
        pending = [segments.filter(is_last_anchor)]
    for segments in pending:
        yield _previous_factor_spans(segments, min_bytes)


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate by content, returning first occurrences in corpus order and duplicate spans.

    Every suffix of a duplicate has a full-length previous factor, so it can skip the suffix sort.
    """
    segments = segments.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    codes = segments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_rows = np.unique(codes, return_index=True)
    positions = _corpus_positions(segments)
    duplicate_rows = np.flatnonzero(positions > positions[first_rows[codes]])
    lengths = (
        segments["end"].to_numpy()[duplicate_rows]
        - segments["start"].to_numpy()[duplicate_rows]
    )
    return segments.take(first_rows), _build_spans(
        segments, duplicate_rows, positions[duplicate_rows], lengths
    )


def _previous_factor_spans(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Find duplicate spans using longest previous factors.

    `segments` must be in corpus order and include every segment for each of its anchors.
    """
    _, anchor_indices, anchor_counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    segments = segments.filter(pa.array(anchor_counts[anchor_indices] > 1))
    if not len(segments):
        return segments
    data, offsets = flatten_bytes(segments["content"])
    counts = np.diff(offsets) - min_bytes + 1
    positions = concat_ranges(_corpus_positions(segments), counts)
    order, lcp = suffix_array(data, concat_ranges(offsets[:-1], counts), min_bytes)
    lpf = longest_previous_factors(positions[order], lcp, at_least=min_bytes)
    repeated = order[lpf > 0]
    row = np.repeat(np.arange(len(segments)), counts)[repeated]
    return _build_spans(segments, row, positions[repeated], lpf[lpf > 0])


def _corpus_positions(segments: pa.Table) -> np.ndarray:
    """Return sortable positions for segments that are already in corpus order.

    The high 32 bits hold the document rank and the low 32 bits hold the start offset.
    """
    rank = np.cumsum(
        run_starts(*(segments[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS))
    )
    return rank << 32 | segments["start"].to_numpy()


def _build_spans(
    segments: pa.Table, row: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Build spans at `positions`, merging any that overlap or are adjacent.

    For each position, `row` is the index of the segment that supplies its document key.
    """
    order = np.argsort(positions)
    row, starts = row[order], positions[order]
    ends = np.maximum.accumulate(starts + lengths[order])
    is_span_start = starts > np.append(-1, ends)[:-1]
    doc_keys = {
        name: segments[name].take(row[is_span_start]) for name in DOCUMENT_KEY_COLUMNS
    }
    bounds = {
        "start": starts[is_span_start] & 0xFFFFFFFF,
        "end": ends[np.roll(is_span_start, -1)] & 0xFFFFFFFF,
    }
    return pa.table(doc_keys | bounds)
