"""Near-duplicate detection using LSH on min-max signatures, verified on the full shingle sets.

Texts whose signatures match in a band share a bucket. Only connected components are needed, so a
bucket's pairs are never enumerated, and pairs already known to be connected are not compared:

1. Identical sets are deduplicated into one node. Nodes that share a bucket are grouped into
   families by the minimum id across their buckets, and each family is compared in bounded chunks.
   Large families are hash-partitioned twice, which connects their near duplicates in linear time.
2. Buckets that now fall within one component are resolved. The rest are compared exactly, chunk
   against chunk, skipping chunks of the same component and sets with too many exclusive shingles
   to meet the threshold.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tarn.llm.arrays import flatten_bytes
from tarn.llm.components import connected_components, find_local_roots
from tarn.llm.expressions import checkpoint_compact, salted_left_join, with_group_totals
from tarn.llm.minmax import BandingConfig, compute_shingle_sets, find_similar_pairs
from tarn.llm.tasks import map_batches, map_groups
from tarn.operators.frames import aggregate, broadcast_if_small, derive
from tarn.session import checkpoint_with_counts

# Row key that distinguishes different texts with the same id. Keys sort by id first.
ROW_KEY_EXPR = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

SETS_PER_CHUNK = 512
# A set uses one chunk slot per this many shingles, which bounds the chunk size in bytes.
SHINGLES_PER_SLOT = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig = BandingConfig(),
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` (whether the ids match).

    Each document's full `text`, regardless of length, is represented as the set of 64-bit hashes of
    its `shingle_words`-word shingles. Text is split on ASCII whitespace and A-Z is lowercased; a
    text with fewer words forms a single shingle. Two rows are linked if their Jaccard similarity is
    greater than or equal to `threshold`, and `component_id` is the minimum id in the connected
    component. There are no false positives, and the false negative rate per link is the
    `miss_probability` of `banding`. `chunk_sets` only limits memory use per task.

    Text that is null or has no words yields an empty set and is never linked. Repeated rows are
    preserved, and different texts with the same id are separate documents. Rows with a null id are
    excluded from matching: they have no component and are kept. An empty input produces an empty
    result, and other columns are ignored.
    """
    return _compute_component_roots(
        docs, shingle_words, threshold, banding, chunk_sets
    ).selectExpr(
        "row.doc_id",
        "size AS n_shingles",
        "root.doc_id AS component_id",
        "row.doc_id <=> root.doc_id AS kept",
    )


def deduplicate_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig = BandingConfig(),
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their columns."""
    duplicates = _compute_component_roots(
        docs, shingle_words, threshold, banding, chunk_sets
    ).filter("root.doc_id < row.doc_id")
    duplicates, n_duplicates = checkpoint_with_counts(duplicates.select("row"), "true")
    rows = docs.selectExpr("struct(*) AS columns", f"{ROW_KEY_EXPR} AS row")
    return rows.join(
        broadcast_if_small(duplicates, n_duplicates), "row", "left_anti"
    ).select("columns.*")


def _compute_component_roots(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    banding: BandingConfig,
    chunk_sets: int,
) -> DataFrame:
    """Return each `row` key with its set `size` and its component's minimum key as `root`."""
    if min(shingle_words, chunk_sets) < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words and chunk_sets must be positive, the threshold in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.selectExpr(f"{ROW_KEY_EXPR} AS row", "text")
    rows = _compute_signatures(texts, shingle_words, banding)
    members = _find_shared_buckets(rows)
    nodes = aggregate(members, ["node", "size"], family="min(leader)")
    nodes, n_nodes = checkpoint_compact(nodes, "true")
    sets = _load_candidate_sets(
        texts, broadcast_if_small(nodes, n_nodes), shingle_words
    )

    tiles = _build_family_tiles(_with_chunk_count(sets, "family", n_nodes, chunk_sets))
    (links,) = checkpoint_compact(_confirmed_links(tiles, ratio))
    roots = connected_components(links)
    unresolved, n_unresolved = checkpoint_compact(
        _find_cross_component_buckets(members, roots, n_nodes), "true"
    )
    if n_unresolved:
        tiles = _build_remaining_tiles(unresolved, sets, n_nodes, ratio, chunk_sets)
        links, n_links = checkpoint_compact(_confirmed_links(tiles, ratio), "true")
        if n_links:
            roots = connected_components(links.union(roots))
    rows_with_roots = salted_left_join(rows, roots, "node", "row", n_nodes)
    return rows_with_roots.selectExpr("row", "size", "coalesce(root, node) AS root")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: BandingConfig
) -> DataFrame:
    """Return each `row` key with its set `size`, its `node` and its LSH `buckets`.

    `node` is the minimum key among rows with identical sets. Only that row has non-null `buckets`.
    """

    def hash_batch(batch: pa.RecordBatch) -> dict:
        sets = compute_shingle_sets(batch["text"], shingle_words)
        buckets = banding.buckets(sets).ravel()
        return {
            "row": batch["row"],
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": pa.FixedSizeListArray.from_arrays(buckets, banding.n_bands),
        }

    schema = f"row {ROW_KEY_TYPE}, size bigint, digest binary, buckets array<bigint>"
    (signatures,) = checkpoint_compact(map_batches(texts, hash_batch, schema))
    is_eligible = "size > 0 AND row.doc_id IS NOT NULL"
    keyed = derive(
        signatures, content=f"struct(digest, IF({is_eligible}, NULL, row) AS alone)"
    )
    rows = with_group_totals(keyed, "content", "row", node="min(row)").selectExpr(
        "row",
        "size",
        "node",
        f"IF(row = node AND {is_eligible}, buckets, NULL) AS buckets",
    )
    return checkpoint_compact(rows, rows_per_task=20_000)[0]


def _find_shared_buckets(rows: DataFrame) -> DataFrame:
    """Return `node`, `size` and `bucket` for the members of buckets with more than one node.

    `leader` is the minimum document id in the bucket.
    """
    members = rows.selectExpr("node", "size", "explode(buckets) AS bucket")
    shared = with_group_totals(
        members, "bucket", "node", "n > 1", n="count(*)", leader="min(node.doc_id)"
    )
    return checkpoint_compact(shared.drop("n"))[0]


def _load_candidate_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` for the candidate `nodes`.

    The sets are not stored earlier because most texts do not share a bucket.
    """

    def add_shingles(batch: pa.RecordBatch) -> pa.Table:
        sets = [
            shingles.tobytes()
            for shingles in compute_shingle_sets(batch["text"], shingle_words)
        ]
        return pa.table(batch).append_column("shingles", pa.array(sets, pa.binary()))

    candidates = (
        texts.withColumnRenamed("row", "node")
        .join(nodes, "node")
        .dropDuplicates(["node"])
    )
    schema = f"node {ROW_KEY_TYPE}, size bigint, family bigint, shingles binary"
    return checkpoint_compact(
        map_batches(candidates, add_shingles, schema), rows_per_task=10_000
    )[0]


def _with_chunk_count(
    nodes: DataFrame, key: str, n_nodes: int, chunk_sets: int
) -> DataFrame:
    """Add `n_chunks`, the number of chunks needed for the nodes of each `key`."""
    n_slots = f"sum(ceil(size / {SHINGLES_PER_SLOT}))"
    large_groups = aggregate(
        nodes, [key], n_chunks=f"ceil({n_slots} / {chunk_sets})"
    ).filter("n_chunks > 1")
    return salted_left_join(nodes, large_groups, key, "node", n_nodes).fillna(
        {"n_chunks": 1}
    )


def _build_family_tiles(sets: DataFrame) -> DataFrame:
    """Build the step 1 tiles: one per small family, with large families hash-partitioned twice."""
    replicated = sets.selectExpr("*", "explode(sequence(0, int(n_chunks > 1))) AS deal")
    chunk_expr = "pmod(xxhash64(node, deal), n_chunks)"
    return derive(
        replicated, tile=f"xxhash64(family, deal, {chunk_expr})", side="0", root="node"
    )


def _find_cross_component_buckets(
    members: DataFrame, roots: DataFrame, n_nodes: int
) -> DataFrame:
    """Return `bucket`, `node` and `root` for members of buckets that span multiple components."""
    with_roots = members.join(
        broadcast_if_small(roots, n_nodes), "node", "left"
    ).selectExpr("bucket", "node", "coalesce(root, node) AS root")
    unresolved = with_group_totals(
        with_roots, "bucket", "node", "low < high", low="min(root)", high="max(root)"
    )
    return unresolved.select(*with_roots.columns)


def _build_remaining_tiles(
    unresolved: DataFrame,
    sets: DataFrame,
    n_nodes: int,
    threshold: Fraction,
    chunk_sets: int,
) -> DataFrame:
    """Build the step 2 tiles: cross-block chunk pairs that share a bucket, and single mixed chunks.

    Each chunk is joined to the other blocks in its bucket before being joined to their chunks, so
    pairs within a block are never generated. A mixed chunk forms its own block.
    """
    roots = unresolved.select("node", "root").distinct()
    sets = sets.join(broadcast_if_small(roots, n_nodes), "node")
    (chunks,) = checkpoint_compact(
        _assign_blocks_and_chunks(sets, n_nodes, threshold, chunk_sets)
    )
    chunk_lookup = broadcast_if_small(chunks, n_nodes)
    bucket_chunks = (
        unresolved.join(chunk_lookup, "node")
        .select("bucket", "block", "chunk")
        .distinct()
    )
    bucket_chunks, n_bucket_chunks = checkpoint_compact(bucket_chunks, "true")
    chunk_pairs = (
        bucket_chunks.selectExpr("bucket", "block AS own_block", "chunk AS first")
        .join(
            broadcast_if_small(
                bucket_chunks.select("bucket", "block").distinct(), n_bucket_chunks
            ),
            "bucket",
        )
        .filter("own_block < block")
        .join(broadcast_if_small(bucket_chunks, n_bucket_chunks), ["bucket", "block"])
        .selectExpr("array(first, chunk) AS chunks")
    )
    tiles = chunk_pairs.union(
        chunks.filter("block = chunk").selectExpr("array(chunk)")
    ).distinct()
    sides = tiles.selectExpr(
        "xxhash64(chunks) AS tile", "posexplode(chunks) AS (side, chunk)"
    )
    return sets.join(chunk_lookup, "node").join(sides.hint("merge"), "chunk")


def _assign_blocks_and_chunks(
    sets: DataFrame, n_nodes: int, threshold: Fraction, chunk_sets: int
) -> DataFrame:
    """Assign a `chunk` and a `block` to each `node` that can still meet the threshold.

    Chunks in the same block need not be compared with each other. Each large component forms one
    block. Another holds all sets with too many exclusive shingles to match one another, such as
    documents that share only a template. The remaining sets form mixed chunks by family.
    """
    p, q = threshold.as_integer_ratio()
    exclusive_counts = broadcast_if_small(_count_exclusive_shingles(sets), n_nodes)
    nodes = derive(
        sets.drop("shingles").join(exclusive_counts, "node", "left"),
        shared="size - nvl(n_own, 0)",
    )
    (nodes,) = checkpoint_compact(nodes.filter(f"{q} * shared >= {p} * size"))
    block_expr = f"""CASE WHEN n_chunks > 1 THEN xxhash64(root)
        WHEN {p + q} * shared < {2 * p} * size THEN 0 END"""
    with_blocks = derive(
        _with_chunk_count(nodes, "root", n_nodes, chunk_sets), block=block_expr
    )
    grouped = derive(
        with_blocks, pile="struct(block, IF(block != 0, NULL, family) AS family)"
    )
    grouped = _with_chunk_count(grouped.drop("n_chunks"), "pile", n_nodes, chunk_sets)
    with_chunks = derive(
        grouped, chunk="xxhash64(pile, pmod(xxhash64(node), n_chunks))"
    )
    return with_chunks.selectExpr("node", "chunk", "coalesce(block, chunk) AS block")


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles unique to each `node` in `sets` as `n_own`, omitting nodes with none."""

    def count_shingles(batch: pa.RecordBatch) -> dict:
        shingles, sizes = _unpack_shingle_sets(batch["shingles"])
        distinct, first, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        ids, hashes = (
            batch["node"].take(np.repeat(np.arange(len(sizes)), sizes)[first]).flatten()
        )
        return {
            "shingle": distinct.view(np.int64),
            "n": counts,
            "id": ids,
            "hash": hashes,
        }

    schema = "shingle bigint, n bigint, id bigint, hash bigint"
    counts = map_batches(sets.select("node", "shingles"), count_shingles, schema)
    node_expr = "named_struct('doc_id', min(id), 'text_hash', min(hash))"
    exclusive_shingles = aggregate(
        counts, ["shingle"], n="sum(n)", node=node_expr
    ).filter("n = 1")
    return aggregate(exclusive_shingles, ["node"], n_own="count(*)")


def _confirmed_links(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges (`node`, `other`) between the roots connected within each `tile`.

    Each tile produces fewer edges than it has members.
    """
    members = tiles.select("tile", "side", "root", "shingles")
    link_fn = partial(_link_tile, threshold=threshold)
    return map_groups(
        members, "tile", link_fn, f"node {ROW_KEY_TYPE}, other {ROW_KEY_TYPE}"
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> dict:
    tile = tile.sort_by("side")
    n_left = int((tile["side"].to_numpy() == 0).sum())
    left, right = find_similar_pairs(
        *_unpack_shingle_sets(tile["shingles"]), n_left, threshold
    )
    roots = tile["root"].combine_chunks()
    keys = np.column_stack(roots.flatten())
    _, row_idx, codes = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    local_roots = find_local_roots(codes[left], codes[right], len(row_idx))
    merged = np.flatnonzero(local_roots != np.arange(len(local_roots)))
    return {
        "node": roots.take(row_idx[merged]),
        "other": roots.take(row_idx[local_roots[merged]]),
    }


def _unpack_shingle_sets(
    sets: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(sets)
    return data.view(np.uint64), np.diff(offsets) // 8
