"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

Identical texts are deduplicated before the join, and shingles are counted across the corpus
(`shingles`). Similar pairs are linked using a token-group matrix (`token_groups`, with `families`
handling the largest near-duplicate groups), then clustered into connected components.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from tarn.llm.components import connected_components
from tarn.llm.expressions import checkpoint_compact
from tarn.llm.families import summarize_block_links, regroup_by_block
from tarn.llm.shingles import DIGEST_EXPR, map_shingle_sets
from tarn.llm.token_groups import SET_SCHEMA, assign_groups, find_links, pack_groups
from tarn.operators.frames import aggregate, broadcast_if_small, derive
from tarn.session import checkpoint, checkpoint_with_counts

SHARD_BYTES = 4 << 20
# Minimum bytes of text a shard holds per other shard, so blocks don't shrink to single shingles.
BLOCK_BYTES = 64


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links` and the text `digest` for each row.

    Each document's full `text` is represented as the set of 64-bit hashes of its
    `shingle_words`-word shingles. Text is split on ASCII whitespace and A-Z is lowercased; a text
    with fewer words forms a single shingle. Two rows are linked if their Jaccard similarity is
    greater than or equal to `threshold`. `component_id` is the minimum id in the row's connected
    component, and `n_links` is its number of direct links.

    Text that is null or has no words yields an empty set and is never linked. Repeated rows count
    as duplicates, and different texts with the same id are separate documents. Rows with a null id
    are excluded. An empty input produces an empty result, and other columns are ignored.

    Each task holds the shingles for `shard_bytes` of text at a time, using about 30 times that much
    memory. For large corpora, shard size grows with the square root of the corpus size to keep
    shuffled blocks full; this does not affect the result.
    """
    components = _compute_components(docs, shingle_words, threshold, shard_bytes)
    return components.selectExpr(
        "doc_id", "n_shingles", "root.doc_id AS component_id", "n_links", "digest"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each component unchanged.

    Rows with no links in `find_similar_documents` and rows with a null id are always kept.
    """
    linked = _compute_components(docs, shingle_words, threshold, shard_bytes).filter(
        "n_links > 0"
    )
    duplicates = aggregate(
        linked,
        ["struct(doc_id, digest) AS document"],
        stays="bool_or(struct(doc_id, digest) = root)",
        n_rows="count(*)",
    )
    duplicates, n_duplicates, n_repeated_roots = checkpoint_with_counts(
        duplicates.filter("NOT stays OR n_rows > 1"), "true", "stays"
    )
    key_expr = (
        f"named_struct('doc_id', bigint(doc_id), 'digest', {DIGEST_EXPR}) AS document"
    )
    rows = docs.selectExpr("struct(*) AS row", key_expr)
    deduped = rows.join(
        broadcast_if_small(duplicates, n_duplicates), "document", "left_anti"
    )
    if n_repeated_roots:
        roots = broadcast_if_small(duplicates.filter("stays"), n_repeated_roots)
        deduped = deduped.union(
            rows.join(roots, "document", "left_semi").dropDuplicates(["document"])
        )
    return deduped.select("row.*")


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float, shard_bytes: int
) -> DataFrame:
    """Return `doc_id`, `digest`, `n_shingles`, `n_links` and `root` for rows with a non-null id."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive, and the threshold in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    rows = checkpoint(
        docs.selectExpr("doc_id", f"{DIGEST_EXPR} AS digest", "octet_length(text) AS n")
    )
    n_bytes = rows.selectExpr("coalesce(sum(n), 0)").first()[0]
    shard_bytes = max(shard_bytes, math.isqrt(BLOCK_BYTES * n_bytes))
    group_fn = partial(assign_groups, threshold=ratio)
    sets = map_shingle_sets(
        docs, n_bytes, shingle_words, shard_bytes, group_fn, SET_SCHEMA
    )
    sets, n_in_families = checkpoint_compact(
        sets, "family IS NOT NULL", rows_per_task=4096
    )
    grouped = derive(sets.filter("family IS NULL"), block="bigint(NULL)")
    if n_in_families:
        grouped = grouped.unionByName(
            regroup_by_block(sets.filter("family IS NOT NULL"), ratio)
        )
    matrix, n_in_blocks = checkpoint_compact(
        pack_groups(grouped), "block IS NOT NULL", rows_per_task=256
    )
    links = find_links(matrix, ratio)
    if n_in_blocks:
        links = links.unionByName(summarize_block_links(matrix))
    (links,) = checkpoint_compact(links)

    text_stats = (
        sets.select("node", "copies", "size")
        .join(aggregate(links, ["node"], n_links="sum(n_links)"), "node", "left")
        .join(connected_components(links), "node", "left")
        .selectExpr(
            "node.digest",
            "size AS n_shingles",
            "IF(size > 0, copies - 1 + coalesce(n_links, 0), 0) AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    root_expr = "IF(n_shingles > 0, root, struct(doc_id, digest)) AS root"
    return rows.join(text_stats, "digest").selectExpr(
        "doc_id", "digest", "n_shingles", "n_links", root_expr
    )
