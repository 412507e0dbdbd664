"""The token-group matrix: groups of similar sets, each indexed by the union of its members' tokens.

A set's overlap with a group's union is an upper bound on its overlap with any member. A single
comparison can therefore prune the whole group, and members are compared only if the group passes.

Prefix filtering avoids comparing every pair of unions. With tokens sorted by ascending frequency,
two sufficiently similar sets must share a token in their prefixes. The matrix is therefore
self-joined on prefix tokens, which rarely include boilerplate.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges
from tarn.llm.components import find_local_roots
from tarn.llm.shingles import ShingleSets
from tarn.llm.tasks import map_groups, map_partitions

# A node is a distinct text. Nodes sort by their minimum document id first.
NODE_TYPE = "struct<doc_id: bigint, digest: binary>"
SET_SCHEMA = f"""
    node {NODE_TYPE}, copies bigint, size bigint, group bigint, n_prefix int, tokens array<bigint>,
    family bigint, votes boolean, group_size bigint"""
GROUP_SCHEMA = f"""
    group bigint, block bigint, union array<bigint>, prefix array<bigint>, nodes array<{NODE_TYPE}>,
    copies array<bigint>, sizes array<bigint>, members array<array<int>>"""

# Target group size, which bounds the memory needed to compare two groups.
GROUP_MEMBERS, GROUP_TOKENS = 128, 1 << 17
COLUMNS_AT_ONCE = 4096
# For a family with up to this many groups, pairwise comparison is faster than blocking.
FEW_GROUPS = 64


def assign_groups(
    texts: pa.Table, sets: ShingleSets, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    """Assign a shard's texts to groups and return the `SET_SCHEMA` columns.

    `tokens` holds the tokens shared with other texts, rarest first. A text with too few of them to
    reach the threshold gets a null group and no tokens. The rest are grouped by the MinHash of
    their tokens of near-median frequency, on which near-duplicates agree regardless of individual
    edits and boilerplate. The MinHash token's frequency bounds how many texts can select it, and so
    determines how many groups of `group_size` to split them into. If there are many groups, the
    token identifies a large `family`, whose first group `votes` on its core.
    """
    sizes = np.bincount(sets.text_of, minlength=len(texts))
    n_shared = np.bincount(sets.text_of[frequencies > 1], minlength=len(texts))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_link = (n_shared >= min_overlap) & (sizes > 0)
    entries = np.flatnonzero((frequencies > 1) & can_link[sets.text_of])
    entries = entries[np.lexsort((frequencies[entries], sets.text_of[entries]))]
    tokens = sets.tokens[entries].view(np.int64)
    frequencies = frequencies[entries].astype(np.int64)
    text_idx = sets.text_of[entries]
    offsets = lengths_to_offsets(n_shared * can_link)

    median = frequencies[((offsets[:-1] + offsets[1:]) // 2)[text_idx]]
    is_atypical = (2 * frequencies < median) | (frequencies > 2 * median)
    minhash_idx = np.lexsort((tokens, is_atypical, text_idx))[offsets[:-1][can_link]]
    family, family_size = np.ones((2, len(texts)), np.int64)
    family[can_link], family_size[can_link] = (
        tokens[minhash_idx],
        frequencies[minhash_idx],
    )
    size_class = np.frexp(sizes)[1].astype(np.int64)
    group_size = np.clip(GROUP_TOKENS >> size_class, 1, GROUP_MEMBERS)
    n_buckets = -(-family_size // group_size)
    bucket = (
        flatten_bytes(texts["digest"])[0].view(np.uint32).reshape(len(texts), -1)[:, 0]
        % n_buckets
    )
    is_large = n_buckets > FEW_GROUPS
    return {
        "node": texts.select(["doc_id", "digest"]).to_struct_array(),
        "copies": texts["copies"],
        "size": sizes,
        "group": pa.array(family ^ (size_class << 32 | bucket), mask=~can_link),
        "n_prefix": (n_shared - min_overlap + 1) * can_link,
        "tokens": pa.ListArray.from_arrays(offsets, tokens),
        "family": pa.array(family, mask=~is_large),
        "votes": is_large & (bucket == 0),
        "group_size": group_size,
    }


def pack_groups(sets: DataFrame) -> DataFrame:
    """Build the token-group matrix from `assign_groups` rows with an added `block` column."""
    grouped = sets.filter("group IS NOT NULL").drop("family", "votes", "group_size")
    return map_groups(grouped, "group", _pack_group, GROUP_SCHEMA)


def find_candidate_group_pairs(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (`asking_group`, `asked_group`) pairs that may link, except those within a block.

    Prefix tokens are joined first to the other blocks containing them and then to those blocks'
    groups, so pairs within a block are never generated. A group without a block is treated as its
    own block, and is also paired with itself if it has multiple members.
    """
    postings = matrix.selectExpr(
        "coalesce(block, group) AS block",
        "struct(group, array_min(sizes) AS least, array_max(sizes) AS most) AS cell",
        "explode(prefix) AS token",
    )
    queries = postings.selectExpr("token", "block AS asking_block", "cell AS a")
    targets = postings.withColumnRenamed("cell", "b")
    p, q = threshold.as_integer_ratio()
    cross_block_pairs = (
        queries.join(targets.select("token", "block").distinct().hint("merge"), "token")
        .filter("asking_block < block")
        .join(targets.hint("merge"), ["token", "block"])
        .filter(f"{q} * least(a.most, b.most) >= {p} * greatest(a.least, b.least)")
        .selectExpr("a.group AS asking_group", "b.group AS asked_group")
        .distinct()
    )
    return cross_block_pairs.union(
        matrix.filter("block IS NULL AND size(sizes) > 1").select("group", "group")
    )


def find_links(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Summarize the links in the candidate group pairs of `matrix` without emitting every link.

    For each pair of groups, return one row per linked `node`. `n_links` is the number of documents
    it links to within the pair, and `other` is the root of its local connected component.
    """
    pairs = find_candidate_group_pairs(matrix, threshold)
    for side in ("asking", "asked"):
        payload_expr = f"struct(union, nodes, copies, sizes, members) AS {side}"
        payloads = matrix.selectExpr(f"group AS {side}_group", payload_expr)
        pairs = pairs.join(payloads.hint("merge"), f"{side}_group")

    def compare_group_pairs(batches):
        for batch in batches:
            link_tables = [
                _find_links(
                    _Group(query), _Group(target), threshold, query_id == target_id
                )
                for query_id, target_id, query, target in zip(*batch.columns)
            ]
            if link_tables := [links for links in link_tables if links is not None]:
                yield pa.concat_tables(link_tables).combine_chunks()

    pairs = pairs.select("asking_group", "asked_group", "asking", "asked")
    return map_partitions(
        pairs,
        compare_group_pairs,
        f"node {NODE_TYPE}, other {NODE_TYPE}, n_links bigint",
    )


def _pack_group(rows: pa.Table) -> dict:
    """Pack a group into one matrix row, encoding each member's tokens as indices into the union."""
    rows = rows.combine_chunks().to_batches()[0]
    tokens = rows["tokens"].flatten().to_numpy()
    offsets = lengths_to_offsets(rows["tokens"].value_lengths())
    union, token_idx = np.unique(tokens, return_inverse=True)
    list_columns = {
        "union": union,
        "prefix": np.unique(
            tokens[concat_ranges(offsets[:-1], rows["n_prefix"].to_numpy())]
        ),
        "nodes": rows["node"],
        "copies": rows["copies"],
        "sizes": rows["size"],
        "members": pa.ListArray.from_arrays(offsets, token_idx.astype(np.int32)),
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(v)], v)
        for name, v in list_columns.items()
    }
    return {"group": rows["group"][:1], "block": rows["block"][:1], **packed}


class _Group:
    """An unpacked matrix row. Each entry pairs a `member` index with a `union` index (`place`)."""

    def __init__(self, row: pa.StructScalar):
        self.union, self.copies, self.sizes = (
            row[name].values.to_numpy() for name in ("union", "copies", "sizes")
        )
        self.nodes = row["nodes"].values
        members = row["members"].values
        self.member = np.repeat(np.arange(len(members)), members.value_lengths())
        self.place = members.flatten().to_numpy()

    def overlaps(self, places: np.ndarray) -> np.ndarray:
        """Count how many of the tokens at union indices `places` each member contains."""
        token_mask = np.zeros(len(self.union), bool)
        token_mask[places] = True
        return np.bincount(
            self.member[token_mask[self.place]], minlength=len(self.sizes)
        )

    def incidence(self, places: np.ndarray) -> np.ndarray:
        """Return the binary member-by-token incidence matrix for union indices `places`."""
        column_idx = np.full(len(self.union), -1)
        column_idx[places] = np.arange(len(places))
        matrix = np.zeros((len(self.sizes), len(places) + 1), np.float32)
        matrix[self.member, column_idx[self.place]] = 1
        return matrix[:, :-1]


def _find_links(
    query: _Group, target: _Group, threshold: Fraction, is_self_pair: bool
) -> pa.Table | None:
    """Summarize the member pairs whose Jaccard similarity reaches `threshold`.

    Query members are first pruned by their overlap with the target's union. Return None if all of
    them are pruned.
    """
    p, q = threshold.as_integer_ratio()
    _, query_idx, target_idx = np.intersect1d(
        query.union, target.union, True, return_indices=True
    )
    candidates = np.flatnonzero(q * query.overlaps(query_idx) >= p * query.sizes)
    if not len(candidates):
        return None
    overlap = np.zeros((len(candidates), len(target.sizes)), np.int64)
    for start in range(0, len(query_idx), COLUMNS_AT_ONCE):
        chunk = slice(start, start + COLUMNS_AT_ONCE)
        product = (
            query.incidence(query_idx[chunk])[candidates]
            @ target.incidence(target_idx[chunk]).T
        )
        overlap += product.astype(np.int64)
    left, right = np.nonzero(
        q * overlap >= p * (query.sizes[candidates, None] + target.sizes - overlap)
    )
    left = candidates[left]
    if is_self_pair:
        left, right = left[left < right], right[left < right]
    else:
        right = right + len(query.sizes)

    nodes = pa.concat_arrays([query.nodes, target.nodes])
    copies = np.append(query.copies, target.copies)
    n_links = np.bincount(
        np.append(left, right), copies[np.append(right, left)]
    ).astype(np.int64)
    linked = np.flatnonzero(n_links)
    roots = find_local_roots(left, right, len(nodes))[linked]
    return pa.table(
        {
            "node": nodes.take(linked),
            "other": nodes.take(roots),
            "n_links": n_links[linked],
        }
    )
