"""Resolve the links within a large family of near-duplicates without pairwise comparison.

Two sets containing a and b of a core's c tokens share at least a + b - c tokens. So all sets with
nearly the whole core, and little else, link with each other, while sets with too many unique tokens
never do. Either kind forms a `block`, whose groups are compared with all other groups but not with
each other. A block's cost is therefore linear in its size rather than quadratic.

A family's core is the tokens shared by a majority of the members of one of its groups. A poor core
only leaves more sets outside the block to be compared; it does not change the links.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm.expressions import N_SALTS, with_group_totals
from tarn.llm.tasks import map_groups
from tarn.operators.frames import aggregate, derive
from tarn.session import checkpoint

# Block id for sets that cannot link with each other. Other blocks use their core id.
UNLINKED = 0


def regroup_by_block(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set in a large family a `block` (or null) and a full-size `group` within it."""
    p, q = threshold.as_integer_ratio()

    def meets_threshold(overlap: str) -> str:
        """Build a predicate for whether two sets of this size link when sharing `overlap` tokens."""
        return f"{p + q}L * ({overlap}) >= {2 * p}L * size"

    core_overlap = "array_size(array_intersect(tokens, core))"
    block_expr = f"""CASE
        WHEN NOT {meets_threshold("array_size(tokens)")} THEN {UNLINKED}
        WHEN {meets_threshold(f"2 * {core_overlap} - array_size(core)")} THEN core_id END"""
    with_blocks = derive(_with_family_cores(sets), block=block_expr).select(
        *sets.columns, "block"
    )
    bucket_key = "xxhash64(coalesce(block, family), block IS NULL, length(bin(size)))"
    with_counts = with_group_totals(
        checkpoint(derive(with_blocks, kind=bucket_key)), "kind", "node", n="count(*)"
    )
    regrouped = derive(
        with_counts, group="xxhash64(kind, pmod(xxhash64(node), ceil(n / group_size)))"
    )
    return regrouped.select(*with_blocks.columns)


def summarize_block_links(matrix: DataFrame) -> DataFrame:
    """Return in-block `n_links` and the minimum node (`other`) per `node` of a block with a core."""
    members = matrix.filter(f"block != {UNLINKED}").selectExpr(
        "block", "inline(arrays_zip(nodes, copies)) AS (node, copies)"
    )
    totals = with_group_totals(
        members, "block", "node", other="min(node)", total="sum(copies)"
    )
    return totals.selectExpr("node", "other", "total - copies AS n_links")


def _with_family_cores(sets: DataFrame) -> DataFrame:
    """Add the `core` of the largest family whose core contains the set's `family` token.

    A near-duplicate whose edit removed its family's token uses another token, so it still joins to
    that family's core.
    """
    schema = "core_id bigint, n_voters int, core array<bigint>"
    cores = checkpoint(
        map_groups(sets.filter("votes"), "group", _compute_majority_core, schema)
    )
    candidates = cores.selectExpr("core_id", "n_voters", "explode(core) AS family")
    best_cores = aggregate(
        candidates, ["family"], core_id="max(struct(n_voters, core_id)).core_id"
    )
    salted = derive(sets, salt=f"pmod(hash(node), {N_SALTS})")
    salted_keys = (
        salted.select("family", "salt")
        .distinct()
        .join(best_cores.hint("merge"), "family")
    )
    replicated = salted_keys.join(
        cores.select("core_id", "core").hint("merge"), "core_id"
    )
    return salted.join(replicated.hint("merge"), ["family", "salt"], "left")


def _compute_majority_core(voters: pa.Table) -> dict:
    tokens, counts = np.unique(
        voters["tokens"].combine_chunks().flatten(), return_counts=True
    )
    core = tokens[2 * counts > len(voters)]
    return {"core_id": voters["group"][:1], "n_voters": [len(voters)], "core": [core]}
