"""Join 64-bit fingerprints within a Hamming radius using multi-index hashing.

When split into m blocks, two fingerprints within radius r differ by at most r // m bits in at least
one block. The index contains every variant of each block with up to that many bits flipped, so
equi-joins on the blocks are guaranteed to find every matching pair.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tarn.operators.frames import broadcast_if_small, derive


def join_within_radius(
    probe_df: DataFrame,
    indexed_df: DataFrame,
    n_indexed: int,
    radius: int,
    n_blocks: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the `on` columns and have a Hamming distance of at most `radius`.

    `probe_df` must have a `fingerprint` column. `indexed_df` must have an `indexed_fingerprint`
    column and at most `n_indexed` rows. Each matching pair is returned once, with the columns of
    both inputs and its `distance`.
    """
    blocks = [
        [1 << bit for bit in range(block, 64, n_blocks)] for block in range(n_blocks)
    ]
    max_flips = radius // n_blocks
    flip_masks = [
        [
            sum(flipped)
            for count in range(max_flips + 1)
            for flipped in combinations(bits, count)
        ]
        for bits in blocks
    ]
    masks = _bigint_array_literal([sum(bits) for bits in blocks])
    blocks_expr = f"posexplode({masks}) AS (_block, _mask)"

    index = indexed_df.selectExpr("*", blocks_expr)
    index = derive(
        index,
        _change=f"explode(array({', '.join(map(_bigint_array_literal, flip_masks))})[_block])",
    )
    index = derive(index, _bits="(indexed_fingerprint & _mask) ^ _change").drop(
        "_mask", "_change"
    )
    index = broadcast_if_small(index, n_indexed * sum(map(len, flip_masks)))
    probes = derive(
        probe_df.selectExpr("*", blocks_expr), _bits="fingerprint & _mask"
    ).drop("_mask")

    xor_expr = "(fingerprint ^ indexed_fingerprint)"
    pairs = derive(
        probes.join(index, [*on, "_block", "_bits"]), distance=f"bit_count({xor_expr})"
    )
    matched_earlier = f"exists(slice({masks}, 1, _block), mask -> bit_count({xor_expr} & mask) <= {max_flips})"
    return pairs.filter(f"distance <= {radius} AND NOT {matched_earlier}").drop(
        "_block", "_bits"
    )


def _bigint_array_literal(patterns: Sequence[int]) -> str:
    """Format unsigned 64-bit patterns as a SQL array literal of signed BIGINT values."""
    return (
        f"array({', '.join(f'{(bits + 2**63) % 2**64 - 2**63}L' for bits in patterns)})"
    )
