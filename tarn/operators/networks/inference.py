"""Exact batch inference on a fitted discrete network."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarn.functions.classes import ordinal_code
from tarn.operators.networks.graph import Levels, Network
from tarn.operators.networks.tables import parent_states, count_table_cells

# The tables are serialized to every task. For larger ones, use the join-based `elimination` module.
MAX_TABLE_CELLS = 1_000_000

# An array and the variable name for each of its axes.
Factor = tuple[np.ndarray, tuple[str, ...]]
_CASE_AXIS = "(case)"


def _multiply_factors(factors: Sequence[Factor], output_axes: Sequence[str]) -> Factor:
    axis_ids = {
        name: i
        for i, name in enumerate(sorted({n for _, axes in factors for n in axes}))
    }
    operands = [
        operand
        for table, axes in factors
        for operand in (table, [axis_ids[name] for name in axes])
    ]
    return np.einsum(*operands, [axis_ids[name] for name in output_axes]), tuple(
        output_axes
    )


def _posterior(factors: Sequence[Factor], target: str) -> np.ndarray:
    """Compute the posterior of `target` by variable elimination, smallest resulting factor first."""
    cardinalities = {
        name: size for table, axes in factors for name, size in zip(axes, table.shape)
    }

    def get_neighbours(variable: str) -> list[str]:
        return sorted(
            {n for _, axes in factors if variable in axes for n in axes} - {variable}
        )

    to_eliminate = sorted(set(cardinalities) - {target, _CASE_AXIS})
    while to_eliminate:
        variable = min(
            to_eliminate,
            key=lambda v: math.prod(cardinalities[name] for name in get_neighbours(v)),
        )
        to_eliminate.remove(variable)
        merged = _multiply_factors(
            [f for f in factors if variable in f[1]], get_neighbours(variable)
        )
        factors = [merged, *(f for f in factors if variable not in f[1])]
    joint, _ = _multiply_factors(factors, (_CASE_AXIS, target))
    with np.errstate(invalid="ignore"):
        return joint / joint.sum(axis=1, keepdims=True)


class FittedNetwork:
    """An in-memory model for scoring rows, built from one network's `fit_tables` output."""

    def __init__(self, tables_df: DataFrame, network: Network, levels: Levels):
        if count_table_cells(network, levels) > MAX_TABLE_CELLS:
            raise ValueError(f"the network's tables have over {MAX_TABLE_CELLS} cells")
        cells = tables_df.select(
            "node", "parent_states", "node_state", "prob"
        ).collect()
        prob_by_cell = {
            (node, parents, state): value for node, parents, state, value in cells
        }
        if None in prob_by_cell.values():
            raise ValueError(
                "some parent combinations were never seen; fit with a prior"
            )
        self.levels = levels
        self._factors = []
        for node, parents in network.parents.items():
            parent_combinations = parent_states(parents, levels)
            table = [
                prob_by_cell[node, states, state]
                for states in parent_combinations
                for state in levels[node]
            ]
            family = (*parents, node)
            self._factors.append(
                (np.reshape(table, [len(levels[m]) for m in family]), family)
            )

    def posteriors(self, evidence: Mapping[str, str], targets: Sequence[str]) -> Column:
        """Return an array column with each target's posterior distribution given the row.

        `evidence` maps nodes to SQL expressions for their class, NULL where unobserved. Evidence is
        deduplicated within each batch, so each distinct case is computed once.
        """
        factors, levels = self._factors, self.levels
        # Row i is the likelihood of observing level i; the last row is for an unobserved node.
        cardinalities = [len(levels[node]) for node in evidence]
        likelihoods = [
            np.vstack([np.eye(size), np.ones(size)]) for size in cardinalities
        ]

        @arrow_udf("array<array<double>>")
        def score(codes: pa.Array) -> pa.Array:
            rows = codes.flatten().to_numpy().reshape(len(codes), len(likelihoods))
            cases, inverse_indices = np.unique(rows, axis=0, return_inverse=True)
            evidence_factors = [
                (likelihood[column], (_CASE_AXIS, node))
                for node, likelihood, column in zip(evidence, likelihoods, cases.T)
            ]
            distributions = [
                _posterior([*factors, *evidence_factors], target).tolist()
                for target in targets
            ]
            return pa.array(
                list(zip(*distributions)), pa.list_(pa.list_(pa.float64()))
            ).take(inverse_indices)

        code_exprs = (
            f"coalesce({ordinal_code(expr, levels[node])}, -1)"
            for node, expr in evidence.items()
        )
        return score(F.expr(f"array({', '.join(code_exprs)})"))
