"""Join-based variable elimination for networks and evidence tables of any size.

Each distinct evidence row is a *case*. An intermediate table holds, per case, the weight of every
combination of the active variables. It is joined with each node's probabilities in turn, and
variables that no later node needs are marginalized out with a group-by.

When an unobserved variable is marginalized out, each of its levels is also carried forward as a
separate query (`_question`). One pass therefore covers all unobserved variables, and queries share
the work done before they branch off. Cases are independent, so the same partitioning is reused by
all steps whose probabilities can be broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tarn.functions.classes import ordinal_code
from tarn.functions.numbers import literal, rounded
from tarn.functions.windows import over_clause
from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    create_small_df,
    repartition_across_cores,
)
from tarn.operators.networks.graph import Levels, Network
from tarn.operators.networks.tables import (
    combination_index,
    parent_labels_and_strides,
    count_table_cells,
)
from tarn.session import checkpoint, checkpoint_with_counts

# Nodes between checkpoints of the intermediate table, where weights are rescaled to avoid underflow.
NODES_PER_PLAN = 20


class EliminationStep(NamedTuple):
    """The variables introduced, eliminated and left active when one node is processed."""

    node: str
    entering: list[str]
    leaving: list[str]
    staying: list[str]


def elimination_order(network: Network, levels: Levels) -> Iterator[EliminationStep]:
    """Yield one step per node, greedily minimizing the combinations of active variables."""
    families, active = {
        node: {node, *parents} for node, parents in network.parents.items()
    }, set()

    def get_active_after(node: str) -> set[str]:
        needed = set().union(
            *(family for other, family in families.items() if other != node)
        )
        return (active | families[node]) & needed

    def cost(node: str) -> tuple:
        # A root's factor can be deferred until one of its children has made it active.
        is_inactive_root = node not in active and not network.parents[node]
        return (
            is_inactive_root,
            math.prod(len(levels[name]) for name in get_active_after(node)),
            node,
        )

    while families:
        node = min(families, key=cost)
        retained, family = get_active_after(node), families.pop(node)
        yield EliminationStep(
            node,
            *map(sorted, (family - active, (active | family) - retained, retained)),
        )
        active = retained


def infer_missing(
    tables_df: DataFrame,
    network: Network,
    levels: Levels,
    evidence_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the exact posterior `prob` per evidence row, unobserved `node` and `node_state`.

    `tables_df` comes from `fit_tables` and must have a probability in every cell. `evidence_df` has
    `keys` and one column per node, NULL where unobserved; `n_evidence` counts the observed nodes.
    Ties for `most_probable`, compared at nine decimals, go to the lowest level. Evidence with zero
    probability under the network gives NULL.
    """
    code_exprs = (
        f"coalesce({ordinal_code(node, levels[node])}, -1)" for node in network.nodes
    )
    encoded_df = evidence_df.selectExpr(
        *keys, f"array({', '.join(code_exprs)}) AS _case"
    )
    # Filter after the checkpoint, or the optimizer would infer a constraint for every subset of nodes.
    encoded_df = checkpoint(encoded_df).filter("array_contains(_case, -1)")
    factors_df = _factors(tables_df, network, levels)
    weights_df = _eliminate_variables(
        encoded_df.select("_case").distinct(), factors_df, network, levels
    )

    nodes, states = zip(
        *((node, state) for node in network.nodes for state in levels[node])
    )
    labeled_df = derive(
        weights_df.filter("_question >= 0"),
        node=f"{literal(nodes)}[_question]",
        node_state=f"{literal(states)}[_question]",
        n_evidence="array_size(array_remove(_case, -1))",
    )
    partition_cols = ["_case", "node"]
    posteriors_df = derive(
        labeled_df,
        prob=f"try_divide(_weight, sum(_weight) {over_clause(partition_cols)})",
    )
    is_most_probable = f"row_number() {over_clause(partition_cols, f'{rounded("prob")} DESC, _question')} = 1"
    posteriors_df = derive(
        posteriors_df, most_probable=f"nvl2(prob, {is_most_probable}, NULL)"
    )
    posteriors_df, n_posteriors = checkpoint_with_counts(
        posteriors_df.drop("_question", "_weight"), "true"
    )
    # The `_case` array adds roughly the size of one narrow row for every eight nodes.
    estimated_size = n_posteriors * (1 + len(network.nodes) // 8)
    return encoded_df.join(
        broadcast_if_small(posteriors_df, estimated_size), "_case"
    ).drop("_case")


def _factors(tables_df: DataFrame, network: Network, levels: Levels) -> DataFrame:
    """Checkpoint `tables_df` as `_node`, `_prob` and `_cell`, the family's combination index."""
    rows = [
        (node, levels[node], *parent_labels_and_strides(parents, levels))
        for node, parents in network.parents.items()
    ]
    schema = """node string, states array<string>, choices array<array<string>>,
        strides array<bigint>"""
    lookup_df = broadcast(create_small_df(tables_df.sparkSession, rows, schema))
    offsets_expr = """transform(choices, (choice, i) ->
        strides[i] * (nullif(array_position(choice, get(given, i)), 0) - 1))"""
    combination_expr = f"aggregate({offsets_expr}, 0L, (total, part) -> total + part)"
    state_expr = "nullif(array_position(states, node_state), 0) - 1"
    # Wrap the split in a generator so that it is not re-evaluated for every parent.
    cells_df = derive(
        tables_df.join(lookup_df, "node"),
        given="explode(array(split(parent_states, ',')))",
    )
    factors_df, n_valid = checkpoint_with_counts(
        cells_df.selectExpr(
            "node AS _node",
            f"{combination_expr} * size(states) + {state_expr} AS _cell",
            "prob AS _prob",
        ),
        "_cell + _prob IS NOT NULL",
    )
    if n_valid != count_table_cells(network, levels):
        raise ValueError(
            "the tables lack probabilities of this network; fit them with a prior"
        )
    return factors_df


def _eliminate_variables(
    cases_df: DataFrame, factors_df: DataFrame, network: Network, levels: Levels
) -> DataFrame:
    """Compute the joint `_weight` of each `_case` and `_question` (a level of an unobserved node)."""
    evidence = {node: f"_case[{idx}]" for idx, node in enumerate(network.nodes)}
    query_offsets = dict(
        zip(evidence, accumulate((len(levels[node]) for node in evidence), initial=0))
    )
    weights_df = derive(
        repartition_across_cores(cases_df, ["_case"]), _question="-1", _weight="1D"
    )
    for step_no, step in enumerate(elimination_order(network, levels), 1):
        for name in step.entering:
            all_codes = literal(range(len(levels[name])))
            candidate_codes = (
                f"if({evidence[name]} < 0, {all_codes}, array({evidence[name]}))"
            )
            weights_df = derive(weights_df, **{name: f"explode({candidate_codes})"})
        family = [*network.parents[step.node], step.node]
        factor_df = factors_df.filter(f"_node = {literal(step.node)}").drop("_node")
        factor_df = broadcast_if_small(
            factor_df, math.prod(len(levels[name]) for name in family)
        )
        joined_df = derive(weights_df, _cell=combination_index(family, levels)).join(
            factor_df, "_cell"
        )
        weights_df = derive(joined_df, _weight="_weight * _prob").drop("_cell", "_prob")
        if step.leaving:
            new_queries = (
                f"if({evidence[n]} < 0, {query_offsets[n]} + {n}, NULL)"
                for n in step.leaving
            )
            query_expr = f"explode(if(_question < 0, array(-1, {', '.join(new_queries)}), array(_question)))"
            exploded_df = derive(weights_df, _question=query_expr).filter(
                "_question IS NOT NULL"
            )
            group_cols = ["_case", "_question", *step.staying]
            weights_df = aggregate(exploded_df, group_cols, _weight="sum(_weight)")
        if step_no % NODES_PER_PLAN == 0:
            scaled_weight = f"coalesce(try_divide(_weight, max(_weight) {over_clause(['_case'])}), 0)"
            weights_df = repartition_across_cores(
                checkpoint(derive(weights_df, _weight=scaled_weight)), ["_case"]
            )
    return weights_df
