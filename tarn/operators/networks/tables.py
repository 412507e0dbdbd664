"""Conditional probability tables of a discrete network."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.classes import ordinal_code
from tarn.functions.numbers import literal
from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    create_small_df,
    repartition_across_cores,
)
from tarn.operators.networks.graph import Levels, Network

# Number of parent combinations that a task generates per batch.
COMBINATION_BATCH_SIZE = 10_000


def count_table_cells(network: Network, levels: Levels) -> int:
    """Return the total number of cells in the network's probability tables."""
    families = ((node, *parents) for node, parents in network.parents.items())
    return sum(
        math.prod(len(levels[member]) for member in family) for family in families
    )


def parent_states(parents: Sequence[str], levels: Levels) -> list[str]:
    """List all combinations of parent levels, like `a=L,b=H`, with the last varying fastest."""
    return [
        ",".join(combination)
        for combination in product(*parent_labels_and_strides(parents, levels)[0])
    ]


def combination_index(variables: Sequence[str], levels: Levels) -> str:
    """Return a SQL expression for an ordinal-encoded row's index in `parent_states`."""
    index_expr = "0L"
    for variable in variables:
        index_expr = f"({index_expr}) * {len(levels[variable])} + {variable}"
    return index_expr


def parent_labels_and_strides(
    parents: Sequence[str], levels: Levels
) -> tuple[list[list[str]], list[int]]:
    """Return each parent's `parent=level` labels and its stride in the combination index."""
    labels = [[f"{parent}={level}" for level in levels[parent]] for parent in parents]
    return labels, [math.prod(map(len, labels[i + 1 :])) for i in range(len(labels))]


def _layout(spark: SparkSession, network: Network, levels: Levels) -> DataFrame:
    """Build a lookup table from node and parent combination indices to their labels."""
    rows = []
    for node_no, (node, parents) in enumerate(network.parents.items()):
        labels, strides = parent_labels_and_strides(parents, levels)
        rows.append(
            (node_no, node, levels[node], labels, strides, math.prod(map(len, labels)))
        )
    schema = """node_no int, node string, states array<string>, choices array<array<string>>,
        strides array<bigint>, n_combinations bigint"""
    batch_start_expr = (
        f"explode(sequence(0, n_combinations - 1, {COMBINATION_BATCH_SIZE}))"
    )
    batches_df = derive(create_small_df(spark, rows, schema), first=batch_start_expr)
    if count_table_cells(network, levels) > COMBINATION_BATCH_SIZE:
        batches_df = repartition_across_cores(batches_df, ["node_no", "first"])
    batch_end_expr = f"least(first + {COMBINATION_BATCH_SIZE}, n_combinations) - 1"
    labels_expr = "zip_with(choices, strides, (c, stride) -> c[int(combination div stride % size(c))])"
    combinations_df = derive(
        batches_df, combination=f"explode(sequence(first, {batch_end_expr}))"
    )
    labeled_df = derive(
        combinations_df, parent_states=f"array_join({labels_expr}, ',')"
    )
    return labeled_df.drop("choices", "strides", "first")


def count_tables(
    classes_df: DataFrame, network: Network, levels: Levels, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and `n_parent_rows` per `node`, `parent_states` and `node_state`.

    Each node counts only rows where it and its parents all have a class. With `keys`, counts are
    per key and cover only the observed parent combinations; otherwise all combinations are listed.
    """
    encoded_df = derive(
        classes_df, **{node: ordinal_code(node, levels[node]) for node in network.nodes}
    )
    families_sql = ", ".join(
        f"struct({combination_index(parents, levels)} AS combination, {node} AS state)"
        for node, parents in network.parents.items()
    )
    cells_df = encoded_df.selectExpr(
        *keys, f"posexplode(array({families_sql})) AS (node_no, cell)"
    )
    states = range(max(len(levels[node]) for node in network.nodes))
    counts_df = aggregate(
        cells_df.filter("cell.combination + cell.state IS NOT NULL"),
        [*keys, "node_no", "cell.combination AS combination"],
        n_parent_rows="count(*)",
        by_state=f"array({', '.join(f'count_if(cell.state = {state})' for state in states)})",
    )
    layout_df = _layout(classes_df.sparkSession, network, levels)
    join_keys = ["node_no", "combination"]
    n_cells = count_table_cells(network, levels)
    if keys:
        joined_df = counts_df.join(broadcast_if_small(layout_df, n_cells), join_keys)
    else:
        joined_df = layout_df.join(
            broadcast_if_small(counts_df, n_cells), join_keys, "left"
        )
    return joined_df.selectExpr(
        "*", "posexplode(states) AS (state, node_state)"
    ).selectExpr(
        *keys,
        "node",
        "parent_states",
        "node_state",
        "coalesce(get(by_state, state), 0) AS n_rows",
        "coalesce(n_parent_rows, 0) AS n_parent_rows",
        "size(states) AS n_levels",
        "n_combinations",
    )


def cell_probability(prior_rows: float) -> str:
    """Return a SQL expression for a cell's probability with additive smoothing.

    `prior_rows` is the total pseudocount, spread evenly over the table. Without a prior this is the
    maximum-likelihood estimate, which is NULL for an unseen parent combination.
    """
    pseudocount = f"{literal(float(prior_rows))} / n_combinations"
    return (
        f"try_divide(n_rows + {pseudocount} / n_levels, n_parent_rows + {pseudocount})"
    )


def fit_tables(
    classes_df: DataFrame,
    network: Network,
    levels: Levels,
    keys: Sequence[str] = (),
    prior_rows: float = 0,
    uniform_if_unseen: bool = False,
) -> DataFrame:
    """Fit conditional probability tables by adding each cell's `prob` to `count_tables`.

    Without a prior, unseen parent combinations get NULL probabilities, or a uniform distribution
    if `uniform_if_unseen` is set.
    """
    counts_df = count_tables(classes_df, network, levels, keys)
    prob_expr = f"coalesce({cell_probability(prior_rows)}, {'1 / n_levels' if uniform_if_unseen else 'NULL'})"
    return derive(counts_df, prob=prob_expr).drop("n_levels", "n_combinations")
