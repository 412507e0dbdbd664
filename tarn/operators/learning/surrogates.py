"""Surrogate splits for handling missing values in pooled trees (Breiman et al. 1984).

A surrogate is the split on another column that best agrees with a primary split. Agreement depends
only on its `lead`: the left count minus the right count among rows below its threshold. One pass
counts both sides per split, column and bin, which gives the lead at each bin boundary and bounds it
within each bin. A second pass searches only the bins that may contain a column's best threshold.

Thresholds are exact, yet no task sorts more than one bin, and the driver collects only the trees.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tarn.functions.numbers import snap_to_zero, literal, long_array, rounded
from tarn.functions.windows import RUNNING_FRAME, over_clause
from tarn.operators.frames import aggregate, broadcast_if_small, derive, rank_within
from tarn.operators.learning.pooled_trees import bin_edges, default_bin_count
from tarn.operators.learning.pruning import collect_trees, is_at_most
from tarn.session import checkpoint, checkpoint_with_counts

SPLIT_KEYS = ["target", "node_no"]
_SURROGATE_KEYS = [*SPLIT_KEYS, "surrogate"]
_BIN_KEYS = [*_SURROGATE_KEYS, "bin"]
_CUT_TYPE = (
    "struct<rank_no: int, place: int, threshold: double, lower_goes_left: boolean>"
)
_NODE_TYPE = f"struct<mean: double, cuts: array<{_CUT_TYPE}>>"


def surrogate_splits(
    df: DataFrame,
    nodes: DataFrame,
    columns: Sequence[str],
    max_surrogates: int = 5,
    n_bins: int | None = None,
) -> DataFrame:
    """Find the best surrogates among `columns` for each split in `nodes` (one tree per target).

    A `surrogate` is evaluated on the `n_rows` where it is non-null and that the primary splits
    route to a child of the node; the target may be NULL. It sends values up to `threshold` left if
    `lower_goes_left`, otherwise right, and agrees with the primary split on `n_agreeing` rows.
    `gain` is the improvement in rows over the majority rule, and `association` is the gain as a
    fraction of the minority side. A weak surrogate adds more squared error by misrouting rows than
    stopping them all at the node would. This holds until its association exceeds the minority
    side's fraction of the rows, so such surrogates are excluded.

    Ties within a column go to the lowest threshold. `rank_no` orders by gain, then name. A split's
    own feature and target are not candidates. Missing values must be NULL. `df` is scanned twice,
    and `n_bins` does not affect the result.
    """
    if not columns or max_surrogates < 1:
        raise ValueError("surrogates need candidate columns, and room for at least one")
    splits = [
        split
        for tree in collect_trees(nodes).values()
        for split in _iter_split_conditions(tree)
    ]
    n_bins = n_bins or default_bin_count(df.sparkSession)
    exploded = _explode_split_columns(
        df, [condition for _, condition in splits], columns, n_bins
    )
    bins = _count_by_bin(exploded, [node for node, _ in splits], columns, n_bins)
    candidate_bins, n_candidate_bins = checkpoint_with_counts(
        _promising_bins(bins), "true"
    )
    matched = exploded.join(
        broadcast_if_small(candidate_bins, n_candidate_bins), "cell"
    )
    values = aggregate(
        matched, [*candidate_bins.columns, "value"], step="sum(if(goes_left, 1, -1))"
    )
    candidate_splits = derive(
        values,
        lead=f"lead_before + sum(step) {over_clause(_BIN_KEYS, 'value', RUNNING_FRAME)}",
        threshold=f"(value + coalesce(lead(value) {over_clause(_BIN_KEYS, 'value')}, next_value)) / 2",
    )
    best_splits = aggregate(
        derive(candidate_splits, gain=_max_gain("lead", "lead")).filter(
            "gain >= needed"
        ),
        [*_SURROGATE_KEYS, "all_left", "all_right"],
        cut="max(struct(gain, -threshold, threshold, lead))",
    ).selectExpr(
        *_SURROGATE_KEYS,
        f"{snap_to_zero('cut.threshold')} AS threshold",
        "2 * cut.lead > all_left - all_right AS lower_goes_left",
        "all_left + all_right AS n_rows",
        "greatest(all_left, all_right) + cut.gain AS n_agreeing",
        "cut.gain",
        "cut.gain / least(all_left, all_right) AS association",
    )
    return rank_within(best_splits, SPLIT_KEYS, "gain DESC, surrogate", max_surrogates)


def _max_gain(min_lead: str, max_lead: str) -> str:
    """Build SQL for the maximum gain in rows over the majority rule, given bounds on the lead."""
    n_agreeing = f"greatest(all_right + ({max_lead}), all_left - ({min_lead}))"
    return f"{n_agreeing} - greatest(all_left, all_right)"


def _iter_split_conditions(
    tree: Mapping[int, Row], node_no: int = 1, reaches_node: str = "true"
) -> Iterator[tuple[Row, str]]:
    """Yield each split in the subtree with its go-left predicate (NULL for rows not routed)."""
    node = tree[node_no]
    if node.feature is not None:
        goes_left = is_at_most(node.feature, node.threshold)
        yield node, f"if({reaches_node}, {goes_left}, NULL)"
        yield from _iter_split_conditions(
            tree, 2 * node_no, f"{reaches_node} AND {goes_left}"
        )
        yield from _iter_split_conditions(
            tree, 2 * node_no + 1, f"{reaches_node} AND NOT {goes_left}"
        )


def _explode_split_columns(
    df: DataFrame, conditions: Sequence[str], columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Emit `goes_left`, `value` and `cell` per row, split on its path and non-null column.

    Each row explodes into hundreds, so split, column and bin are packed into the integer `cell`.
    """
    bits = n_bins.bit_length()
    edges_row = df.selectExpr(
        *(bin_edges(f"double({name})", n_bins) for name in columns)
    ).first()
    padded = (
        (sorted(set(col_edges or [])) + [math.inf] * 2**bits)[: 2**bits]
        for col_edges in edges_row
    )
    edges = long_array((edge for col_edges in padded for edge in col_edges), "double")
    side_ids = ", ".join(
        f"coalesce({2 * i} + int({cond}), -1)" for i, cond in enumerate(conditions)
    )
    encoded = df.selectExpr(
        f"array_remove(CAST(array({side_ids}) AS array<int>), -1) AS sides",
        f"array({', '.join(f'double({name})' for name in columns)}) AS row_values",
    )
    values = checkpoint(encoded).selectExpr(
        "sides", "posexplode(row_values) AS (place, value)"
    )
    values = derive(
        values.filter("value IS NOT NULL"), slot=f"shiftleft(place, {bits})"
    )
    # Unroll the binary search into one projection per step, since a SQL loop gets no codegen.
    for step in (2**bit for bit in reversed(range(bits))):
        values = derive(
            values, slot=f"slot + if({edges}[slot + {step - 1}] < value, {step}, 0)"
        )
    exploded = values.selectExpr("slot", "value", "explode(sides) AS side")
    cell = f"(side div 2) * {len(columns) << bits} + slot"
    return exploded.selectExpr(f"{cell} AS cell", "side % 2 = 1 AS goes_left", "value")


def _count_by_bin(
    df: DataFrame, splits: Sequence[Row], columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Count left and right rows per `cell`, and decode it into split, `surrogate` and `bin`."""
    bins = aggregate(
        df,
        ["cell"],
        n_left="count_if(goes_left)",
        n_right="count_if(NOT goes_left)",
        least="min(value)",
    )
    stride = 2 ** n_bins.bit_length()

    def lookup_split_field(field: str, data_type: str) -> str:
        values = literal([split[field] for split in splits])
        return f"CAST({values} AS array<{data_type}>)[int(cell div {stride * len(columns)})]"

    return derive(
        bins,
        target=lookup_split_field("target", "string"),
        node_no=lookup_split_field("node_no", "int"),
        surrogate=f"{literal(columns)}[int(cell div {stride} % {len(columns)})]",
        bin=f"cell % {stride}",
    ).filter(f"surrogate NOT IN (target, {lookup_split_field('feature', 'string')})")


def _promising_bins(bins: DataFrame) -> DataFrame:
    """Keep bins that may contain or end at a split with the `needed` gain; add `lead_before`."""
    bins = derive(
        bins,
        lead_after=f"sum(n_left - n_right) {over_clause(_SURROGATE_KEYS, 'bin', RUNNING_FRAME)}",
        next_value=f"lead(least) {over_clause(_SURROGATE_KEYS, 'bin')}",
        all_left=f"sum(n_left) {over_clause(_SURROGATE_KEYS)}",
        all_right=f"sum(n_right) {over_clause(_SURROGATE_KEYS)}",
    )
    boundary_gain = (
        f"max({_max_gain('lead_after', 'lead_after')}) {over_clause(_SURROGATE_KEYS)}"
    )
    min_gain = "floor(pow(least(all_left, all_right), 2) / (all_left + all_right)) + 1"
    bins = derive(
        bins,
        lead_before="lead_after - n_left + n_right",
        needed=f"greatest({boundary_gain}, {min_gain})",
    )
    upper_bound = _max_gain("lead_before - n_right", "lead_before + n_left")
    output_columns = (
        "cell",
        "lead_before",
        "next_value",
        "all_left",
        "all_right",
        "needed",
    )
    return bins.filter(f"{upper_bound} >= needed").select(*_BIN_KEYS, *output_columns)


def predict_with_surrogates(
    df: DataFrame, nodes: DataFrame, surrogates: DataFrame
) -> DataFrame:
    """Return one prediction per row and `target` that has a tree, even if features are missing.

    When a split's feature is NULL, the row follows the first non-null of its `surrogate_splits`;
    `n_surrogates` counts these fallbacks. If all are NULL, the row stops at that node. Adds the
    `node_no` reached, whether it `is_leaf`, its mean as the `prediction`, and the `observed` value.
    The trees are embedded in the query plan as one literal, avoiding a shuffle.
    """
    primary = nodes.filter("feature IS NOT NULL").selectExpr(
        *SPLIT_KEYS,
        "0 AS rank_no",
        "feature AS surrogate",
        "threshold",
        "true AS lower_goes_left",
    )
    trees = collect_trees(nodes)
    splits = sorted(primary.union(surrogates.select(*primary.columns)).collect())
    columns = list(dict.fromkeys([*trees, *(split.surrogate for split in splits)]))
    exploded = df.selectExpr(
        "*",
        f"CAST(array({', '.join(columns)}) AS array<double>) AS _values",
        f"posexplode(CAST({literal(trees)} AS array<string>)) AS (_tree, target)",
    )
    tree = f"{_trees_literal(trees, splits, columns)}[_tree]"
    value = "_values[cut.place]"
    usable_splits = f"filter({tree}[walk.node_no].cuts, cut -> {value} IS NOT NULL)"
    goes_right = (
        f"({rounded(value)} <= {rounded('cut.threshold')}) != cut.lower_goes_left"
    )
    next_states = f"""transform({usable_splits}, cut -> struct(2 * walk.node_no + int({goes_right}) AS node_no,
        walk.n_surrogates + int(cut.rank_no > 0) AS n_surrogates))"""
    depth = max((split.node_no for split in splits), default=0).bit_length()
    final_state = f"""aggregate(array_repeat(0, {depth}), struct(1 AS node_no, 0 AS n_surrogates),
        (walk, level) -> coalesce(get({next_states}, 0), walk))"""
    predictions = derive(
        derive(exploded, _end=final_state),
        observed="_values[_tree]",
        node_no="_end.node_no",
        prediction=f"{tree}[_end.node_no].mean",
        is_leaf=f"size({tree}[_end.node_no].cuts) = 0",
        n_surrogates="_end.n_surrogates",
    )
    return predictions.drop("_values", "_tree", "_end")


def _trees_literal(
    trees: Mapping, splits: Sequence[Row], columns: Sequence[str]
) -> str:
    """Build a SQL array with a node number to `_NODE_TYPE` map per tree. Splits index `columns`."""
    splits_by_node = {}
    for split in splits:
        fields = (
            split.rank_no,
            columns.index(split.surrogate),
            split.threshold,
            split.lower_goes_left,
        )
        split_struct = f"struct({', '.join(map(literal, fields))})"
        splits_by_node.setdefault((split.target, split.node_no), []).append(
            split_struct
        )

    def format_entry(node: Row) -> str:
        node_splits = ", ".join(splits_by_node.get((node.target, node.node_no), ()))
        return f"{node.node_no}, CAST(struct({literal(node.mean_value)}, array({node_splits})) AS {_NODE_TYPE})"

    maps = (
        f"map({', '.join(map(format_entry, tree.values()))})" for tree in trees.values()
    )
    return f"CAST(array({', '.join(maps)}) AS array<map<int, {_NODE_TYPE}>>)"
