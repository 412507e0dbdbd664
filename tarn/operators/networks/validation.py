"""Cross-validation of discrete networks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tarn.functions.numbers import literal
from tarn.functions.windows import over_clause
from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    create_small_df,
    to_long,
)
from tarn.operators.networks.counts import PatternCounts
from tarn.operators.networks.graph import Network
from tarn.operators.networks.tables import cell_probability

Family = tuple[str, tuple[str, ...]]


def _log_probabilities(
    patterns: PatternCounts, families: Sequence[Family], fit_rules: Mapping[str, float]
) -> DataFrame:
    """Compute each fit rule's out-of-fold log-probability per `family_no`, `cell` and `fold`.

    Training counts are the totals minus the held-out fold's, so the data is counted only once.
    """
    family_specs = [
        (
            patterns.mask((node, *parents)),
            patterns.mask(parents),
            (patterns.n_combinations([node]), patterns.n_combinations(parents)),
        )
        for node, parents in families
    ]
    explode_expr = (
        f"posexplode(CAST({literal(family_specs)} AS array<array<array<bigint>>>))"
    )
    fold_counts_df = aggregate(
        patterns.table.selectExpr("*", f"{explode_expr} AS (family_no, shape)"),
        [
            "family_no",
            "fold",
            f"{patterns.masked('shape[0]')} AS cell",
            f"{patterns.masked('shape[1]')} AS combination",
            "shape[2][0] AS n_levels",
            "shape[2][1] AS n_combinations",
        ],
        own="sum(n)",
    )
    partition_cols = ["family_no", "combination"]
    train_counts_df = derive(
        fold_counts_df,
        n_parent_rows=f"sum(own) {over_clause(partition_cols)} - sum(own) {over_clause([*partition_cols, 'fold'])}",
        n_rows=f"sum(own) {over_clause([*partition_cols, 'cell'])} - own",
    )
    log_prob_exprs = (
        f"ln({cell_probability(prior)}) AS {rule}" for rule, prior in fit_rules.items()
    )
    return train_counts_df.selectExpr("family_no", "cell", "fold", *log_prob_exprs)


def held_out_loss(
    patterns: PatternCounts,
    networks: Mapping[tuple[str, int], Network],
    fit_rules: Mapping[str, float],
) -> DataFrame:
    """Compute the held-out log loss per (`structure`, `fold`), fitting on all other folds.

    `fit_rules` maps each rule name to its prior pseudocount. `n_impossible` of the fold's `n_test`
    rows have zero or undefined probability; `loss` is the mean negative log-probability of the rest.
    """
    families = sorted(
        {family for net in networks.values() for family in net.parents.items()}
    )
    log_probs_df = _log_probabilities(patterns, families, fit_rules)
    n_cells = sum(
        patterns.n_combinations((node, *parents)) for node, parents in families
    )
    log_probs_df = broadcast_if_small(
        log_probs_df, n_cells * len({fold for _, fold in networks})
    )

    families_df = create_small_df(
        patterns.table.sparkSession,
        [
            (
                structure,
                fold,
                families.index((node, parents)),
                patterns.mask((node, *parents)),
            )
            for (structure, fold), network in networks.items()
            for node, parents in network.parents.items()
        ],
        "structure string, fold int, family_no int, mask array<bigint>",
    )
    test_cells_df = patterns.table.join(broadcast(families_df), "fold")
    test_cells_df = derive(test_cells_df, cell=patterns.masked("mask"))
    pattern_losses_df = aggregate(
        test_cells_df.join(log_probs_df, ["family_no", "cell", "fold"]),
        ["structure", "fold", "pattern", "n"],
        **{
            rule: f"if(count({rule}) = count(*), -sum({rule}), NULL)"
            for rule in fit_rules
        },
    )
    return aggregate(
        to_long(
            pattern_losses_df,
            ["structure", "fold", "n"],
            list(fit_rules),
            "fit_rule",
            "surprise",
        ),
        ["structure", "fit_rule", "fold"],
        n_test="sum(n)",
        n_impossible="sum(nvl2(surprise, 0, n))",
        loss="try_divide(sum(n * surprise), sum(nvl2(surprise, n, 0)))",
    )
