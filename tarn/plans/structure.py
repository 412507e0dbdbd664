"""Evaluation of the expert Bayesian network by scoring, cross-validation and structure learning.

These jobs use only complete cases, where every variable has a class. The input is the surveyed
lake-years, except for `learn_seasonal_network`, which uses the monitored sites' seasons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import literal
from tarn.operators.frames import derive, numeric_columns, create_small_df, to_long
from tarn.operators.networks import search
from tarn.operators.networks.counts import (
    PatternCounts,
    SampleStatistics,
    evaluate,
    evaluate_folds,
)
from tarn.operators.networks.graph import Arc, Network
from tarn.operators.networks.inference import FittedNetwork
from tarn.operators.networks.tables import fit_tables
from tarn.operators.networks.validation import held_out_loss
from tarn.operators.prepare import discretize_per_key, quantiles_per_key
from tarn.plans.daily import SOURCE_COLUMNS
from tarn.plans.lakes import SITE_KEYS
from tarn.plans.networks import (
    EXPERT_ARCS,
    PRIOR_ROWS_BY_ESTIMATOR,
    compute_single_evidence_posteriors,
    build_yearly_network,
)
from tarn.plans.seasonal import seasonal_features
from tarn.plans.yearly import CLASS_LEVELS, TERCILE_LEVELS, TERCILES, load_lake_classes
from tarn.session import checkpoint
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import compute_tables_signature


def _build_class_patterns(
    spark: SparkSession, data_dir: str, n_folds: int = 1
) -> PatternCounts:
    fold_expr = f"pmod(pmod(survey_lake_id, {n_folds}) + obs_year, {n_folds})"
    return PatternCounts(load_lake_classes(spark, data_dir), CLASS_LEVELS, fold_expr)


def score_networks(
    spark: SparkSession, data_dir: str, arcs: Sequence[Arc] = EXPERT_ARCS
) -> DataFrame:
    """Score the expert network, the empty network and each single-arc removal; higher is better."""
    expert = build_yearly_network(arcs)
    candidates = {
        "expert": expert,
        "empty": build_yearly_network([]),
        **{f"without {'>'.join(arc)}": expert.without(arc) for arc in expert.arcs},
    }

    def score_candidates(stats: SampleStatistics) -> list[tuple]:
        metrics = ("n_params", "loglik", "aic", "bic", "bde")
        return [
            (name, stats.n_rows, *(stats.score(network, metric) for metric in metrics))
            for name, network in candidates.items()
        ]

    schema = """structure string, n_rows bigint, n_params bigint, loglik double, aic double,
        bic double, bde double"""
    return create_small_df(
        spark,
        evaluate(_build_class_patterns(spark, data_dir), score_candidates),
        schema,
    )


def cross_validate_network(
    spark: SparkSession,
    data_dir: str,
    arcs: Sequence[Arc] = EXPERT_ARCS,
    n_folds: int = 10,
) -> DataFrame:
    """Compute held-out loss per fold for the expert and empty networks, with and without a prior."""
    structures = {
        "expert": build_yearly_network(arcs),
        "empty": build_yearly_network([]),
    }
    networks = {
        (name, fold): net for name, net in structures.items() for fold in range(n_folds)
    }
    return held_out_loss(
        _build_class_patterns(spark, data_dir, n_folds),
        networks,
        PRIOR_ROWS_BY_ESTIMATOR,
    )


def learn_structure_hill_climb(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn network arcs from the discretized data by hill climbing on the BIC score."""

    def learn_arcs(stats: SampleStatistics) -> list[tuple]:
        network = search.hill_climb(stats, "bic")
        return [
            (*arc, stats.n_rows, stats.score(network, "bic")) for arc in network.arcs
        ]

    rows = evaluate(_build_class_patterns(spark, data_dir), learn_arcs)
    arcs = create_small_df(
        spark, rows, "parent string, child string, n_rows bigint, bic double"
    )
    return OutputFolder(spark, out_dir).save("learned_arcs", arcs.coalesce(1))


def learn_seasonal_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variables: Sequence[str] = (),
) -> DataFrame:
    """Build the seasonal matrix from raw records and learn one network, without feature selection.

    The given `variables` (all numeric columns by default) are discretized into terciles per site
    and season, then hill climbing on the BIC score runs on the complete rows of all sites. Returns
    each node with its parents and local score. Saves the bounds, classes and arcs.
    """
    out = OutputFolder(
        spark, out_dir, compute_tables_signature(spark, data_dir, *SOURCE_COLUMNS)
    )
    seasons = out.stage("site_seasons", lambda: seasonal_features(spark, data_dir))
    nodes = list(variables) or numeric_columns(seasons, exclude=SITE_KEYS)
    keys = [*SITE_KEYS, "season"]
    bounds = checkpoint(quantiles_per_key(seasons, keys, nodes, TERCILES))
    long_bounds = to_long(
        bounds, keys, nodes, value="bounds", value_type="array<double>"
    )
    bound_exprs = ("bounds[0] AS lower_bound", "bounds[1] AS upper_bound")
    out.write(
        "seasonal_bounds", long_bounds.selectExpr(*keys, "var_name", *bound_exprs)
    )
    matrix = seasons.select(*keys, "period_end", *nodes)
    classes = discretize_per_key(matrix, keys, bounds, TERCILE_LEVELS)
    classes = out.save("seasonal_classes", classes, CSV)

    def learn_network(stats: SampleStatistics) -> list[tuple]:
        network = search.hill_climb(stats, "bic")
        total_bic = stats.score(network, "bic")
        return [
            (node, parents, stats.n_rows, stats.bic(node, parents), total_bic)
            for node, parents in network.parents.items()
        ]

    rows = evaluate(
        PatternCounts(classes, dict.fromkeys(nodes, TERCILE_LEVELS)), learn_network
    )
    schema = (
        "node string, parents array<string>, n_rows bigint, node_bic double, bic double"
    )
    families = create_small_df(spark, rows, schema).coalesce(1)
    out.write(
        "seasonal_arcs",
        families.selectExpr("explode(parents) AS parent", "node AS child"),
    )
    return derive(families, parents="array_join(parents, ',')")


def learned_network_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parent: str = "temp_ls",
    child: str = "cyano_ls",
) -> DataFrame:
    """Learn a network, enforce one expert arc, fit it and compute all single-evidence posteriors.

    Returns rows as in `conditional_probabilities`, plus the outcome of the edit (`arc_edit`) and
    the AIC before and after. Saves the learned arcs, the edited arcs and the probability tables.
    If there are no complete rows, nothing is learned and the result is empty.
    """

    def learn_and_edit_network(stats: SampleStatistics) -> list:
        learned = search.hill_climb(stats, "bic")
        edited, arc_edit = learned.with_arc(parent, child)
        return [
            learned,
            edited,
            arc_edit,
            stats.score(learned, "aic"),
            stats.score(edited, "aic"),
        ]

    search_result = evaluate(
        _build_class_patterns(spark, data_dir), learn_and_edit_network
    )
    learned, edited, *summary = search_result or [
        build_yearly_network([]),
        build_yearly_network([]),
        "",
        0.0,
        0.0,
    ]
    out = OutputFolder(spark, out_dir)
    for name, network in (("arcs_as_learned", learned), ("arcs_as_edited", edited)):
        out.write(
            name,
            create_small_df(
                spark, network.arcs, "parent string, child string"
            ).coalesce(1),
        )
    classes = load_lake_classes(spark, data_dir)
    tables = fit_tables(
        classes, edited, CLASS_LEVELS, prior_rows=PRIOR_ROWS_BY_ESTIMATOR["bayes"]
    )
    model = FittedNetwork(out.save("edited_tables", tables), edited, CLASS_LEVELS)
    summary_exprs = dict(
        zip(("arc_edit", "aic_learned", "aic_edited"), map(literal, summary))
    )
    return derive(
        compute_single_evidence_posteriors(spark, model), **summary_exprs
    ).filter(str(bool(search_result)))


def markov_blankets(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Find each node's Markov blanket using conditional independence tests at level `alpha`."""

    def find_blanket_members(stats: SampleStatistics) -> list[tuple]:
        blankets = {
            node: search.markov_blanket(stats, node, alpha) for node in stats.nodes
        }
        return [
            (node, *entry)
            for node, blanket in blankets.items()
            for entry in blanket.items()
        ]

    rows = evaluate(_build_class_patterns(spark, data_dir), find_blanket_members)
    return create_small_df(spark, rows, "node string, member string, added_no int")


def learn_structure_constraints(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Learn a partially directed graph from independence tests, returning one row per edge.

    If an edge cannot be oriented from the data, `directed` is false and its two nodes are
    ordered by name.
    """

    def learn_edges(stats: SampleStatistics) -> list[tuple]:
        graph = search.learn_constraint_graph(stats, alpha)
        return [(*arc, directed) for arc, directed in graph.items()]

    rows = evaluate(_build_class_patterns(spark, data_dir), learn_edges)
    return create_small_df(spark, rows, "parent string, child string, directed boolean")


def cross_validate_learned_network(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Compute the held-out loss of structure learning, running a separate BDe search per fold."""

    def learn_network(stats: SampleStatistics) -> tuple[Network, float, float]:
        network = search.hill_climb(stats, "bde")
        return network, stats.n_rows, stats.score(network, "bde")

    patterns = _build_class_patterns(spark, data_dir, n_folds)
    fold_results = evaluate_folds(patterns, range(n_folds), learn_network)
    fold_summaries = create_small_df(
        spark,
        [
            (
                fold,
                n_train,
                ",".join(sorted(map(">".join, network.arcs))),
                len(network.arcs),
                bde,
            )
            for fold, (network, n_train, bde) in fold_results.items()
        ],
        "fold int, n_train bigint, arcs string, n_arcs int, bde double",
    )
    networks = {
        ("learned", fold): network for fold, (network, _, _) in fold_results.items()
    }
    losses = held_out_loss(patterns, networks, {"mle": PRIOR_ROWS_BY_ESTIMATOR["mle"]})
    return losses.join(fold_summaries, "fold").select(
        "fold", "n_train", "n_test", "arcs", "n_arcs", "bde", "n_impossible", "loss"
    )
