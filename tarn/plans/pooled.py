"""Quantiles, regression trees, random forests and LOWESS curves pooled across all lakes.

A single lake has only a few dozen years of data, too few to estimate a threshold or rank a
predictor reliably. These jobs pool the rows of all lakes without requiring them to fit in one task.
"""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tarn.functions.numbers import snap_to_zero, literal, rounded
from tarn.functions.windows import over_clause
from tarn.operators.forecasting.long_smoothing import (
    RESOLUTION,
    errors_by_span,
    jackknife_lowess,
    approximate_lowess,
)
from tarn.operators.frames import (
    aggregate,
    derive,
    create_small_df,
    repartition_across_cores,
    to_long,
    union_all,
)
from tarn.operators.learning.forests import Forest
from tarn.operators.learning.pooled_forests import (
    GrowthParams,
    PooledForests,
    out_of_bag_scores,
)
from tarn.operators.learning.pooled_trees import fit_pooled_trees
from tarn.operators.learning.pruning import (
    errors_by_size,
    predict_from_pooled_nodes,
    prune,
)
from tarn.operators.learning.surrogates import predict_with_surrogates, surrogate_splits
from tarn.operators.selection import exact_quantiles
from tarn.plans.boundaries import (
    ARC_MODELS,
    NODE_MODELS,
    NODE_SUMMARY_COLUMNS,
    SMALL_TREE_LIMITS,
    SPLIT_SUMMARY_COLUMNS,
)
from tarn.plans.forecasts import weather_responses
from tarn.plans.lakes import SITE_DAY_KEYS, aggregate_lake_daily
from tarn.plans.yearly import COLOUR_TERCILES, LAKE_YEAR_KEYS, TERCILES, load_lake_years
from tarn.session import checkpoint
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import YEARLY_VARIABLES, read_table, compute_tables_signature

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
FEATURE_SUBSET_STRATEGIES = ("sqrt", "log2", "all", "0.33")
LOWESS_SPANS = (1 / 10, 1 / 5, 2 / 5, 2 / 3)


def pooled_survey_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact quartiles, tercile bounds and class counts per yearly variable over all lakes.

    The `colour` row pools early and late summer so that both can use the same classes. The
    bounds are also saved as a separate table.
    """
    years = checkpoint(load_lake_years(spark, data_dir))
    colours = derive(
        to_long(years, [], ["colour_es", "colour_ls"]), var_name="left(var_name, 6)"
    )
    values = to_long(years, [], YEARLY_VARIABLES).unionByName(colours)
    probabilities = [*QUARTILES.values(), *TERCILES, *COLOUR_TERCILES.values()]

    def quantile_expr(probability: float) -> str:
        return f"quantiles[{probabilities.index(probability)}]"

    quantiles = exact_quantiles(values, ["var_name"], probabilities).selectExpr(
        "var_name",
        *(
            f"{quantile_expr(probability)} AS {name}"
            for name, probability in QUARTILES.items()
        ),
        *(
            f"if(var_name = 'colour', {quantile_expr(colour_prob)}, {quantile_expr(default_prob)}) AS {name}"
            for (name, colour_prob), default_prob in zip(
                COLOUR_TERCILES.items(), TERCILES
            )
        ),
    )
    value, lower, upper = map(rounded, ("value", *COLOUR_TERCILES))
    class_counts = {
        "n_low": f"count_if({value} < {lower})",
        "n_medium": f"count_if({value} >= {lower} AND {value} < {upper})",
        "n_high": f"count_if({value} >= {upper})",
    }
    summaries = aggregate(
        values.join(broadcast(quantiles), "var_name"),
        ["var_name"],
        n_values="count(value)",
        mean_value=snap_to_zero("avg(value)"),
        std_value=snap_to_zero("stddev_samp(value)"),
        min_value=snap_to_zero("min(value)"),
        **{name: snap_to_zero(f"first({name})") for name in QUARTILES},
        max_value=snap_to_zero("max(value)"),
        **{name: snap_to_zero(f"first({name})") for name in COLOUR_TERCILES},
        **class_counts,
    )
    names = create_small_df(
        spark, list(zip([*YEARLY_VARIABLES, "colour"])), "var_name string"
    )
    all_summaries = names.join(broadcast(summaries), "var_name", "left").fillna(
        0, ["n_values", *class_counts]
    )
    out = OutputFolder(spark, out_dir)
    saved = out.save("survey_quantiles", all_summaries.coalesce(1))
    out.write("common_bounds", saved.select("var_name", *COLOUR_TERCILES), CSV)
    return saved


def _load_repartitioned_lake_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as `load_lake_years`, checkpointed with one partition per core.

    Tree fitting expands each row into hundreds of entries, so the input is repartitioned first.
    """
    return checkpoint(
        repartition_across_cores(
            read_table(spark, data_dir, "survey_years"), LAKE_YEAR_KEYS
        ).distinct()
    )


def pooled_regression_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a small pooled tree for each network node on its parents and save the tree nodes."""
    nodes = fit_pooled_trees(
        _load_repartitioned_lake_years(spark, data_dir), NODE_MODELS, SMALL_TREE_LIMITS
    )
    node_summaries = nodes.select("target", "node_no", "feature", *NODE_SUMMARY_COLUMNS)
    return OutputFolder(spark, out_dir).save("pooled_trees", node_summaries)


def pooled_tree_breakpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive pooled class boundaries from the splits of a single-feature tree per network arc."""
    nodes = fit_pooled_trees(
        _load_repartitioned_lake_years(spark, data_dir), ARC_MODELS, SMALL_TREE_LIMITS
    )
    splits = nodes.select(
        "target", "feature", "node_no", *SPLIT_SUMMARY_COLUMNS
    ).dropna(subset="feature")
    return OutputFolder(spark, out_dir).save("pooled_breakpoints", splits)


def _cross_validate_trees(
    out: OutputFolder, data_dir: str, n_folds: int, max_leaves: int, max_depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return errors by tree size and pruned trees, cached until the survey or parameters change."""
    if n_folds < 2:
        raise ValueError("trees are validated on at least two folds")
    spark = out.spark
    limits = replace(SMALL_TREE_LIMITS, max_leaves=max_leaves, max_depth=max_depth)

    def fit_fold_trees() -> DataFrame:
        fold_expr = f"pmod(hash(survey_lake_id), {n_folds})"
        years = derive(_load_repartitioned_lake_years(spark, data_dir), fold=fold_expr)
        return fit_pooled_trees(years, NODE_MODELS, limits, n_folds=n_folds)

    def prune_trees() -> DataFrame:
        return prune(nodes, errors).select(
            "target", "node_no", "feature", *NODE_SUMMARY_COLUMNS
        )

    input_signature = compute_tables_signature(spark, data_dir, "survey_years")
    out = out.depending_on(f"{input_signature};{n_folds};{limits}")
    nodes = out.stage("fold_trees", fit_fold_trees)
    errors = out.stage("tree_errors", lambda: errors_by_size(nodes, max_leaves))
    return errors.drop("tree_no"), out.stage("pruned_trees", prune_trees)


def validate_pooled_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = 5,
    max_leaves: int = SMALL_TREE_LIMITS.max_leaves,
    max_depth: int = SMALL_TREE_LIMITS.max_depth,
) -> DataFrame:
    """Cross-validate each pooled tree on held-out lakes at every leaf count.

    Folds are grouped by lake because a lake's years are correlated. Also saves `pruned_trees`,
    which keeps only the splits that generalize to held-out lakes.
    """
    out = OutputFolder(spark, out_dir)
    return _cross_validate_trees(out, data_dir, n_folds, max_leaves, max_depth)[0]


def apply_pooled_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = 5,
    max_leaves: int = SMALL_TREE_LIMITS.max_leaves,
    max_depth: int = SMALL_TREE_LIMITS.max_depth,
) -> DataFrame:
    """Predict each lake-year's summer values with the pruned pooled trees.

    Unlike per-lake trees, these also apply to lakes where the target has never been measured.
    """
    out = OutputFolder(spark, out_dir)
    _, nodes = _cross_validate_trees(out, data_dir, n_folds, max_leaves, max_depth)
    predictions = predict_from_pooled_nodes(
        load_lake_years(spark, data_dir), NODE_MODELS, nodes
    )
    return predictions.select(
        *LAKE_YEAR_KEYS, "target", "node_no", "prediction", "observed"
    )


def pooled_surrogate_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = 5,
    max_leaves: int = SMALL_TREE_LIMITS.max_leaves,
    max_depth: int = SMALL_TREE_LIMITS.max_depth,
    max_surrogates: int = 5,
) -> DataFrame:
    """Find the best surrogate splits for each split of the pruned pooled trees.

    Surrogates show which variables can replace a missing one, and how reliably. The table is
    saved alongside the trees and invalidated when they change.
    """
    out = OutputFolder(spark, out_dir)
    _, nodes = _cross_validate_trees(out, data_dir, n_folds, max_leaves, max_depth)

    def find_surrogates() -> DataFrame:
        years = _load_repartitioned_lake_years(spark, data_dir)
        return surrogate_splits(years, nodes, YEARLY_VARIABLES, max_surrogates)

    signature = f"{out.location('pruned_trees')};{max_surrogates}"
    return out.depending_on(signature).stage("surrogate_splits", find_surrogates)


def predict_years_with_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = 5,
    max_leaves: int = SMALL_TREE_LIMITS.max_leaves,
    max_depth: int = SMALL_TREE_LIMITS.max_depth,
    max_surrogates: int = 5,
) -> DataFrame:
    """Predict all lake-years' summer values with pruned pooled trees, allowing missing predictors.

    Years with all predictors match `apply_pooled_trees`. The others fall back on
    `pooled_surrogate_splits` where a predictor is missing. A surrogate may come from any season,
    so this is imputation of past years rather than a forecast.
    """
    out = OutputFolder(spark, out_dir)
    params = n_folds, max_leaves, max_depth, max_surrogates
    surrogates = pooled_surrogate_splits(spark, data_dir, out.path, *params)
    years = load_lake_years(spark, data_dir)
    nodes = out.read("pruned_trees")
    return predict_with_surrogates(years, nodes, surrogates).drop(*YEARLY_VARIABLES)


def _grow(
    spark: SparkSession,
    data_dir: str,
    target: str,
    forests: Sequence[Forest],
    max_depth: int,
) -> PooledForests:
    features = [name for name in YEARLY_VARIABLES if name != target]
    years = load_lake_years(spark, data_dir)
    return PooledForests(
        years, LAKE_YEAR_KEYS, target, features, forests, GrowthParams(max_depth)
    )


def pooled_oob_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "cyano_ls",
    n_trees: int = 190,
    max_features: str = "log2",
    max_depth: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Compute a pooled forest's out-of-bag prediction for each complete lake-year.

    `oob_r2` scores the forest on these predictions, so no holdout set is needed.
    """
    forest = Forest(n_trees, max_features, seed)
    model = _grow(spark, data_dir, target, [forest], max_depth)
    predictions = checkpoint(model.out_of_bag(forest).drop("n_trees"))
    oob_error = out_of_bag_scores(predictions, [], target).first().oob_error
    scored = derive(predictions, oob_r2=f"1 - double({literal(oob_error)})")
    return OutputFolder(spark, out_dir).save("pooled_oob_predictions", scored)


def pooled_oob_error_curve(
    spark: SparkSession,
    data_dir: str,
    target: str = "cyano_ls",
    n_trees: int = 500,
    max_features: Sequence[str] = FEATURE_SUBSET_STRATEGIES,
    max_depth: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Compute the pooled out-of-bag error at 10, 15, 20, ... trees per feature subset strategy.

    Only the largest forest is fitted per strategy; smaller forests reuse its first trees.
    """
    forests = [Forest(n_trees, strategy, seed) for strategy in max_features]
    model = _grow(spark, data_dir, target, forests, max_depth)
    tree_counts = range(10, n_trees + 1, 5)
    predictions = union_all(
        derive(
            model.out_of_bag(forest, tree_counts),
            max_features=literal(forest.max_features),
        )
        for forest in forests
    )
    return out_of_bag_scores(predictions, ["max_features", "n_trees"], target)


def pooled_feature_importances(
    spark: SparkSession,
    data_dir: str,
    target: str = "cyano_ls",
    n_trees: int = 190,
    max_features: str = "log2",
    max_depth: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Rank the predictors of `target` by importance in a pooled forest, with its out-of-bag R2."""
    forest = Forest(n_trees, max_features, seed)
    model = _grow(spark, data_dir, target, [forest], max_depth)
    score = out_of_bag_scores(model.out_of_bag(forest), [], target).first()
    ranked = sorted(
        model.importances(forest).items(), key=lambda entry: (-entry[1], entry[0])
    )
    r_squared = None if score.oob_error is None else 1 - score.oob_error
    rows = [
        (rank, *entry, score.n_rows, r_squared) for rank, entry in enumerate(ranked, 1)
    ]
    schema = (
        "rank_no int, feature string, importance double, n_rows bigint, oob_r2 double"
    )
    return create_small_df(spark, rows if score.n_rows else [], schema)


def pooled_predictor_selection(
    spark: SparkSession,
    data_dir: str,
    target: str = "cyano_ls",
    n_trees: int = 100,
    max_features: str = "log2",
    max_depth: int = 6,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Select the fewest predictors of `target` that give near-minimal error across all lakes.

    Predictors are ranked by permutation importance (`error_rise`) in the pooled forest. The
    `oob_error` at rank k comes from a forest on the top k predictors. `selected` marks the smallest
    such subset whose error is within a relative `tolerance` of the minimum. Ranking and scoring use
    the same rows, so the errors are slightly optimistic. Returns no rows for a constant target.
    """

    def collect_oob_errors(predictions: DataFrame, key: str) -> dict:
        scores = out_of_bag_scores(predictions, [key], target)
        return dict(scores.select(key, "oob_error").dropna().collect())

    forest = Forest(n_trees, max_features, seed)
    model = _grow(spark, data_dir, target, [forest], max_depth)
    schema = "rank_no int, feature string, error_rise double, oob_error double, selected boolean"
    if not (
        permuted_errors := collect_oob_errors(
            model.scrambled_out_of_bag(forest), "feature"
        )
    ):
        return create_small_df(spark, [], schema)
    ranked = sorted(permuted_errors, key=lambda name: (-permuted_errors[name], name))
    subsets = [ranked[: i + 1] for i in range(len(ranked))]
    subset_errors = collect_oob_errors(
        model.subsets_out_of_bag(forest, subsets), "subset_no"
    )
    baseline_error = subset_errors[len(ranked) - 1]
    error_threshold = (1 + tolerance) * min(subset_errors.values())
    last_selected = min(
        i for i, error in subset_errors.items() if error <= error_threshold
    )
    rows = [
        (
            i + 1,
            name,
            permuted_errors[name] - baseline_error,
            subset_errors[i],
            i <= last_selected,
        )
        for i, name in enumerate(ranked)
    ]
    return create_small_df(spark, rows, schema)


def pooled_lowess_chla(
    spark: SparkSession, data_dir: str, resolution: int = RESOLUTION
) -> DataFrame:
    """Fit LOWESS curves of monthly chlorophyll against temperature and rain, pooling all sites."""
    smoothed = approximate_lowess(
        weather_responses(spark, data_dir), ["predictor"], resolution=resolution
    )
    return smoothed.select("predictor", "site_id", "ds", "x", "y", "smoothed")


def _cross_validate_response_curves(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[float],
    n_folds: int,
    resolution: int,
) -> DataFrame:
    """Fit the `pooled_lowess_chla` curves at each of `spans`, with folds grouped by site."""
    if n_folds < 2:
        raise ValueError("curves are validated on at least two folds")
    points = derive(
        weather_responses(spark, data_dir), fold=f"pmod(hash(site_id), {n_folds})"
    )
    span_fractions = [Fraction(span).limit_denominator(1000) for span in spans]
    return jackknife_lowess(
        points, ["predictor"], span_fractions, resolution=resolution
    )


def validate_pooled_lowess(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[float] = LOWESS_SPANS,
    n_folds: int = 10,
    resolution: int = RESOLUTION // 4,
) -> DataFrame:
    """Cross-validate the pooled chlorophyll curves on held-out sites at each span.

    Bins are sized for the narrowest span, so `resolution` can be lower than for a single curve.
    """
    curves = _cross_validate_response_curves(
        spark, data_dir, spans, n_folds, resolution
    )
    return errors_by_span(curves, ["predictor"])


def pooled_lowess_bands(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[float] = LOWESS_SPANS,
    n_folds: int = 10,
    resolution: int = RESOLUTION // 4,
) -> DataFrame:
    """Return the pooled chlorophyll curves at their best span, with a standard error per month.

    Uses the span selected by `validate_pooled_lowess`. The jackknife leaves out whole sites, so
    the standard error accounts for correlation between a site's months.
    """
    curves = _cross_validate_response_curves(
        spark, data_dir, spans, n_folds, resolution
    )
    best_spans = errors_by_span(curves, ["predictor"]).filter("chosen")
    best_curves = curves.join(broadcast(best_spans), ["predictor", "span"], "left_semi")
    result_columns = ("span", "smoothed", "std_error", "held_out")
    return best_curves.select("predictor", "site_id", "ds", "x", "y", *result_columns)


def pooled_lake_trends(
    spark: SparkSession, data_dir: str, span: float = 0.2, resolution: int = RESOLUTION
) -> DataFrame:
    """Estimate long-term trends in colour, phosphorus and chlorophyll, pooling all sites.

    An anomaly is the log of a daily value (positive values only) minus the mean log for its site
    and calendar month. Each sampled day gets the mean `anomaly` over its `n_sites` and a robust
    LOWESS `trend` over the nearest `span` fraction of all anomalies; 0.1 is about 10% above the
    baseline. Short series define their own baseline, so they attenuate slow trends.
    """
    nutrients = ["tp", "chla"]
    days = aggregate_lake_daily(read_table(spark, data_dir, "lake_samples"), nutrients)
    values = to_long(days, SITE_DAY_KEYS, ["colour", *nutrients]).filter("value > 0")
    baseline_expr = (
        f"avg(ln(value)) {over_clause(['site_id', 'var_name', 'month(obs_date)'])}"
    )
    points = values.selectExpr(
        "var_name",
        "obs_date",
        "double(unix_date(obs_date)) AS x",
        f"ln(value) - {baseline_expr} AS y",
    )
    span_fraction = Fraction(span).limit_denominator(1000)
    return aggregate(
        approximate_lowess(points, ["var_name"], span_fraction, resolution=resolution),
        ["var_name", "obs_date"],
        n_sites="count(*)",
        anomaly=snap_to_zero("avg(y)"),
        trend=snap_to_zero("avg(smoothed)"),
    )
