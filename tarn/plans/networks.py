"""Fitting and inference for the expert-defined Bayesian network of summer water quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import literal, rounded
from tarn.operators.frames import derive, create_small_df, repartition_across_cores
from tarn.operators.networks import gaussian
from tarn.operators.networks.elimination import infer_missing
from tarn.operators.networks.graph import Arc, Network
from tarn.operators.networks.inference import FittedNetwork
from tarn.operators.networks.tables import fit_tables
from tarn.operators.prepare import discretize
from tarn.operators.profile import histogram
from tarn.plans.daily import NON_RIVER_MEASUREMENTS
from tarn.plans.lakes import SITE_KEYS
from tarn.plans.seasonal import (
    seasonal_features,
    round_yearly_variables,
    pivot_seasons_to_years,
)
from tarn.plans.yearly import (
    CLASS_BOUNDS,
    CLASS_LEVELS,
    LAKE_KEYS,
    LAKE_YEAR_KEYS,
    TERCILE_LEVELS,
    pivot_classes_by_year,
    load_lake_classes,
    load_lake_years,
    load_tercile_classes,
)
from tarn.session import checkpoint
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import YEARLY_VARIABLES, compute_tables_signature

# Parents of each node, as specified by limnologists. Unlisted variables are root nodes.
EXPERT_PARENTS = {
    "tp_es": ("tp_prev",),
    "tp_ls": ("tp_prev",),
    "chla_es": ("chla_prev", "rain_days_winter", "tp_es"),
    "chla_ls": ("chla_es", "tp_ls", "windy_days_ls"),
    "colour_es": ("colour_prev", "rain_es"),
    "colour_ls": ("colour_es", "rain_es"),
    "cyano_es": ("chla_es", "colour_es", "cyano_prev"),
    "cyano_ls": ("calm_days_ls", "chla_ls", "colour_ls", "cyano_es", "temp_ls"),
}
EXPERT_ARCS = tuple(
    (p, node) for node, parents in EXPERT_PARENTS.items() for p in parents
)
EXPERT_NETWORK = Network.from_arcs(YEARLY_VARIABLES, EXPERT_ARCS)

SPRING_EVIDENCE_NODES = (
    "tp_prev",
    "chla_prev",
    "colour_prev",
    "cyano_prev",
    "rain_days_winter",
)
# Equivalent sample size of the prior that each estimator applies to a table.
PRIOR_ROWS_BY_ESTIMATOR = {"mle": 0, "bayes": 1}


def build_yearly_network(arcs: Sequence[Arc]) -> Network:
    """Build a network over the yearly variables from `arcs`."""
    return Network.from_arcs(YEARLY_VARIABLES, arcs)


def _fit_pooled_cpts(
    spark: SparkSession, data_dir: str, arcs: Sequence[Arc], rule: str
) -> DataFrame:
    classes = load_lake_classes(spark, data_dir)
    return fit_tables(
        classes,
        build_yearly_network(arcs),
        CLASS_LEVELS,
        prior_rows=PRIOR_ROWS_BY_ESTIMATOR[rule],
    )


def fit_discrete_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arcs: Sequence[Arc] = EXPERT_ARCS,
) -> DataFrame:
    """Fit conditional probability tables (CPTs) by maximum likelihood over all surveyed lakes."""
    tables = _fit_pooled_cpts(spark, data_dir, arcs, "mle")
    return OutputFolder(spark, out_dir).save("probability_tables", tables)


def fit_smoothed_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arcs: Sequence[Arc] = EXPERT_ARCS,
) -> DataFrame:
    """Fit CPTs with a prior of equivalent sample size 1 to avoid zero probabilities."""
    tables = _fit_pooled_cpts(spark, data_dir, arcs, "bayes")
    return OutputFolder(spark, out_dir).save("smoothed_tables", tables)


def fit_tercile_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arcs: Sequence[Arc] = EXPERT_ARCS,
) -> DataFrame:
    """Fit CPTs on values discretized by each lake's own terciles.

    Fixed thresholds mostly capture variation between lakes; terciles capture it within a lake.
    """
    classes = pivot_classes_by_year(load_tercile_classes(spark, data_dir))
    levels = dict.fromkeys(YEARLY_VARIABLES, TERCILE_LEVELS)
    tables = fit_tables(classes, build_yearly_network(arcs), levels)
    return OutputFolder(spark, out_dir).save("tercile_tables", tables)


def observations_to_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw weather and samples to fitted CPTs for each monitored site.

    The seasonal, annual and discretized matrices and the CPTs are saved as stages. A rerun on the
    same inputs resumes after the last completed stage.
    """
    input_signature = compute_tables_signature(
        spark, data_dir, "weather_daily", "lake_samples", "ecology_samples"
    )
    output = OutputFolder(spark, out_dir, input_signature)
    seasons = output.stage(
        "lake_seasons",
        lambda: seasonal_features(spark, data_dir, NON_RIVER_MEASUREMENTS),
    )
    years = output.stage("annual_matrix", lambda: pivot_seasons_to_years(seasons), CSV)
    classes = output.stage(
        "site_classes",
        lambda: discretize(round_yearly_variables(years), CLASS_BOUNDS),
        CSV,
    )
    return output.stage(
        "site_tables",
        lambda: fit_tables(classes, EXPERT_NETWORK, CLASS_LEVELS, SITE_KEYS),
    )


def fit_gaussian_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arcs: Sequence[Arc] = EXPERT_ARCS,
) -> DataFrame:
    """Fit a Gaussian network per lake on continuous values, regressing each node on its parents."""
    years = repartition_across_cores(load_lake_years(spark, data_dir), LAKE_KEYS)
    fits = gaussian.fit_regressions(years, LAKE_KEYS, build_yearly_network(arcs))
    terms = gaussian.regression_terms(fits, LAKE_KEYS)
    return OutputFolder(spark, out_dir).save("gaussian_terms", terms)


def pooled_gaussian_network(
    spark: SparkSession, data_dir: str, arcs: Sequence[Arc] = EXPERT_ARCS
) -> DataFrame:
    """Fit one Gaussian network over all lakes, for lakes with too little data to fit separately."""
    fits = gaussian.fit_regressions(
        load_lake_years(spark, data_dir), [], build_yearly_network(arcs)
    )
    return gaussian.regression_terms(fits, [])


def network_residuals(
    spark: SparkSession, data_dir: str, arcs: Sequence[Arc] = EXPERT_ARCS
) -> DataFrame:
    """Return the Gaussian network's fitted values and residuals for normality checks."""
    years = repartition_across_cores(load_lake_years(spark, data_dir), LAKE_KEYS)
    network = build_yearly_network(arcs)
    fits = checkpoint(gaussian.fit_regressions(years, LAKE_KEYS, network))
    return gaussian.regression_residuals(years, fits, LAKE_KEYS, "obs_year", network)


def network_residual_histograms(
    spark: SparkSession, data_dir: str, bins: int = 7
) -> DataFrame:
    """Compute residual histograms per lake and node; skewness suggests non-normal errors."""
    residuals = network_residuals(spark, data_dir)
    return histogram(residuals, [*LAKE_KEYS, "node"], ["residual"], bins).drop(
        "var_name"
    )


def _fit_expert_model(spark: SparkSession, data_dir: str) -> FittedNetwork:
    tables = _fit_pooled_cpts(spark, data_dir, EXPERT_ARCS, "bayes")
    return FittedNetwork(tables, EXPERT_NETWORK, CLASS_LEVELS)


def predict_bloom_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-summer cyanobacteria class probabilities per lake-year from spring evidence."""
    evidence = {name: name for name in SPRING_EVIDENCE_NODES}
    posterior = _fit_expert_model(spark, data_dir).posteriors(evidence, ["cyano_ls"])[0]
    scored = derive(
        load_lake_classes(spark, data_dir).withColumn("p", posterior),
        compared=f"transform(p, chance -> {rounded('chance')})",
    )
    argmax_expr = "int(array_position(compared, array_max(compared))) - 1"
    return scored.selectExpr(
        *LAKE_YEAR_KEYS,
        f"{' + '.join(f'int({name} IS NOT NULL)' for name in SPRING_EVIDENCE_NODES)} AS n_evidence",
        "p[0] AS p_low",
        "p[1] AS p_medium",
        "p[2] AS p_high",
        f"get({literal(CLASS_LEVELS['cyano_ls'])}, {argmax_expr}) AS predicted",
        "cyano_ls AS observed",
    )


def infer_missing_classes(
    spark: SparkSession,
    data_dir: str,
    tables: DataFrame | None = None,
    evidence: DataFrame | None = None,
    arcs: Sequence[Arc] = EXPERT_ARCS,
) -> DataFrame:
    """Compute posteriors for each lake-year's missing classes, given its observed classes.

    `tables` holds the CPTs of the network defined by `arcs` (default: the survey's smoothed CPTs).
    `evidence` holds the classes per lake and year (default: the survey's classes).
    """
    classes = load_lake_classes(spark, data_dir) if evidence is None else evidence
    tables = (
        _fit_pooled_cpts(spark, data_dir, arcs, "bayes") if tables is None else tables
    )
    return infer_missing(
        tables, build_yearly_network(arcs), CLASS_LEVELS, classes, LAKE_YEAR_KEYS
    )


def conditional_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's posterior given any other node's class, regardless of arc direction."""
    return compute_single_evidence_posteriors(spark, _fit_expert_model(spark, data_dir))


def compute_single_evidence_posteriors(
    spark: SparkSession, model: FittedNetwork
) -> DataFrame:
    """With each node state as evidence, compute `prob` and `prior_prob` for other nodes' states."""
    nodes = list(model.levels)
    node_states = [(node, state) for node in nodes for state in model.levels[node]]
    evidence = {
        node: f"if(evidence_node = '{node}', evidence_state, NULL)" for node in nodes
    }
    queries = create_small_df(
        spark, node_states, "evidence_node string, evidence_state string"
    )
    probabilities = queries.withColumns(
        {
            "posterior": model.posteriors(evidence, nodes),
            "prior": model.posteriors(dict.fromkeys(nodes, "string(NULL)"), nodes),
        }
    )
    event_nodes, event_states = map(literal, zip(*node_states))
    events_expr = (
        f"arrays_zip({event_nodes}, {event_states}, flatten(posterior), flatten(prior))"
    )
    return probabilities.selectExpr(
        *queries.columns,
        f"inline({events_expr}) AS (event_node, event_state, prob, prior_prob)",
    ).filter("event_node != evidence_node")
