"""Gaussian networks: one least-squares regression of each node on its parents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.numbers import snap_to_zero, literal, rounded
from tarn.functions.windows import FULL_PARTITION_FRAME, over_clause
from tarn.operators.frames import aggregate, derive, rank_within
from tarn.operators.networks.graph import Network

# A variable is collinear with the others if at most this fraction of its variance is unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def _max_parent_count(network: Network) -> int:
    return max(map(len, network.parents.values()))


def _family_rows(df: DataFrame, id_cols: Sequence[str], network: Network) -> DataFrame:
    """Explode each input row into one row per node, with the family's values as `v0`, `v1`, etc.

    The parents come first, zero-padded to a common width, and the node last. If any value in a
    family is NULL, all of its values are set to NULL.
    """
    max_parents = _max_parent_count(network)
    families_sql = ", ".join(
        f"array({', '.join([*parents, *['0D'] * (max_parents - len(parents)), f'double({node})'])})"
        for node, parents in network.parents.items()
    )
    exploded_df = df.selectExpr(
        *id_cols, f"posexplode(array({families_sql})) AS (node_no, family)"
    )
    is_complete = " AND ".join(
        f"family[{i}] IS NOT NULL" for i in range(max_parents + 1)
    )
    value_exprs = (
        f"if({is_complete}, family[{i}], NULL) AS v{i}" for i in range(max_parents + 1)
    )
    return exploded_df.selectExpr(*id_cols, "node_no", *value_exprs)


def _gauss_jordan_step(fits_df: DataFrame, p: int, target_idx: int) -> DataFrame:
    """Apply one Gauss-Jordan step to the covariances `c<i>_<j>`; NULL if parent `p` is redundant."""
    pivot = f"CASE WHEN size(terms) <= {p + 1} THEN 1D WHEN c{p}_{p} > floor{p} THEN c{p}_{p} END"
    trailing_cols = range(p + 1, target_idx + 1)
    other_rows = [i for i in range(target_idx + 1) if i != p]
    scaled_df = derive(
        fits_df, **{f"c{p}_{j}": f"c{p}_{j} / {pivot}" for j in trailing_cols}
    )
    return derive(
        scaled_df,
        **{
            f"c{i}_{j}": f"c{i}_{j} - c{i}_{p} * c{p}_{j}"
            for i in other_rows
            for j in trailing_cols
        },
    )


def fit_regressions(df: DataFrame, keys: Sequence[str], network: Network) -> DataFrame:
    """Fit one regression per key and node, with `n_rows`, `terms`, `coefs` and residual `sigma`.

    Only covariances are aggregated, so a key may have any number of rows and `keys` may be empty.
    The normal equations are then solved with column expressions. `coefs` and `sigma` are NULL if
    there are too few rows, or a parent is constant or collinear.
    """
    target_idx = _max_parent_count(network)
    indices = range(target_idx + 1)
    fits_df = aggregate(
        _family_rows(df, keys, network),
        [*keys, "node_no"],
        n_rows="count(v0)",
        **{f"mean{i}": f"avg(v{i})" for i in indices},
        **{
            f"c{i}_{j}": f"covar_pop(v{i}, v{j})"
            for i in indices
            for j in indices
            if i <= j
        },
    )
    terms = [["intercept", *parents] for parents in network.parents.values()]
    fits_df = derive(
        fits_df,
        node=f"{literal(network.nodes)}[node_no]",
        terms=f"{literal(terms)}[node_no]",
        **{f"c{i}_{j}": f"c{j}_{i}" for i in indices for j in indices if i > j},
        **{
            f"floor{i}": f"{COLLINEARITY_TOLERANCE} * (c{i}_{i} + {COLLINEARITY_TOLERANCE} * pow(mean{i}, 2))"
            for i in indices
        },
    )
    for parent_idx in range(target_idx):
        fits_df = _gauss_jordan_step(fits_df, parent_idx, target_idx)

    slopes = [f"c{i}_{target_idx}" for i in range(target_idx)]
    intercept = " - ".join(
        [f"mean{target_idx}", *(f"{s} * mean{i}" for i, s in enumerate(slopes))]
    )
    residual_variance = f"if(c{target_idx}_{target_idx} > floor{target_idx}, c{target_idx}_{target_idx}, 0)"
    is_valid_fit = "n_rows > size(terms) AND intercept IS NOT NULL"
    return derive(fits_df, intercept=intercept).selectExpr(
        *keys,
        "node_no",
        "node",
        "terms",
        "n_rows",
        f"if({is_valid_fit}, array({', '.join(['intercept', *slopes])}), NULL) AS coefs",
        f"if({is_valid_fit}, sqrt({residual_variance} * n_rows / (n_rows - size(terms))), NULL) AS sigma",
    )


def regression_terms(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the result of `fit_regressions` into one row per key, node and `term`."""
    return fits_df.selectExpr("*", "posexplode(terms) AS (place, term)").selectExpr(
        *keys,
        "node",
        "term",
        "n_rows",
        f"{snap_to_zero('get(coefs, place)')} AS coef",
        f"{snap_to_zero('sigma')} AS sigma",
    )


def regression_residuals(
    df: DataFrame,
    fits_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    network: Network,
) -> DataFrame:
    """Return `observed`, `fitted`, `residual` and the Q-Q plotting position of each fitted row."""
    target_idx = _max_parent_count(network)
    complete_df = _family_rows(df, [*keys, time_col], network).filter("v0 IS NOT NULL")
    joined_df = complete_df.join(
        fits_df.filter("coefs IS NOT NULL"), [*keys, "node_no"]
    )
    fitted_expr = " + ".join(
        ["coefs[0]", *(f"coefs[{i + 1}] * v{i}" for i in range(target_idx))]
    )
    output_exprs = {
        "observed": f"v{target_idx}",
        "fitted": "fitted",
        "residual": f"v{target_idx} - fitted",
    }
    residuals_df = derive(joined_df, fitted=fitted_expr).selectExpr(
        *keys,
        "node",
        time_col,
        *(f"{snap_to_zero(expr)} AS {name}" for name, expr in output_exprs.items()),
    )
    partition_cols = [*keys, "node"]
    order_by = f"{rounded('residual', 6)}, {time_col}"
    ranked_df = rank_within(residuals_df, partition_cols, order_by)
    return derive(
        ranked_df,
        quantile_pos=f"(rank_no - 0.5D) / count(*) {over_clause(partition_cols, order_by, FULL_PARTITION_FRAME)}",
    )
