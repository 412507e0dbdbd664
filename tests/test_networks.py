"""Tests for Bayesian networks against row-by-row reference implementations."""

import math
from collections import Counter
from functools import cache
from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest

from tarn.functions.statistics import log_gamma
from tarn.operators.frames import create_small_df
from tarn.operators.networks import counts, search
from tarn.operators.networks.counts import PatternCounts, evaluate
from tarn.operators.networks.graph import Network
from tarn.plans import networks, structure
from tarn.plans.networks import EXPERT_NETWORK, SPRING_EVIDENCE_NODES
from tarn.plans.yearly import CLASS_BOUNDS, CLASS_LEVELS
from tarn.sources.store import OutputFolder
from tests import plain
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    read_input,
    run_reference_query,
    write_tables,
)

NODES = sorted(CLASS_LEVELS)


def n_combinations(variables):
    return math.prod(len(CLASS_LEVELS[name]) for name in variables)


def count_combinations(pdf, variables):
    return Counter(map(tuple, pdf[list(variables)].to_numpy()))


def reference_family_score(pdf, node, parents, score_type):
    cell_counts = count_combinations(pdf, (node, *parents))
    parent_counts = count_combinations(pdf, parents)
    r = n_combinations([node])
    q = n_combinations(parents)
    if score_type == "bde":
        return sum(
            math.lgamma(1 / q) - math.lgamma(1 / q + n) for n in parent_counts.values()
        ) + sum(
            math.lgamma(1 / (r * q) + n) - math.lgamma(1 / (r * q))
            for n in cell_counts.values()
        )
    loglik = sum(
        n * math.log(n / parent_counts[cell[1:]]) for cell, n in cell_counts.items()
    )
    return loglik - (score_type == "bic") * (r - 1) * q * math.log(len(pdf)) / 2


def reference_hill_climb(pdf, score_type):
    family_score = cache(
        lambda node, parents: reference_family_score(pdf, node, parents, score_type)
    )

    def score(arcs):
        try:
            return sum(
                family_score(*item)
                for item in Network.from_arcs(NODES, arcs).parents.items()
            )
        except ValueError:
            return -math.inf

    arcs = set()
    while True:
        candidates = [arcs | {arc} for arc in permutations(NODES, 2) if arc not in arcs]
        candidates += [arcs - {arc} for arc in sorted(arcs)]
        candidates += [arcs - {arc} | {arc[::-1]} for arc in sorted(arcs)]
        gains = np.array([score(candidate) for candidate in candidates]) - score(arcs)
        if gains.max() <= 0.001:
            return sorted(arcs), score(arcs)
        arcs = candidates[np.argmax((gains > 0.001) & (gains >= gains.max() - 0.001))]


@pytest.fixture(scope="module")
def complete_rows(awkward_dir):
    return run_reference_query("discretize_fixed_bounds", awkward_dir).dropna()


@pytest.mark.parametrize(
    "arcs",
    [[("tp_es", "tp_ls"), ("tp_ls", "tp_es")], [("tp_es", "tp_es")], [("tp_es", "ph")]],
)
def test_rejects_cycles_and_unknown_nodes(spark, awkward_dir, arcs):
    with pytest.raises(ValueError):
        networks.fit_discrete_network(spark, awkward_dir, arcs=arcs)


def test_log_gamma(spark):
    values = [1e-6, 0.003, 0.5, 1, 7.25, 1e4, 1e12]
    df = create_small_df(spark, [(value,) for value in values], "x double")
    expected = [(value, math.lgamma(value)) for value in values]
    assert_rows(df.selectExpr("x", f"{log_gamma('x')} AS g"), expected, tolerance=1e-12)


@pytest.mark.parametrize(
    ("critical", "freedom"), [(3.841459, 1), (9.487729, 4), (1074.679, 1000)]
)
def test_chi_square_p_value_at_critical_values(critical, freedom):
    assert search.chi_square_p_value(critical, freedom) == pytest.approx(0.05, abs=2e-6)
    assert search.chi_square_p_value(1e9, freedom) == 0
    assert search.chi_square_p_value(critical, 10**8) == 1


def test_fixed_bounds_discretization_and_saved_reports(
    awkward_result, awkward_out, awkward_dir
):
    years = read_input(awkward_dir, "survey_years").drop_duplicates()
    labels = {1: ["L", "H"], 2: ["L", "M", "H"], 3: ["VL", "L", "M", "H"]}
    discretized = {
        n: plain.classify_values(years[n], b, labels[len(b)])
        for n, b in CLASS_BOUNDS.items()
    }
    assert_same_rows(
        awkward_result("discretize_fixed_bounds"), years.assign(**discretized)
    )
    saved_bounds = awkward_out.read("fixed_bounds").collect()
    assert {row.var_name: tuple(row.bounds) for row in saved_bounds} == CLASS_BOUNDS
    missing_counts = awkward_out.read("missing_classes").select("var_name", "n_missing")
    assert_rows(missing_counts, years[NODES].isna().sum().items())


def test_tercile_discretization_uses_per_lake_quantiles(
    awkward_result, awkward_out, awkward_dir
):
    lakes = (
        read_input(awkward_dir, "survey_years")
        .drop_duplicates()
        .groupby("survey_lake_id")
    )
    expected_classes, expected_colour_bounds = [], []
    for lake, years in lakes:
        pooled = pd.concat([years.colour_es, years.colour_ls])
        expected_colour_bounds.append(
            (lake, pooled.count(), *pooled.quantile([0.33, 0.66]))
        )
        for name in NODES:
            bounds = years[name].quantile([0.333, 0.667])
            for year, value in zip(years.obs_year, years[name].round(9)):
                code = sum(value >= bounds.round(9))
                label_and_code = (
                    (None, None) if math.isnan(value) else ("LMH"[code], code)
                )
                expected_classes.append((lake, year, name, *bounds, *label_and_code))
    assert_rows(awkward_result("discretize_terciles"), expected_classes)
    assert awkward_out.read("tercile_classes").count() * len(NODES) == len(
        expected_classes
    )
    assert awkward_out.read("tercile_bounds").count() == len(lakes) * len(NODES)
    assert_rows(awkward_result("pooled_colour_bounds"), expected_colour_bounds)


def reference_cpts(pdf, network, prior):
    """Yield the counts and probability for each cell of each conditional probability table."""
    for node, parents in network.parents.items():
        complete_cases = pdf.dropna(subset=[node, *parents])
        cell_counts = count_combinations(complete_cases, (node, *parents))
        parent_counts = count_combinations(complete_cases, parents)
        for cell in product(*(CLASS_LEVELS[name] for name in (node, *parents))):
            n = cell_counts[cell]
            total = parent_counts[cell[1:]]
            denominator = (total + prior / n_combinations(parents)) or math.nan
            yield (node, cell), (
                n,
                total,
                (n + prior / n_combinations((node, *parents))) / denominator,
            )


def reference_cpt_rows(pdf, network, prior):
    for (node, (state, *parent_states)), stats in reference_cpts(pdf, network, prior):
        yield node, ",".join(
            map("=".join, zip(network.parents[node], parent_states))
        ), state, *stats


@pytest.mark.parametrize(
    "job, prior", [("fit_discrete_network", 0), ("fit_smoothed_network", 1)]
)
def test_probability_tables(awkward_result, job, prior):
    classes = awkward_result("discretize_fixed_bounds")
    assert_rows(awkward_result(job), reference_cpt_rows(classes, EXPERT_NETWORK, prior))


def test_scores_for_expert_network_and_variants(awkward_result, complete_rows):
    structures = {"expert": EXPERT_NETWORK, "empty": Network.from_arcs(NODES, [])}
    for arc in EXPERT_NETWORK.arcs:
        structures[f"without {'>'.join(arc)}"] = EXPERT_NETWORK.without(arc)
    n, expected = len(complete_rows), []
    for name, network in structures.items():
        families = network.parents.items()
        loglik, bde = (
            sum(reference_family_score(complete_rows, *f, k) for f in families)
            for k in ("", "bde")
        )
        n_params = sum(
            (len(CLASS_LEVELS[node]) - 1) * n_combinations(parents)
            for node, parents in families
        )
        expected.append(
            (
                name,
                n,
                n_params,
                loglik,
                loglik - n_params,
                loglik - n_params * math.log(n) / 2,
                bde,
            )
        )
    assert_rows(awkward_result("score_networks"), expected)


def test_cross_validation_loss_for_fixed_networks(awkward_result, complete_rows):
    folds = complete_rows.groupby(
        (complete_rows.survey_lake_id + complete_rows.obs_year) % 10
    )
    structures = {"expert": EXPERT_NETWORK, "empty": Network.from_arcs(NODES, [])}
    expected = []
    for (name, network), estimator, (fold, test) in product(
        structures.items(), ("mle", "bayes"), folds
    ):
        cpts = dict(
            reference_cpts(
                complete_rows.drop(test.index), network, estimator == "bayes"
            )
        )
        probs = pd.Series(1.0, test.index)
        for node, parents in network.parents.items():
            probs *= [
                cpts[node, tuple(cell)][2] for cell in test[[node, *parents]].to_numpy()
            ]
        nonzero_probs = probs[probs > 0]
        loss = -np.log(nonzero_probs).mean()
        expected.append(
            (name, estimator, fold, len(test), len(test) - len(nonzero_probs), loss)
        )
    assert_rows(awkward_result("cross_validate_network"), expected)


def test_site_networks_resume_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    years = run_reference_query("annual_matrix", awkward_dir).round(9)
    for name, bounds in CLASS_BOUNDS.items():
        edges = [-math.inf, *bounds, math.inf]
        years[name] = pd.cut(years[name], edges, right=False, labels=CLASS_LEVELS[name])
    expected = []
    for site, pdf in years.groupby("site_id"):
        for node, parents in EXPERT_NETWORK.parents.items():
            complete_cases = pdf.dropna(subset=[node, *parents])
            cell_counts = count_combinations(complete_cases, (node, *parents))
            for parent_states, total in count_combinations(
                complete_cases, parents
            ).items():
                label = ",".join(map("=".join, zip(parents, parent_states)))
                state_counts = (
                    (state, cell_counts[state, *parent_states])
                    for state in CLASS_LEVELS[node]
                )
                expected += [
                    (site, node, label, state, n, total, n / total)
                    for state, n in state_counts
                ]

    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(networks, "fit_tables", None)
        networks.observations_to_network(spark, awkward_dir, str(tmp_path))
    monkeypatch.setattr(networks, "seasonal_features", None)
    assert_rows(
        networks.observations_to_network(spark, awkward_dir, str(tmp_path)), expected
    )


def fit_least_squares(pdf):
    """Yield each node, its coefficients by term, and its complete rows with fits and residuals.

    Coefficients are NaN unless the design matrix has full rank and more rows than terms.
    """
    for node, parents in EXPERT_NETWORK.parents.items():
        complete_cases = pdf.dropna(subset=[node, *parents]).assign(intercept=1.0)
        design = complete_cases[["intercept", *parents]]
        coefs = np.full(design.shape[1], np.nan)
        if len(complete_cases) > len(coefs) and np.linalg.matrix_rank(
            design, 1e-8
        ) == len(coefs):
            coefs = np.linalg.lstsq(design, complete_cases[node])[0]
        complete_cases = complete_cases.assign(
            fitted=design @ coefs, residual=complete_cases[node] - design @ coefs
        )
        yield node, dict(zip(design, coefs)), complete_cases


def reference_regression_rows(pdf):
    for node, coefs, complete_cases in fit_least_squares(pdf):
        sigma = math.sqrt(
            (complete_cases.residual**2).sum(min_count=1)
            / max(1, len(complete_cases) - len(coefs))
        )
        yield from (
            (node, term, len(complete_cases), coef, sigma)
            for term, coef in coefs.items()
        )


def test_gaussian_regressions_with_constant_and_collinear_parents(spark, awkward_dir):
    lakes = (
        read_input(awkward_dir, "survey_years")
        .drop_duplicates()
        .groupby("survey_lake_id")
    )
    expected = [
        (lake, *row) for lake, pdf in lakes for row in reference_regression_rows(pdf)
    ]
    assert_rows(networks.fit_gaussian_network(spark, awkward_dir), expected)


def test_pooled_gaussian_network(spark, awkward_dir):
    years = read_input(awkward_dir, "survey_years").drop_duplicates()
    assert_rows(
        networks.pooled_gaussian_network(spark, awkward_dir),
        reference_regression_rows(years),
    )


def test_residual_histograms_match_numpy(spark, awkward_dir):
    years = (
        read_input(awkward_dir, "survey_years")
        .drop_duplicates()
        .query("survey_lake_id == 7")
    )
    result = to_pandas(networks.network_residual_histograms(spark, awkward_dir))
    for node, coefs, complete_cases in fit_least_squares(years):
        bins = result[(result.survey_lake_id == 7) & (result.node == node)].sort_values(
            "bin_no"
        )
        bin_counts, edges = np.histogram(complete_cases.residual, 7)
        np.testing.assert_allclose(bins.bin_high, edges[1:], atol=1e-8)
        assert bins.n_values.sum() == len(complete_cases)
        # Skip root nodes: only their residuals are round enough to fall exactly on a bin edge.
        assert len(coefs) == 1 or bins.n_values.tolist() == bin_counts.tolist()


def test_tercile_network_counts_use_per_lake_classes(spark, awkward_dir):
    classes = run_reference_query("discretize_terciles", awkward_dir).pivot(
        index=["survey_lake_id", "obs_year"], columns="var_name", values="class_label"
    )
    result = to_pandas(networks.fit_tercile_network(spark, awkward_dir))
    for node, parents in EXPERT_NETWORK.parents.items():
        expected_counts = count_combinations(classes, (node, *parents))
        cpt = result[result.node == node]
        assert len(cpt) == 3 ** (len(parents) + 1)
        for cell in cpt.itertuples():
            parent_states = [pair[-1] for pair in cell.parent_states.split(",") if pair]
            assert cell.n_rows == expected_counts[cell.node_state, *parent_states]


def test_gaussian_residual_ranks_break_ties_by_year(spark, awkward_dir):
    lakes = (
        read_input(awkward_dir, "survey_years")
        .drop_duplicates()
        .groupby("survey_lake_id")
    )
    expected = []
    for lake, pdf in lakes:
        for node, _, complete_cases in fit_least_squares(pdf):
            fitted = complete_cases.dropna(subset="fitted").assign(
                key=lambda r: r.residual.round(6)
            )
            ordered = fitted.sort_values(["key", "obs_year"])
            ordered = ordered[["obs_year", node, "fitted", "residual"]]
            for rank, row in enumerate(ordered.itertuples(index=False), 1):
                expected.append((lake, node, *row, rank, (rank - 0.5) / len(ordered)))
    assert_rows(networks.network_residuals(spark, awkward_dir), expected)


def make_marginal_fn(cpts, network):
    """Return a function that marginalizes the full joint distribution to the given nodes."""
    joint = np.ones([1] * len(NODES))
    for node, cpt in cpts.groupby("node"):
        family = (node, *network.parents[node])
        factor = np.zeros([len(CLASS_LEVELS[n]) if n in family else 1 for n in NODES])
        for parent_states, state, prob in cpt[
            ["parent_states", "node_state", "prob"]
        ].to_numpy():
            states = dict(
                pair.split("=") for pair in parent_states.split(",") if pair
            ) | {node: state}
            factor[
                *(CLASS_LEVELS[n].index(states[n]) if n in states else 0 for n in NODES)
            ] = prob
        joint = joint * factor

    @cache
    def marginalize(*nodes, **evidence):
        state_indices = {
            node: CLASS_LEVELS[node].index(state) for node, state in evidence.items()
        }
        joint_slice = joint[*(state_indices.get(node, slice(None)) for node in NODES)]
        axes = [axis for axis, node in enumerate(NODES) if node not in evidence]
        return np.einsum(joint_slice, axes, [NODES.index(node) for node in nodes])

    return marginalize


@pytest.fixture(scope="module")
def marginal(awkward_dir):
    return make_marginal_fn(
        run_reference_query("fit_smoothed_network", awkward_dir), EXPERT_NETWORK
    )


def assert_posteriors_match(result, marginal):
    assert len(result) == sum(map(n_combinations, permutations(NODES, 2)))
    checked_nodes = ["cyano_ls", "tp_prev", "chla_es", "rain_es"]
    is_checked_pair = result.evidence_node.isin(checked_nodes) & result.event_node.isin(
        checked_nodes
    )
    for row in result[is_checked_pair].itertuples():
        pair_probs = marginal(row.evidence_node, row.event_node)
        evidence_slice = pair_probs[
            CLASS_LEVELS[row.evidence_node].index(row.evidence_state)
        ]
        event_index = CLASS_LEVELS[row.event_node].index(row.event_state)
        assert row.prob == pytest.approx(
            evidence_slice[event_index] / evidence_slice.sum()
        )
        assert row.prior_prob == pytest.approx(pair_probs[:, event_index].sum())


def test_conditional_probabilities_in_both_arc_directions(spark, awkward_dir, marginal):
    assert_posteriors_match(
        to_pandas(networks.conditional_probabilities(spark, awkward_dir)), marginal
    )


@pytest.mark.parametrize(
    ("arc", "edit", "arcs"),
    [
        ("ab", "kept", "ab bc"),
        ("ba", "reversed", "ba bc"),
        ("ac", "added", "ab ac bc"),
        ("ca", "refused", "ab bc"),
    ],
)
def test_with_arc_returns_edited_network_and_outcome(arc, edit, arcs):
    edited, outcome = Network.from_arcs("abc", ["ab", "bc"]).with_arc(*arc)
    assert (outcome, edited.arcs) == (edit, list(map(tuple, arcs.split())))


def test_inference_on_learned_and_edited_network(
    spark, awkward_dir, complete_rows, tmp_path
):
    result = to_pandas(
        structure.learned_network_inference(spark, awkward_dir, str(tmp_path))
    )
    out, (learned_arcs, _) = OutputFolder(spark, str(tmp_path)), reference_hill_climb(
        complete_rows, "bic"
    )
    edited_arcs = set(learned_arcs) - {("cyano_ls", "temp_ls")} | {
        ("temp_ls", "cyano_ls")
    }
    assert set(result.arc_edit) == {"added"}
    for name, arcs in (("learned", learned_arcs), ("edited", edited_arcs)):
        assert_rows(out.read(f"arcs_as_{name}"), arcs)
        network = Network.from_arcs(NODES, arcs)
        aic = sum(
            reference_family_score(complete_rows, node, parents, "loglik")
            - (n_combinations([node]) - 1) * n_combinations(parents)
            for node, parents in network.parents.items()
        )
        np.testing.assert_allclose(result[f"aic_{name}"], aic)

    cpts = to_pandas(out.read("edited_tables"))
    assert_rows(
        cpts,
        reference_cpt_rows(
            run_reference_query("discretize_fixed_bounds", awkward_dir), network, 1
        ),
    )
    assert_posteriors_match(result, make_marginal_fn(cpts, network))


def test_bloom_forecasts_marginalize_missing_evidence(spark, awkward_dir, marginal):
    expected = []
    for row in run_reference_query("discretize_fixed_bounds", awkward_dir).to_dict(
        "records"
    ):
        observed_nodes = [name for name in SPRING_EVIDENCE_NODES if row[name]]
        probs = marginal(*observed_nodes, "cyano_ls")[
            *(CLASS_LEVELS[n].index(row[n]) for n in observed_nodes)
        ]
        forecast = (len(observed_nodes), *probs / probs.sum(), "LMH"[probs.argmax()])
        expected.append(
            (row["survey_lake_id"], row["obs_year"], *forecast, row["cyano_ls"])
        )
    assert_rows(networks.predict_bloom_class(spark, awkward_dir), expected)


def test_infers_missing_classes_from_all_observed_classes(spark, awkward_dir, marginal):
    expected = []
    for row in run_reference_query("discretize_fixed_bounds", awkward_dir).to_dict(
        "records"
    ):
        evidence = {node: row[node] for node in CLASS_LEVELS if not pd.isna(row[node])}
        for node in CLASS_LEVELS.keys() - evidence.keys():
            posterior = marginal(node, **evidence) / marginal(**evidence)
            expected += [
                (
                    row["survey_lake_id"],
                    row["obs_year"],
                    node,
                    state,
                    len(evidence),
                    prob,
                    is_most_likely,
                )
                for state_index, (state, prob) in enumerate(
                    zip(CLASS_LEVELS[node], posterior)
                )
                for is_most_likely in [state_index == np.round(posterior, 9).argmax()]
            ]
    assert len(expected) > 50
    assert_rows(networks.infer_missing_classes(spark, awkward_dir), expected)


def test_hill_climbing_matches_reference(spark, sample_dir):
    pdf = run_reference_query("discretize_fixed_bounds", sample_dir).dropna()
    arcs, score = reference_hill_climb(pdf, "bic")
    expected = [(*arc, len(pdf), score) for arc in arcs]
    assert_rows(structure.learn_structure_hill_climb(spark, sample_dir), expected)


def test_learned_network_cross_validation_holds_out_test_fold(
    spark, awkward_dir, complete_rows
):
    folds = (complete_rows.survey_lake_id + complete_rows.obs_year) % 10
    expected = []
    for fold, test in complete_rows.groupby(folds):
        train = complete_rows.drop(test.index)
        arcs, score = reference_hill_climb(train, "bde")
        probs = np.ones(len(test))
        for node, parents in Network.from_arcs(NODES, arcs).parents.items():
            cell_counts, parent_counts = count_combinations(
                train, (node, *parents)
            ), count_combinations(train, parents)
            test_cells = map(tuple, test[[node, *parents]].to_numpy())
            probs *= [
                cell_counts[cell] / max(1, parent_counts[cell[1:]])
                for cell in test_cells
            ]
        loss = -pd.Series(np.log(probs[probs > 0])).mean()
        network_summary = (",".join(map(">".join, arcs)), len(arcs), score)
        expected.append(
            (fold, len(train), len(test), *network_summary, (probs == 0).sum(), loss)
        )
    assert_rows(structure.cross_validate_learned_network(spark, awkward_dir), expected)


def test_markov_blankets_match_reference_grow_shrink(spark, sample_dir):
    pdf = run_reference_query("discretize_fixed_bounds", sample_dir).dropna()
    loglik = cache(
        lambda node, parents: reference_family_score(pdf, node, parents, "loglik")
    )

    def score_association(node, other, conditioning_set):
        g = 2 * (
            loglik(node, (other, *conditioning_set))
            - loglik(node, tuple(conditioning_set))
        )
        dof = math.prod(
            len(CLASS_LEVELS[n]) - 1 for n in (node, other)
        ) * n_combinations(conditioning_set)
        return g * (search.chi_square_p_value(g, dof) < 0.05)

    expected = []
    for node in NODES:
        added, candidates = [], [other for other in NODES if other != node]
        while score_association(
            node,
            best := max(candidates, key=lambda c: score_association(node, c, added)),
            added,
        ):
            added.append(best)
            candidates.remove(best)
        blanket = list(added)
        for member in added:
            if not score_association(
                node, member, [other for other in blanket if other != member]
            ):
                blanket.remove(member)
        expected += [(node, member, added.index(member) + 1) for member in blanket]
    assert_rows(structure.markov_blankets(spark, sample_dir), expected)


def test_constraint_learning_orients_collider_and_implied_arc(spark):
    rng = np.random.default_rng(3)

    def sample_bernoulli(prob):
        return rng.random(4000) < prob

    a = sample_bernoulli(0.5)
    b = sample_bernoulli(0.5)
    e = sample_bernoulli(0.5)
    c = sample_bernoulli(0.1 + 0.4 * a + 0.4 * b)
    values = np.where(
        [a, b, c, sample_bernoulli(0.2 + 0.6 * c), e, sample_bernoulli(0.2 + 0.6 * e)],
        "H",
        "L",
    )
    classes = create_small_df(
        spark, values.T.tolist(), ", ".join(f"{n} string" for n in "abcdef")
    )
    patterns = PatternCounts(classes, dict.fromkeys("abcdef", "LH"))
    graph = evaluate(
        patterns,
        lambda sample: list(search.learn_constraint_graph(sample, 0.001).items()),
    )
    assert dict(graph) == {
        ("a", "c"): True,
        ("b", "c"): True,
        ("c", "d"): True,
        ("e", "f"): False,
    }


def test_separating_set_search_skips_larger_subsets(spark, monkeypatch):
    def count_tables_spy(patterns, tables, *args):
        counted_tables.extend(tables)
        return count_tables(patterns, tables, *args)

    def find_separating_set(sample):
        return [search._find_separating_set(sample, "a", "b", "cdefg", 0.001)]

    counted_tables = []
    count_tables = counts._count_tables
    rng = np.random.default_rng(4)
    monkeypatch.setattr(counts, "_count_tables", count_tables_spy)
    binary_values = rng.random((7, 4000)) < 0.5
    binary_values[:2] = binary_values[3] ^ (rng.random((2, 4000)) < 0.2)
    schema = ", ".join(f"{name} string" for name in "abcdefg")
    classes = create_small_df(
        spark, np.where(binary_values, "H", "L").T.tolist(), schema
    )
    assert evaluate(
        PatternCounts(classes, dict.fromkeys("abcdefg", "LH")), find_separating_set
    ) == [("d",)]
    assert max(len(table - {"a", "b"}) for table in counted_tables) == 1


def test_constraint_graph_is_acyclic_on_sample_data(spark, sample_dir):
    edges = structure.learn_structure_constraints(spark, sample_dir).collect()
    assert len({frozenset(edge[:2]) for edge in edges}) == len(edges) > 5
    Network.from_arcs(NODES, [edge[:2] for edge in edges if edge.directed])


@pytest.mark.parametrize(
    "job",
    [
        structure.score_networks,
        structure.cross_validate_learned_network,
        structure.learned_network_inference,
    ],
)
def test_returns_empty_result_without_complete_rows(spark, tmp_path, job):
    years = [{"survey_lake_id": 1, "obs_year": 2000, "tp_es": 3.0}]
    assert job(spark, write_tables(tmp_path, survey_years=years)).count() == 0
