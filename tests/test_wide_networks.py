"""Tests for networks with many variables or large CPTs: join-based inference, multi-word patterns."""

import math
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from tarn.operators import frames
from tarn.operators.frames import create_small_df
from tarn.operators.networks import search
from tarn.operators.networks.counts import PatternCounts, evaluate
from tarn.operators.networks.elimination import infer_missing
from tarn.operators.networks.graph import Network
from tarn.operators.networks.inference import MAX_TABLE_CELLS
from tarn.operators.networks.tables import fit_tables, count_table_cells
from tarn.operators.networks.validation import held_out_loss
from tarn.plans.structure import learn_seasonal_network
from tarn.sources.store import OutputFolder
from tests import plain
from tests.support import assert_rows, assert_same_rows, to_pandas

CPT_SCHEMA = "node string, parent_states string, node_state string, prob double"


def create_evidence_df(spark, nodes, cases):
    columns = ", ".join(f"{node} string" for node in nodes)
    return create_small_df(
        spark, [(i, *case) for i, case in enumerate(cases)], f"id int, {columns}"
    )


@pytest.mark.parametrize("max_broadcast_rows", [500_000, 0])
def test_join_inference_matches_enumeration_for_all_evidence(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    levels = dict.fromkeys("abcde", ("L", "H")) | {"b": ("L", "M", "H")}
    network = Network.from_arcs(levels, map(tuple, ["ab", "ac", "bd", "cd"]))
    rng, cpt = np.random.default_rng(0), {}
    for node, parents in network.parents.items():
        for parent_states in product(
            *([f"{p}={level}" for level in levels[p]] for p in parents)
        ):
            probs = (
                [0.5, 0.5] if node == "e" else rng.dirichlet(np.ones(len(levels[node])))
            )
            cpt |= {
                (node, ",".join(parent_states), s): p
                for s, p in zip(levels[node], probs)
            }
    joint = pd.DataFrame(product(*levels.values()), columns=list(levels))
    joint["p"] = [
        math.prod(
            cpt[
                node,
                ",".join(f"{p}={assignment[p]}" for p in parents),
                assignment[node],
            ]
            for node, parents in network.parents.items()
        )
        for assignment in joint.to_dict("records")
    ]
    cases = list(product(*([None, *states] for states in levels.values())))
    expected = []
    for case_id, case in enumerate(cases := cases + cases[:5]):
        observed = {node: state for node, state in zip(levels, case) if state}
        matching = joint[
            (joint[list(observed)].to_numpy() == list(observed.values())).all(axis=1)
        ]
        for node in levels.keys() - observed.keys():
            probs = (matching.groupby(node).p.sum() / matching.p.sum())[
                list(levels[node])
            ]
            map_state = probs.round(9).idxmax()
            expected += [
                (case_id, node, s, len(observed), p, s == map_state)
                for s, p in probs.items()
            ]
    cpt_df = create_small_df(spark, [(*cell, p) for cell, p in cpt.items()], CPT_SCHEMA)
    evidence_df = create_evidence_df(spark, levels, cases)
    assert_rows(infer_missing(cpt_df, network, levels, evidence_df, ["id"]), expected)


def test_inference_handles_cpt_with_over_a_million_cells(spark):
    parents = [f"p{i}" for i in range(6)]
    levels = dict.fromkeys(parents, tuple("012345678")) | {"bloom": ("L", "H")}
    network = Network.from_arcs(levels, [(parent, "bloom") for parent in parents])
    assert count_table_cells(network, levels) > MAX_TABLE_CELLS
    train_df = create_evidence_df(
        spark, levels, ["876543H"] * 3 + ["876543L", "176543L"]
    )
    cpt_df = fit_tables(train_df, network, levels, uniform_if_unseen=True)
    cases = [(*"876543", None), (None, *"76543L"), (*"000000", None)]
    posterior_df = infer_missing(
        cpt_df, network, levels, create_evidence_df(spark, levels, cases), ["id"]
    )
    assert_rows(
        posterior_df.where("NOT prob <=> 0").select("id", "node_state", "prob"),
        [(0, "L", 0.25), (0, "H", 0.75), (1, "1", 0.5), (1, "8", 0.5)]
        + [(2, state, None) for state in "LH"],
    )


def test_inference_rejects_incomplete_cpts(spark):
    levels = dict.fromkeys("ab", ("L", "H"))
    network = Network.from_arcs(levels, [("a", "b")])
    train_df = create_evidence_df(spark, levels, ["LH"])
    with pytest.raises(ValueError, match="prior"):
        infer_missing(
            fit_tables(train_df, network, levels), network, levels, train_df, ["id"]
        )


def test_unlikely_evidence_on_long_chain_does_not_underflow(spark):
    levels = {f"v{i:02d}": ("L", "H") for i in range(32)}
    network = Network.from_arcs(levels, pairwise(levels))
    flip_prob = 1e-12
    cpt_rows = [("v00", "", state, 0.5) for state in "LH"] + [
        (
            child,
            f"{parent}={parent_state}",
            state,
            1 - flip_prob if state == parent_state else flip_prob,
        )
        for (parent, child), parent_state, state in product(
            pairwise(levels), "LH", "LH"
        )
    ]
    evidence_df = create_evidence_df(spark, levels, [(*"LH" * 15, None, "L")])
    posterior_df = infer_missing(
        create_small_df(spark, cpt_rows, CPT_SCHEMA), network, levels, evidence_df, []
    )
    assert_rows(
        posterior_df, [("v30", "L", 31, 0.5, True), ("v30", "H", 31, 0.5, False)]
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Generate 60 variables in chains of four, each spanning both words of the packed pattern."""
    rng = np.random.default_rng(0)
    nodes = [f"v{i:02d}" for i in range(60)]
    codes = rng.integers(3, size=(60, 800))
    for child in range(15, 60):
        codes[child] = np.where(rng.random(800) < 0.7, codes[child - 15], codes[child])
    samples_pdf = pd.DataFrame(np.array(list("LMH"))[codes.T], columns=nodes).assign(
        id=range(800)
    )
    patterns = PatternCounts(
        spark.createDataFrame(samples_pdf), dict.fromkeys(nodes, "LMH"), fold="id % 2"
    )
    assert patterns.n_words == 2
    return samples_pdf, patterns, Network.from_arcs(nodes, zip(nodes, nodes[15:]))


def test_hill_climb_and_constraint_search_recover_60_node_skeleton(planted):
    _, patterns, network = planted
    hill_climb_arcs = evaluate(
        patterns, lambda sample: search.hill_climb(sample, "bic").arcs
    )
    constraint_arcs = evaluate(
        patterns, lambda sample: list(search.learn_constraint_graph(sample, 1e-6))
    )
    for arcs in (hill_climb_arcs, constraint_arcs):
        assert sorted(tuple(sorted(arc)) for arc in arcs) == network.arcs


def test_held_out_loss_with_multi_word_patterns(planted):
    samples_pdf, patterns, network = planted
    test_pdf = samples_pdf[::2]
    train_pdf = samples_pdf[1::2]
    expected_loss = 0
    for node, parents in network.parents.items():
        node_states = (train_pdf.groupby(list(parents)) if parents else train_pdf)[node]
        result = test_pdf.join(
            node_states.value_counts(normalize=True), on=[*parents, node]
        )
        expected_loss -= np.log(result.proportion).mean()
    result = held_out_loss(patterns, {("planted", 0): network}, {"mle": 0})
    assert_rows(
        result.select("n_test", "n_impossible", "loss"), [(400, 0, expected_loss)]
    )


def test_seasonal_network_uses_per_site_terciles(spark, sample_dir, tmp_path):
    def discretize(values):
        terciles = values.quantile([0.333, 0.667]).to_numpy()
        thresholds = terciles - 1e-9 * np.maximum(1, abs(terciles))
        bin_indices = (values.to_numpy()[:, None] >= thresholds).sum(axis=1)
        return pd.Series(np.array(list("LMH"))[bin_indices], values.index).where(
            values.notna()
        )

    def bic(node, parents):
        def n_log_n(columns):
            counts = (
                complete_pdf.value_counts(columns).to_numpy()
                if columns
                else np.array([len(complete_pdf)])
            )
            return counts @ np.log(counts)

        penalty = 3 ** len(parents) * math.log(len(complete_pdf))
        return n_log_n([node, *parents]) - n_log_n(list(parents)) - penalty

    actual_pdf = to_pandas(
        learn_seasonal_network(spark, sample_dir, str(tmp_path))
    ).set_index("node")
    seasons_pdf = plain.concat_sites(plain.seasons(sample_dir))
    nodes = list(actual_pdf.index)
    groups = seasons_pdf.groupby(["site_id", "season"], group_keys=False)
    discretized_pdf = seasons_pdf.assign(
        **{node: groups[node].apply(discretize) for node in nodes}
    )
    output = OutputFolder(spark, str(tmp_path))
    complete_pdf = discretized_pdf[nodes].dropna()
    assert_same_rows(output.read("seasonal_classes"), discretized_pdf)
    network = Network.from_arcs(
        nodes, map(tuple, output.read("seasonal_arcs").collect())
    )
    scores = {node: bic(node, parents) for node, parents in network.parents.items()}
    assert len(nodes) == 52 and len(network.arcs) > 20
    assert_rows(
        actual_pdf.reset_index(),
        [
            (
                node,
                ",".join(parents),
                len(complete_pdf),
                scores[node],
                sum(scores.values()),
            )
            for node, parents in network.parents.items()
        ],
    )
    for parent, child in network.arcs:
        assert (
            bic(child, set(network.parents[child]) - {parent}) <= scores[child] + 0.001
        )
