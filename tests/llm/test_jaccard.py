"""Test the Jaccard similarity join and connected components against a brute-force reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tarn.llm import jaccard, token_groups
from tarn.llm.components import connected_components
from tarn.llm.jaccard import remove_near_duplicates, find_similar_documents
from tarn.llm.queries import jaccard_components
from tarn.operators.frames import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    run_reference_query,
    collect_sorted,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_jaccard_components(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    component = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold)):
            n_links[i] += 1
            n_links[j] += 1
            for member in (merged := component[i] | component[j]):
                component[member] = merged
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[i]),
            min(rows[member][0] for member in component[i]),
            n_links[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_chains_and_edge_cases_match_reference(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(token_groups, "FEW_GROUPS", 4)
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 16)
    monkeypatch.setattr(token_groups, "COLUMNS_AT_ONCE", 100)
    rng = random.Random(0)
    cluster_text = generate_text(1, 150)
    chain_text = generate_text(2, 100)
    boilerplate = generate_text(3, 80)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            replace_words(cluster_text, *rng.sample(range(150), rng.randint(0, 5)))
            for _ in range(150)
        ],
        *[replace_words(chain_text, *range(5, 5 + 9 * step, 9)) for step in range(10)],
        *[f"{boilerplate} {generate_text(100 + i, i)}" for i in range(40)],
        *[
            "Two  WORDS",
            "two\twords",
            "two words more",
            "É",
            "é",
            "la " * 50,
            "la " * 9,
        ],
        generate_text(4, 20_000),
        replace_words(generate_text(4, 20_000), 19_990),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = find_similar_documents(
        make_documents_df(spark, rows), width, threshold, shard_bytes=50_000
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == reference_jaccard_components(
        rows, width, threshold
    )


def test_large_clusters_skip_pairwise_group_comparisons(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "FEW_GROUPS", 4)
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 16)
    candidate_pair_counts = []

    def find_links_spy(matrix, threshold):
        candidate_pair_counts.append(
            token_groups.find_candidate_group_pairs(matrix, threshold).count()
        )
        return token_groups.find_links(matrix, threshold)

    monkeypatch.setattr(jaccard, "find_links", find_links_spy)
    article = generate_text(1, 200)
    template = generate_text(2, 100)
    # Every word of the article is changed in some copy. Filled forms match only the blank template.
    copies = [
        replace_words(article, i % 200, i * 7 % 200, word=f"copy{i}")
        for i in range(400)
    ]
    filled_forms = [
        template + "".join(f" entry{i}.{n}" for n in range(15)) for i in range(400)
    ]
    outlier = replace_words(article, 10, 40, 70, 100)
    rows = list(enumerate([*copies, *copies[:3], outlier, *filled_forms, template]))
    result_df = find_similar_documents(make_documents_df(spark, rows))
    assert collect_sorted(result_df, *RESULT_COLUMNS) == reference_jaccard_components(
        rows, 5, 0.8
    )
    # The outlier and the template are each compared with 25 groups. Comparing those groups
    # pairwise would add 650 candidate pairs.
    assert candidate_pair_counts == [50]


@pytest.mark.parametrize("group_members", [3, 128])
def test_small_sets_with_many_ties_at_the_threshold(spark, monkeypatch, group_members):
    monkeypatch.setattr(token_groups, "FEW_GROUPS", 4)
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", group_members)
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))))
        for i in range(90)
    ]
    result_df = find_similar_documents(
        make_documents_df(spark, rows), shingle_words=1, threshold=0.75
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == reference_jaccard_components(
        rows, 1, 0.75
    )


def test_keeps_one_row_per_component(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    third = generate_text(3, 100)
    retained_rows = [
        (1, first),
        (1, second),
        (4, third),
        (None, first),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    duplicate_rows = [
        (1, first),
        (2, replace_words(first, 50)),
        (3, second.encode().upper().decode()),
    ]
    docs = make_documents_df(spark, retained_rows + duplicate_rows)
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(retained_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_sorted(
        find_similar_documents(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_jaccard_components(rows, 5, 0.8)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((300, leaf) for leaf in range(100, 300)),
    ]
    edges += [(500, 500), (None, 501), (300, 100)]
    result_df = connected_components(
        create_small_df(spark, edges, "node int, other int")
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 301)),
    ]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_query("jaccard_components", sample_dir)
    assert_same_rows(jaccard_components(spark, sample_dir), expected)
