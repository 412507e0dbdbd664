"""Test near-duplicate detection with min-max hashing against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tarn.llm import components, minhash_dedup
from tarn.llm.minhash_dedup import deduplicate_documents, find_near_duplicate_groups
from tarn.llm.minmax import BandingConfig
from tarn.llm.queries import minhash_components
from tarn.operators import frames
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    run_reference_query,
    read_corpus_rows,
    collect_sorted,
)
from tests.support import assert_same_rows


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def reference_minhash_dedup(rows, n=3, threshold_pct=85):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    component = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (i, a), (j, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and component[i] is not component[j]
            and 100 * min(len(a), len(b)) >= threshold_pct * len(a)
        ):
            n_shared = len(a & b)
            if 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared):
                component |= dict.fromkeys(
                    merged := component[i] | component[j], merged
                )
    return sort_rows(
        (i, len(shingle_sets[i]), min(c), i == min(c)) for i, c in component.items()
    )


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of shingle sets in each tile at every verification step."""
    sizes_by_step = []
    original_confirmed_links = minhash_dedup._confirmed_links

    def confirmed_links_spy(tiles, threshold):
        sizes_by_step.append(
            [row["count"] for row in tiles.groupBy("tile").count().collect()]
        )
        return original_confirmed_links(tiles, threshold)

    monkeypatch.setattr(minhash_dedup, "_confirmed_links", confirmed_links_spy)
    return sizes_by_step


def test_minmax_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(4000, 4), dtype=np.uint64)
    left, right = (
        BandingConfig().signatures(list(subsets))
        for subsets in (unions[:, :3], unions[:, 1:])
    )
    matches = (left == right).reshape(len(unions), 2, -1)
    minhash_estimates = matches[:, 0].mean(axis=1)
    minmax_estimates = matches[:, :, :60].mean(axis=(1, 2))
    assert (minhash_estimates.mean(), minmax_estimates.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.003
    )
    assert minmax_estimates.var() < 0.8 * minhash_estimates.var()


def test_lsh_false_negative_rate_matches_miss_probability():
    banding = BandingConfig(n_bands=4)
    unions = np.random.default_rng(1).integers(2**64, size=(5000, 200), dtype=np.uint64)
    left, right = (
        banding.buckets(list(subsets)) for subsets in (unions[:, :185], unions[:, 15:])
    )
    false_negative_rate = (left != right).all(axis=1).mean()
    assert false_negative_rate == pytest.approx(
        banding.miss_probability(0.85), abs=0.015
    )
    assert BandingConfig().miss_probability(0.85) < 1e-8


@pytest.mark.parametrize(
    "n, percent, chunk_sets", [(3, 85, 512), (3, 85, 4), (5, 80, 16)]
)
def test_chains_clusters_ties_and_edge_cases_match_reference(
    spark, n, percent, chunk_sets
):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 20_000)
    threshold_tie_words = generate_text(4, 22).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            replace_words(
                generate_text(3, 90), *rng.sample(range(90), i % 4), word=f"w{i % 50}"
            )
            for i in range(150)
        ),
        *(" ".join(threshold_tie_words[:length]) for length in (22, 19, 15)),
        long_text,
        replace_words(long_text, *range(0, 20_000, 100)),
        f"{long_text[:80_000]} {generate_text(5, 10_000)}",
        *["Two words", "two\tWORDS ", "two", "two words more", "É", "é"],
    ]
    rows = assign_random_ids(texts)
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), n, percent / 100, chunk_sets=chunk_sets
    )
    assert collect_sorted(result_df) == reference_minhash_dedup(rows, n, percent)


def test_verification_cost_is_linear_in_bucket_size(spark, tile_sizes):
    near_duplicates = [
        replace_words(generate_text(1, 200), i % 200, word=f"w{i}") for i in range(1500)
    ]
    filled_forms = [
        f"{generate_text(2, 100)} {' '.join(f'f{i}x{j}' for j in range(12))}"
        for i in range(1500)
    ]
    rows = list(
        enumerate([*near_duplicates, *filled_forms, *[generate_text(3, 50)] * 1500])
    )
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), 3, 0.85, chunk_sets=32
    )
    expected = [0] * 1500 + list(range(1500, 3000)) + [3000] * 1500
    assert collect_sorted(result_df, "doc_id", "component_id") == sort_rows(
        enumerate(expected)
    )
    sizes = [size for step in tile_sizes for size in step]
    assert max(sizes) <= 64 and sum(sizes) <= 2 * 3000


def test_large_table_plans_match_reference(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(components, "ONE_TASK_EDGES", 0)
    rng = random.Random(2)
    rows = assign_random_ids(
        [
            replace_words(generate_text(3, 90), *rng.sample(range(90), i % 4))
            for i in range(60)
        ]
    )
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), 3, 0.85, chunk_sets=8
    )
    assert collect_sorted(result_df) == reference_minhash_dedup(rows)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    retained_rows = [
        (1, text),
        (1, text),
        (2, other_text),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = make_documents_df(
        spark,
        [*retained_rows, (2, replace_words(text, 0)), (3, other_text), (3, other_text)],
    )
    groups = collect_sorted(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    expected_duplicates = [(2, 1, False), (3, 2, False), (3, 2, False)]
    assert groups == sort_rows(
        [*((i, i, True) for i, _ in retained_rows), *expected_duplicates]
    )
    deduplicated_df = deduplicate_documents(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(retained_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_minhash_dedup(
        read_corpus_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = minhash_components(spark, sample_dir)
    assert collect_sorted(result_df) == expected
    assert_same_rows(result_df, run_reference_query("minhash_components", sample_dir))
