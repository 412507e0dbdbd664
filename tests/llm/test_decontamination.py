"""Tests for benchmark decontamination, checked against brute-force window-to-item similarity."""

import random
import re
from collections import Counter

import pytest

from tarn.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
    find_short_items,
)
from tarn.llm.hamming import join_within_radius
from tarn.llm.queries import benchmark_leaks
from tarn.operators import frames
from tarn.operators.frames import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    read_corpus_rows,
    collect_sorted,
)

BOILERPLATE_PHRASE = "which one of the following statements about this passage is true"
BENCHMARK_ITEMS = [
    (1, generate_text(1, 60)),
    (2, generate_text(2, 60)),
    (3, generate_text(3, 14)),
    (4, "three rare words"),
    *[(10 + i, f"{BOILERPLATE_PHRASE} {generate_text(10 + i, 3)}") for i in range(12)],
]
DOCUMENT_ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 60),
            f"{generate_text(50, 30)} {generate_text(1, 60).upper().replace(' ', ',\n')}! {generate_text(3, 14)}",
            f"{generate_text(51, 30_000)} {generate_text(2, 60)}",
            f"{generate_text(2, 60)} {generate_text(2, 60)}",
            *[
                f"{generate_text(i, 9)} {replace_words(generate_text(2, 60), i % 60)} end"
                for i in range(60, 120, 4)
            ],
            f"{generate_text(52, 30)} {replace_words(generate_text(2, 60), 20, 40)} {generate_text(53, 30)}",
            f"{generate_text(1, 56)} {generate_text(54, 20)}",
            f"{generate_text(1, 30)} {generate_text(55, 40)}",
            "just THREE rare words.",
            "three rare birds",
            f"{BOILERPLATE_PHRASE} {generate_text(56, 20)}",
            f"so {replace_words(BENCHMARK_ITEMS[5][1], 0, 1, 2)} indeed",
        ]
    )
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_ngrams(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_contamination(rows, items):
    """Yield the earliest best-matching window per document and item, if its similarity is >= 0.8."""
    item_frequencies = Counter(
        shingle for _, text in items for shingle in count_ngrams(tokenize(text))
    )

    def sum_idf_weights(counts):
        return sum(
            n * (len(items) // item_frequencies.get(s, 1)).bit_length()
            for s, n in counts.items()
        )

    for doc_id, text in rows:
        words = tokenize(text)
        for item_id, item in items:
            size, item_ngrams, vocabulary = (
                len(tokenize(item)),
                count_ngrams(tokenize(item)),
                set(tokenize(item)),
            )
            windows = [
                (
                    sum_idf_weights(window & item_ngrams)
                    / sum_idf_weights(window | item_ngrams),
                    -start,
                )
                for start in range(len(words) - size + 1)
                if vocabulary & {words[start + size // 2], words[start + size // 3]}
                for window in [count_ngrams(words[start : start + size])]
            ]
            similarity, start = max(windows, default=(0, 0))
            if similarity >= 0.8:
                yield doc_id, item_id, -start, size, similarity


def test_contamination_matches_reference(spark):
    docs = make_documents_df(spark, DOCUMENT_ROWS)
    items = make_benchmark_df(spark, BENCHMARK_ITEMS)
    columns = ("doc_id", "item_id", "start", "n_words", "similarity", "distance")
    max_radius_config = MatchConfig(radius=64, n_blocks=32)
    all_matches = collect_sorted(
        find_contamination(docs, items, max_radius_config), *columns
    )
    assert [row[:-1] for row in all_matches] == sort_rows(
        reference_contamination(DOCUMENT_ROWS, BENCHMARK_ITEMS)
    )
    assert all(
        distance == 0 for *_, similarity, distance in all_matches if similarity == 1
    )

    assert len(all_matches) > 20
    for config in (MatchConfig(), MatchConfig(radius=0, beyond_radius=True)):
        assert (
            collect_sorted(find_contamination(docs, items, config), *columns)
            == all_matches
        )


def test_hamming_radius_limits_near_duplicate_matches(spark):
    # Synthetic items, each with one word changed so that similarity is exactly the 0.8 threshold.
    items = [(i, generate_text(i, 49)) for i in range(300)]
    docs = make_documents_df(spark, [(i, replace_words(text, 24)) for i, text in items])

    def collect_matches(config):
        matches_df = find_contamination(docs, make_benchmark_df(spark, items), config)
        return collect_sorted(matches_df, "doc_id", "item_id", "similarity", "distance")

    all_matches = collect_matches(MatchConfig(radius=10, beyond_radius=True))
    assert [row[:-1] for row in all_matches] == sort_rows((i, i, 0.8) for i, _ in items)
    assert (
        collect_matches(MatchConfig(radius=10))
        == [row for row in all_matches if row[-1] <= 10]
        != all_matches
    )
    assert collect_matches(MatchConfig()) == all_matches


def test_short_items_are_reported_and_skipped_by_default(spark):
    items = make_benchmark_df(
        spark, [(1, "Yes."), (2, "the"), (3, None), (4, generate_text(4, 20))]
    )
    docs = make_documents_df(spark, [(1, "Yes, the end"), (2, generate_text(4, 30))])
    assert collect_sorted(find_short_items(items)) == [
        (1, "Yes.", 1),
        (2, "the", 1),
        (3, None, 0),
    ]
    assert collect_sorted(find_contamination(docs, items), "doc_id", "item_id") == [
        (2, 4)
    ]
    with_short_items_df = find_contamination(docs, items, MatchConfig(min_item_words=1))
    assert collect_sorted(with_short_items_df, "doc_id", "item_id") == [
        (1, 1),
        (1, 2),
        (2, 4),
    ]


def test_window_pruning_does_not_change_matches(spark):
    docs = make_documents_df(
        spark, [row for row in DOCUMENT_ROWS if len(row[1] or "") < 5000]
    )
    unpruned_df = find_contamination(
        docs,
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        MatchConfig(skip_hopeless=False),
    )
    assert (
        collect_sorted(unpruned_df)
        == collect_sorted(
            find_contamination(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
        )
        != []
    )


def test_query_plans_contain_no_python_udfs(spark, tiny_dir, plans):
    benchmark_leaks(spark, tiny_dir).toArrow()
    assert len(plans) > 1 and not re.search("Python|Pandas|InArrow", "".join(plans))


@pytest.mark.parametrize("radius, n_blocks", [(3, 4), (14, 5), (11, 8)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, n_blocks):
    rng = random.Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 18)) for n in range(900)
    ]
    probe_hashes = {rng.choice(indexed_hashes) ^ mask for mask in flip_masks}
    probes = create_small_df(
        spark, [(a - 2**63,) for a in probe_hashes], "fingerprint bigint"
    )
    index = create_small_df(
        spark, [(b - 2**63,) for b in indexed_hashes], "indexed_fingerprint bigint"
    )
    pairs = [
        (a - 2**63, b - 2**63, (a ^ b).bit_count())
        for a in probe_hashes
        for b in indexed_hashes
    ]
    joined_df = join_within_radius(probes, index, len(indexed_hashes), radius, n_blocks)
    assert collect_sorted(joined_df) == sort_rows(
        pair for pair in pairs if pair[2] <= radius
    )


def test_handles_duplicate_rows_duplicate_ids_and_nulls(spark):
    leaked_text = generate_text(1, 20)
    other_text = generate_text(2, 20)
    clean_text = generate_text(3, 20)
    items = make_benchmark_df(
        spark,
        [
            (5, leaked_text),
            (5, leaked_text),
            (4, leaked_text.title()),
            (None, other_text),
            (6, None),
        ],
    )
    clean_rows = [(1, clean_text), (2, None), (None, clean_text), (None, clean_text)]
    docs = make_documents_df(
        spark, [*clean_rows, (1, leaked_text), (1, leaked_text), (None, other_text)]
    )
    matches = collect_sorted(find_contamination(docs, items))
    assert matches == sort_rows([(1, 4, 0, 20, 0, 1.0), (None, None, 0, 20, 0, 1.0)])
    clean_df = remove_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(clean_rows)


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), (DOCUMENT_ROWS[:14], [])]
)
def test_handles_empty_tables(spark, rows, items):
    assert remove_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).count() == len(rows)


@pytest.mark.parametrize("max_broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_finds_verbatim_leaks_in_sample_corpus(
    spark, sample_dir, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)

    def read_normalized(table, key):
        rows = read_corpus_rows(sample_dir, table, key, "text")
        return [(row_id, f" {' '.join(tokenize(text))} ") for row_id, text in rows]

    items = read_normalized("benchmark", "item_id")
    docs = read_normalized("documents", "doc_id")
    verbatim_matches = [(d, i) for d, text in docs for i, item in items if item in text]
    assert verbatim_matches
    assert collect_sorted(
        benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
    ) == sort_rows(verbatim_matches)
