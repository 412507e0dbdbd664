"""Test substring deduplication against a sequential reference that tracks seen byte strings."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import substring_dedup
from tarn.llm.arrays import flatten_bytes
from tarn.llm.queries import repeated_bytes
from tarn.llm.substring_dedup import remove_repeated_bytes
from tarn.llm.suffixes import longest_previous_factors, minimizer_runs, suffix_array
from tarn.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    use_small_batches,
    read_corpus_rows,
    collect_sorted,
)
from tests.support import get_physical_plan


def reference_substring_dedup(rows, min_bytes):
    """Yield each document's ID, byte count, removed byte and span counts, and retained bytes."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (substring := data[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(substring)
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), int(removed_mask.sum()), n_spans, retained_bytes


def run_substring_dedup(spark, rows, *args):
    cleaned_df = remove_repeated_bytes(make_documents_df(spark, rows), *args)
    return collect_sorted(
        cleaned_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept")
    )


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=8, max_size=120), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, lcp = suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts[::-1], depth
    )
    positions = starts[::-1][order]
    for pos, factor in zip(positions, longest_previous_factors(positions, lcp)):
        common_prefixes = (
            os.path.commonprefix([text[i:], text[pos : pos + depth]])
            for i in range(pos)
        )
        assert factor == max(map(len, common_prefixes), default=0)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé", max_size=80), max_size=5), st.integers(1, 30))
def test_minimizer_runs_cover_each_window_once_with_consistent_anchors(texts, window):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    anchor_by_substring, covered_starts = {}, []
    for start, count, anchor in zip(*minimizer_runs(data, offsets, window)):
        substrings = [
            data[pos : pos + window].tobytes() for pos in range(start, start + count)
        ]
        assert len(set(substrings)) == count
        assert all(
            anchor_by_substring.setdefault(substring, anchor) == anchor
            for substring in substrings
        )
        covered_starts += range(start, start + count)
    assert covered_starts == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - window + 1)
    ]


@pytest.mark.parametrize("part_segments", [10_000, 3])
def test_injected_duplicates_and_edge_cases_match_reference(spark, part_segments):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 8000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(10 + i, 20)} {passage} {generate_text(40 + i, i)}"
            for i in range(25)
        ],
        *[passage] * 3,
        replace_words(passage, 30),
        long_text,
        f"{long_text[20_000:40_000]}|{long_text[:300]}",
        *["x" * n for n in (99, 100, 101, 5000)],
        "tick tock " * 11,
        "é" + "0123456789abc" * 8,
        "©" + "0123456789abc" * 8,
        generate_text(3, 30)[:70],
        generate_text(3, 30)[70:140],
        generate_text(3, 30)[:140],
    ]
    rows = list(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))
    with use_small_batches(spark):
        assert run_substring_dedup(spark, rows, 100, part_segments) == sort_rows(
            reference_substring_dedup(rows, 100)
        )


@pytest.mark.parametrize("min_bytes", [1, 11])
def test_dense_repeats_over_two_letter_alphabet_match_reference(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(i, "".join(rng.choices("aß", k=rng.randrange(60)))) for i in range(40)]
    assert run_substring_dedup(spark, rows, min_bytes, 20) == sort_rows(
        reference_substring_dedup(rows, min_bytes)
    )


def test_frequent_passage_does_not_cause_key_skew(spark, monkeypatch):
    def map_partitions_spy(df, func, schema):
        outputs_by_schema[schema] = original_map_partitions(df, func, schema)
        return outputs_by_schema[schema]

    outputs_by_schema = {}
    original_map_partitions = substring_dedup.map_partitions
    passage = generate_text(1, 40)[:150]
    monkeypatch.setattr(substring_dedup, "map_partitions", map_partitions_spy)
    rows = [
        (i, f"{generate_text(10 + i, 3)} {passage} {generate_text(50_000 + i, 3)}")
        for i in range(20_000)
    ]
    rows += [(20_000 + i, passage) for i in range(15_000)]
    assert run_substring_dedup(spark, rows) == sort_rows(
        reference_substring_dedup(rows, 100)
    )
    anchor_counts = (
        outputs_by_schema[substring_dedup.SEGMENT_SCHEMA].groupBy("anchor").count()
    )
    assert anchor_counts.selectExpr("max(count)").first()[0] <= 10_000


def test_long_single_character_run_collapses_to_one_byte(spark):
    n = 2_000_000
    assert run_substring_dedup(spark, [(1, "x" * n), (2, "y" + "x" * n)]) == [
        (1, n, n - 1, 1, b"x"),
        (2, n + 1, n, 1, b"y"),
    ]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text, other_text = "0123456789", "abcdefghij"
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (None, text),
        (3, other_text),
        (3, other_text),
    ]
    unchanged = (10, 0, 0, text.encode())
    removed = (10, 10, 1, b"")
    expected = [
        (1, *unchanged),
        (1, *unchanged),
        (2, *removed),
        (2, 10, 0, 0, other_text.encode()),
    ]
    assert run_substring_dedup(spark, rows, 5) == sort_rows(
        [*expected, (None, *unchanged), (3, *removed), (3, *removed)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, generate_text(0, 50))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert run_substring_dedup(spark, rows) == sort_rows(
        reference_substring_dedup(rows, 100)
    )


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_substring_dedup(
        read_corpus_rows(sample_dir, "documents", "doc_id", "text"), 100
    )
    digests = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in expected
    ]
    assert collect_sorted(repeated_bytes(spark, sample_dir)) == sort_rows(digests)


def test_texts_are_shuffled_once(spark, tiny_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = repeated_bytes(spark, tiny_dir)
        result_df.collect()
    assert re.search(r"ReusedExchange \[doc_id.*content", get_physical_plan(result_df))
