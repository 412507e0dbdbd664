"""Test line deduplication against a sequential reference that tracks seen line sequences."""

import random
import re
from collections import Counter

import pytest

from tarn.llm.line_dedup import compute_fingerprints, remove_repeated_lines
from tarn.llm.queries import texts_without_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_corpus_rows,
    collect_sorted,
)


def get_non_blank_lines(text):
    stripped = (line.strip(" \t\r") for line in (text or "").split("\n"))
    return [(line_no, line) for line_no, line in enumerate(stripped) if line]


def reference_line_dedup(rows, min_lines, min_bytes=20, min_count=10):
    seen_windows, seen_docs = set(), set()
    line_counts = Counter(
        (line,) for _, text in rows for _, line in get_non_blank_lines(text)
    )
    for doc_id, text in sorted(rows):
        lines, non_blank_lines = (text or "").split("\n"), get_non_blank_lines(text)
        doc_key, removed = tuple(line for _, line in non_blank_lines), set()
        for size in range(1, min_lines + 1):
            for start in range(len(non_blank_lines) - size + 1):
                line_numbers, window = zip(*non_blank_lines[start : start + size])
                is_long = (
                    size == min_lines or len("".join(window).encode()) >= min_bytes
                )
                is_duplicate_doc = window == doc_key and doc_key in seen_docs
                if window in seen_windows and (
                    is_long or is_duplicate_doc or line_counts[window] >= min_count
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen_windows.add(window)
        seen_docs.add(doc_key)
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, cleaned_text if removed else text, len(removed)


def run_line_dedup(spark, rows, *settings):
    cleaned_df = remove_repeated_lines(make_documents_df(spark, rows), *settings)
    return collect_sorted(cleaned_df, "doc_id", "text", "n_lines_removed")


def test_removes_repeated_sequences_only_at_or_above_min_lines(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\n\n  b\r\nc\n\nd\ne\n\ny"),
        (3, "a\nb\nz\nd\ne"),
        (4, "a\nb\nc\nd\ne"),
        (5, "p\nq\nr\n-\np\nq\nr"),
    ]
    expected = [
        (*rows[0], 0),
        (2, "x\n\n\ny", 5),
        (*rows[2], 0),
        (4, "", 5),
        (5, "p\nq\nr\n-", 3),
    ]
    assert run_line_dedup(spark, rows) == expected


@pytest.mark.parametrize("min_lines", [1, 2, 5])
def test_random_lines_and_edge_cases_match_reference(spark, min_lines):
    rng = random.Random(min_lines)
    choices = ["one", "two", " two", "three", "", "vier ü"]
    long_doc_lines = [generate_text(seed, 3) for seed in range(20_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(rng.choices(choices, k=rng.randrange(30))) for _ in range(150)],
        "\n".join(long_doc_lines),
        "\n".join(["top", *long_doc_lines[-50:], *["same"] * 50]),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert run_line_dedup(spark, rows, min_lines) == sort_rows(
        reference_line_dedup(rows, min_lines)
    )


@pytest.mark.parametrize("settings", [(2, 20, 10_000), (3, 20, 10), (5, 30, 10_000)])
def test_mixed_line_lengths_and_frequencies_match_reference(spark, settings):
    rng = random.Random(settings[0])
    common_lines = ["one", "two", " two", "three", "", "vier ü"]
    rare_lines = [f"{i}{'ü' * rng.randrange(12)}" for i in range(300)]
    texts = [
        *[
            "\n".join(rng.choices(common_lines, k=rng.randrange(30)))
            for _ in range(150)
        ],
        *[
            "\n".join(rare_lines[i : i + rng.randrange(8)])
            for i in rng.choices(range(300), k=500)
        ],
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert run_line_dedup(spark, rows, *settings) == sort_rows(
        reference_line_dedup(rows, *settings)
    )


def test_removes_repeated_passages_of_one_or_two_lines(spark):
    passage = generate_text(1, 60)
    two_lines = "first half of it\nand the rest"
    rows = [
        (1, f"a\n{passage}\nb\n{two_lines}"),
        (2, f"c\n{passage}\nd"),
        (3, f"e\n{two_lines}"),
    ]
    expected = [(*rows[0], 0), (2, "c\nd", 1), (3, "e", 2), (4, "", 1)]
    assert run_line_dedup(spark, [*rows, (4, passage)]) == expected


def test_empties_exact_duplicates_regardless_of_length(spark):
    originals = [(1, generate_text(1, 60)), (2, "hi"), (3, "a\nb")]
    duplicates = [(doc_id + 3, text) for doc_id, text in originals]
    expected = [*[(*row, 0) for row in originals], (4, "", 1), (5, "", 1), (6, "", 2)]
    assert run_line_dedup(spark, originals + duplicates) == expected


def test_deduplicates_frequent_footers_regardless_of_length(spark):
    rows = [
        (i, f"{generate_text(i, 30)}\n{generate_text(999, 9) if i % 2 else 'Top'}")
        for i in range(200)
    ]
    expected = [
        (i, text, 0) if i < 2 else (i, generate_text(i, 30), 1) for i, text in rows
    ]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def test_duplicate_rows_do_not_inflate_line_frequency(spark):
    rows = [(1, "a\nTop")] * 20 + [(2, "b\nTop")]
    assert run_line_dedup(spark, rows) == [(*row, 0) for row in rows]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text, other_text = "a\nb\nc", "d\ne\nf"
    rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, other_text),
        (1, other_text),
        (2, other_text),
    ]
    expected = [*[(None, text, 0), (1, other_text, 0)] * 2, (1, "", 3), (2, "", 3)]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def test_empty_input_preserves_columns(spark):
    docs = make_documents_df(spark, [])
    cleaned_df = remove_repeated_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "n_lines_removed"]
    assert cleaned_df.count() == 0


def test_winnowing_has_expected_fingerprint_density(spark):
    docs = make_documents_df(spark, [(1, "\n".join(map(str, range(5000))))])
    assert compute_fingerprints(docs, 9).count() == pytest.approx(1000, rel=0.1)


def test_winnowing_applies_to_windows_bounded_by_min_bytes(spark):
    docs = make_documents_df(spark, [(1, "\n".join(map(str, range(1000, 7000))))])
    assert compute_fingerprints(docs, 9, min_bytes=20).count() == pytest.approx(
        2000, rel=0.1
    )


def test_query_plans_contain_no_python_udfs(spark, tiny_dir, plans):
    texts_without_repeated_lines(spark, tiny_dir).toArrow()
    assert len(plans) > 1 and not re.search("Python|Pandas|InArrow", "".join(plans))


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_line_dedup(
        read_corpus_rows(sample_dir, "documents", "doc_id", "text"), 3
    )
    cleaned_df = texts_without_repeated_lines(spark, sample_dir)
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_lines_removed") == sort_rows(
        expected
    )
