"""Tests for collocation extraction, checked against a brute-force count of every phrase."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tarn.llm import stripes
from tarn.llm.collocations import top_collocations, exact_score, find_collocations
from tarn.llm.queries import frequent_phrases
from tarn.llm.stripes import TOTAL_KEY, CountingConfig, count_stripes
from tarn.operators.frames import derive, create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    use_small_batches,
    run_reference_query,
    collect_sorted,
)
from tests.support import assert_same_rows


def table(spark, rows):
    docs = create_small_df(spark, rows, "lang string, text string").repartition(3)
    return derive(
        docs,
        **dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "phrase", "prefix", "count"], "'extra'"
        ),
    )


def reference_collocations(rows, min_count, max_words=5, subsumption_percent=100):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for i in range(len(words)):
                for end in range(i, min(i + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, tuple(words[i:end])] += 1
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for j in range(len(words) + 1)
        for i in range(j)
        if j - i < len(words)
        and 100 * count >= subsumption_percent * counts[lang, words[i:j]]
    }
    for lang, words in candidates.keys() - subsumed:
        count, total_words = counts[lang, words], counts[lang, ()]
        split_points = range(1, len(words))
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
        ]
        weakest_split = min(
            (1000 * count * total_words // (left * right), k, left, right)
            for k, left, right in splits
        )
        yield lang, " ".join(words), count, total_words, *weakest_split


def make_mixed_rows():
    rng = random.Random(0)
    phrases = [
        "a",
        "B",
        "É",
        "é",
        "of the",
        "New York City",
        "one two three four five six",
    ]
    phrases.append(generate_text(1, 1))
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\r\n",
        "\x0b",
        "?!",
        " ",
        ";",
        ":",
    ]
    texts = [
        "".join(
            rng.choice(phrases) + rng.choice(separators)
            for _ in range(rng.randrange(80))
        )
        for _ in range(90)
    ]
    rows = [(rng.choice(["en", "de", "und", "", None]), text) for text in texts]
    edge_case_rows = [("xx", text) for text in EDGE_CASE_TEXTS] * 4
    return [
        *rows,
        *edge_case_rows,
        ("en", "la " * 20_000 + generate_text(2, 5000) + " the very end," * 4),
    ]


@pytest.mark.parametrize(
    "max_words, percent, counting",
    [
        (5, 100, CountingConfig()),
        (5, 100, CountingConfig(sketch_cells=3, slice_size=5000)),
        (3, 60, CountingConfig()),
    ],
    ids=["plain", "saturated sketch and sliced stripes", "looser subsumption"],
)
def test_collocations_and_weakest_splits_match_reference(
    spark, max_words, percent, counting
):
    rows = make_mixed_rows()
    with use_small_batches(spark):
        actual = collect_sorted(
            find_collocations(table(spark, rows), 4, max_words, percent / 100, counting)
        )
    assert len(actual) > 100
    assert actual == sort_rows(reference_collocations(rows, 4, max_words, percent))


def test_breaks_ties_by_count_then_byte_order(spark):
    rows = [("en", "￿ x. 😀 y. z w. b c. b c. d e. d e. b. b. e. e")]
    top_df = top_collocations(find_collocations(table(spark, rows), min_count=1), top=4)
    assert collect_sorted(top_df, "rank_no", "phrase") == [
        (1, "z w"),
        (2, "￿ x"),
        (3, "😀 y"),
        (4, "b c"),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**14
    cases = [
        (big - 1, big + 1, big, big),
        (big, 9 * big + 7, 3 * big + 1, big + 3),
        (1, 1, 1, 1),
    ]
    counts = create_small_df(spark, cases, "a bigint, n bigint, l bigint, r bigint")
    expected = [
        (a, n, left, right, 1000 * a * n // (left * right))
        for a, n, left, right in cases
    ]
    assert collect_sorted(derive(counts, score=exact_score(*"anlr"))) == sort_rows(
        expected
    )


def test_skewed_prefix_stripe_is_split_into_bounded_slices(spark):
    rows = [("en", ". ".join(f"the w{i}" for i in range(2000)))] * 2
    texts = table(spark, rows).select("lang", "text")
    stripes_df = count_stripes(texts, 2, 2, CountingConfig(slice_size=100))
    slices = [row.followers for row in stripes_df.filter("prefix = 'the'").collect()]
    assert max(map(len, slices)) < 100
    entries = sorted(entry for followers in slices for entry in followers.items())
    assert entries == sorted([(TOTAL_KEY, 4000), *((f"w{i}", 2) for i in range(2000))])


def test_batch_stripes_prune_rare_phrases(spark):
    frequent_rows = [("en", "a", 5), ("en", "b", 5)]
    phrases = create_small_df(
        spark, frequent_rows, "lang string, phrase string, count bigint"
    )
    batch = pa.record_batch({"lang": ["en", "de"], "text": ["a b rare a b. a", "a b"]})
    sketch = stripes.PrefixSketch.of(phrases, 1, CountingConfig())
    stripe_rows = stripes._build_batch_stripes(
        stripes._Pieces.split(batch), sketch, 1, 256
    ).to_pylist()
    counters = {
        row["prefix"]: dict(zip(row["words"], row["counts"])) for row in stripe_rows
    }
    assert (
        counters == {"a": {TOTAL_KEY: 3, "b": 2}, "b": {TOTAL_KEY: 2}}
        and len(stripe_rows) == 2
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "one. two")]])
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert find_collocations(table(spark, rows), min_count=1).collect() == []


def test_frequent_phrases_match_reference_sql(spark, sample_dir):
    expected = run_reference_query("frequent_phrases", sample_dir)
    assert len(expected) > 10
    assert_same_rows(frequent_phrases(spark, sample_dir), expected)
