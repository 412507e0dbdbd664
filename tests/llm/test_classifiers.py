"""Tests for the quality and toxicity classifiers. The junk text and insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.examples import sample_labelled_documents
from tarn.llm.fuzzy import TermTrie
from tarn.llm.quality import filter_by_quality, score_quality, train_quality_model
from tarn.llm.queries import quality_scores, toxicity_scores
from tarn.llm.tables import read_corpus_table
from tarn.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tarn.operators.frames import create_small_df
from tarn.sources.tables import get_table_path
from tests.llm import plain_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    read_corpus_rows,
    collect_sorted,
)

QUERIES = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)]
CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]


def make_labels_df(spark, rows):
    return create_small_df(
        spark, [(i, x, x) for i, x in rows], "doc_id bigint, quality int, toxic int"
    )


def generate_junk_text(seed):
    words = generate_text(seed, 40).split()
    return " ".join(
        [f"{word}#$" for word in words] if seed % 2 else sorted(words[:4] * 10)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (i, generate_text(i, 40) if i % 3 else generate_junk_text(i))
        for i in range(240)
    ]
    labels = make_labels_df(spark, [(i, int(i % 3 > 0)) for i, _ in rows])
    return train_quality_model(make_documents_df(spark, rows), labels, steps=2000)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "a"), (None, "d")]
    )
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 0), (9, 1), (None, 1)]
    )
    assert collect_sorted(sample_labelled_documents(docs, labels, "quality", 10)) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_quality_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, quality_model):
    prose_rows = [
        (i, generate_text(i, n)) for i, n in zip(range(1000, 1030), [5, 40, 3000] * 10)
    ]
    docs = make_documents_df(
        spark, [*prose_rows, *((i, generate_junk_text(i)) for i in range(2000, 2030))]
    )
    filtered_df = filter_by_quality(docs, quality_model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "score") == sort_rows(
        (*row, "extra") for row in prose_rows
    )


def test_quality_score_is_softmax_of_mean_embedding_over_full_text(quality_model):
    model = quality_model
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            generate_junk_text(2),
            f"{generate_text(1, 2000)} {generate_junk_text(1) * 500}",
        ]
    )
    expected = []
    for buckets, weights in zip(
        *(column.to_pylist() for column in model.subwords.shares(texts))
    ):
        exp_logits = np.exp(
            np.array(weights) @ model.embeddings[buckets] @ model.output + model.bias
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert model.probabilities(texts) == pytest.approx(expected, abs=1e-5)
    assert expected[-1] < 0.5
    reference_scores = [
        plain_scores.reference_quality_score(model, text) for text in texts.to_pylist()
    ]
    assert model.probabilities(texts) == pytest.approx(reference_scores, abs=1e-5)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéx", max_size=9), max_size=20),
    st.lists(st.text("abé", min_size=2, max_size=4), max_size=2, unique=True),
)
def test_term_trie_finds_nearest_term(terms, words, stems):
    matches = zip(*TermTrie(terms, stems).nearest(pa.array(words, pa.string())))
    for word, (term_index, edits) in zip(words, matches, strict=True):
        distances = [
            (plain_scores.edit_distance(word, term), i) for i, term in enumerate(terms)
        ]
        candidates = [
            pair
            for pair, max_edits in zip(distances, terms.values())
            if pair[0] <= max_edits
        ]
        candidates += [
            (0, i) for i, stem in enumerate(stems, len(terms)) if word.startswith(stem)
        ]
        assert (edits, term_index) == min(candidates, default=(0, -1))


@pytest.mark.parametrize("n_letters", [60, 62, 200])
def test_term_trie_matches_long_terms(n_letters):
    term = generate_text(0, 60).replace(" ", "")[:n_letters]
    words = [
        f"x{term}x",
        term[2:],
        f"{term}xyz",
        f"{term[:-2]}{term[-1]}{term[-2]}",
        "short",
    ]
    term_indices, edits = TermTrie({term: 2, "shirt": 1}).nearest(pa.array(words))
    assert (term_indices.tolist(), edits.tolist()) == (
        [0, 0, -1, 0, 1],
        [2, 2, 0, 1, 1],
    )


def test_toxicity_model_matches_whole_words_and_agrees_with_reference(
    spark, sample_dir
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels)
    expected_labels = {
        "a worthy cause": False,
        "This book is worthwhile.": False,
        "you stpuid mroon": True,
        'In the long thread that the moderators went through last week, one reply had only "moron" '
        f"in it, and it was taken down. {generate_text(1, 80)}": False,
        f"In the long thread last week you were a moron, and you know it. {generate_text(1, 80)}": True,
    }
    corpus_texts = [
        text
        for (text,) in read_corpus_rows(sample_dir, "documents", "text")
        if len(text) < 600
    ]
    texts = [
        *expected_labels,
        *EDGE_CASE_TEXTS,
        'he said: "Idiot!Go,loser" (to you)',
        *corpus_texts,
    ]
    scores = model.probabilities(pa.array(texts))
    assert scores == pytest.approx(
        [plain_scores.reference_toxicity_score(model, text) for text in texts]
    )
    assert dict(zip(expected_labels, scores >= 0.5)) == expected_labels


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You are an idiot.", True),
        ("what a stupld, w0rthles 1diot", True),
        ("Go away,moron!You LOOSER are pathetik", True),
        ('He wrote "thanks" and you stupid idiot wrote "no"', True),
        ('The post read "you stupid idiot", so it was taken down.', False),
        ("She objected to being called an idiot.", False),
        ("The word “moron” was once a medical term.", False),
        ("Come closer, and you will hear the idiom and the pitch.", False),
    ],
)
def test_distinguishes_misspelled_abuse_from_quotation(text, toxic):
    batch = ['an open " quote "from you', text, 'you close" it']
    assert (ToxicityModel().probabilities(pa.array(batch))[1] >= 0.5) == toxic


def test_learns_toxic_terms_and_excludes_harmless_near_matches(spark):
    def make_text(i):
        return replace_words(
            generate_text(i, 30), 3, 20, word="grumble" if i % 4 else "grubble"
        )

    docs = make_documents_df(spark, [(i, make_text(i)) for i in range(120)])
    model = train_toxicity_model(
        docs, make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(120)])
    )
    assert "grubble" in model.lexicon.learned
    assert "grumble" in model.lexicon.harmless
    unseen_texts = [
        make_text(400),
        make_text(401),
        f"{generate_text(0, 20_000)} {'grubble ' * 6}",
    ]
    assert (model.probabilities(pa.array(unseen_texts)) >= 0.5).tolist() == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("train, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "marks", [[], [(1, 1), (2, 1)], [(i, i % 2) for i in range(12)]]
)
def test_handles_edge_case_rows_and_few_labels(spark, train, score, marks):
    rows = [(i or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs = make_documents_df(spark, rows)
    model = train(docs, make_labels_df(spark, marks))
    scored = collect_sorted(score(docs, model), "doc_id", "text", "score", "predicted")
    assert [row[:2] for row in scored] == sort_rows(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    assert len({score for _, text, score, _ in scored if not text}) == 1


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_handles_empty_table(spark, train, score):
    docs = make_documents_df(spark, [])
    assert score(docs, train(docs, make_labels_df(spark, [(1, 1)]))).collect() == []


@pytest.mark.parametrize("query, label, folds, held_fold", QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, held_fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == held_fold

    labels = dict(read_corpus_rows(sample_dir, "labels", "doc_id", label))
    scored = collect_sorted(query(spark, sample_dir))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scored)
    for target_class, min_recall in [(0, 0.9), (1, 0.75)]:
        predictions = [
            predicted
            for i, held_out, _, predicted in scored
            if held_out and labels.get(i) == target_class
        ]
        assert predictions.count(target_class) >= min_recall * len(predictions) > 0

    flipped_labels = {
        "doc_id": list(labels),
        label: [value ^ is_held_out(i) for i, value in labels.items()],
    }
    schema = pa.schema({"doc_id": pa.int64(), label: pa.int32()})
    pq.write_table(pa.table(flipped_labels, schema), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(get_table_path(sample_dir, "documents"))
    assert collect_sorted(query(spark, str(tmp_path))) == scored
