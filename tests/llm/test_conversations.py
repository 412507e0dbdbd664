"""Tests for conversation repair, checked against an exhaustive edit search. All turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import piece_states
from tarn.llm.conversations import repair_conversations
from tarn.llm.grammar import re_pair, flatten_rope, compute_transfer_matrices
from tarn.llm.queries import repaired_conversations
from tarn.llm.turn_edits import END_SYMBOL, OPENING, EditCosts
from tarn.operators.frames import derive, create_small_df
from tests.llm.plain_repair import (
    group_by_conversation,
    find_min_cost_repair,
    build_report,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    read_corpus_rows,
    collect_sorted,
)

ROLES = ["user", "assistant"] * 5 + ["system", "tool", "user2", "User", "", None]


def table(spark, rows):
    turns = create_small_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "conversation",
        "piece",
        "fault",
        "seen",
        "cost",
        "rows",
    ]
    return derive(turns.repartition(3), **dict.fromkeys(extra_columns, "'extra'"))


def make_malformed_rows():
    rng = random.Random(0)
    sentences = (f"{generate_text(i, 3)}{'.!'[i % 2]}" for i in range(40))
    texts = [*EDGE_CASE_TEXTS, "Cut off", "Really?\x0b ", *sentences]
    rows = [
        (
            conv_id or None,
            rng.choice([None, *range(-2, 25)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for conv_id in range(150)
        for _ in range(rng.randint(1, 14))
    ]
    return [
        *rows,
        *rows[::9],
        (900, 0, "user", f"{generate_text(1, 30_000)}."),
        (900, 1, "user", "Yes."),
    ]


def reference_turns(conversations):
    return sort_rows(
        (conv_id, turn_index, *turn)
        for conv_id, rows in conversations.items()
        for turn_index, turn in enumerate(find_min_cost_repair(rows)[2])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=6))
def test_re_pair_rules_expand_to_original_sequences(sequences):
    rules, roots = re_pair(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [expansions[root] for root in roots] == sequences
    assert len(set(rules)) == len(rules)


def test_re_pair_merges_most_frequent_pair_first_and_reuses_rules():
    rules, _ = re_pair([[2, 0, 1], [0, 1] * 4096, [0, 1] * 1024], 3)
    assert rules[0] == (0, 1) and len(rules) == 14


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.lists(st.integers(0, END_SYMBOL - 1), max_size=10), max_size=5))
def test_transfer_matrices_minimize_cost_and_break_ties_by_audit(sequences):
    matrices = compute_transfer_matrices(
        [bytes([*symbols, END_SYMBOL]) for symbols in sequences],
        EditCosts().terminals(),
    )
    for symbols, matrix in zip(sequences, matrices, strict=True):
        rows = [
            (i, "?sua"[s // 3], [f"{i}.", f"{i}", ""][s % 3])
            for i, s in enumerate(symbols)
        ]
        cost, rope = matrix[OPENING][OPENING]
        assert (cost, flatten_rope(rope)) == find_min_cost_repair(rows)[:2]


@pytest.mark.parametrize("piece_turns", [2048, 4, 1])
def test_reports_and_turns_match_reference_for_any_piece_size(spark, piece_turns):
    rows = make_malformed_rows()
    conversations = group_by_conversation(rows)
    repairs = repair_conversations(table(spark, rows), piece_turns=piece_turns)
    expected = [
        (conv_id, *build_report(turns)) for conv_id, turns in conversations.items()
    ]
    assert collect_sorted(repairs.report()) == sort_rows(expected)
    assert collect_sorted(repairs.turns().drop("edit")) == reference_turns(
        conversations
    )


@pytest.mark.parametrize("piece_turns", [2048, 1])
def test_inserts_missing_turns_when_insert_cost_is_low(spark, piece_turns):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Why?"),
    ]
    repairs = repair_conversations(
        table(spark, rows), EditCosts(9, 9, insert=1), piece_turns
    )
    assert collect_sorted(repairs.report(), "gaps", "illegal", "cost", "audit") == [
        (1, 1, 2, "KIKKI")
    ]
    assert collect_sorted(repairs.turns().filter("edit = 'I'")) == [
        (1, 1, "user", "", "I"),
        (1, 4, "assistant", "", "I"),
    ]


def test_large_conversation_is_repaired_in_bounded_pieces(spark):
    turns = spark.range(60_000).selectExpr(
        "id DIV 60000 AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0 OR id = 40001, 'user', 'assistant') AS role",
        "id % 59000 || '.' AS text",
    )
    repairs = repair_conversations(turns, piece_turns=500)
    assert repairs.pieces.selectExpr("max(length(audit))").first()[0] <= 500
    expected_audit = "K" * 40_001 + "R" + "K" * 18_998 + "D" * 1000
    report = collect_sorted(repairs.report(), "duplicate", "illegal", "cost", "audit")
    assert report == [(1000, 2, 2001, expected_audit)]


def test_pieces_are_merged_hierarchically_in_bounded_groups(spark, monkeypatch):
    def map_groups_spy(df, key, *args):
        max_group_sizes.append(
            df.groupBy(key).count().selectExpr("max(count)").first()[0]
        )
        return map_groups(df, key, *args)

    max_group_sizes = []
    map_groups = piece_states.map_groups
    rng = random.Random(1)
    monkeypatch.setattr(piece_states, "map_groups", map_groups_spy)
    rows = [
        (
            conv_id,
            2 * turn,
            rng.choice(ROLES),
            rng.choice([f"{turn}.", f"{turn}.", f"{turn}", ""]),
        )
        for conv_id, n_turns in {None: 900, 1: 70, 2: 9}.items()
        for turn in range(n_turns)
    ]
    unsplit_repairs, split_repairs = (
        repair_conversations(table(spark, rows), piece_turns=n) for n in (2048, 4)
    )
    assert collect_sorted(split_repairs.report()) == collect_sorted(
        unsplit_repairs.report()
    )
    assert collect_sorted(split_repairs.turns()) == collect_sorted(
        unsplit_repairs.turns()
    )
    assert len(max_group_sizes) >= 5 and max(max_group_sizes) == 8


def test_handles_empty_tables_and_conversations(spark):
    repairs = repair_conversations(table(spark, []))
    assert repairs.report().collect() == repairs.turns().collect() == []
    expected = table(spark, [(5, 0, "user", "Gone.")] * 2)
    assert collect_sorted(repairs.report(expected)) == [(5, *build_report([]))]


def test_sample_corpus_repairs_match_reference(spark, sample_dir):
    rows = read_corpus_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    repaired_df = repaired_conversations(spark, sample_dir)
    assert collect_sorted(repaired_df.drop("edit")) == reference_turns(
        group_by_conversation(rows)
    )


def test_turns_are_numbered_across_blocks_of_pieces(spark, monkeypatch):
    monkeypatch.setattr("tarn.llm.conversations.BLOCK_PIECES", 3)
    # Synthetic turns with random roles and some duplicate texts.
    turns = spark.range(300).selectExpr(
        "id % 2 AS conv_id",
        "id AS turn",
        "IF(hash(id) > 0, 'user', 'assistant') AS role",
        "pmod(hash(id, 1), 200) || '.' AS text",
    )
    piecewise_turns = repair_conversations(turns, piece_turns=20).turns()
    assert sorted(piecewise_turns.collect()) == sorted(
        repair_conversations(turns).turns().collect()
    )
