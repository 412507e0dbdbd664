"""Repair conversation structure with minimum-cost edits and record an audit trail.

Spark sorts the turns and detects their faults. Each conversation is then encoded as a short symbol
sequence, and each task solves all of its sequences together on a shared `grammar`.

Long conversations are split into chunks (the `piece` column). Each chunk emits only its transfer
matrix, `piece_states` uses the matrices to find every chunk's entry and exit state, and the chunks
are then repaired in parallel. The edits do not depend on the chunk boundaries.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.functions.windows import over_clause
from tarn.llm import turn_edits
from tarn.llm.arrays import objects, lengths_to_offsets
from tarn.llm.expressions import with_group_totals
from tarn.llm.grammar import flatten_rope, compute_transfer_matrices
from tarn.llm.piece_states import SINGLE_CHUNK_CONTEXT, compute_chunk_context
from tarn.llm.tasks import add_columns, map_partitions
from tarn.llm.turn_edits import END_SYMBOL, OPENING, EditCosts, apply_audit
from tarn.operators.frames import aggregate, broadcast_if_small, derive
from tarn.session import checkpoint, checkpoint_with_counts

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
TURNS_PER_CHUNK = 2048
# Each task multiplies as many chunk matrices as there are turns per chunk, with this lower bound.
MIN_CHUNKS_PER_RUN = 8
# Turns are numbered by running sums within blocks of this many chunks, and then across blocks.
BLOCK_PIECES = 1 << 16

_LAST_CHAR_EXPR = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
_FAULT_EXPR = """CASE WHEN last_mark = '' THEN 'blank' WHEN seen THEN 'duplicate'
    WHEN last_mark NOT IN ('.', '!', '?') THEN 'truncated' END"""
_ROLE_INDEX_EXPR = (
    f"IF(role = '', 0, instr('{turn_edits.ROLE_INITIALS[1:]}', left(role, 1)))"
)
_SYMBOL_EXPR = f"""char({len(turn_edits.CONDITIONS)} * {_ROLE_INDEX_EXPR}
    + CASE WHEN fault IS NULL THEN {turn_edits.SOUND}
        WHEN fault = 'truncated' THEN {turn_edits.TRUNCATED} ELSE {turn_edits.UNUSABLE} END)"""
_TRANSCRIPT_EXPR = (
    "array_join(transform(repaired, turn -> turn.role || ':' || turn.text), '\\n')"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: short ones in `whole`, and the chunks of long ones in `pieces`."""

    whole: DataFrame
    pieces: DataFrame | None

    def turns(self) -> DataFrame:
        """Return repaired turns: `conv_id`, 0-based `turn`, `role`, `text`, `edit` (K, R or I)."""
        chunks = self.whole.selectExpr("conversation", "repaired", "0L AS earlier")
        if self.pieces is not None:
            with_offsets = self.pieces.join(
                _compute_turn_offsets(self.pieces), ["conversation", "piece"]
            )
            chunks = chunks.union(with_offsets.select(*chunks.columns))
        return chunks.selectExpr(
            "*", "posexplode(repaired) AS (place, row)"
        ).selectExpr("conversation.conv_id", "earlier + place AS turn", "row.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return the `COUNT_COLUMNS`, `audit` and `repaired_sha256` digest for each `conv_id`.

        `gaps` counts missing turn numbers between the first and last turn, and `illegal` counts
        invalid role transitions between adjacent turns, both before the repair. The digest covers
        the repaired `role:text` lines, joined by line feeds. A `conv_id` in `expected` that has no
        turns is reported as an empty conversation.
        """
        digest_expr = f"sha2({_TRANSCRIPT_EXPR}, 256) AS repaired_sha256"
        reports = self.whole.selectExpr(
            "conversation", *COUNT_COLUMNS, "audit", digest_expr
        )
        if self.pieces is not None:
            reports = reports.union(
                _merge_chunk_reports(self.pieces, reports.schema.toDDL())
            )
        if expected is not None:
            expected_keys = expected.selectExpr(
                "struct(conv_id) AS conversation"
            ).distinct()
            defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
            defaults |= dict.fromkeys(COUNT_COLUMNS, 0)
            reports = reports.join(expected_keys, "conversation", "full").fillna(
                defaults
            )
        return reports.select("conversation.conv_id", *reports.columns[1:])


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = TURNS_PER_CHUNK
) -> RepairResult:
    """Make each conversation in (`conv_id`, `turn`, `role`, `text`) well-formed at minimum cost.

    Roles are identified by their initials: s, u and a. A row gets the first fault that applies:
    `blank` if it is only whitespace, `duplicate` if its role and text appeared earlier in the
    conversation, `truncated` if it does not end in one of `.!?`. Blank and duplicate rows are
    always deleted. Inserted turns are empty. Cost ties go to the repair whose audit sorts first.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and rows with a null id form one conversation. A repeated row is a duplicate. Texts are
    never shortened, empty input returns no rows, and other columns are ignored. Conversations over
    `piece_turns` rows are processed in chunks of at most that size, without affecting the result.
    """
    if piece_turns < 1:
        raise ValueError("piece_turns must be positive")
    normalized = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_counts = aggregate(normalized, ["conversation"], n="count(*)")
    long_keys, n_long = checkpoint_with_counts(
        turn_counts.filter(f"n > {piece_turns}").drop("n"), "true"
    )
    if not n_long:
        return RepairResult(
            _repair_chunks(_build_single_chunks(normalized), costs), None
        )
    long_keys = broadcast_if_small(long_keys, n_long)
    single_chunks = _build_single_chunks(
        normalized.join(long_keys, "conversation", "left_anti")
    )
    chunks = _split_into_chunks(
        normalized.join(long_keys, "conversation", "left_semi"), costs, piece_turns
    )
    return RepairResult(
        _repair_chunks(single_chunks, costs), checkpoint(_repair_chunks(chunks, costs))
    )


def _build_single_chunks(turns: DataFrame) -> DataFrame:
    """Collect each short conversation into a single chunk."""
    dedup_window = over_clause(
        ["conversation", "xxhash64(role, text)", "role", "text"], "turn"
    )
    flagged = derive(
        turns.repartition("conversation"),
        seen=f"row_number() {dedup_window} > 1",
        piece="0L",
    )
    return derive(_collect_chunk_rows(flagged), **SINGLE_CHUNK_CONTEXT)


def _split_into_chunks(
    turns: DataFrame, costs: EditCosts, piece_turns: int
) -> DataFrame:
    """Split long conversations into chunks, each with its boundary states and preceding turn."""
    # The source partition id does not affect the result, but spreads identical rows across tasks.
    sort_cols = [*turns.columns, "origin"]
    partitioned = derive(turns, origin="spark_partition_id()").repartitionByRange(
        *sort_cols
    )
    indexed = derive(
        partitioned.sortWithinPartitions(*sort_cols),
        place="monotonically_increasing_id()",
    )
    keyed = derive(
        checkpoint(indexed),
        said="struct(conversation, role, sha2(text, 256) AS digest)",
    )
    flagged = derive(
        with_group_totals(keyed, "said", "place", first="min(place)"),
        seen="place > first",
        piece=f"place DIV {piece_turns}",
    )
    chunks = checkpoint(_collect_chunk_rows(flagged))

    summaries = chunks.selectExpr(
        "conversation",
        "piece",
        "symbols",
        "element_at(rows, -1).turn AS turn",
        "left(element_at(rows, -1).role, 1) AS role",
    )
    context = compute_chunk_context(
        summaries, costs, max(piece_turns, MIN_CHUNKS_PER_RUN)
    )
    return chunks.join(context, ["conversation", "piece"])


def _collect_chunk_rows(flagged: DataFrame) -> DataFrame:
    """Collect the sorted `rows` and their `symbols` for each `conversation` and `piece`."""
    with_faults = derive(derive(flagged, last_mark=_LAST_CHAR_EXPR), fault=_FAULT_EXPR)
    row_expr = f"struct(turn, role, text, seen, fault, {_SYMBOL_EXPR} AS symbol)"
    chunks = aggregate(
        with_faults,
        ["conversation", "piece"],
        rows=f"sort_array(collect_list({row_expr}))",
    )
    return derive(chunks, symbols="binary(array_join(rows.symbol, ''))")


def _repair_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each chunk's `COUNT_COLUMNS`, `audit` and `repaired` turns.

    A null `exit` marks the last chunk of a conversation.
    """
    prev_turn = "IF(i = 0, turn_before, get(rows, i - 1).turn)"
    gap_sizes = f"transform(rows, (row, i) -> greatest(row.turn - {prev_turn} - 1, 0))"
    role_pair = (
        "left(IF(i = 0, role_before, get(rows, i - 1).role), 1) || left(row.role, 1)"
    )
    invalid_transitions = (
        f"filter(rows, (row, i) -> {role_pair} NOT IN {turn_edits.VALID_ROLE_PAIRS})"
    )
    with_counts = chunks.selectExpr(
        "conversation",
        "piece",
        f"aggregate({gap_sizes}, 0L, (total, n) -> total + n) AS gaps",
        *(
            f"bigint(size(filter(rows.fault, f -> f = '{name}'))) AS {name}"
            for name in FAULT_TYPES
        ),
        f"bigint(size({invalid_transitions})) AS illegal",
        "struct(symbols, entry, exit, rows.role AS roles, rows.text AS texts) AS task",
    )
    schema = """cost bigint, audit string,
        repaired array<struct<role: string, text: string, edit: string>>"""
    return add_columns(with_counts, "task", partial(_solve_batch, costs), schema).drop(
        "task"
    )


def _solve_batch(costs: EditCosts, tasks: pa.StructArray) -> dict:
    """Compute the minimum-cost edits and the repaired turns for a batch of chunks."""
    symbols, entries, exits, roles, texts = tasks.flatten()
    entries, exits = entries.to_pylist(), exits.to_pylist()
    sequences = [
        s + bytes([END_SYMBOL] * (state is None))
        for s, state in zip(objects(symbols), exits)
    ]
    matrices = compute_transfer_matrices(sequences, costs.terminals())
    best_paths = [
        matrix[entry][state or OPENING]
        for matrix, entry, state in zip(matrices, entries, exits)
    ]
    audits = [flatten_rope(rope) for _, rope in best_paths]

    chunk_offsets = lengths_to_offsets(roles.value_lengths()).tolist()
    source_indices = []
    new_roles = []
    for offset, *chunk in zip(chunk_offsets, audits, sequences, entries):
        for index, role in apply_audit(*chunk):
            source_indices.append(None if index is None else offset + index)
            new_roles.append(role)
    source_indices = pa.array(source_indices, pa.int64())
    edits = [audit.replace("D", "") for audit in audits]
    repaired = pa.record_batch(
        {
            "role": pc.coalesce(
                pa.array(new_roles, pa.string()), roles.flatten().take(source_indices)
            ),
            "text": texts.flatten().take(source_indices).fill_null(""),
            "edit": pa.array(list("".join(edits)), pa.string()),
        }
    )
    output_offsets = lengths_to_offsets(pa.array(map(len, edits), pa.int64()))
    return {
        "cost": [cost for cost, _ in best_paths],
        "audit": audits,
        "repaired": pa.ListArray.from_arrays(
            output_offsets, repaired.to_struct_array()
        ),
    }


def _compute_turn_offsets(chunks: DataFrame) -> DataFrame:
    """Count the repaired turns that precede each chunk in its conversation, as `earlier`."""
    block_keys = ["conversation", "block"]
    sizes = chunks.selectExpr(
        "conversation",
        "piece",
        f"piece DIV {BLOCK_PIECES} AS block",
        "size(repaired) AS n",
    )
    block_offsets = aggregate(sizes, block_keys, n="sum(n)").selectExpr(
        *block_keys, f"sum(n) {over_clause(['conversation'], 'block')} - n AS base"
    )
    offset_expr = f"base + sum(n) {over_clause(block_keys, 'piece')} - n AS earlier"
    return sizes.join(block_offsets, block_keys).selectExpr(
        "conversation", "piece", offset_expr
    )


def _merge_chunk_reports(chunks: DataFrame, schema: str) -> DataFrame:
    """Merge chunk-level reports into one report per conversation.

    Partial SHA-256 digests cannot be combined, so all chunks of a conversation stream through one
    task, which buffers only their audits.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, group in groupby(rows, lambda row: row["conversation"]):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for chunk in group:
                totals = {name: total + chunk[name] for name, total in totals.items()}
                audits.append(chunk["audit"])
                if chunk["lines"]:
                    digest.update(separator + chunk["lines"])
                    separator = b"\n"
            summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            yield pa.Table.from_pylist(
                [{"conversation": conversation, **totals, **summary}]
            )

    lines_expr = f"binary({_TRANSCRIPT_EXPR}) AS lines"
    reports = chunks.selectExpr(
        "conversation", "piece", *COUNT_COLUMNS, "audit", lines_expr
    )
    ordered = reports.repartition("conversation").sortWithinPartitions(
        "conversation", "piece"
    )
    return map_partitions(ordered, merge_partition, schema)
