"""Entry and exit states of each chunk in the minimum-cost repair of a long conversation.

Transfer matrix multiplication is associative, so a run of consecutive chunks can be treated as one
chunk. Runs are tree-reduced level by level until few remain. The best path through those determines
their entry and exit states, which are then propagated back down the levels. No task holds more than
one run at a time.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm.arrays import objects
from tarn.llm.grammar import (
    TransferMatrix,
    product,
    flatten_rope,
    compute_transfer_matrices,
)
from tarn.llm.tasks import add_columns, map_groups
from tarn.llm.turn_edits import END_SYMBOL, OPENING, STATES, EditCosts
from tarn.operators.frames import aggregate, derive
from tarn.session import checkpoint

# Context for a chunk that spans its whole conversation. Only a final chunk has a null exit state.
SINGLE_CHUNK_CONTEXT = {
    "entry": str(OPENING),
    "exit": "int(NULL)",
    "turn_before": "bigint(NULL)",
    "role_before": "string(NULL)",
}
_CONTEXT_SCHEMA = "entry int, exit int, turn_before bigint, role_before string"
_TRANSITIONS_SCHEMA = "ways array<array<bigint>>"


def compute_chunk_context(
    chunks: DataFrame, costs: EditCosts, chunks_per_run: int
) -> DataFrame:
    """Return each chunk's entry and exit states, and the turn and role that precede it.

    `chunks` is keyed by `conversation` and `piece`, and holds each chunk's `symbols` and the `turn`
    and `role` of its last row. `piece` increases within a conversation and may have gaps.
    `chunks_per_run` is the maximum run size and must be at least two.
    """

    def compute_transitions(symbols: pa.Array) -> dict:
        return {
            "ways": list(
                map(
                    _matrix_to_transitions,
                    compute_transfer_matrices(objects(symbols), costs.terminals()),
                )
            )
        }

    return _resolve_level_context(
        add_columns(chunks, "symbols", compute_transitions, _TRANSITIONS_SCHEMA).drop(
            "symbols"
        ),
        costs,
        chunks_per_run,
    )


def _resolve_level_context(
    matrices: DataFrame, costs: EditCosts, chunks_per_run: int
) -> DataFrame:
    """Recursively resolve the context of one level's chunks from that of their parent runs."""
    matrices = checkpoint(matrices)
    key_schema = f"{matrices.select('conversation').schema.toDDL()}, piece bigint"
    if (
        aggregate(matrices, ["conversation"], n="count(*)")
        .filter(f"n > {chunks_per_run}")
        .isEmpty()
    ):
        runs = derive(matrices, run="conversation", **SINGLE_CHUNK_CONTEXT)
    else:
        runs = derive(
            matrices, run=f"struct(conversation, piece DIV {chunks_per_run} AS piece)"
        )
        run_matrices = map_groups(
            runs,
            "run",
            _reduce_run,
            f"{key_schema}, turn bigint, role string, {_TRANSITIONS_SCHEMA}",
        )
        run_context = _resolve_level_context(run_matrices, costs, chunks_per_run)
        runs = runs.join(
            run_context.selectExpr(
                "struct(conversation, piece) AS run", *SINGLE_CHUNK_CONTEXT
            ),
            "run",
        )
    return map_groups(
        runs,
        "run",
        partial(_trace_best_path, costs),
        f"{key_schema}, {_CONTEXT_SCHEMA}",
    )


def _matrix_to_transitions(matrix: TransferMatrix) -> list[tuple[int, int, int]]:
    """Flatten a matrix to (entry, exit, cost), dropping audit trails but preserving their order."""
    return [
        (entry, state, cost)
        for entry in STATES
        for state, (cost, _) in matrix[entry].items()
    ]


def _multiply_matrices(run: pa.Table) -> TransferMatrix:
    """Multiply a sorted run's matrices, using each chunk's exit state as its audit trail."""

    def to_matrix(transitions: pa.ListScalar) -> TransferMatrix:
        rows = [{} for _ in STATES]
        for entry, state, cost in transitions.as_py():
            rows[entry][state] = cost, str(state)
        return rows

    return reduce(product, map(to_matrix, run["ways"]))


def _reduce_run(run: pa.Table) -> pa.Table:
    """Reduce a run to a single chunk of the parent level."""
    run = run.sort_by("piece")
    (last_chunk,) = run[-1:].to_pylist()
    return pa.Table.from_pylist(
        [
            last_chunk
            | last_chunk["run"]
            | {"ways": _matrix_to_transitions(_multiply_matrices(run))}
        ]
    )


def _trace_best_path(costs: EditCosts, run: pa.Table) -> dict:
    """Return each chunk's context on the minimum-cost path from the run's entry to its exit."""
    run = run.sort_by("piece")
    (run_context,), run_matrix = run[:1].to_pylist(), _multiply_matrices(run)
    if run_context["exit"] is None:
        run_matrix = product(run_matrix, costs.terminals()[END_SYMBOL])
    _, exit_states = run_matrix[run_context["entry"]][run_context["exit"] or OPENING]
    boundary_states = [
        int(state) for state in flatten_rope(exit_states).rstrip("I")[:-1]
    ]
    return {
        "conversation": run["conversation"],
        "piece": run["piece"],
        "entry": [run_context["entry"], *boundary_states],
        "exit": [*boundary_states, run_context["exit"]],
        "turn_before": [run_context["turn_before"], *run["turn"].to_pylist()[:-1]],
        "role_before": [run_context["role_before"], *run["role"].to_pylist()[:-1]],
    }
