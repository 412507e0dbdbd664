"""Exact quantiles for groups of any size, without sorting or collecting their values.

A quantile sketch selects pivots, and one aggregation counts the values in the slots on and between
them. The counts are exact, so they identify the slot containing each target rank. A slot whose
values are all equal resolves that rank, whatever its size. Any other target slot becomes a bracket,
a few hundred times smaller than the previous one, which the next pass subdivides in the same way.
The sketch affects only performance, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal, long_array
from tarn.functions.windows import over_clause
from tarn.operators.frames import aggregate, broadcast_if_small, derive, union_all
from tarn.session import checkpoint, checkpoint_with_counts

N_PIVOTS = 511
# Sketching is much more expensive than counting, so the first sketch reads `SKETCHED_ROWS` rows
# per task and then samples one row in `THINNING`.
SKETCHED_ROWS, THINNING = 1 << 15, 32

# A bracket is identified by its key, the key's value count, and the number of values below it.
_BRACKET_KEYS = ["_key", "_size", "_below"]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    n_pivots: int = N_PIVOTS,
) -> DataFrame:
    """Return `n_values` and the `quantiles` array at `probabilities` for each key with a `value`.

    Quantile p is at position p * (n - 1) of the sorted values, linearly interpolated. NULL and NaN
    are ignored. `df` is scanned three times and should be materialized. Its rows are not shuffled
    unless there are too many keys to broadcast their pivots.
    """
    if (
        not keys
        or not probabilities
        or min(probabilities) < 0
        or max(probabilities) > 1
    ):
        raise ValueError("exact quantiles need keys, and shares between 0 and 1")
    positions = f"transform({literal(map(float, probabilities))}, share -> share * (n_values - 1))"
    initial_bracket = {
        "_key": f"struct({', '.join(keys)})",
        "_size": "0L",
        "_below": "0L",
    }
    rows = derive(df.dropna(subset="value"), value="double(value)", **initial_bracket)
    rows = rows.select(*_BRACKET_KEYS, "value")
    resolved = []
    while True:
        rows = _assign_slots(
            rows, rows if resolved else _sample_pivot_candidates(rows), n_pivots
        )
        slots, n_unresolved = checkpoint_with_counts(
            _find_target_slots(rows, positions), "_low < _high"
        )
        resolved.append(slots.filter("_low = _high"))
        if not n_unresolved:
            break
        brackets = broadcast_if_small(slots.filter("_low < _high"), n_unresolved)
        candidates = rows.join(brackets, [*_BRACKET_KEYS, "_slot"])
        rows = candidates.selectExpr(
            "_key", "n_values AS _size", "_first AS _below", "value"
        )
        rows = checkpoint(rows)

    def value_at_rank(rank: str) -> str:
        return f"filter(_found, slot -> {rank} - slot._first BETWEEN 0 AND slot._n - 1)[0]._low"

    low = value_at_rank("floor(place)")
    high = value_at_rank("ceil(place)")
    interpolated = f"transform({positions}, place -> {low} + (place - floor(place)) * ({high} - {low}))"
    slots_by_key = aggregate(
        union_all(resolved),
        ["_key", "n_values"],
        _found="collect_list(struct(_first, _n, _low))",
    )
    return slots_by_key.selectExpr("_key.*", "n_values", f"{interpolated} AS quantiles")


def _sample_pivot_candidates(rows: DataFrame) -> DataFrame:
    """Sample rows for the first sketch. A key with no sampled rows gets pivots in the next pass."""
    index_in_partition = f"monotonically_increasing_id() % {1 << 33}"
    return rows.filter(
        f"{index_in_partition} < {SKETCHED_ROWS} OR rand(0) * {THINNING} < 1"
    )


def _assign_slots(rows: DataFrame, sample: DataFrame, n_pivots: int) -> DataFrame:
    """Add each value's `_slot` within its bracket: odd if it equals a pivot, even otherwise.

    Pivots are actual values from `sample`, so each resolves some rows. They are checkpointed
    because the sketch is non-deterministic. Each binary search step is a projection that Spark
    compiles together with the join, so the pivots are never copied into a row.
    """
    probabilities = long_array(
        ((i + 0.5) / n_pivots for i in range(n_pivots)), "double"
    )
    pivots_expr = (
        f"array_distinct(percentile_approx(value, {probabilities}, {4 * n_pivots}))"
    )
    pivots, n_brackets = checkpoint_with_counts(
        aggregate(sample, _BRACKET_KEYS, _pivots=pivots_expr), "true"
    )
    pivots = broadcast_if_small(pivots, n_brackets * n_pivots)
    with_position = derive(rows.join(pivots, _BRACKET_KEYS, "left"), _place="0")
    for step in (1 << bit for bit in reversed(range(n_pivots.bit_length()))):
        exceeds_pivot = f"get(_pivots, _place + {step - 1}) < value"
        with_position = derive(
            with_position, _place=f"_place + if({exceeds_pivot}, {step}, 0)"
        )
    slot_expr = "2 * _place + int(get(_pivots, _place) <=> value) AS _slot"
    return with_position.selectExpr(*rows.columns, slot_expr)


def _find_target_slots(rows: DataFrame, positions: str) -> DataFrame:
    """Return slots with a rank adjacent to any of `positions`, with `_first` rank and size `_n`."""
    statistics = {"_n": "count(*)", "_low": "min(value)", "_high": "max(value)"}
    slots = aggregate(rows, [*_BRACKET_KEYS, "_slot"], **statistics)
    ranked = derive(
        slots,
        _first=f"_below + sum(_n) {over_clause(_BRACKET_KEYS, '_slot')} - _n",
        n_values=f"greatest(_size, sum(_n) {over_clause(_BRACKET_KEYS)})",
    )
    return ranked.filter(
        f"exists({positions}, place -> place > _first - 1 AND place < _first + _n)"
    )
