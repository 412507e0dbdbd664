"""Spark SQL helpers shared by several corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tarn.operators.frames import aggregate, derive, can_broadcast
from tarn.session import checkpoint_with_counts

N_SALTS = 64
BLOOM_FILTER_WORDS = 500_000

# A join key that works even when the document id is null or shared by different texts.
DOCUMENT_KEY_EXPR = (
    "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text)) AS document"
)


def let(name: str, value: str, body: str) -> str:
    """Build an expression that binds `name` to `value` in `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def checkpoint_compact(
    df: DataFrame, *conditions: str, rows_per_task: int = 100_000
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Like `checkpoint_with_counts`, but coalesce the result based on the row and core counts.

    Links and groups are far fewer than documents, and would be read as many near-empty partitions.
    """
    checkpointed, n_rows, *counts = checkpoint_with_counts(df, "true", *conditions)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed.coalesce(max(n_cores, math.ceil(n_rows / rows_per_task))),
        *counts,
    )


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregations: str
) -> DataFrame:
    """Add per-`key` `aggregations` to each row, keeping only the groups that satisfy `having`.

    Unlike a window, this never sends a whole group to one task. The totals are pre-aggregated
    before the shuffle, replicated for each salt that the group's rows use, and joined back on key
    and salt. The salt is a hash of `salt_by`, and adaptive execution can split that join further.
    """
    salted = derive(rows, _salt=f"pmod(hash({salt_by}), {N_SALTS})")
    groups = aggregate(
        salted, [key], _salts="bit_or(shiftleft(1L, _salt))", **aggregations
    )
    used_salts = f"filter(sequence(0, {N_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    replicated = derive(groups.filter(having), _salt=f"explode({used_salts})")
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, n_rows: int
) -> DataFrame:
    """Left-join skewed `rows` to `lookup`, which has at most `n_rows` and is unique on `key`.

    If `lookup` is too large to broadcast, each of its rows is replicated per salt its key uses.
    """
    if can_broadcast(n_rows):
        return rows.join(broadcast(lookup), key, "left")
    salted = derive(rows, _salt=f"pmod(hash({salt_by}), {N_SALTS})")
    replicated = salted.select(key, "_salt").distinct().join(lookup.hint("merge"), key)
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def bloom_filtered_join(
    rows: DataFrame, lookup: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Inner-join on a 64-bit hash `key` when few `rows` match `lookup` (at most `n_rows` rows).

    If `lookup` is too large to broadcast, a fixed-size Bloom filter is broadcast instead. It keeps
    most unmatched rows out of the shuffle for up to about ten million keys.
    """
    if can_broadcast(n_rows):
        return rows.join(broadcast(lookup), key)
    word_expr = f"pmod({key} >> 18, {BLOOM_FILTER_WORDS}) AS _word"
    mask = " | ".join(
        f"shiftleft(1L, int(({key} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = broadcast(aggregate(lookup, [word_expr], _bits=f"bit_or({mask})"))
    candidates = (
        rows.selectExpr("*", word_expr)
        .join(bloom_filter, "_word")
        .filter(f"(_bits | {mask}) = _bits")
    )
    return candidates.drop("_word", "_bits").join(lookup.hint("merge"), key)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent [`start`, `end`) spans into sorted array `removed`.

    Each key identifies one document, whose length bounds the number of spans.
    """
    endpoints = aggregate(
        spans,
        keys,
        starts="sort_array(collect_list(start))",
        ends="sort_array(collect_list(end))",
    )
    merged_expr = """zip_with(
        filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
        filter(ends, (end, i) -> coalesce(end < get(starts, i + 1), true)),
        (start, end) -> named_struct('start', start, 'end', end))"""
    return endpoints.selectExpr(*keys, f"{merged_expr} AS removed")


def total_length(spans: str) -> str:
    """Build an expression for the total length of the `spans` produced by `merge_spans`."""
    return f"aggregate({spans}, 0L, (total, run) -> total + run.end - run.start)"


def map_gaps(spans: str, length: str, template: str) -> str:
    """Build an array expression that applies `template` to each gap around `spans`.

    The template can use the placeholders `first` (the gap's 1-based start) and `size`.
    """
    bounds = f"concat(array(0), {spans}.end), concat({spans}.start, array({length}))"
    return f"zip_with({bounds}, (low, high) -> {template.format(first='low + 1', size='high - low')})"
