"""Contingency table counts for network scores and independence tests.

Complete rows are first aggregated into *patterns*: their class codes bit-packed into as many 63-bit
words as needed, with a row count. A set of variables is then a bit mask, and its contingency table
is a group-by on the masked words. Every score and test is a difference of sums over such tables,
so one Spark job evaluates thousands of candidates and returns three aggregates for each.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from tarn.functions.classes import ordinal_code
from tarn.functions.numbers import long_array
from tarn.functions.statistics import log_gamma
from tarn.operators.frames import aggregate, derive, repartition_across_cores
from tarn.operators.networks.graph import Levels, Network
from tarn.session import checkpoint

Result = TypeVar("Result")

WORD_BITS = 63


class PatternCounts:
    """Counts of complete discretized rows, as a checkpointed (`fold`, `pattern`, `n`) table."""

    def __init__(self, classes_df: DataFrame, levels: Levels, fold: str = "0"):
        self.levels = levels
        self._bits, words, bit_offset = {}, [[]], 0
        for name, states in levels.items():
            bit_width = max(1, (len(states) - 1).bit_length())
            if bit_offset + bit_width > WORD_BITS:
                words, bit_offset = [*words, []], 0
            self._bits[name] = len(words) - 1, (2**bit_width - 1) << bit_offset
            words[-1].append(f"{name} * {2**bit_offset}L")
            bit_offset += bit_width
        self.n_words = len(words)
        encoded_df = derive(
            classes_df, **{name: ordinal_code(name, levels[name]) for name in levels}
        )
        encoded_df = derive(
            encoded_df, _words=f"array({', '.join(map(' + '.join, words))})"
        )
        pattern_expr = (
            "if(array_size(array_compact(_words)) = array_size(_words), _words, NULL)"
        )
        group_exprs = [f"int({fold}) AS fold", f"{pattern_expr} AS pattern"]
        counts_df = checkpoint(
            repartition_across_cores(
                aggregate(encoded_df, group_exprs, n="count(*)"), ["pattern"]
            )
        )
        # Incomplete rows have a NULL pattern and are already aggregated into one row per fold.
        self.table = counts_df.filter("pattern IS NOT NULL")

    def mask(self, variables: Iterable[str]) -> list[int]:
        """Return the bit mask that selects `variables` in each word."""
        words = [0] * self.n_words
        for word_idx, bits in map(self._bits.get, variables):
            words[word_idx] |= bits
        return words

    def masked(self, mask: str) -> str:
        """Return a SQL expression for the bitwise AND of `pattern` and the array `mask`."""
        return f"array({', '.join(f'pattern[{w}] & {mask}[{w}]' for w in range(self.n_words))})"

    def n_combinations(self, variables: Iterable[str]) -> int:
        return math.prod(len(self.levels[name]) for name in variables)


class ContingencySums(NamedTuple):
    """Sums over the non-empty cells of a contingency table."""

    n_rows: float = math.nan
    n_log_n: float = math.nan
    # ln gamma(a + n) - ln gamma(a), where a is the prior pseudocount per cell
    dirichlet: float = math.nan


class SampleStatistics:
    """Scores and tests for one sample. Statistics are NaN until their tables have been counted."""

    def __init__(self, patterns: PatternCounts, pending_tables: set[frozenset]):
        self.nodes = sorted(patterns.levels)
        self.sums: dict[frozenset, ContingencySums] = {}
        self._size = patterns.n_combinations
        self._wanted = pending_tables

    def _table(self, *variables: str) -> ContingencySums:
        key = frozenset(variables)
        if key not in self.sums:
            self._wanted.add(key)
        return self.sums.get(key) or ContingencySums()

    @property
    def is_waiting(self) -> bool:
        """Whether any requested contingency table has yet to be counted."""
        return bool(self._wanted)

    @property
    def n_rows(self) -> float:
        return self._table().n_rows

    def n_params(self, node: str, parents: Iterable[str]) -> int:
        return (self._size([node]) - 1) * self._size(parents)

    def loglik(self, node: str, parents: Iterable[str]) -> float:
        return self._table(node, *parents).n_log_n - self._table(*parents).n_log_n

    def aic(self, node: str, parents: Iterable[str]) -> float:
        return self.loglik(node, parents) - self.n_params(node, parents)

    def bic(self, node: str, parents: Iterable[str]) -> float:
        return (
            self.loglik(node, parents)
            - self.n_params(node, parents) * math.log(self.n_rows) / 2
        )

    def bde(self, node: str, parents: Iterable[str]) -> float:
        """Return the likelihood-equivalent Bayesian Dirichlet score (Heckerman et al. 1995)."""
        return self._table(node, *parents).dirichlet - self._table(*parents).dirichlet

    def score(self, network: Network, name: str) -> float:
        """Sum `n_params`, `loglik`, `aic`, `bic` or `bde` over the network's nodes."""
        return sum(
            getattr(self, name)(node, parents)
            for node, parents in network.parents.items()
        )

    def g_test(self, a: str, b: str, given: Sequence[str]) -> tuple[float, int]:
        """Test `a` and `b` for conditional independence; return (G statistic, degrees of freedom)."""
        statistic = 2 * (self.loglik(a, (b, *given)) - self.loglik(a, given))
        return statistic, self.n_params(a, given) * (self._size([b]) - 1)


def _count_tables(
    patterns: PatternCounts,
    tables: Sequence[frozenset],
    held_out: Sequence[int],
    prior_rows: float,
) -> list[tuple[frozenset, int, ContingencySums]]:
    """Compute the sums of each contingency table, excluding each held-out fold in turn.

    Collects at most one row per table and fold, regardless of the input size.
    """
    masks = [long_array(word, "bigint") for word in zip(*map(patterns.mask, tables))]
    priors = long_array(
        (prior_rows / patterns.n_combinations(t) for t in tables), "double"
    )
    cell_exprs = (
        f"pattern[{w}] & {mask}[table_no] AS cell{w}" for w, mask in enumerate(masks)
    )
    table_indices = long_array(range(len(tables)), "int")
    cells_df = aggregate(
        patterns.table.selectExpr("*", f"explode({table_indices}) AS table_no"),
        ["table_no", *cell_exprs],
        counts=f"array({', '.join(f'sum(if(fold = {fold}, 0, n))' for fold in held_out)})",
    )
    nonempty_cells_df = cells_df.selectExpr(
        "table_no",
        f"{priors}[table_no] AS prior",
        "posexplode(counts) AS (sample_no, n)",
    ).filter("n > 0")
    sums_df = aggregate(
        nonempty_cells_df,
        ["table_no", "sample_no", "prior"],
        n_rows="sum(n)",
        n_log_n="sum(n * ln(n))",
        dirichlet=f"sum({log_gamma('(prior + n)')}) - count(*) * {log_gamma('prior')}",
    )
    return [
        (tables[row[0]], held_out[row[1]], ContingencySums(*row[3:]))
        for row in sums_df.collect()
    ]


def evaluate_folds(
    patterns: PatternCounts,
    held_out: Sequence[int],
    query_fn: Callable[[SampleStatistics], Result],
    prior_rows: float = 1,
) -> dict[int, Result]:
    """Evaluate `query_fn` on each held-out fold's training rows, omitting folds that have none.

    The query is rerun until it has no cache misses. After each run, the missing tables of all folds
    are counted in one job. A search therefore runs speculatively on the cached counts and needs a
    few jobs instead of one per step, while its final run uses only exact values.
    """
    pending_tables = {frozenset()}
    samples = {fold: SampleStatistics(patterns, pending_tables) for fold in held_out}
    while True:
        results = {fold: query_fn(sample) for fold, sample in samples.items()}
        if not pending_tables:
            return results
        tables = sorted(pending_tables, key=patterns.mask)
        pending_tables.clear()
        for table, fold, sums in _count_tables(
            patterns, tables, list(samples), prior_rows
        ):
            samples[fold].sums[table] = sums
        samples = {fold: sample for fold, sample in samples.items() if sample.sums}


def evaluate(
    patterns: PatternCounts,
    query_fn: Callable[[SampleStatistics], list],
    prior_rows: float = 1,
) -> list:
    """Evaluate `query_fn` on all patterns, returning an empty list if there are none."""
    return evaluate_folds(patterns, [-1], query_fn, prior_rows).get(-1, [])
