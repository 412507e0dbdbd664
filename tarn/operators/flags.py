"""Daily 0/1 flags that are later summed to count wet, frosty, calm or windy days."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal, rounded
from tarn.functions.windows import over_clause
from tarn.operators.frames import derive


@dataclass(frozen=True)
class ThresholdRule:
    """A rule that matches when `column` is strictly below or above `limit`."""

    column: str
    side: Literal["<", ">"]
    limit: float

    def flag(self, limit_expr: str | None = None) -> str:
        """Return SQL that is 1 where the rule matches, else 0. `limit_expr` overrides `limit`."""
        bound = rounded(limit_expr or literal(self.limit))
        return f"if({rounded(self.column)} {self.side} {bound}, 1, 0)"


def add_threshold_flags(
    daily: DataFrame, rules: Mapping[str, ThresholdRule]
) -> DataFrame:
    """Add a flag column for each named rule. Null values get a flag of 0."""
    return derive(daily, **{name: rule.flag() for name, rule in rules.items()})


def add_quantile_flags(
    daily: DataFrame, keys: Sequence[str], rules: Mapping[str, ThresholdRule]
) -> DataFrame:
    """Like `add_threshold_flags`, but treat each limit as a quantile level of the key's series."""
    levels = sorted({rule.limit for rule in rules.values()})
    quantiles = {
        f"_{rule.column}": f"percentile({rule.column}, {literal(levels)}) {over_clause(keys)}"
        for rule in rules.values()
    }
    flags = {
        name: rule.flag(f"_{rule.column}[{levels.index(rule.limit)}]")
        for name, rule in rules.items()
    }
    return derive(derive(daily, **quantiles), **flags).drop(*quantiles)
