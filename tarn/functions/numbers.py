"""SQL literals and helpers for comparisons that tolerate floating-point error."""

from collections.abc import Iterable
from datetime import date

EPSILON = 1e-9


def literal(value: str | float | date | Iterable | None) -> str:
    """Format a Python value as a Spark SQL literal, with floats as doubles and iterables as arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"array({', '.join(map(literal, value))})"


def nan_to_null(value: str) -> str:
    """Replace NaN with NULL. Spark sorts NaN above every number and propagates it through sums."""
    return f"nanvl({value}, NULL)"


def rounded(value: str, decimals: int = 9) -> str:
    """Round `value` so that summation order does not affect threshold comparisons."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def snap_to_zero(value: str) -> str:
    """Replace values within `EPSILON` of zero with zero to remove rounding error."""
    return f"if(abs({value}) < {EPSILON}, 0D, {value})"


def is_constant(min_value: str, max_value: str) -> str:
    """Check whether a sample's minimum and maximum are equal to nine decimal places."""
    return f"({rounded(min_value)} = {rounded(max_value)})"


def cell_index(coordinate: str, cell_size: int) -> str:
    """Return the index of the grid cell containing `coordinate`, which may be negative."""
    return f"int(floor(({coordinate}) / {cell_size}))"


def long_array(values: Iterable[float], kind: str) -> str:
    """Build an array literal that Spark parses as one token, regardless of its length."""
    text = ",".join(map(str, values))
    return f"CAST({f"split('{text}', ',')" if text else 'array()'} AS array<{kind}>)"
