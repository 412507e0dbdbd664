"""Statistical expressions that are not built into Spark SQL."""

import math

from tarn.functions.numbers import literal


def array_mean(values: str) -> str:
    """Return the mean of an array with no null elements, or NULL if it is empty."""
    return (
        f"try_divide(aggregate({values}, 0D, (total, v) -> total + v), size({values}))"
    )


def sum_of_squares(values: str, centre: str) -> str:
    """Return the sum of squared deviations of an array's values from `centre`."""
    return f"aggregate({values}, 0D, (total, v) -> total + (v - {centre}) * (v - {centre}))"


def sorted_quantile(values: str, probability: float | str) -> str:
    """Return the linearly interpolated quantile of a sorted array, or NULL if it is empty."""
    probability_expr = (
        probability if isinstance(probability, str) else literal(float(probability))
    )
    position = f"(({probability_expr}) * (size({values}) - 1))"
    lower = f"get({values}, int(floor({position})))"
    upper = f"get({values}, int(ceil({position})))"
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def count_below(values: str, value: str, max_size: int) -> str:
    """Count elements below `value` by binary search in a sorted array of up to `max_size` items."""
    steps = literal(
        [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]
    )
    next_count = (
        f"if(get({values}, _passed + _step - 1) < {value}, _passed + _step, _passed)"
    )
    return f"aggregate({steps}, 0, (_passed, _step) -> {next_count})"


def log_gamma(x: str) -> str:
    """Compute the log-gamma function for `x` > 0, accurate to about 1e-13.

    Stirling's series is evaluated at x + 12, where it has converged, and shifted back
    with the recurrence gamma(x + 1) = x * gamma(x).
    """
    shift = 12
    z = f"({x} + {shift}D)"
    w = f"(1D / ({z} * {z}))"
    series = f"(1D/12 - {w} * (1D/360 - {w} * (1D/1260 - {w} * (1D/1680 - {w} / 1188)))) / {z}"
    rising_factorial = " * ".join(f"({x} + {step}D)" for step in range(shift))
    constant = literal(math.log(2 * math.pi) / 2)
    return f"(({z} - 0.5D) * ln({z}) - {z} + {constant} + {series} - ln({rising_factorial}))"
