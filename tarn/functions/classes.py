"""Binning of numeric values into ordered classes, and ordinal encoding of class labels."""

from collections.abc import Sequence

from tarn.functions.numbers import is_constant, literal, rounded

# Class labels in ascending order, keyed by the number of boundaries.
LEVELS_BY_BOUNDARY_COUNT = {
    1: ("L", "H"),
    2: ("L", "M", "H"),
    3: ("VL", "L", "M", "H"),
    4: ("VL", "L", "M", "H", "VH"),
}

# Water Framework Directive status by increasing concentration: high or good, moderate, poor or bad.
STATUS_LEVELS = ("HG", "M", "PB")

# Good/moderate and moderate/poor thresholds for phosphorus and chlorophyll (ug/l) and
# cyanobacteria (mm3/l).
STATUS_THRESHOLDS = {"tp": (20.0, 39.0), "chla": (10.5, 20.0), "cyano": (1.0, 2.0)}


def get_class_levels(bounds: Sequence) -> tuple[str, ...]:
    """Return the labels of the classes defined by `bounds`."""
    if len(bounds) not in LEVELS_BY_BOUNDARY_COUNT:
        raise ValueError(f"need 1 to 4 class boundaries, got {len(bounds)}")
    return LEVELS_BY_BOUNDARY_COUNT[len(bounds)]


def class_label(
    value: str, bounds: Sequence[float | str], levels: Sequence[str] | None = None
) -> str:
    """Return the class label of `value` for ascending `bounds`, given as numbers or expressions.

    A value on a boundary is assigned to the upper class. NULL input returns NULL.
    """
    class_index = " + ".join(
        f"int({value} >= {bound if isinstance(bound, str) else literal(bound)})"
        for bound in bounds
    )
    return f"get({literal(levels or get_class_levels(bounds))}, {class_index})"


def classify_status(value: str, variable: str) -> str:
    """Return the water status for a mean of `variable`, which is a key of `STATUS_THRESHOLDS`."""
    return class_label(rounded(value), STATUS_THRESHOLDS[variable], STATUS_LEVELS)


def ordinal_code(label: str, levels: Sequence[str]) -> str:
    """Return the 0-based index of `label` in `levels`, or NULL for a missing or unknown label."""
    cases = " ".join(
        f"WHEN {literal(level)} THEN {code}" for code, level in enumerate(levels)
    )
    return f"CASE {label} {cases} END"


def bin_number(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the 1-based equal-width bin of `value`.

    The last bin includes its upper bound. If the range is constant, all values go in bin 1.
    """
    position = rounded(f"try_divide({n_bins} * ({value} - {low}), {high} - {low})")
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {is_constant(low, high)} THEN 1 "
        f"ELSE int(least(floor({position}) + 1, {n_bins})) END"
    )
