"""SQL window clauses."""

from collections.abc import Sequence

RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over_clause(
    partition_keys: Sequence[str], order_by: str = "", frame: str = ""
) -> str:
    """Build an OVER clause. Partition keys are required to avoid shuffling all rows to one task."""
    if not partition_keys:
        raise ValueError("a window needs partition keys")
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_keys)}{order_clause} {frame})"
