"""Resolve paths of any length on a grid to their terminal nodes.

Traversing all paths with one join per step would take as many passes as the longest path has links.
Instead, path compression is applied within each tile. This leaves only the nodes where paths enter
another tile (after Barnes 2017), which are resolved by pointer jumping: each join doubles the link
length. A task therefore never holds more than one tile's worth of nodes, and the number of passes
is logarithmic in the number of tile boundaries that a path crosses.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.operators.frames import broadcast_if_small, derive, repartition_across_cores
from tarn.session import checkpoint_with_counts

LINK_COLUMNS = ("x", "y", "to_x", "to_y", "steps")
# Makes all coordinates positive and keeps tile boundaries from aligning with the map axes.
_OFFSET = 2**40 // 3
_GLOBAL_TILE_SIZE = 2**40


def _tile_index(coordinate: str, size: int) -> str:
    return f"(({coordinate} + {_OFFSET}) div {size})"


def _successors(
    x: np.ndarray, y: np.ndarray, to_x: np.ndarray, to_y: np.ndarray
) -> np.ndarray:
    """Return each link's target row index, or -1 if absent. Nodes must be sorted by x and y."""
    min_x, min_y = x[0], y.min()
    height = y.max() - min_y + 1
    node_ids = (x - min_x) * height + (y - min_y)
    indices = np.searchsorted(node_ids, (to_x - min_x) * height + (to_y - min_y)).clip(
        max=len(x) - 1
    )
    return np.where((x[indices] == to_x) & (y[indices] == to_y), indices, -1)


def _shortcut_tile(tile: pa.Table) -> pa.Table:
    """Compress paths so each node links to its terminal node or the first node not in the tile."""
    tile = tile.sort_by([("x", "ascending"), ("y", "ascending")])
    x, y, to_x, to_y, steps = (tile[name].to_numpy() for name in LINK_COLUMNS)
    indices = np.arange(len(x))
    successor = _successors(x, y, to_x, to_y)
    is_local = successor >= 0
    successor = np.where(is_local, successor, indices)
    doubling_rounds = range(len(x).bit_length())

    pointer, min_index = successor, indices
    for _ in doubling_rounds:
        pointer, min_index = pointer[pointer], np.minimum(min_index, min_index[pointer])
    terminal = min_index[pointer]

    pointer = np.where(terminal == indices, indices, successor)
    distance = np.where(terminal == indices, 0, steps)
    for _ in doubling_rounds:
        pointer, distance = pointer[pointer], distance + distance[pointer]

    compressed = {
        "to_x": np.where(is_local, x, to_x)[terminal],
        "to_y": np.where(is_local, y, to_y)[terminal],
        "steps": distance + np.where(is_local, 0, steps)[terminal],
    }
    return pa.table(
        {name: compressed.get(name, tile[name]) for name in tile.column_names}
    )


def _follow_by_pointer_jumping(
    links: DataFrame, keys: Sequence[str], n_links: int
) -> DataFrame:
    """Resolve paths like `follow_paths`, using self-joins that extend each link by its successor.

    Each link tracks the minimum node it has visited. If its successor has the same minimum, the
    path is in a cycle, which is broken at that node.
    """
    jumps = derive(
        links, is_open="true", least="struct(to_x, to_y)", steps_to_least="steps"
    )
    state_columns = ("to_x", "to_y", "steps", "is_open", "least", "steps_to_least")
    is_cycle = "(if(next.is_open, next.least, struct(next.to_x, next.to_y)) = least)"
    while True:
        jumps, n_unresolved = checkpoint_with_counts(jumps, "is_open")
        if not n_unresolved:
            return jumps.selectExpr(*links.columns)
        next_state = f"struct({', '.join(state_columns)}) AS next"
        next_links = jumps.selectExpr(*keys, "x AS to_x", "y AS to_y", next_state)
        unresolved = jumps.filter("is_open")
        extended = derive(
            unresolved.join(
                broadcast_if_small(next_links, n_links), [*keys, "to_x", "to_y"], "left"
            ),
            to_x=f"if({is_cycle}, least.to_x, coalesce(next.to_x, to_x))",
            to_y=f"if({is_cycle}, least.to_y, coalesce(next.to_y, to_y))",
            steps=f"if({is_cycle}, steps_to_least, steps + coalesce(next.steps, 0))",
            is_open=f"coalesce(next.is_open AND NOT {is_cycle}, false)",
            least="least(least, next.least)",
            steps_to_least="if(next.least < least, steps + next.steps_to_least, steps_to_least)",
        )
        extended = derive(
            extended, steps="if(is_open OR x != to_x OR y != to_y, steps, 0)"
        )
        jumps = (
            jumps.filter("NOT is_open")
            .unionByName(extended.drop("next"))
            .hint("rebalance")
        )


def follow_paths(links: DataFrame, keys: Sequence[str], tile_size: int) -> DataFrame:
    """Link each node directly to the terminal node of its path, summing `steps` along the path.

    `links` has one row per key and node (`x`, `y`), pointing to (`to_x`, `to_y`); other columns are
    preserved. A path ends at a node that links to itself or has no row. A cycle is broken at one of
    its nodes, which becomes the terminal node of all paths into it. For paths that start outside
    the cycle, `steps` may include extra traversals of it.
    """
    tile_keys = [*keys, "_tile_x", "_tile_y"]
    tile_x, tile_y, to_tile_x, to_tile_y = (
        _tile_index(name, tile_size) for name in LINK_COLUMNS[:4]
    )
    tiled = derive(
        links,
        **{name: f"bigint({name})" for name in LINK_COLUMNS},
        _tile_x=tile_x,
        _tile_y=tile_y,
        _is_exit=f"{to_tile_x} != {tile_x} OR {to_tile_y} != {tile_y}",
    )
    local_paths, n_exits = checkpoint_with_counts(
        repartition_across_cores(tiled, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_shortcut_tile, tiled.schema),
        "_is_exit",
    )
    if not n_exits:
        return local_paths.selectExpr(*links.columns)

    entry_nodes = local_paths.filter("_is_exit").selectExpr(
        *keys, "to_x AS x", "to_y AS y"
    )
    entry_links = local_paths.selectExpr(*keys, *LINK_COLUMNS).join(
        broadcast_if_small(entry_nodes, n_exits), entry_nodes.columns, "left_semi"
    )
    if n_exits <= tile_size**2:
        resolved = follow_paths(entry_links, keys, _GLOBAL_TILE_SIZE)
    else:
        resolved = _follow_by_pointer_jumping(entry_links, keys, n_exits)
    terminal_lookup = resolved.selectExpr(
        *keys,
        "x AS to_x",
        "y AS to_y",
        "to_x AS _end_x",
        "to_y AS _end_y",
        "steps AS _more",
    )
    return derive(
        local_paths.join(
            broadcast_if_small(terminal_lookup, n_exits),
            [*keys, "to_x", "to_y"],
            "left",
        ),
        to_x="coalesce(_end_x, to_x)",
        to_y="coalesce(_end_y, to_y)",
        steps="steps + coalesce(_more, 0)",
    ).selectExpr(*links.columns)
