"""Connected components, by turning a graph into stars around its smallest nodes.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
The edges never grow in number, and even a long chain needs only logarithmically many passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.arrays import objects, run_starts
from tarn.llm.expressions import checkpoint_compact, with_group_totals
from tarn.llm.tasks import map_partitions
from tarn.operators.frames import aggregate
from tarn.session import checkpoint

# So many edges are a few megabytes, which one task settles sooner than a pass could be started.
ONE_TASK_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Each `node` with the smallest node of its component, `root`; the roots are not listed.

    `edges` has `node` and `other`, of any one orderable type, and should be cheap to read twice.
    Loops, repeated edges and edges with a null end are ignored.
    """
    stars = edges.filter("node != other").select("node", "other")
    n_edges = stars.count()
    while n_edges > ONE_TASK_EDGES:
        # Every node hands its larger neighbours to the smallest node in sight.
        both_ways = stars.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        larger = _with_min_neighbour(both_ways).filter("other > node")
        handed, n_handed = checkpoint_compact(
            larger.selectExpr(
                "other AS node",
                "least(smallest, node) AS other",
                "smallest < node AS moved",
            ),
            "moved",
        )
        # Then it keeps its smallest neighbour, and hands the other smaller ones to that.
        smaller = _with_min_neighbour(handed).selectExpr(
            "IF(other = smallest, node, other) AS node",
            "smallest AS other",
            "other != smallest AS moved",
        )
        distinct = aggregate(smaller, ["node", "other"], moved="bool_or(moved)")
        stars, n_moved, n_edges = checkpoint_compact(distinct, "moved", "true")
        if not n_handed + n_moved:
            return stars.selectExpr("node", "other AS root")
    few = stars.selectExpr("node", "other AS root").coalesce(1)
    columns = ", ".join(f"{name} {kind}" for name, kind in few.dtypes)
    return checkpoint(map_partitions(few, _compute_local_components, columns))


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The components of at most `ONE_TASK_EDGES` edges."""
    if batches := list(batches):
        ends = pa.concat_arrays(
            [b[end].cast(b[0].type) for end in (0, 1) for b in batches]
        )
        fields = pa.table([ends], ["node"]).flatten()
        order = pc.sort_indices(
            fields, [(c, "ascending") for c in fields.column_names]
        ).to_numpy()
        is_new = run_starts(*map(objects, fields.take(order).columns))
        codes = np.empty(len(ends), int)
        nodes = ends.take(order[is_new])
        codes[order] = np.cumsum(is_new) - 1
        roots = find_local_roots(*codes.reshape(2, -1), len(nodes))
        moved = np.flatnonzero(roots != np.arange(len(nodes)))
        yield {"node": nodes.take(moved), "root": nodes.take(roots[moved])}


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, "node", salt_by="other", smallest="min(other)")


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """For the edges within one task, the smallest node connected to each of `range(n_nodes)`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
