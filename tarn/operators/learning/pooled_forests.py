"""Distributed random forests with out-of-bag (OOB) predictions, which MLlib does not provide.

Bootstrap weights are Poisson counts derived from a hash of the tree and the row, so any task can
recompute them without storing a sample. All trees are trained together, one level per pass: tasks
build a histogram per node and candidate feature, then shuffle by tree to merge the histograms and
select splits. Training rows are never shuffled after checkpointing, and the driver holds only the
trees.

Bin edges are exact quantiles and targets are summed in fixed point, so splits do not depend on row
order or summation order.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tarn.functions.numbers import literal, long_array, nan_to_null, rounded
from tarn.functions.statistics import count_below
from tarn.operators.frames import aggregate, derive, to_long, union_all
from tarn.operators.learning.forests import Forest
from tarn.operators.selection import exact_quantiles
from tarn.session import checkpoint, checkpoint_with_counts, configured, get_parallelism

# Maximum number of histogram cells (16 bytes each) that a task holds in memory at once.
MAX_CELLS_PER_TASK = 1 << 22
# Histogram rows are large, so the session's Arrow batch limits would allow oversized batches.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}
# A typical target is about this many fixed-point units. Leaf means subdivide each unit by the same
# factor for extra precision.
FIXED_POINT_SCALE = 2.0**20
# The Poisson(1) CDF scaled to the uint32 range, for inverse transform sampling.
_POISSON_THRESHOLDS = np.uint32(
    2**32 * np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
)


@dataclass(frozen=True)
class GrowthParams:
    """Tree depth and number of bins per feature. `rows_per_task` does not affect results."""

    max_depth: int = 6
    n_bins: int = 32
    rows_per_task: int = 8192

    def __post_init__(self):
        if not (1 <= self.max_depth <= 14 and 2 <= self.n_bins <= 1024):
            raise ValueError("max_depth must lie in 1..14, and n_bins in 2..1024")


@dataclass
class _Tree:
    """A regression tree: each node's split feature and threshold bin by level, and leaf `means`."""

    seed: int
    features: np.ndarray
    n_tried: int
    levels: list[np.ndarray] = field(default_factory=list)
    means: np.ndarray | None = None

    def draws(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight for this tree, using the SplitMix64 mixing steps."""
        mixed = row_hashes + np.uint64(self.seed)
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
        return _POISSON_THRESHOLDS.searchsorted(
            (mixed >> 32).astype(np.uint32), "right"
        )

    def tried(self) -> np.ndarray:
        """Sample the candidate split features for each node of the next level."""
        rng = np.random.default_rng([self.seed, len(self.levels)])
        order = rng.random((1 << len(self.levels), len(self.features))).argsort(axis=1)
        return self.features[order[:, : self.n_tried]]

    def nodes(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Traverse the tree for the given rows of `bins` and return their current leaf indices."""
        node = np.zeros(len(row_indices), int)
        row_offsets = row_indices * bins.shape[1]
        for feature, threshold in self.levels:
            node = 2 * node + (bins.take(row_offsets + feature[node]) > threshold[node])
        return node


@dataclass(frozen=True)
class _TaskLayout:
    """Metadata that tasks need about the training data and the trees."""

    n_features: int
    n_bins: int
    max_depth: int
    unit: float

    def unpack(self, hashes: pa.Array, bins: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        matrix = bins.flatten().to_numpy().reshape(-1, self.n_features)
        return hashes.to_numpy().view(np.uint64), matrix


class PooledForests:
    """Random `forests` predicting `target` from `features`, trained on all complete rows of `df`.

    `keys` must uniquely identify each row, because bootstrap sampling hashes only these columns.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        target: str,
        features: Sequence[str],
        forests: Sequence[Forest],
        growth: GrowthParams = GrowthParams(),
    ):
        self.keys = list(keys)
        self.target = target
        self.features = sorted(features)
        self._rows, self._layout, self._n_parts = self._prepare(df, growth)
        self._trees = {
            forest: _init_trees(forest, np.arange(len(features))) for forest in forests
        }
        trees = [tree for forest_trees in self._trees.values() for tree in forest_trees]
        self._gains = {
            tree.seed: gains for tree, gains in zip(trees, self._grow(trees))
        }

    def out_of_bag(self, forest: Forest, sizes: Sequence[int] = ()) -> DataFrame:
        """Return each row's out-of-bag prediction from the forest's first `n_trees` trees.

        Each row appears once per forest size in `sizes`, which defaults to the full forest.
        `n_oob_trees` counts the trees for which the row is out-of-bag, excluding any with an empty
        bootstrap sample, and `oob_prediction` is their mean prediction.
        """
        sizes = sorted(set(sizes)) or [forest.n_trees]
        if not 1 <= sizes[0] <= sizes[-1] <= forest.n_trees:
            raise ValueError(f"sizes must lie between 1 and {forest.n_trees}")
        return self._predict(self._rows, self._trees[forest], sizes)

    def scrambled_out_of_bag(self, forest: Forest) -> DataFrame:
        """Compute `out_of_bag` once per `feature`, with that feature's values randomly resampled.

        The increase in error is the feature's permutation importance (Breiman 2001), which unlike
        `importances` gives no credit for splits that fit only noise. Trees only use binned values,
        so each row uses its hash to sample a bin from the feature's histogram, avoiding a shuffle.
        """
        bins_df = self._rows.selectExpr("posexplode(_bins) AS (feature, bin)")
        counts = np.zeros((len(self.features), self._layout.n_bins), np.int64)
        for row in aggregate(bins_df, bins_df.columns, n="count(*)").collect():
            counts[row.feature, row.bin] = row.n
        cum_counts = ", ".join(
            long_array(totals, "bigint") for totals in counts.cumsum(axis=1)
        )
        df = self._rows.selectExpr(
            "*", f"posexplode({literal(self.features)}) AS (_no, feature)"
        )
        df = derive(
            df, _rank=f"1 + pmod(xxhash64(_hash, _no), {max(counts[0].sum(), 1)})"
        )
        df = derive(
            df,
            _drawn=count_below(f"array({cum_counts})[_no]", "_rank", counts.shape[1]),
        )
        df = derive(
            df, _bins="transform(_bins, (b, i) -> if(i = _no, smallint(_drawn), b))"
        )
        return self._predict(df, self._trees[forest], [forest.n_trees], "feature")

    def subsets_out_of_bag(
        self, forest: Forest, subsets: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Retrain `forest` on each feature subset and return `out_of_bag` results by `subset_no`.

        The forests share training passes and bootstrap samples, so only their features differ.
        """
        subset_indices = (
            np.array(sorted(map(self.features.index, subset))) for subset in subsets
        )
        forests = [_init_trees(forest, features) for features in subset_indices]
        self._grow([tree for trees in forests for tree in trees])
        return union_all(
            self._predict(
                self._rows, trees, [forest.n_trees], f"{subset_no} AS subset_no"
            )
            for subset_no, trees in enumerate(forests)
        )

    def importances(self, forest: Forest) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, averaged over trees."""
        gains = np.array([self._gains[tree.seed] for tree in self._trees[forest]])
        gains = gains[gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        return dict(zip(self.features, importances.tolist()))

    def _grow(self, trees: list[_Tree]) -> np.ndarray:
        """Fit `trees` in place and return the total split gain per tree and feature."""
        feature_gains = np.zeros((len(trees), len(self.features)))
        for level in range(self._layout.max_depth + 1):
            for tree_id, result in _grow_level(
                self._rows, self._n_parts, trees, self._layout
            ):
                if level == self._layout.max_depth:
                    trees[tree_id].means = result
                else:
                    *split, gains = result.reshape(3, -1)
                    trees[tree_id].levels.append(np.array(split, np.int16))
                    np.add.at(feature_gains[tree_id], split[0].astype(int), gains)
        return feature_gains

    def _predict(
        self, df: DataFrame, trees: list[_Tree], sizes: list[int], *extra_columns: str
    ) -> DataFrame:
        layout = self._layout

        @arrow_udf("array<struct<n: int, total: double>>")
        def compute_oob_votes(hashes: pa.Array, bins: pa.Array) -> pa.Array:
            return _cumulative_oob_votes(trees, sizes, *layout.unpack(hashes, bins))

        df = df.withColumn("_votes", compute_oob_votes("_hash", "_bins"))
        return df.selectExpr("*", "posexplode(_votes) AS (_size, _vote)").selectExpr(
            *self.keys,
            *extra_columns,
            f"_y AS {self.target}",
            f"{literal(sizes)}[_size] AS n_trees",
            "_vote.n AS n_oob_trees",
            "try_divide(_vote.total, _vote.n) AS oob_prediction",
        )

    def _prepare(
        self, df: DataFrame, growth: GrowthParams
    ) -> tuple[DataFrame, _TaskLayout, int]:
        """Drop incomplete rows, add `_hash` and `_bins`, and checkpoint the result.

        Returns the training data, its task layout and its partition count.
        """
        required = (self.target, *self.features)
        is_complete = " AND ".join(
            f"{nan_to_null(name)} IS NOT NULL" for name in required
        )
        complete_df = df.select(*self.keys, *required).filter(is_complete)
        complete_df, n_rows = checkpoint_with_counts(complete_df, "true")
        columns = {"_size": f"nullif(abs({self.target}), 0)"} | {
            f: f for f in self.features
        }
        probs = [i / growth.n_bins for i in range(1, growth.n_bins)]
        quantiles_df = exact_quantiles(
            to_long(complete_df, [], columns), ["var_name"], probs
        )
        edges = defaultdict(
            list, quantiles_df.select("var_name", "quantiles").collect()
        )
        unit = 2.0 ** math.frexp(np.median(edges["_size"] or 1))[1] / FIXED_POINT_SCALE
        bin_exprs = (
            count_below(
                long_array(sorted(set(edges[name])), "double"), name, growth.n_bins
            )
            for name in self.features
        )
        # Each partition emits a full set of histograms regardless of its row count, so use at most
        # one per core. Any further parallelism comes from splitting the trees into groups.
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(n_rows // growth.rows_per_task + 2, n_cores)
        binned_df = complete_df.selectExpr(
            *self.keys,
            f"double({self.target}) AS _y",
            f"xxhash64({', '.join(self.keys)}) AS _hash",
            f"CAST(array({', '.join(bin_exprs)}) AS array<smallint>) AS _bins",
        )
        layout = _TaskLayout(len(self.features), growth.n_bins, growth.max_depth, unit)
        return (
            checkpoint(binned_df.repartition(n_partitions, "_hash")),
            layout,
            n_partitions,
        )


def out_of_bag_scores(
    predictions: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Compute `n_rows`, `n_scored` (rows with a prediction) and `oob_error` per key.

    `oob_error` is 1 - R-squared, or NULL for a constant target. It is rounded to remove
    floating-point differences caused by summation order.
    """
    scored_df = derive(predictions, _y=f"nvl2(oob_prediction, {target}, NULL)")
    error_expr = "try_divide(avg(pow(_y - oob_prediction, 2)), var_pop(_y))"
    return aggregate(
        scored_df,
        keys,
        n_rows="count(*)",
        n_scored="count(_y)",
        oob_error=f"if(min(_y) < max(_y), {rounded(error_expr, 10)}, NULL)",
    )


def _init_trees(forest: Forest, features: np.ndarray) -> list[_Tree]:
    rng = np.random.default_rng([forest.seed, zlib.crc32(forest.max_features.encode())])
    n_candidates = min(forest.n_tried(len(features)), len(features))
    seeds = rng.integers(2**63, size=forest.n_trees).tolist()
    return [_Tree(seed, features, n_candidates) for seed in seeds]


def _grow_level(
    df: DataFrame, n_partitions: int, trees: list[_Tree], layout: _TaskLayout
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each tree's index with its next splits or leaf means, in one pass over the data.

    Trees are split into enough groups to fit in task memory and keep all cores busy.
    """
    n_tasks = get_parallelism(df.sparkSession)
    n_cells = sum(
        tree.n_tried << min(len(tree.levels), layout.max_depth - 1) for tree in trees
    )
    n_groups = max(
        n_tasks // n_partitions, math.ceil(n_cells * layout.n_bins / MAX_CELLS_PER_TASK)
    )
    indexed_trees = list(enumerate(trees))
    schema = "tree int, numbers binary"
    groups = (
        indexed_trees[start::n_groups] for start in range(min(n_groups, len(trees)))
    )
    df = df.select("_hash", "_bins", "_y")
    sums_df = union_all(
        df.mapInArrow(partial(_compute_partial_sums, group, layout), schema)
        for group in groups
    )
    sorted_df = sums_df.repartition(n_tasks, "tree").sortWithinPartitions("tree")
    with configured(df.sparkSession, SMALL_BATCH_CONF):
        results = sorted_df.mapInArrow(
            partial(_reduce_partial_sums, trees, layout), schema
        ).collect()
    return ((tree_id, np.frombuffer(payload)) for tree_id, payload in results)


def _to_record_batch(tree_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": pa.array([tree_id], pa.int32()), "numbers": [values.tobytes()]}
    )


def _compute_partial_sums(
    team: list[tuple[int, _Tree]],
    layout: _TaskLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's bootstrap weights and weighted targets for each tree in `team`.

    Sums are grouped by node, candidate feature and bin, or by leaf at the maximum depth.
    """
    sums = {}
    candidates = {tree_id: tree.tried() for tree_id, tree in team}
    for batch in batches:
        hashes, bins = layout.unpack(batch["_hash"], batch["_bins"])
        y_frac, y_int = np.modf(batch["_y"].to_numpy() / layout.unit)
        for tree_id, tree in team:
            weights = tree.draws(hashes)
            in_bag = np.flatnonzero(weights)
            node, weights = tree.nodes(bins, in_bag), weights[in_bag].astype(float)
            if len(tree.levels) == layout.max_depth:
                stats = (
                    weights,
                    weights * y_int[in_bag],
                    weights * np.rint(y_frac[in_bag] * FIXED_POINT_SCALE),
                )
                cells, n_cells = node, 1 << layout.max_depth
            else:
                stats = (
                    stat.repeat(tree.n_tried)
                    for stat in (weights, weights * y_int[in_bag])
                )
                n_cells = candidates[tree_id].size * layout.n_bins
                offsets = np.arange(0, n_cells, layout.n_bins).reshape(
                    candidates[tree_id].shape
                )
                indices = (
                    candidates[tree_id].take(node, axis=0)
                    + in_bag[:, None] * layout.n_features
                )
                cells = (offsets.take(node, axis=0) + bins.take(indices)).ravel()
            batch_sums = np.array(
                [np.bincount(cells, stat, n_cells) for stat in stats], float
            )
            if tree_id in sums:
                sums[tree_id] += batch_sums
            else:
                sums[tree_id] = batch_sums
    while sums:
        yield _to_record_batch(*sums.popitem())


def _reduce_partial_sums(
    trees: list[_Tree], layout: _TaskLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each tree's partial sums and compute its splits or leaf means.

    The input is sorted by tree, so only one tree's totals are in memory at a time, regardless of
    the number of upstream partitions.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["tree"].to_pylist(), batch["numbers"])
    )
    for tree_id, tree_rows in groupby(rows, itemgetter(0)):
        totals = sum(np.frombuffer(payload.as_buffer()) for _, payload in tree_rows)
        if len(trees[tree_id].levels) == layout.max_depth:
            weights, y_int, y_frac = totals.reshape(3, -1)
            means = (
                (y_int + y_frac / FIXED_POINT_SCALE)
                * layout.unit
                / np.where(weights > 0, weights, np.nan)
            )
            yield _to_record_batch(tree_id, means)
        else:
            candidates = trees[tree_id].tried()
            yield _to_record_batch(
                tree_id,
                _best_splits(totals.reshape(2, *candidates.shape, -1), candidates),
            )


def _best_splits(histograms: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the feature, threshold (last bin on the left) and gain of each node's best split.

    A node with no positive gain sends all rows to its left child, which resamples the candidates.
    """
    n_left, sum_left = histograms.cumsum(axis=-1)
    n_total = n_left[..., -1:]
    n_nodes = len(candidates)
    n_right = n_total - n_left
    sum_right = sum_left[..., -1:] - sum_left
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    gains = (mean_diff**2 * n_left * n_right / np.maximum(n_total, 1)).reshape(
        n_nodes, -1
    )
    n_bins = histograms.shape[-1]
    best_gain = gains.max(axis=1)
    best_idx, threshold = np.divmod(gains.argmax(axis=1), n_bins)
    return np.array(
        [
            candidates[np.arange(n_nodes), best_idx],
            np.where(best_gain > 0, threshold, n_bins),
            best_gain,
        ]
    )


def _cumulative_oob_votes(
    trees: list[_Tree], sizes: list[int], hashes: np.ndarray, bins: np.ndarray
) -> pa.Array:
    """Return the out-of-bag tree count and prediction sum for each row and forest size."""
    n = np.zeros(len(hashes), np.int32)
    total = np.zeros(len(hashes))
    counts = []
    totals = []
    for n_trees, tree in enumerate(trees[: sizes[-1]], 1):
        if not np.isnan(tree.means).all():
            oob_indices = np.flatnonzero(tree.draws(hashes) == 0)
            n[oob_indices] += 1
            total[oob_indices] += tree.means[tree.nodes(bins, oob_indices)]
        if n_trees in sizes:
            counts.append(n.copy())
            totals.append(total.copy())
    votes = pa.record_batch(
        {"n": np.ravel(counts, "F"), "total": np.ravel(totals, "F")}
    )
    return pa.ListArray.from_arrays(
        np.arange(len(n) + 1) * len(sizes), votes.to_struct_array()
    )
