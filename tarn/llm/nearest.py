"""Exact top-k search, pruned by segment statistics at several resolutions.

When two vectors are split into segments of w components, their squared distance is at least w times
the sum of the squared differences of the segment means and standard deviations. These statistics
preserve a vector's norm, so they also give an upper bound on the inner product. Finer segments give
tighter bounds, and only pairs that are not pruned at any resolution are scored exactly.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tarn.operators.frames import (
    aggregate,
    derive,
    rank_within,
    repartition_across_cores,
)
from tarn.operators.groups import apply_per_group
from tarn.session import checkpoint_with_counts, get_parallelism

METRICS = ("inner_product", "euclidean")

# Tile sizes: queries and candidates per bound computation, and vector components per scoring batch.
TILE_QUERIES = 512
TILE_ROWS = 1024
TILE_COMPONENTS = 1 << 18

# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
BOUND_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segments: Sequence[int] = (2, 8, 32),
    block_rows: int = 16_384,
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product, or the negative squared distance for "euclidean". If both inputs hold integer vectors,
    it is an exact bigint and overflow fails the job. Ties are broken by the smaller `vec_id`.
    `exclude_self` skips candidates with the query's own id. `segments` lists the number of segments
    per vector at each resolution, from coarse to fine.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. The result is empty if either input is empty.

    Both sides are hash-partitioned by id into blocks of about `block_rows` rows, so identical
    vectors cannot cause skew. Each task searches one candidate block for one query block and emits
    only its local top `k` per query.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    query_df, n_queries = checkpoint_with_counts(
        _prepare_vectors(queries, value_type), "true"
    )
    candidate_df, n_candidates = checkpoint_with_counts(
        _prepare_vectors(candidates, value_type), "true"
    )
    n_query_blocks = max(math.ceil(n_queries / block_rows), 1)
    n_blocks = math.ceil(
        max(
            n_candidates / block_rows,
            get_parallelism(candidate_df.sparkSession) / n_query_blocks,
        )
    )
    query_df = derive(
        query_df,
        is_query="true",
        query_block=f"pmod(hash(vec_id), {n_query_blocks})",
        block=f"explode(sequence(0, {n_blocks - 1}))",
    )
    candidate_df = derive(
        candidate_df,
        is_query="false",
        query_block=f"explode(sequence(0, {n_query_blocks - 1}))",
        block=f"pmod(hash(vec_id), {n_blocks})",
    )

    def search_group(_: dict, rows: pa.Table) -> dict:
        return _search_block(rows, k, metric, segments, exclude_self)

    group_keys = ["query_block", "block"]
    partitioned_df = repartition_across_cores(
        query_df.unionByName(candidate_df), group_keys
    )
    local_top_k = apply_per_group(
        partitioned_df,
        group_keys,
        search_group,
        f"query_id bigint, vec_id bigint, score {value_type}",
    )
    ranked_df = rank_within(local_top_k, ["query_id"], "score DESC, vec_id", top=k)
    return ranked_df.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    width = max(math.ceil(vectors.shape[1] / n_segments), 1)
    padded = np.zeros((len(vectors), n_segments * width))
    padded[:, : vectors.shape[1]] = vectors
    segmented = padded.reshape(len(vectors), n_segments, width)
    return np.hstack([segmented.mean(axis=2), segmented.std(axis=2)]) * math.sqrt(width)


def _prepare_vectors(vectors: DataFrame, value_type: str) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    )
    valid_df = vectors.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    min_embedding = f"min(CAST(embedding AS array<{value_type}>))"
    return aggregate(valid_df, ["bigint(vec_id) AS vec_id"], embedding=min_embedding)


class VectorBlock:
    """One task's vectors and segment statistics. Queries and candidates are row indices."""

    def __init__(self, embeddings: pa.ListArray, metric: str, segments: Sequence[int]):
        lengths = embeddings.value_lengths().to_numpy()
        values = embeddings.flatten().to_numpy()
        self.vectors = np.zeros((len(lengths), max(lengths.max(), 1)), values.dtype)
        self.vectors[np.arange(self.vectors.shape[1]) < lengths[:, None]] = values
        self._norms = np.einsum("ij,ij->i", self.vectors, self.vectors, dtype=float)
        self._levels = [
            segment_statistics(self.vectors, n_segments) for n_segments in segments
        ]
        self._by_distance = metric == "euclidean"
        self._may_overflow = values.dtype.kind == "i" and self._norms.max() > 2.0**60

    def survivors(
        self, queries: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) pairs whose score bound meets the threshold at every resolution."""
        mask = np.ones((len(queries), len(rows)), bool)
        for statistics in self._levels:
            norms = self._norms[queries, None] + self._norms[rows]
            min_distance = (
                norms * (1 - BOUND_TOLERANCE)
                - 2 * statistics[queries] @ statistics[rows].T
            )
            max_score = (
                -min_distance if self._by_distance else (norms - min_distance) / 2
            )
            mask &= max_score >= thresholds[queries, None]
            active_queries = mask.any(axis=1)
            active_rows = mask.any(axis=0)
            queries = queries[active_queries]
            rows = rows[active_rows]
            mask = mask[active_queries][:, active_rows]
        query_idx, row_idx = np.nonzero(mask)
        return queries[query_idx], rows[row_idx]

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the exact score of each (query, row) pair."""
        scores = np.empty(len(queries), self.vectors.dtype)
        batch_size = max(TILE_COMPONENTS // self.vectors.shape[1], 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            left = self.vectors[queries[batch]]
            right = self.vectors[rows[batch]]
            scores[batch] = self._score(left, right)
            if self._may_overflow:
                estimates = self._score(left.astype(float), right.astype(float))
                if (np.abs(estimates - scores[batch]) > 2.0**63).any():
                    raise OverflowError(
                        "a score does not fit a bigint; use floating-point vectors"
                    )
        return scores

    def _score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._by_distance:
            left, right = left - right, right - left
        return np.einsum("ij,ij->i", left, right)


def _search_block(
    table: pa.Table, k: int, metric: str, segments: Sequence[int], exclude_self: bool
) -> dict:
    """Return the top `k` candidates in a block for each of its queries."""
    if pc.all(table["is_query"]).as_py() or not pc.any(table["is_query"]).as_py():
        return {}
    ids = table["vec_id"].to_numpy()
    is_query = table["is_query"].to_numpy()
    block = VectorBlock(table["embedding"].combine_chunks(), metric, segments)
    queries = np.flatnonzero(is_query)
    rows = np.flatnonzero(~is_query)
    # A small first tile is scored exhaustively to initialize the pruning thresholds.
    row_tiles = np.split(rows, range(TILE_ROWS // 8, len(rows), TILE_ROWS))
    thresholds = np.full(len(ids), -np.inf)
    results = []
    for query_tile in np.split(
        queries, range(TILE_QUERIES, len(queries), TILE_QUERIES)
    ):
        best = query_tile[:0], rows[:0], np.empty(0, block.vectors.dtype)
        for row_tile in row_tiles:
            query, row = block.survivors(query_tile, row_tile, thresholds)
            allowed = (ids[query] != ids[row]) | (not exclude_self)
            query, row = query[allowed], row[allowed]
            score = block.scores(query, row)
            qualifies = score >= thresholds[query]
            query, row, score = map(
                np.append, best, (query[qualifies], row[qualifies], score[qualifies])
            )
            order = np.lexsort((ids[row], -score, query))
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            top_idx = order[rank < k]
            kth_idx = order[rank == k - 1]
            best, thresholds[query[kth_idx]] = (
                query[top_idx],
                row[top_idx],
                score[top_idx],
            ), score[kth_idx]
        results.append(best)
    query, row, score = map(np.concatenate, zip(*results))
    return {"query_id": ids[query], "vec_id": ids[row], "score": score}
