"""Test top-k nearest neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tarn.llm import nearest
from tarn.llm.nearest import segment_statistics, top_k
from tarn.llm.queries import nearest_embeddings
from tarn.operators.frames import create_small_df
from tests.llm.support import sort_rows, run_reference_query, collect_sorted
from tests.support import assert_rows, assert_same_rows


def vectors(spark, rows, element_type="int"):
    df = create_small_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    return df.withColumns(dict.fromkeys(["score", "block", "is_query"], lit("extra")))


def reference_nearest_neighbours(queries, candidates, k, metric):
    for query_id, query in queries:
        scores = [
            (
                np.dot(query, vector)
                if metric == "inner_product"
                else -sum(np.subtract(query, vector) ** 2)
            )
            for _, vector in candidates
        ]
        neighbours = sorted(
            (-score, i) for score, (i, _) in zip(scores, candidates) if i != query_id
        )[:k]
        yield from (
            (query_id, rank, i, -score.item())
            for rank, (score, i) in enumerate(neighbours, 1)
        )


def test_distance_lower_bounds_tighten_with_more_segments():
    points = np.random.default_rng(0).normal(size=(50, 32))
    levels = [*(segment_statistics(points, n) for n in (1, 4, 16)), points]
    distances = [((level[:, None] - level) ** 2).sum(axis=2) for level in levels]
    assert (np.diff(distances, axis=0) >= -1e-9).all()


def test_bounds_prune_most_candidates_for_smooth_vectors():
    random_walks = np.random.default_rng(1).normal(size=(2000, 64)).cumsum(axis=1)
    block = nearest.VectorBlock(pa.array(list(random_walks)), "euclidean", (2, 8))
    query_indices = np.arange(20)
    candidate_indices = np.arange(20, 2000)
    scores = -(
        (random_walks[query_indices, None] - random_walks[candidate_indices]) ** 2
    ).sum(axis=2)
    unpruned, _ = block.survivors(
        query_indices, candidate_indices, np.sort(scores)[:, -5]
    )
    assert 5 * len(query_indices) <= len(unpruned) < 0.05 * scores.size


@pytest.mark.parametrize("metric", nearest.METRICS)
@pytest.mark.parametrize("number", ["int", "double"])
def test_ties_and_duplicate_vectors_across_blocks_match_reference(
    spark, monkeypatch, metric, number
):
    monkeypatch.setattr(nearest, "TILE_ROWS", 24)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 16)
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (450, 21)).cumsum(axis=1) * (
        1 if number == "int" else 0.25
    )
    points[rng.random(450) < 0.33] = points[0]
    points[9] = 0
    rows = list(zip(rng.permutation(450).tolist(), points.tolist()))
    queries = vectors(spark, rows[::3], number)
    candidates = vectors(spark, rows, number)
    result_df = top_k(queries, candidates, 5, metric, segments=(2, 7), block_rows=100)
    assert collect_sorted(result_df) == sort_rows(
        reference_nearest_neighbours(rows[::3], rows, 5, metric)
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [np.nan]),
        (8, [np.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [7.0]),
        (2, [3.0]),
        (3, []),
        *invalid_rows,
    ]
    df = vectors(spark, rows, "float")
    assert_rows(
        top_k(df, df, 5),
        [
            (1, 1, 2, 3),
            (1, 2, 3, 0),
            (2, 1, 1, 3),
            (2, 2, 3, 0),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
        ],
    )
    assert_rows(
        top_k(df.filter("vec_id = 2"), df, 1, exclude_self=False), [(2, 1, 2, 9)]
    )


@pytest.mark.parametrize("n_queries, n_candidates", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_eligible_pairs(spark, n_queries, n_candidates):
    queries, candidates = (
        vectors(spark, [(1, [1])] * n) for n in (n_queries, n_candidates)
    )
    assert top_k(queries, candidates, 3).count() == 0


def test_nearest_embeddings_rounds_down_and_drops_invalid_vectors(spark, tmp_path):
    embeddings = [[1.0, -0.001], [0.5, 0.5], [np.nan, 1], [-np.inf, 1], [None, 1], None]
    columns = {
        "vec_id": range(6),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert collect_sorted(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128 - 128)
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_reference_query("nearest_embeddings", sample_dir)
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)


def test_raises_when_score_overflows_bigint(spark):
    def get_top_score(magnitude):
        rows = [(1, [magnitude, magnitude]), (2, [magnitude, magnitude - 1])]
        df = create_small_df(spark, rows, "vec_id bigint, embedding array<bigint>")
        return top_k(df, df, k=1).first().score

    assert get_top_score(2**31) == 2**63 - 2**31
    with pytest.raises(Exception, match="does not fit"):
        get_top_score(2**31 + 1)
