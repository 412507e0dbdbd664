"""Partial histograms of pooled forests are reduced one tree at a time."""

import numpy as np

from tarn.operators.learning.pooled_forests import (
    _reduce_partial_sums,
    _TaskLayout,
    _to_record_batch,
    _Tree,
)


def test_partial_sums_are_reduced_lazily_per_tree():
    trees = [_Tree(seed, np.arange(1), 1) for seed in range(50)]
    partial_sums = np.array([[1.0, 1.0], [0.0, 4.0]])
    consumed_tree_ids = []

    def generate_batches():
        for tree_id in np.arange(len(trees)).repeat(3):
            consumed_tree_ids.append(tree_id)
            yield _to_record_batch(tree_id, partial_sums)

    results = _reduce_partial_sums(trees, _TaskLayout(1, 2, 6, 1.0), generate_batches())
    (first_row,) = next(results).to_pylist()
    assert consumed_tree_ids == [0, 0, 0, 1]
    assert np.frombuffer(first_row["numbers"]).tolist() == [0, 0, 24]
    assert [batch["tree"][0].as_py() for batch in results] == list(range(1, 50))
