"""Test vectorized ensemble prediction against row-by-row tree traversal."""

from __future__ import annotations

import numpy as np
import pytest

from demandgrid.models.ensemble import Ensemble


def make_random_tree(
    rng: np.random.Generator, depth: int, node_no: int = 0
) -> dict[int, dict]:
    if depth == 0 or (node_no > 6 and rng.random() < 0.1):
        return {node_no: {"leaf": rng.normal()}}
    split = {
        node_no: {
            "feature": "abc"[rng.integers(3)],
            "threshold": float(rng.integers(10)),
        }
    }
    return (
        split
        | make_random_tree(rng, depth - 1, 2 * node_no + 1)
        | make_random_tree(rng, depth - 1, 2 * node_no + 2)
    )


def make_ensemble(trees: list[dict[int, dict]]) -> Ensemble:
    indexed_nodes = [
        ({"tree_no": tree_no, "node_no": node_no}, node)
        for tree_no, tree in enumerate(trees)
        for node_no, node in tree.items()
    ]
    return Ensemble(0.5, [node_key | node for node_key, node in indexed_nodes])


def get_leaf_value(
    tree: dict[int, dict], inputs: dict[str, np.ndarray], row_index: int
) -> float:
    node_no = 0
    while "leaf" not in (node := tree[node_no]):
        node_no = 2 * node_no + (
            1 if inputs[node["feature"]][row_index] < node["threshold"] else 2
        )
    return node["leaf"]


@pytest.mark.parametrize("row_count", [0, 1, 8, 203])
def test_vectorized_prediction_matches_per_row_traversal(row_count):
    rng = np.random.default_rng(3)
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 3, 6, 11)]
    inputs = {
        name: rng.choice([*range(10), np.nan, -np.inf], row_count) for name in "abc"
    }
    expected = np.full(row_count, 0.5)
    for tree, actual in zip(
        trees, make_ensemble(trees).predict_by_round(inputs, row_count), strict=True
    ):
        expected += [
            get_leaf_value(tree, inputs, row_index) for row_index in range(row_count)
        ]
        assert np.array_equal(actual, expected)
    assert np.array_equal(make_ensemble(trees).predict(inputs, row_count), expected)


def test_split_shared_across_trees_reads_feature_once():
    accessed_features = []

    class AccessTrackingDict(dict):
        def __getitem__(self, name):
            accessed_features.append(name)
            return super().__getitem__(name)

    stump = {0: {"feature": "a", "threshold": 1.0}, 1: {"leaf": 1.0}, 2: {"leaf": 2.0}}
    assert make_ensemble([stump] * 40).predict(
        AccessTrackingDict(a=np.arange(3.0)), 3
    ).tolist() == [40.5, 80.5, 80.5]
    assert accessed_features == ["a"]
