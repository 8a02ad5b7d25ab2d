"""Additive regression tree ensemble, shared by exported and newly trained models."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Node = Mapping[str, Any]
Batch = Mapping[str, np.ndarray]


class Ensemble:
    """Tree ensemble that predicts ``base_score`` plus the sum of one leaf value per tree.

    Each node has ``tree_no``, ``node_no`` and either a ``leaf`` or a ``feature``. Node 0 is the root. At node n,
    a row goes to child 2n+1 if its feature value is below ``threshold``, and to child 2n+2 otherwise.
    """

    def __init__(self, base_score: float, nodes: Iterable[Node]):
        self.base_score = base_score
        self.nodes = sorted(
            map(dict, nodes), key=lambda node: (node["tree_no"], node["node_no"])
        )
        self.features = sorted({node.get("feature") for node in self.nodes} - {None})
        self._trees: dict[int, dict[int, Node]] = {}
        for node in self.nodes:
            self._trees.setdefault(node["tree_no"], {})[node["node_no"]] = node

    @property
    def tree_count(self) -> int:
        return len(self._trees)

    def as_dict(self) -> dict[str, Any]:
        """Return the constructor arguments as a JSON-serializable dict."""
        return {"base_score": self.base_score, "nodes": self.nodes}

    def first(self, tree_count: int) -> Ensemble:
        """Return the ensemble truncated to its first ``tree_count`` trees."""
        trees = list(self._trees.values())[:tree_count]
        return Ensemble(
            self.base_score, [node for tree in trees for node in tree.values()]
        )

    def predict(self, inputs: Batch, row_count: int) -> np.ndarray:
        """Return predictions for a batch of rows, given as one array per feature."""
        base_scores = np.full(row_count, float(self.base_score))
        return sum(self._router.leaves(inputs, row_count), base_scores)

    def predict_by_round(self, inputs: Batch, row_count: int) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each boosting round."""
        predictions = np.full(row_count, float(self.base_score))
        for leaf_values in self._router.leaves(inputs, row_count):
            predictions = predictions + leaf_values
            yield predictions

    @cached_property
    def _router(self) -> BatchRouter:
        return BatchRouter(self._trees.values())


class BatchRouter:
    """Vectorized tree traversal for batches of rows.

    Row sets are represented as bitmasks with one bit per row. Each distinct split condition is evaluated once per
    batch, even if several nodes share it, and all nodes at the same depth are split in one step. For shallow trees
    this is many times faster than row-by-row traversal.
    """

    def __init__(self, trees: Iterable[Mapping[int, Node]]):
        self._tests: dict[tuple[Any, float], int] = {}
        self._layouts = [_TreeLayout(tree, self._tests) for tree in trees]

    def leaves(self, inputs: Batch, row_count: int) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one array per tree."""
        condition_masks = self._passed(inputs, row_count)
        for layout in self._layouts:
            yield layout.leaf_values.take(
                _decode_bitmasks(
                    layout.masks(condition_masks), layout.leaf_digits, row_count
                ),
                mode="wrap",
            )

    def places(
        self, inputs: Batch, row_count: int, leaf_nos: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """For each tree, yield the 1-based position of each row's leaf in ``leaf_nos``, or 0 if it is not listed."""
        condition_masks = self._passed(inputs, row_count)
        for layout in self._layouts:
            yield _decode_bitmasks(
                layout.masks(condition_masks), layout.digits(leaf_nos), row_count
            )

    def _passed(self, inputs: Batch, row_count: int) -> np.ndarray:
        condition_masks = np.empty((len(self._tests), (row_count + 7) // 8), np.uint8)
        for (feature, threshold), condition_id in self._tests.items():
            condition_masks[condition_id] = np.packbits(
                inputs[feature] < threshold, bitorder="little"
            )
        return condition_masks


class _TreeLayout:
    """Maps a tree's nodes to array slots, level by level, with all left children before the right children.

    The tree's split conditions are added to ``conditions`` in place.
    """

    def __init__(
        self, tree: Mapping[int, Node], conditions: dict[tuple[Any, float], int]
    ):
        self._slots, self._levels, level = {0: 0}, [], [0]
        while splits := [
            node_no for node_no in level if tree[node_no].get("feature") is not None
        ]:
            condition_ids = [
                conditions.setdefault(
                    (tree[n]["feature"], tree[n]["threshold"]), len(conditions)
                )
                for n in splits
            ]
            self._levels.append(
                (
                    np.array([self._slots[n] for n in splits]),
                    np.array(condition_ids),
                    len(self._slots),
                )
            )
            level = [2 * node_no + offset for offset in (1, 2) for node_no in splits]
            self._slots |= {
                node_no: slot for slot, node_no in enumerate(level, len(self._slots))
            }
        leaves = [
            node_no for node_no in self._slots if tree[node_no].get("feature") is None
        ]
        self.leaf_values = np.array(
            [tree[node_no].get("leaf") for node_no in leaves], float
        )
        self.leaf_digits = self.digits(leaves[1:])

    def digits(self, node_nos: Sequence[int]) -> list[np.ndarray]:
        """For each bit, most significant first, return the slots of the nodes whose 1-based position has it set."""
        slots = np.array([self._slots[node_no] for node_no in node_nos])
        positions = np.arange(1, len(node_nos) + 1)
        return [
            slots[positions >> bit & 1 == 1]
            for bit in reversed(range(len(node_nos).bit_length()))
        ]

    def masks(self, condition_masks: np.ndarray) -> np.ndarray:
        """Return the bitmask of rows that reach each slot, given the bitmask of each split condition."""
        masks = np.empty((len(self._slots), condition_masks.shape[1]), np.uint8)
        masks[0] = 0xFF
        for parents, condition_ids, first_left in self._levels:
            parent_masks = masks[parents]
            first_right = first_left + len(parents)
            left_masks = np.bitwise_and(
                parent_masks,
                condition_masks[condition_ids],
                out=masks[first_left:first_right],
            )
            np.bitwise_xor(
                parent_masks,
                left_masks,
                out=masks[first_right : first_right + len(parents)],
            )
        return masks


def _decode_bitmasks(
    masks: np.ndarray, slots_by_bit: Sequence[np.ndarray], row_count: int
) -> np.ndarray:
    positions = np.zeros(row_count, np.min_scalar_type(2 ** len(slots_by_bit) - 1))
    for slots in slots_by_bit:
        positions += positions
        positions += np.unpackbits(
            np.bitwise_or.reduce(masks[slots]), count=row_count, bitorder="little"
        )
    return positions
