"""Tree ensemble representation and vectorized batch scoring within a task.

A batch is passed as ``columns``: a matrix of shape ``(n_inputs, n_rows)``.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Node(NamedTuple):
    """A leaf with a ``value``, or a split that routes inputs below ``threshold`` to the ``left`` child."""

    depth: int
    value: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None
    gain: float | None = None


# The root is at index 0, and split nodes reference their children by list index.
Tree = list[Node]


def input_columns(inputs: pa.ListArray, n_inputs: int) -> np.ndarray:
    """Convert per-row input arrays to a ``columns`` matrix. Null inputs become NaN."""
    return (
        inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_inputs).T.copy()
    )


def predict_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row.

    For shallow trees, evaluating every split on entire columns is faster than traversing the tree row by row.
    """
    index_dtype = np.int16 if len(tree) < 2**15 else np.int32

    def traverse(node_index: int):
        node = tree[node_index]
        if node.feature is None:
            return index_dtype(node_index)
        left = traverse(node.left)
        right = traverse(node.right)
        return right + (columns[node.feature] < node.threshold) * (left - right)

    return np.broadcast_to(traverse(0), columns.shape[1]).astype(np.intp)


def predict_tree(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    return np.array([node.value for node in tree])[predict_leaf_indices(tree, columns)]


class Ensemble(NamedTuple):
    """Boosted trees. A row's margin (log-odds of a price increase) is ``base_margin`` plus one leaf value per tree."""

    input_names: tuple[str, ...]
    base_margin: float
    trees: list[Tree]

    def first(self, n_trees: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        return self._replace(trees=self.trees[:n_trees])

    def staged_margins(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each tree."""
        margins = np.full(columns.shape[1], self.base_margin)
        for tree in self.trees:
            margins = margins + predict_tree(tree, columns)
            yield margins

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Return the margins of the full ensemble. Rows that reach the same leaves get identical margins."""
        leaf_values = (predict_tree(tree, columns) for tree in self.trees)
        return sum(leaf_values, np.full(columns.shape[1], self.base_margin))

    def as_row(self) -> dict:
        """Serialize the model as a single row of a multi-model table."""
        return {
            "feature_names": self.input_names,
            "base_margin": self.base_margin,
            "nodes": self.node_rows(),
        }

    def node_rows(self) -> list[dict]:
        """Flatten the trees into node table rows."""
        rows = []
        for tree_index, tree in enumerate(self.trees):
            root_id = len(rows)
            for node in tree:
                is_leaf = node.feature is None
                rows.append(
                    {
                        "node_id": len(rows),
                        "tree_index": tree_index,
                        "node_depth": node.depth,
                        "feature_index": node.feature,
                        "threshold": node.threshold,
                        "left_id": None if is_leaf else root_id + node.left,
                        "right_id": None if is_leaf else root_id + node.right,
                        "gain": node.gain,
                        "leaf_value": node.value if is_leaf else None,
                    }
                )
        return rows


def is_whole(row: Mapping) -> bool:
    """Return whether a node row has its required fields: a leaf's value, or a split's condition and children."""
    required_fields = (
        ("feature_index", "threshold", "left_id", "right_id")
        if _is_split(row)
        else ("leaf_value",)
    )
    return all(row[name] is not None for name in required_fields)


def build_ensemble(
    input_names: Sequence[str], base_margin: float, node_rows: Sequence[Mapping]
) -> Ensemble:
    """Rebuild an ensemble from node table rows, which may be in any order.

    Incomplete nodes follow SQL null semantics: a split with no condition routes every row
    right, and a missing child or leaf value contributes zero.
    """
    rows_by_tree: dict[int, list[Mapping]] = {}
    for row in sorted(
        node_rows,
        key=lambda row: (row["tree_index"], row["node_depth"], row["node_id"]),
    ):
        rows_by_tree.setdefault(row["tree_index"], []).append(row)
    return Ensemble(
        tuple(input_names),
        base_margin,
        [_build_tree(rows) for rows in rows_by_tree.values()],
    )


def _is_split(row: Mapping) -> bool:
    return row["left_id"] is not None or row["right_id"] is not None


def _build_tree(rows: list[Mapping]) -> Tree:
    index_by_id = {row["node_id"]: index for index, row in enumerate(rows)}

    def build_node(row: Mapping) -> Node:
        if not _is_split(row):
            return Node(row["node_depth"], row["leaf_value"] or 0.0)
        condition = row["feature_index"], row["threshold"]
        children = (
            index_by_id.get(row[side], len(rows)) for side in ("left_id", "right_id")
        )
        return Node(
            row["node_depth"],
            0.0,
            *((0, -np.inf) if None in condition else condition),
            *children,
            row["gain"]
        )

    tree = [build_node(row) for row in rows]
    has_missing_child = any(len(rows) in (node.left, node.right) for node in tree)
    return [*tree, Node(tree[-1].depth + 1)] if has_missing_child else tree
