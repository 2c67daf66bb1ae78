"""Array-based random forest representation for vectorized batch inference.

Predictions match MLlib's, which builds objects for every node and traverses them row by row.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.models import histograms
from gaugeflow.models.histograms import LEAF, BinnedRows, TreeTraversal, Route

cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlatForest:
    """A forest built from a table of ``nodes``, where the root of each ``tree`` has ``id`` 0.

    A split node has a ``feature``, a ``threshold``, ``left`` and ``right`` children, and its
    reduction in squared error (``removed``); a leaf has a ``mean``. ``importances`` holds each
    feature's share of a tree's error reduction, averaged over the trees with at least one split.
    """

    def __init__(self, nodes: pa.Table, n_features: int) -> None:
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        feature = columns["feature"]
        threshold = columns["threshold"]
        self._edges = [
            np.unique(threshold[feature == feature_idx])
            for feature_idx in range(n_features)
        ]
        self._n_bins = 1 + max(map(len, self._edges))
        columns["cut"] = np.full(len(nodes), self._n_bins - 1)
        for feature_idx, edges in enumerate(self._edges):
            columns["cut"][feature == feature_idx] = np.searchsorted(
                edges, threshold[feature == feature_idx]
            )

        self._trees = []
        importance_sums = np.zeros(n_features)
        roots = np.flatnonzero(columns["id"] == 0)
        for tree_slice in map(slice, roots, [*roots[1:], None]):
            tree = {name: column[tree_slice] for name, column in columns.items()}
            self._trees.append(_flatten_tree(tree, self._n_bins))
            is_split = tree["feature"] != LEAF
            gains = np.bincount(
                tree["feature"][is_split], tree["removed"][is_split], n_features
            )
            importance_sums += gains / (gains.sum() or 1)
        self.importances = importance_sums / (importance_sums.sum() or 1)

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self._trees)

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's mean leaf value across all trees, given one array per feature."""
        bin_indices = np.column_stack(list(map(np.searchsorted, self._edges, features)))
        binned_rows = BinnedRows(
            bin_indices.astype(np.min_scalar_type(self._n_bins - 1)), self._n_bins
        )
        row_indices = np.arange(len(bin_indices))
        total = np.zeros(len(bin_indices))
        row_offsets = row_indices * binned_rows.width
        for traversal, means in self._trees:
            total += means.take(traversal.nodes(binned_rows, row_indices, row_offsets))
        return total / self.n_trees

    def prediction(self, feature_cols: Sequence[str]) -> Column:
        """Return a prediction column. The feature columns must not contain null or NaN."""

        def predict(*columns: pa.Array) -> pa.Array:
            if len(columns) != len(self._edges):
                raise ValueError(f"The forest takes {len(self._edges)} features")
            values = [column.to_numpy(zero_copy_only=False) for column in columns]
            return pa.array(self.predict(values))

        return F.arrow_udf(predict, "double")(
            *[F.col(name).cast("double") for name in feature_cols]
        )


def _flatten_tree(
    tree: Mapping[str, np.ndarray], n_bins: int
) -> tuple[TreeTraversal, np.ndarray]:
    """Renumber nodes breadth-first so that siblings are adjacent. Each leaf points to itself."""
    levels = [np.zeros(1, np.intp)]
    while len(parents := levels[-1][tree["feature"][levels[-1]] != LEAF]):
        levels.append(
            np.column_stack([tree["left"][parents], tree["right"][parents]]).ravel()
        )
    order = np.concatenate(levels)
    is_split = tree["feature"][order] != LEAF
    left_child = np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(order)))
    route = Route.of(tree["feature"][order] * is_split, tree["cut"][order], left_child)
    return TreeTraversal([route] * (len(levels) - 1), n_bins), tree["mean"][order]
