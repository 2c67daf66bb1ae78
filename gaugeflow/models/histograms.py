"""Task-side random forest training: bin examples, build per-node histograms and select splits.

Each histogram cell is a complex number: the real part is the total example weight and the
imaginary part is the weighted label sum, so one pass accumulates both. Histograms from different
partitions can be merged by addition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, factorial
from typing import NamedTuple

import numpy as np

LEAF = -1
# A tree level is an array of NODE records. Rows whose bin is above ``cut`` go right, and the
# children of a level's k-th split are nodes ``2k`` and ``2k + 1`` of the next level.
NODE = np.dtype([("feature", "i2"), ("cut", "i4"), ("left", "c16"), ("right", "c16")])

# Sized so that a block's arrays fit in the CPU cache.
_BLOCK_ROWS = 32_768
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_FIRST_NONZERO_DRAW = int(np.flatnonzero(_BOOTSTRAP_COUNTS)[0])
# Near the root, evaluating every node on 64 rows at once is faster than per-row traversal.
# The bitmaps cost one bit per row, feature and bin, so they are only used for small bin counts.
_BITWISE_LEVELS, _BITWISE_BINS = 6, 64


class BinnedRows:
    """Bin indices stored row-major in ``numbers``, with ``width`` features per row.

    ``above[feature, cut]`` is a bitmap of the rows that the split sends to the right child.
    """

    def __init__(self, rows: np.ndarray, max_bins: int) -> None:
        self.numbers = rows.ravel()
        self.width = rows.shape[1]
        self.above = None
        if max_bins <= _BITWISE_BINS:
            columns = np.pad(rows, [(0, -len(rows) % 64), (0, 0)]).T.copy()
            bitmaps = [np.packbits(columns > cut, axis=1) for cut in range(max_bins)]
            self.above = np.stack(bitmaps, axis=1).view(np.uint64)

    def at(
        self, offsets: np.ndarray, feature: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return each row's bin for its node's feature, given the rows' start ``offsets``."""
        indices = _at(feature, node)
        indices += offsets
        return _at(self.numbers, indices)

    def paths(self, splits: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return one byte per row, with bit k set if the row goes right at level k.

        ``splits`` holds, for each level, the feature and cut of every possible path so far.
        """
        node_masks = np.empty((2 ** len(splits), self.above.shape[2]), np.uint64)
        node_masks[0], paths = ~np.uint64(0), np.uint64(0)
        for depth, split in enumerate(splits):
            left = node_masks[: 2**depth]
            right = node_masks[2**depth : 2 ** (depth + 1)]
            left ^= np.bitwise_and(left, self.above[split], out=right)
            goes_right = np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8))
            paths |= goes_right.view(np.uint64) << np.uint64(depth)
        return paths.view(np.uint8)


class ExampleBlock(NamedTuple):
    """A block of binned training examples, uniquely identified by ``name``."""

    name: tuple[int, int]
    bins: BinnedRows
    labels: np.ndarray


class Route(NamedTuple):
    """Routing table for one tree level. A row's child index is ``(carry[node] + bin) >> 32``."""

    feature: np.ndarray
    carry: np.ndarray

    @classmethod
    def of(cls, feature: np.ndarray, cut: np.ndarray, child: np.ndarray) -> "Route":
        """Build a route to ``child``, or to ``child + 1`` for rows whose bin is above ``cut``."""
        return cls(
            feature.astype(np.intp), ((child.astype(np.int64) + 1) << 32) - 1 - cut
        )


class TreeTraversal:
    """Routes rows down a tree from the root, one level at a time."""

    def __init__(self, routes: Sequence[Route], max_bins: int) -> None:
        self._upper, self._ends = [], np.zeros(1, np.intp)
        for feature, carry in routes[
            : _BITWISE_LEVELS if max_bins <= _BITWISE_BINS else 0
        ]:
            child, low_bits = np.divmod(_at(carry, self._ends), 2**32)
            self._upper.append((_at(feature, self._ends), 2**32 - 1 - low_bits))
            self._ends = np.append(child, child + 1)
        self._lower = routes[len(self._upper) :]

    def nodes(
        self, bins: BinnedRows, rows: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the final node index for each of ``rows``, whose bins start at ``offsets``."""
        node = (
            _at(self._ends, _at(bins.paths(self._upper), rows))
            if self._upper
            else np.intp(0)
        )
        for feature, carry in self._lower:
            row_bins = bins.at(offsets, feature, node)
            node = _at(carry, node)
            node += row_bins
            node >>= 32
        return node


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values: all if they fit, else those nearest to even quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < max_bins:
        return midpoints
    steps = np.arange(1, max_bins)
    ranks = (np.cumsum(counts) - counts / 2)[1:]
    nearest = np.searchsorted(ranks, steps * len(values) / max_bins, "right")
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


@dataclass(frozen=True)
class Grower:
    """Training parameters and logic shared by all tasks. Labels are stored relative to ``centre``.

    Bootstrap samples and candidate features are derived from ``seed``, so they never need to be
    stored or transferred.
    """

    edges: Sequence[np.ndarray]
    centre: float
    max_bins: int
    tried_per_split: int
    min_leaf: int
    seed: int

    @classmethod
    def fitted_to(cls, values: np.ndarray, max_bins: int, **params: int) -> "Grower":
        """Fit bin edges and the label centre to ``values``: a row of labels, then one per feature."""
        edges = [compute_bin_edges(feature, max_bins) for feature in values[1:]]
        return cls(edges, float(np.median(values[0])), max_bins, **params)

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(self.max_bins - 1)

    def binned(self, values: np.ndarray) -> list[tuple[bytes, bytes]]:
        """Bin the examples and serialize them as one ``(bins, labels)`` pair per block."""
        columns = map(np.searchsorted, self.edges, values[1:])
        bins = np.column_stack([column.astype(self.bin_type) for column in columns])
        labels = values[0] - self.centre
        spans = [
            slice(start, start + _BLOCK_ROWS)
            for start in range(0, len(labels), _BLOCK_ROWS)
        ]
        return [(bins[span].tobytes(), labels[span].tobytes()) for span in spans]

    def block(self, part: int, number: int, bins: bytes, labels: bytes) -> ExampleBlock:
        """Deserialize a block produced by ``binned``."""
        rows = np.frombuffer(bins, self.bin_type).reshape(-1, len(self.edges))
        return ExampleBlock(
            (part, number), BinnedRows(rows, self.max_bins), np.frombuffer(labels)
        )

    def bootstrap(
        self, tree: int, block: ExampleBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and counts of a tree's Poisson(1) bootstrap sample of a block."""
        n = len(block.labels)
        draws = np.random.SFC64(self._entropy(tree, 0, *block.name)).random_raw(
            n // 4 + 1
        )
        draws = draws.view(np.uint16)[:n]
        rows = np.flatnonzero(draws >= _FIRST_NONZERO_DRAW)
        return rows, _at(_BOOTSTRAP_COUNTS, _at(draws, rows))

    def histogram(
        self, tree: int, levels: Sequence[np.ndarray], blocks: Sequence[ExampleBlock]
    ) -> np.ndarray:
        """Aggregate examples by candidate feature, node and bin for the level after ``levels``."""
        candidates = np.pad(self._tried(tree, levels), [(0, 0), (0, 1)]).copy()
        traversal = TreeTraversal(
            [self._route(level) for level in levels], self.max_bins
        )
        # An extra dummy node collects the rows that have already reached a leaf.
        totals = np.zeros(
            (len(candidates), candidates.shape[1] * self.max_bins), complex
        )
        for block in blocks:
            rows, weights = self.bootstrap(tree, block)
            row_stats = weights.astype(complex)
            offsets = rows * block.bins.width
            np.multiply(weights, _at(block.labels, rows), out=row_stats.imag)
            node = traversal.nodes(block.bins, rows, offsets)
            first_cell = node * self.max_bins
            for feature, total in zip(candidates, totals):
                np.add.at(
                    total, first_cell + block.bins.at(offsets, feature, node), row_stats
                )
        return totals.reshape(len(candidates), -1, self.max_bins)[:, :-1]

    def best_splits(
        self, tree: int, levels: Sequence[np.ndarray], histogram: np.ndarray
    ) -> np.ndarray:
        """Build the next level from each node's highest-gain split; nodes with no gain are leaves."""
        candidates = self._tried(tree, levels)
        by_node = histogram.reshape(*candidates.shape, self.max_bins).transpose(1, 0, 2)
        # Skip empty cells: they dominate deep levels, and cutting after one gives a duplicate split.
        nonempty = np.flatnonzero(by_node.real > 0)
        cumulative = np.zeros(by_node.shape, complex)
        by_node[..., :0:-1].cumsum(axis=2, out=cumulative[..., -2::-1])
        right = cumulative.take(nonempty)
        left = by_node.cumsum(axis=2, out=cumulative).take(nonempty)
        is_valid = np.minimum(left.real, right.real) >= self.min_leaf
        gains = np.zeros(len(left))
        gains[is_valid] = gain(left[is_valid], right[is_valid])

        level = np.zeros(len(by_node), NODE)
        max_gain = np.zeros(len(by_node))
        nodes = nonempty // by_node[0].size
        np.maximum.at(max_gain, nodes, gains)
        tied = np.flatnonzero(gains == max_gain[nodes])
        best = tied[np.diff(nodes[tied], prepend=-1) > 0]
        node_ids, slots, cuts = np.unravel_index(nonempty[best], by_node.shape)
        level["feature"][node_ids], level["cut"][node_ids] = (
            candidates[slots, node_ids],
            cuts,
        )
        level["left"][node_ids], level["right"][node_ids] = left[best], right[best]
        level["feature"][max_gain == 0] = LEAF
        return level

    def _tried(self, tree: int, levels: Sequence[np.ndarray]) -> np.ndarray:
        rng = np.random.default_rng(self._entropy(tree, 1, len(levels)))
        draws = rng.random((count_open_nodes(levels), len(self.edges)))
        return draws.argsort(axis=1)[:, : self.tried_per_split].T

    def _route(self, level: np.ndarray) -> Route:
        feature = np.append(level["feature"], LEAF)
        cut = np.append(level["cut"], 0)
        is_split = feature != LEAF
        child = np.where(is_split, np.cumsum(is_split) - 1, is_split.sum()) * 2
        return Route.of(
            feature * is_split, np.where(is_split, cut, self.max_bins - 1), child
        )

    def _entropy(self, *names: int) -> list[int]:
        return [self.seed % 2**64, *names]


def count_open_nodes(levels: Sequence[np.ndarray]) -> int:
    """Return the number of nodes in the level after ``levels``."""
    return 2 * int((levels[-1]["feature"] != LEAF).sum()) if levels else 1


def gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each split's variance reduction, or 0 if the means differ only by rounding error."""
    means = left.imag / left.real, right.imag / right.real
    delta = np.abs(means[0] - means[1])
    left_frac = left.real / (left.real + right.real)
    return np.where(
        delta > 1e-10 * np.abs(means[0]), left_frac * (1 - left_frac) * delta**2, 0.0
    )


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[places]`` using NumPy's fastest indexing path."""
    return values.take(places, mode="wrap")
