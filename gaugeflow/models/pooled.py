"""Distributed training of a single random forest.

Examples are binned once, to one byte per feature. At each tree level, every task builds partial
histograms by node and bin, which are then merged per tree to select the splits. MLlib's trainer
uses the same algorithm, but stores two numbers per example and tree and rewrites one at each level.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeflow.models import histograms
from gaugeflow.models.histograms import NODE, ExampleBlock, Grower, count_open_nodes
from gaugeflow.session import cached

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_SPLIT_DTYPE = np.dtype([(name, NODE[name]) for name in ("feature", "cut")])


def build_binned_blocks(examples: DataFrame, grower: Grower) -> DataFrame:
    """Bin each partition into serialized blocks. Expects the label column first, then features."""

    def bin_partition(batches: Batches) -> Batches:
        if batches := list(batches):
            values = to_column_matrix(pa.Table.from_batches(batches))
            for block_id, (bins, labels) in enumerate(grower.binned(values)):
                yield pa.record_batch(
                    {"number": [block_id], "bins": [bins], "labels": [labels]}
                )

    blocks = examples.mapInArrow(
        bin_partition, "number bigint, bins binary, labels binary"
    )
    return blocks.select(F.spark_partition_id().alias("part"), "*")


def to_column_matrix(examples: pa.Table) -> np.ndarray:
    """Convert an Arrow table to a float matrix with one row per table column."""
    values = np.array([column.to_numpy() for column in examples.columns], float)
    if not np.isfinite(values).all():
        raise ValueError("The labels and features of examples must be finite numbers")
    return values


def grow_forest(
    blocks: DataFrame, grower: Grower, n_trees: int, max_depth: int, tasks: int
) -> list[bytes]:
    """Train a forest on ``blocks`` across ``tasks`` tasks; return each tree's nodes in level order."""
    if tasks <= 1:
        return _grow_in_single_task(blocks, grower, n_trees, max_depth)
    trees: list[list[np.ndarray]] = [[] for _ in range(n_trees)]
    splits_rdd = None
    with cached(blocks.repartitionById(tasks, "part")) as partitioned_blocks:
        for _ in range(max_depth):
            active_trees = {
                tree: [
                    level[list(_SPLIT_DTYPE.names)].astype(_SPLIT_DTYPE)
                    for level in levels
                ]
                for tree, levels in enumerate(trees)
                if count_open_nodes(levels)
            }
            if not active_trees:
                break
            splits_rdd = _grow_next_level(
                partitioned_blocks, grower, active_trees, tasks
            ).rdd
            for tree, level in _collect_and_release(splits_rdd):
                trees[tree].append(np.frombuffer(level, NODE))
    if splits_rdd is not None:
        # Shuffles upstream of the blocks were skipped by cleanup while the blocks were cached.
        splits_rdd.cleanShuffleDependencies()
    return [np.concatenate(levels).tobytes() for levels in trees]


def _collect_and_release(rdd: RDD) -> list[Row]:
    """Collect an RDD and delete its shuffle files, which Spark otherwise keeps until driver GC."""
    rows = rdd.collect()
    rdd.cleanShuffleDependencies()
    return rows


def _grow_next_level(
    partitioned_blocks: DataFrame,
    grower: Grower,
    active_trees: dict[int, Sequence[np.ndarray]],
    tasks: int,
) -> DataFrame:
    def build_histograms(batches: Batches) -> Batches:
        blocks = _deserialize_blocks(batches, grower)
        for tree, levels in active_trees.items():
            cells = grower.histogram(tree, levels, blocks).ravel()
            nonempty = cells.real > 0
            nonempty_cells = cells[nonempty]
            arrays = (
                np.packbits(nonempty),
                nonempty_cells.real.astype(np.uint32),
                nonempty_cells.imag,
            )
            columns = [[tree], *([array.tobytes()] for array in arrays)]
            yield pa.record_batch(columns, ["tree", "filled", "weights", "sums"])

    def select_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        levels = active_trees[tree]
        cells = np.zeros(
            grower.tried_per_split * count_open_nodes(levels) * grower.max_bins, complex
        )
        # Sum in a fixed order so that ties between splits are broken deterministically.
        for partial in partials.sort_by("task").to_pylist():
            nonempty = (
                np.unpackbits(np.frombuffer(partial["filled"], np.uint8))
                .view(bool)
                .nonzero()
            )
            cells.real[nonempty] += np.frombuffer(partial["weights"], np.uint32)
            cells.imag[nonempty] += np.frombuffer(partial["sums"])
        level = grower.best_splits(tree, levels, cells)
        return pa.table({"tree": [tree], "level": [level.tobytes()]})

    return (
        partitioned_blocks.mapInArrow(
            build_histograms, "tree bigint, filled binary, weights binary, sums binary"
        )
        .withColumn("task", F.spark_partition_id())
        .repartition(tasks, "tree")
        .groupBy("tree")
        .applyInArrow(select_splits, "tree bigint, level binary")
    )


def _grow_in_single_task(
    blocks: DataFrame, grower: Grower, n_trees: int, max_depth: int
) -> list[bytes]:
    """Train on a small dataset in one task, which avoids shuffling histograms between levels."""

    def grow_trees(batches: Batches) -> Batches:
        local_blocks = _deserialize_blocks(batches, grower)
        for tree in range(n_trees):
            levels = []
            while len(levels) < max_depth and count_open_nodes(levels):
                levels.append(
                    grower.best_splits(
                        tree, levels, grower.histogram(tree, levels, local_blocks)
                    )
                )
            yield pa.record_batch({"nodes": [np.concatenate(levels).tobytes()]})

    trees_df = blocks.repartition(1).mapInArrow(grow_trees, "nodes binary")
    return [bytes(row.nodes) for row in _collect_and_release(trees_df.rdd)]


def _deserialize_blocks(batches: Batches, grower: Grower) -> list[ExampleBlock]:
    blocks = [grower.block(**row) for batch in batches for row in batch.to_pylist()]
    return sorted(blocks, key=lambda block: block.name)
