"""Read and write forests in MLlib's ``RandomForestRegressionModel`` format."""

import json
import sys
import time
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from gaugeflow.files import Location, MissingInputError
from gaugeflow.models.flat_forest import FlatForest
from gaugeflow.models.histograms import LEAF, NODE, Grower, gain
from gaugeflow.models.pooled import Batches
from gaugeflow.sources.tables import create_small_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_SCHEMA = """
    tree bigint, id bigint, weight double, mean double, feature bigint, threshold double,
    gain double, child bigint
"""
# Predictions and feature importances don't use node impurity (variance), so it is saved as NaN.
_NODE_DATA_EXPR = f"""
    struct(
        int(id) AS id,
        mean AS prediction,
        double('NaN') AS impurity,
        array(weight, weight * mean, double('NaN')) AS impurityStats,
        bigint(weight) AS rawCount,
        gain,
        int(child) AS leftChild,
        int(IF(feature = {LEAF}, child, child + 1)) AS rightChild,
        struct(
            int(feature) AS featureIndex,
            IF(feature = {LEAF}, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData
"""
_MLLIB_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, gain: double, leftChild: int,
        rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""


def save_forest(
    trees: Sequence[bytes],
    grower: Grower,
    params: Mapping[str, object],
    folder: Location,
) -> int:
    """Save the output of ``grow_forest`` with the MLlib ``params`` and return the node count."""
    spark = folder.spark

    def build_metadata(
        class_name: str, param_map: Mapping[str, object], **extra: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark_version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps({**header, "paramMap": param_map, **extra})

    def deserialize_trees(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                yield _nodes_to_batch(
                    row["tree"], np.frombuffer(row["nodes"], NODE), grower
                )

    spark_version = spark.version
    trees_df = create_small_df(
        spark, list(enumerate(trees)), "tree bigint, nodes binary"
    )
    nodes_df = trees_df.coalesce(1).mapInArrow(deserialize_trees, _NODE_SCHEMA)
    nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA_EXPR).write.parquet(
        (folder / "data").uri
    )
    tree_metadata = [
        (n, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for n in range(len(trees))
    ]
    tree_metadata_df = create_small_df(
        spark, tree_metadata, "_1 int, _2 string, _3 double"
    )
    tree_metadata_df.coalesce(1).write.parquet((folder / "treesMetadata").uri)
    dimensions = {"numFeatures": len(grower.edges), "numTrees": len(trees)}
    metadata = build_metadata("RandomForestRegressionModel", params, **dimensions)
    (folder / "metadata" / "part-00000").write_text(metadata)
    return sum(
        1 + 2 * int((np.frombuffer(t, NODE)["feature"] != LEAF).sum()) for t in trees
    )


def read_forest(folder: Location) -> FlatForest:
    """Load a forest written by ``save_forest`` or by MLlib."""
    metadata_files = folder.find("metadata/part-*")
    if not metadata_files:
        raise MissingInputError(f"No forest has been saved at {folder.uri}")
    metadata = json.loads((folder / metadata_files[0]).read_text())
    raw_df = folder.spark.read.schema(_MLLIB_SCHEMA).parquet((folder / "data").uri)
    nodes_df = raw_df.select("treeID", "nodeData.*").selectExpr(
        "treeID AS tree",
        "id",
        "prediction AS mean",
        "split.featureIndex AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "leftChild AS left",
        "rightChild AS right",
        "gain * impurityStats[0] AS removed",
    )
    forest = FlatForest(nodes_df.toArrow(), metadata["numFeatures"])
    if forest.n_trees != metadata["numTrees"]:
        raise MissingInputError(f"The forest at {folder.uri} lacks some of its trees")
    return forest


def _nodes_to_batch(tree: int, nodes: np.ndarray, grower: Grower) -> pa.RecordBatch:
    """Convert a tree to one row per node, including the leaves below its last level."""
    split_indices = np.flatnonzero(nodes["feature"] != LEAF)
    splits = nodes[split_indices]
    children = np.column_stack([splits["left"], splits["right"]])
    totals = np.append(nodes[0]["left"] + nodes[0]["right"], children)
    edge_offsets = np.cumsum([0, *map(len, grower.edges)])[splits["feature"]]

    def pad_leaves(values: np.ndarray) -> np.ndarray:
        column = np.full(len(totals), LEAF, values.dtype)
        column[split_indices] = values
        return column

    return pa.record_batch(
        {
            "tree": np.full(len(totals), tree),
            "id": np.arange(len(totals)),
            "weight": totals.real.copy(),
            "mean": grower.centre + totals.imag / totals.real.clip(1),
            "feature": pad_leaves(splits["feature"].astype(np.int64)),
            "threshold": pad_leaves(
                np.concatenate(grower.edges)[edge_offsets + splits["cut"]]
            ),
            "gain": pad_leaves(gain(splits["left"], splits["right"])),
            "child": pad_leaves(1 + 2 * np.arange(len(splits))),
        }
    )
