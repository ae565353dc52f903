"""Convert fitted trees to a Spark ML model that supports standard persistence and scoring."""

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from farehouse.scratch import temporary_folder
from farehouse.sources.storage import Storage
from farehouse.tips.boosting import FittedTree

# Schemas of the tables that Spark ML uses to persist a tree ensemble.
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)

BinEdges = Sequence[Sequence[float]]


def to_gbt_model(
    spark: SparkSession,
    trees: Sequence[FittedTree],
    bin_edges: BinEdges,
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Build a GBT model from trees fitted on `bin_edges`, using the params of `estimator`."""

    def build_metadata(class_name: str, params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": len(bin_edges),
                "numTrees": len(trees),
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), float(tree.weight))
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in _node_rows(tree, bin_edges)
    ]
    with temporary_folder(spark) as model_dir:
        model_metadata = build_metadata("GBTRegressionModel", params).encode()
        Storage(spark, f"{model_dir}/metadata").write_bytes(
            "part-00000", model_metadata
        )
        spark.createDataFrame(tree_metadata, _TREE_METADATA_SCHEMA).write.parquet(
            f"{model_dir}/treesMetadata"
        )
        spark.createDataFrame(nodes, _NODE_SCHEMA).write.parquet(f"{model_dir}/data")
        return GBTRegressionModel.load(model_dir)


def _node_rows(tree: FittedTree, bin_edges: BinEdges) -> Iterator[tuple]:
    for node_id, (node, children) in enumerate(
        zip(tree.nodes, tree.child_numbers(), strict=True)
    ):
        count, _, sum_squares = stats = node.sums.tolist()
        variance = max(sum_squares / count - node.value**2, 0.0)
        threshold = (
            [float(bin_edges[node.feature][node.last_left_bin])] if children else []
        )
        left, right = children or (-1, -1)
        split = node.feature, threshold, -1
        yield node_id, node.value, variance, stats, int(
            count
        ), node.gain, left, right, split
