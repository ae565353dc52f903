"""Load and score tip models saved as either tree node tables or Spark ML pipelines."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from farehouse.errors import MissingArtifactError
from farehouse.functions.names import quote_identifier
from farehouse.operators.frames import create_report_df
from farehouse.tips.features import PREDICTION, require_features

# Sentinel `feature_no` for leaf nodes.
_LEAF = -1

# Number of depth-5 trees that fit in one generated method within the JVM's JIT size limit.
_TREES_PER_METHOD = 3


@dataclass(frozen=True)
class Tree:
    """A regression tree. Values <= the threshold go left; all others, including nulls, go right.

    `nodes` maps each `node_no` to its row of the node table, and `inputs` maps each `feature_no` to
    its name. The tree compiles to one nested conditional expression, with no UDF, join or shuffle.
    """

    nodes: Mapping[int, Row]
    inputs: Mapping[int, str]

    def tested_features(self) -> list[str]:
        """Return the split feature of each internal node."""
        feature_indices = (node.feature_no for node in self.nodes.values())
        return [self.inputs[index] for index in feature_indices if index != _LEAF]

    def output(self) -> Column:
        """Return an expression for the weighted value of the leaf that each row reaches."""
        return F.expr(self._subtree(0))

    def _subtree(self, node_no: int) -> str:
        """Render a subtree as SQL, which takes a single call to Spark instead of several per node."""
        node = self.nodes[node_no]
        if node.feature_no == _LEAF:
            return _double_literal(node.tree_weight * node.leaf_value)
        condition = f"{quote_identifier(self.inputs[node.feature_no])} <= {_double_literal(node.threshold)}"
        return f"if({condition}, {self._subtree(node.left_no)}, {self._subtree(node.right_no)})"


def _double_literal(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def isolate_in_codegen(expr: Column) -> Column:
    """Return an equivalent expression that Spark compiles into a separate method.

    Repeating the expression triggers subexpression elimination. Inlining many trees would produce
    one method too large for the JVM to optimise, making scoring several times slower.
    """
    return greatest(expr, expr)


def _sum_of_trees(outputs: Sequence[Column]) -> Column:
    """Sum tree outputs pairwise to keep the expression shallow for large ensembles."""
    if len(outputs) <= _TREES_PER_METHOD:
        return isolate_in_codegen(sum(outputs, lit(0.0)))
    middle = len(outputs) // 2
    return _sum_of_trees(outputs[:middle]) + _sum_of_trees(outputs[middle:])


@dataclass(frozen=True)
class TreeModel:
    """An additive ensemble of regression trees and its ordered input feature names."""

    features: Sequence[str]
    trees: Sequence[Tree]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        require_features(self.features, df.columns)
        return df.withColumn(
            PREDICTION, _sum_of_trees([tree.output() for tree in self.trees])
        )


def load_tree_models(inputs_df: DataFrame, nodes_df: DataFrame) -> dict[int, TreeModel]:
    """Load all versions by collecting both model tables, which do not grow with trip volume."""
    inputs_by_version: dict[int, dict[int, str]] = defaultdict(dict)
    for row in inputs_df.collect():
        inputs_by_version[row.model_version][row.feature_no] = row.feature_name
    trees: dict[int, dict[int, dict[int, Row]]] = defaultdict(lambda: defaultdict(dict))
    for row in nodes_df.collect():
        trees[row.model_version][row.tree_no][row.node_no] = row
    return {
        version: TreeModel(
            [name for _, name in sorted(feature_names.items())],
            [
                Tree(trees[version][tree_no], feature_names)
                for tree_no in sorted(trees[version])
            ],
        )
        for version, feature_names in sorted(inputs_by_version.items())
    }


def load_tree_model(
    inputs_df: DataFrame, nodes_df: DataFrame, version: int
) -> TreeModel:
    """Load one version from the two model tables."""
    version_filter = col("model_version") == version
    models = load_tree_models(
        inputs_df.filter(version_filter), nodes_df.filter(version_filter)
    )
    if version not in models:
        raise MissingArtifactError(f"The model tables hold no version {version}.")
    return models[version]


@dataclass(frozen=True)
class FittedModel:
    """A fitted Spark ML pipeline whose first stage is a VectorAssembler."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        """Load a pipeline saved by any Spark job and set it to keep rows with null features."""
        pipeline = PipelineModel.load(path)
        if not isinstance(pipeline.stages[0], VectorAssembler):
            raise ValueError(
                f"The first stage of the model at {path} is no VectorAssembler."
            )
        pipeline.stages[0].setHandleInvalid("keep")
        return cls(pipeline)

    @property
    def features(self) -> Sequence[str]:
        """The names of the expected features, in order."""
        return list(self.pipeline.stages[0].getInputCols())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        require_features(self.features, df.columns)
        return self.pipeline.transform(df).select(*df.columns, PREDICTION)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return one row per input feature with its normalised, gain-based importance."""
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        rows = zip(range(len(importances)), self.features, importances, strict=True)
        return create_report_df(
            spark, rows, "feature_no int, feature_name string, importance double"
        )


TipModel = TreeModel | FittedModel
