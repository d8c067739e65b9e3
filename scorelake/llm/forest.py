"""A random forest trained with MLlib and exported to NumPy arrays.

This lets Python code score candidates in-process while it scans a text. Using MLlib's own
``transform`` would require joining the candidates back to their documents.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from scorelake.operators.frames import create_report_df
from scorelake.operators.scratch import ScratchDir


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees as flat arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    positive_share: np.ndarray

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability: its leaf's positive fraction, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.positive_share[nodes].mean(axis=1)


def train_forest(
    spark: SparkSession,
    features: np.ndarray,
    labels: list[bool],
    *,
    trees: int,
    depth: int,
) -> Forest:
    """Fit a random forest to an in-memory sample. Training is deterministic."""
    examples = zip(map(float, labels), features.tolist())
    # MLlib seeds bootstrap sampling per partition, so keep the sample in a single partition.
    training_df = create_report_df(
        spark, examples, "label double, features array<double>"
    ).coalesce(1)
    # With a smaller feature subset, most trees would miss features that only identify rare cases.
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=0
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    with ScratchDir(spark) as scratch:
        model.save(f"{scratch.folder}/forest")
        nodes_df = spark.read.parquet(f"{scratch.folder}/forest/data").select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            "greatest(leftChild, id)",
            "greatest(rightChild, id)",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "coalesce(get(impurityStats, 1) / (impurityStats[0] + get(impurityStats, 1)), 0)",
        ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, left, right, *other_columns = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.arange(len(node_ids)) - node_ids
    return Forest(np.unique(roots), roots + left, roots + right, *other_columns)
