"""Train and apply MLlib gradient-boosted tree models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ProblemSpec:
    """The ``key``, ``features`` and ``label`` columns of a model. None may contain nulls."""

    key: Sequence[str]
    features: Sequence[str]
    label: str


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a boosted-tree model.

    ``min_leaf_share`` is the minimum fraction of training examples per leaf. Using a fraction
    guards against overfitting regardless of dataset size.
    """

    max_depth: int = 3
    trees: int = 20
    step_size: float = 0.1
    min_leaf_share: float = 0.02
    seed: int = 7

    def fit_regressor(self, train_df: DataFrame, problem: ProblemSpec) -> PipelineModel:
        """Fit a regressor on a numeric label."""
        return self._fit(GBTRegressor, train_df, problem)

    def fit_classifier(
        self, train_df: DataFrame, problem: ProblemSpec
    ) -> PipelineModel:
        """Fit a binary classifier on a boolean label."""
        return self._fit(GBTClassifier, train_df, problem)

    def _fit(
        self,
        estimator_cls: type[GBTRegressor | GBTClassifier],
        train_df: DataFrame,
        problem: ProblemSpec,
    ) -> PipelineModel:
        estimator = estimator_cls(
            maxDepth=self.max_depth,
            maxIter=self.trees,
            stepSize=self.step_size,
            minWeightFractionPerNode=self.min_leaf_share,
            seed=self.seed,
        )
        assembler = VectorAssembler(
            inputCols=list(problem.features), outputCol="features"
        )
        label = F.col(problem.label).cast("double").alias("label")
        labelled_df = _repartition_deterministically(train_df, problem.key).select(
            *problem.features, label
        )
        return Pipeline(stages=[assembler, estimator]).fit(labelled_df)


def add_predictions(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add a regressor's prediction to ``df`` as ``output_col``."""
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def add_probabilities(
    model: PipelineModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add a classifier's positive-class probability to ``df`` as ``output_col``."""
    positive_prob = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, positive_prob.alias(output_col))


def _repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Hash-partition and sort by key, so partitioning and row order depend only on the data.

    MLlib samples each partition to pick candidate splits, so without this the same training data
    would produce a different model whenever its file layout changed.
    """
    num_partitions = 2 + df.count() // _EXAMPLES_PER_TASK
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
