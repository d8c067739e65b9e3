"""Experiment tracking: model persistence and training run logs."""

import logging
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorelake.folders import generate_unique_name
from scorelake.lake import Lake
from scorelake.ml.boosting import BoostingParams
from scorelake.ml.splits import TrainTestSplit
from scorelake.settings import utc_now
from scorelake.sinks.journal import Journal

_LOG = logging.getLogger(__name__)

_RUN_SCHEMA = """
    experiment STRING, run_id STRING, run_time STRING, model_path STRING,
    params MAP<STRING, STRING>, test_season INT, train_rows BIGINT, test_rows BIGINT,
    metrics MAP<STRING, DOUBLE>, quality STRING, logged_at STRING"""


@dataclass(frozen=True)
class Evaluation:
    """A model's test set metrics and quality tag."""

    metrics: dict[str, float | None]
    quality: str

    @classmethod
    def of(cls, metrics_df: DataFrame, quality_expr: Column) -> Self:
        """Build an evaluation from a single row of overall metrics, tagged by ``quality_expr``."""
        (row,) = (
            metrics_df.drop("examples").withColumn("quality", quality_expr).collect()
        )
        metrics = row.asDict()
        return cls(quality=metrics.pop("quality"), metrics=metrics)

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add each metric and the quality tag to ``df`` as literal columns."""
        metric_cols = {
            name: F.lit(value).cast("double") for name, value in self.metrics.items()
        }
        return df.withColumns({**metric_cols, "quality": F.lit(self.quality)})


class Experiment:
    """A named group of training runs. Logged runs and saved models are never overwritten."""

    def __init__(self, lake: Lake, name: str):
        self.name = name
        self._run_time = lake.run_time
        self._models = lake.warehouse.folder(f"models.{name}")
        self._log = Journal(
            lake.spark, lake.warehouse.folder(f"models.{name}_runs"), _RUN_SCHEMA
        )

    def save_model(self, model: PipelineModel) -> str:
        """Save ``model`` and return the path for ``PipelineModel.load``."""
        path = f"{self._models}/{generate_unique_name()}"
        model.save(path)
        _LOG.info("Stored a model of %s at %s", self.name, path)
        return path

    def log_run(
        self,
        model: PipelineModel,
        hyperparams: BoostingParams,
        split: TrainTestSplit,
        evaluation: Evaluation,
    ) -> str:
        """Save ``model``, log its parameters, metrics and quality tag, and return the run ID."""
        run_id = generate_unique_name()
        params = {name: str(value) for name, value in asdict(hyperparams).items()}
        run_info = (self.name, run_id, self._run_time, self.save_model(model))
        split_info = (split.season, split.train_rows, split.test_rows)
        results = (evaluation.metrics, evaluation.quality)
        self._log.add([(*run_info, params, *split_info, *results, utc_now())])
        return run_id

    def runs(self) -> DataFrame:
        """Return all logged runs."""
        return self._log.read()

    def find_run(self, run_id: str | None = None) -> Row:
        """Return the log entry for ``run_id``, defaulting to the most recently logged run."""
        runs_df = (
            self.runs()
            if run_id is None
            else self.runs().filter(F.col("run_id") == run_id)
        )
        run = runs_df.orderBy(F.desc("logged_at"), F.desc("run_time"), "run_id").first()
        if run is None:
            raise LookupError(f"The log of {self.name} has no run {run_id or 'yet'}.")
        return run
