"""Project a pitcher's season strikeouts from prior seasons.

Each example is a pitcher-season that has data for the immediately preceding season. The label is
that season's strikeout total, and all features come from earlier seasons.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.ml.boosting import BoostingParams, ProblemSpec, add_predictions
from scorelake.ml.metrics import quality_tag, regression_metrics
from scorelake.ml.splits import TrainTestSplit, last_season_split, season_splits
from scorelake.ml.tracking import Evaluation, Experiment
from scorelake.mlb.features import LAG_COLUMNS, lag_features, write_lag_features
from scorelake.mlb.marts import PITCHING_SEASONS, SEASON_KEY
from scorelake.operators.frames import create_report_df, union_all
from scorelake.operators.scratch import ScratchDir
from scorelake.plans.parallel import run_in_parallel
from scorelake.settings import DEFAULTS, Settings

EXPERIMENT = "mlb_strikeouts"
STRIKEOUT_PROBLEM = ProblemSpec(
    key=SEASON_KEY,
    features=[
        *(f"prev_{name}" for name in LAG_COLUMNS),
        "prev_so_rate",
        "prior_seasons",
        "career_mean",
    ],
    label="strikeouts",
)
BOOSTING = BoostingParams(max_depth=3, trees=12)

_HOLDOUT_SCHEMA = """
    player_id BIGINT, season INT, actual_so BIGINT, predicted_so DOUBLE,
    rmse DOUBLE, mae DOUBLE, r2 DOUBLE, quality STRING"""
_BACKTEST_SCHEMA = (
    "season INT, method STRING, examples BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE"
)
_PROJECTIONS_SCHEMA = """
    player_id BIGINT, target_season INT, last_strikeouts BIGINT, projected_strikeouts DOUBLE"""


class _Run(NamedTuple):
    run_id: str
    scored: DataFrame
    evaluation: Evaluation


def strikeout_baseline(
    spark: SparkSession,
    landing_dir: str,
    *,
    min_r2: float = 0.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate, per season, the naive baseline that predicts the previous season's total."""
    examples_df = _prepare_examples(
        lag_features(PITCHING_SEASONS.read(Lake(spark, landing_dir, settings)))
    )
    metrics_df = regression_metrics(
        examples_df, "strikeouts", "prev_strikeouts", by=["season"]
    )
    return metrics_df.select("*", quality_tag("r2", min_r2))


def run_strikeout_model(
    spark: SparkSession,
    landing_dir: str,
    *,
    boosting: BoostingParams = BOOSTING,
    min_r2: float = 0.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features, train with the latest season held out, evaluate on it and log the run.

    Returns one row per held-out pitcher, each with the run's metrics and quality tag.
    The result is empty if there is no training data.
    """
    lake = Lake(spark, landing_dir, settings)
    split = last_season_split(_prepare_examples(write_lag_features(lake)))
    if split is None:
        return create_report_df(spark, [], _HOLDOUT_SCHEMA)
    run = _train_and_log(Experiment(lake, EXPERIMENT), split, boosting, min_r2)
    return run.evaluation.attach_to(run.scored)


def compare_strikeout_runs(
    spark: SparkSession,
    landing_dir: str,
    *,
    max_depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (10, 30),
    min_r2: float = 0.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a grid search over max depth and tree count, and return the logged runs.

    All runs share one feature matrix and train in parallel. The best run has the lowest RMSE on
    the latest season; ties go to the simpler model.
    """
    lake = Lake(spark, landing_dir, settings)
    experiment = Experiment(lake, EXPERIMENT)
    split = last_season_split(_prepare_examples(write_lag_features(lake)))
    param_grid = [
        replace(BOOSTING, max_depth=d, trees=n) for d in max_depths for n in tree_counts
    ]
    run_ids = run_in_parallel(
        spark,
        lambda boosting: _train_and_log(experiment, split, boosting, min_r2).run_id,
        param_grid if split else [],
    )
    runs_df = (
        experiment.runs()
        .filter(F.col("run_id").isin(list(run_ids.values())))
        .selectExpr(
            "run_id",
            "int(params.max_depth) AS max_depth",
            "int(params.trees) AS trees",
            "train_rows",
            "test_rows",
            "metrics.rmse",
            "metrics.mae",
            "metrics.r2",
            "quality",
        )
    )
    best_run_ids = [
        run.run_id for run in runs_df.orderBy("rmse", "max_depth", "trees").take(1)
    ]
    return runs_df.withColumn("is_best", F.col("run_id").isin(best_run_ids)).drop(
        "run_id"
    )


def backtest_strikeout_model(
    spark: SparkSession,
    landing_dir: str,
    *,
    boosting: BoostingParams = BOOSTING,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a walk-forward backtest, predicting each season with a model trained on earlier ones.

    A single holdout season can overstate performance. The result evaluates the ``model`` and the
    previous-season ``baseline`` on the same pitchers, for every season with prior training data.
    """
    splits = season_splits(
        _prepare_examples(write_lag_features(Lake(spark, landing_dir, settings)))
    )
    if not splits:
        return create_report_df(spark, [], _BACKTEST_SCHEMA)

    def fit_and_predict(split: TrainTestSplit) -> DataFrame:
        return _predict(
            boosting.fit_regressor(split.train, STRIKEOUT_PROBLEM), split.test
        )

    projections_df = union_all(
        run_in_parallel(spark, fit_and_predict, splits).values()
    ).selectExpr(
        "season",
        "strikeouts",
        "stack(2, 'model', predicted_so, 'baseline', double(prev_strikeouts)) AS (method, guess)",
    )
    return regression_metrics(
        projections_df, "strikeouts", "guess", by=["season", "method"]
    )


def project_strikeouts(
    spark: SparkSession,
    landing_dir: str,
    *,
    model_path: str | None = None,
    boosting: BoostingParams = BOOSTING,
    table: str = "marts.mlb_strikeout_projections",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project next season's strikeouts for every pitcher active in the latest season.

    Uses the model saved at ``model_path``. If no path is given, a model is first trained on all
    seasons and saved; if there is no training data, the result is empty.
    """
    lake = Lake(spark, landing_dir, settings)
    with ScratchDir(spark) as scratch:
        seasons_df = _add_next_season(PITCHING_SEASONS.read(lake), scratch)
        df = scratch.keep(_prepare_examples(lag_features(seasons_df)))
        train_df = df.filter("strikeouts IS NOT NULL")
        inference_df = df.filter("strikeouts IS NULL")
        if model_path is None:
            if train_df.isEmpty():
                return create_report_df(spark, [], _PROJECTIONS_SCHEMA)
            model = boosting.fit_regressor(train_df, STRIKEOUT_PROBLEM)
            model_path = Experiment(lake, "mlb_strikeout_projection").save_model(model)
        projections_df = _predict(
            PipelineModel.load(model_path), inference_df
        ).selectExpr(
            "player_id",
            "season AS target_season",
            "last_strikeouts",
            "predicted_so AS projected_strikeouts",
        )
        return lake.warehouse.store(projections_df, table)


def _train_and_log(
    experiment: Experiment,
    split: TrainTestSplit,
    boosting: BoostingParams,
    min_r2: float,
) -> _Run:
    model = boosting.fit_regressor(split.train, STRIKEOUT_PROBLEM)
    predictions_df = _predict(model, split.test).selectExpr(
        *SEASON_KEY, "strikeouts AS actual_so", "predicted_so"
    )
    metrics_df = regression_metrics(predictions_df, "actual_so", "predicted_so")
    evaluation = Evaluation.of(metrics_df, quality_tag("r2", min_r2))
    return _Run(
        experiment.log_run(model, boosting, split, evaluation),
        predictions_df,
        evaluation,
    )


def _add_next_season(seasons_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add a blank next-season row per active pitcher so inference can reuse the feature code."""
    counts_df = seasons_df.select(*SEASON_KEY, *LAG_COLUMNS)
    seasons_df, metrics = scratch.keep_measured(counts_df, last=F.max("season"))
    active_df = seasons_df.filter(F.col("season") == F.lit(metrics["last"]))
    next_season_df = active_df.selectExpr("player_id", "season + 1 AS season")
    return seasons_df.unionByName(next_season_df, allowMissingColumns=True)


def _prepare_examples(features_df: DataFrame) -> DataFrame:
    return (
        features_df.filter("prev_strikeouts IS NOT NULL")
        .fillna(0, ["prev_so_rate"])
        .withColumn("career_mean", F.try_divide("prior_strikeouts", "prior_seasons"))
    )


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    predictions_df = add_predictions(model, df, "predicted_so")
    return predictions_df.withColumn(
        "predicted_so", F.greatest("predicted_so", F.lit(0.0))
    )
