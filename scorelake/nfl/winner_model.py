"""A gradient-boosted tree classifier that predicts whether the home team wins.

The model is trained on games with a winner. The betting line is excluded from the features so
that it remains an independent baseline.
"""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.ml.boosting import BoostingParams, ProblemSpec, add_probabilities
from scorelake.ml.metrics import classification_metrics, quality_tag
from scorelake.ml.splits import last_season_split
from scorelake.ml.tracking import Evaluation, Experiment
from scorelake.nfl import feeds, marts, staging
from scorelake.nfl.features import compute_home_advantages
from scorelake.operators.frames import create_report_df
from scorelake.operators.games import team_records
from scorelake.operators.scratch import ScratchDir
from scorelake.settings import DEFAULTS, Settings

EXPERIMENT = "nfl_winner"
BOOSTING = BoostingParams(max_depth=3, trees=10)
MIN_AUC = 0.6

_HOLDOUT_SCHEMA = """
    game_id BIGINT, season INT, home_win BOOLEAN, home_win_prob DOUBLE, predicted_home_win BOOLEAN,
    accuracy DOUBLE, precision DOUBLE, recall DOUBLE, auc DOUBLE, quality STRING"""
_PREDICTIONS_SCHEMA = """
    game_id BIGINT, season INT, week INT, home_team STRING, away_team STRING,
    home_win_prob DOUBLE, predicted_winner STRING"""
_SCORES_SCHEMA = """
    game_id BIGINT, season INT, week INT, home_win BOOLEAN, home_win_prob DOUBLE,
    predicted_home_win BOOLEAN, logged_accuracy DOUBLE, logged_auc DOUBLE"""


class _Run(NamedTuple):
    run_id: str
    held_out: DataFrame


def run_winner_model(
    spark: SparkSession,
    landing_dir: str,
    *,
    boosting: BoostingParams = BOOSTING,
    min_auc: float = MIN_AUC,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features, train with the last season held out, evaluate on it and log the run.

    Returns one row per holdout game, each with the run's metrics and quality tag. The result is
    empty unless the training seasons contain both home wins and away wins.
    """
    run = _train_and_log(Lake(spark, landing_dir, settings), boosting, min_auc)
    return run.held_out if run else create_report_df(spark, [], _HOLDOUT_SCHEMA)


def score_logged_model(
    spark: SparkSession,
    landing_dir: str,
    *,
    run_id: str | None = None,
    table: str = "marts.nfl_game_scores",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score games with the model from a logged run (the latest by default), without retraining.

    Covers all games, played or not, from the last season with a labeled game onwards. Each row
    includes the run's logged accuracy and AUC; rows written to ``table`` also include the run ID.
    """
    lake = Lake(spark, landing_dir, settings)
    run = Experiment(lake, EXPERIMENT).find_run(run_id)
    metric_columns = [
        F.lit(run.metrics[metric]).cast("double").alias(f"logged_{metric}")
        for metric in ("accuracy", "auc")
    ]
    with ScratchDir(spark) as scratch:
        features = scratch.keep(_build_features(lake))
        (last_labeled_season,) = (
            features.dropna(subset="home_win").agg(F.max("season")).first()
        )
        games = features.filter(F.col("season") >= F.lit(last_labeled_season))
        scored = _score(PipelineModel.load(run.model_path), games)
        predictions = scored.select(
            "*", *metric_columns, F.lit(run.run_id).alias("run_id")
        )
        return lake.warehouse.store(predictions, table).drop("run_id")


def train_and_score(
    spark: SparkSession,
    landing_dir: str,
    *,
    boosting: BoostingParams = BOOSTING,
    min_auc: float = MIN_AUC,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and log a new winner model, then score the latest games with the saved model.

    With insufficient training data, the result is empty; there is no fallback to an older model.
    """
    run = _train_and_log(Lake(spark, landing_dir, settings), boosting, min_auc)
    if run is None:
        return create_report_df(spark, [], _SCORES_SCHEMA)
    return score_logged_model(spark, landing_dir, run_id=run.run_id, settings=settings)


def predict_open_games(
    spark: SparkSession,
    landing_dir: str,
    *,
    model_path: str | None = None,
    boosting: BoostingParams = BOOSTING,
    table: str = "marts.nfl_game_predictions",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the winner of every game that has no result yet, using only schedule data.

    Loads the model at ``model_path``, for example a path from the run log.
    If no path is given, first trains and saves a model on all labeled games; the result is empty
    unless those games include both home and away wins.
    """
    lake = Lake(spark, landing_dir, settings)
    games = staging.SCHEDULES.read(lake)
    with ScratchDir(spark) as scratch:
        features = scratch.keep(compute_home_advantages(games, team_records(games)))
        labeled = features.dropna(subset="home_win")
        open_games = features.filter("result IS NULL")
        if model_path is None:
            if not _has_both_outcomes(labeled):
                return create_report_df(spark, [], _PREDICTIONS_SCHEMA)
            model_path = Experiment(lake, "nfl_open_games").save_model(
                _train(labeled, boosting)
            )
        scored = add_probabilities(
            PipelineModel.load(model_path), open_games, "home_win_prob"
        )
        predictions = scored.selectExpr(
            "game_id",
            "season",
            "week",
            "home_team",
            "away_team",
            "home_win_prob",
            "if(home_win_prob >= 0.5, home_team, away_team) AS predicted_winner",
        )
        return lake.warehouse.store(predictions, table)


def _train_and_log(lake: Lake, boosting: BoostingParams, min_auc: float) -> _Run | None:
    features = lake.warehouse.store(_build_features(lake), "features.nfl_winner")
    split = last_season_split(features.dropna(subset="home_win"))
    if split is None or not _has_both_outcomes(split.train):
        return None

    model = _train(split.train, boosting)
    scored = _score(model, split.test).drop("week")
    metrics = classification_metrics(
        scored, "home_win", "home_win_prob", "predicted_home_win", by=["season"]
    )
    evaluation = Evaluation.of(metrics.drop("season"), quality_tag("auc", min_auc))
    run_id = Experiment(lake, EXPERIMENT).log_run(model, boosting, split, evaluation)
    return _Run(run_id, evaluation.attach_to(scored))


def _build_features(lake: Lake) -> DataFrame:
    return compute_home_advantages(
        staging.SCHEDULES.read(lake), marts.TEAM_SEASONS.read(lake)
    )


def _score(model: PipelineModel, games: DataFrame) -> DataFrame:
    return (
        add_probabilities(model, games, "home_win_prob")
        .select("game_id", "season", "week", "home_win", "home_win_prob")
        .withColumn("predicted_home_win", F.col("home_win_prob") >= 0.5)
    )


def _has_both_outcomes(train_df: DataFrame) -> bool:
    return bool(train_df.agg(F.min("home_win") != F.max("home_win")).first()[0])


def _train(train_df: DataFrame, boosting: BoostingParams) -> PipelineModel:
    feature_names = [column for column in train_df.columns if column.endswith("_lead")]
    return boosting.fit_classifier(
        train_df, ProblemSpec(feeds.GAME_KEY, feature_names, "home_win")
    )
