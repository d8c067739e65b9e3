"""Test that models beat baselines on held-out seasons, log correct metrics and can be reloaded."""

from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from scorelake.ml.boosting import BoostingParams, ProblemSpec
from scorelake.ml.metrics import classification_metrics, quality_tag, regression_metrics
from scorelake.ml.tracking import Experiment
from scorelake.mlb import duckdb_sql as mlb_sql
from scorelake.mlb import strikeout_model
from scorelake.mlb.expected_hits import expected_hits
from scorelake.nfl import duckdb_sql as nfl_sql
from scorelake.nfl import winner_model
from tests.rows import game, make_pitch
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    write_landing_file,
    sample_dir,
    to_sorted_tuples,
)

FAST_BOOSTING = BoostingParams(max_depth=2, trees=3)
TRAINING_JOBS = [
    strikeout_model.run_strikeout_model,
    strikeout_model.backtest_strikeout_model,
    strikeout_model.project_strikeouts,
    winner_model.run_winner_model,
    winner_model.predict_open_games,
]


@pytest.fixture(scope="module")
def large_zone():
    return sample_dir("sf0.1")


@pytest.fixture
def saved_models(monkeypatch):
    """Capture each in-memory model that a job saves, keyed by its path."""
    models, original_save = {}, Experiment.save_model

    def save_and_capture(experiment, model):
        path = original_save(experiment, model)
        models[path] = model
        return path

    monkeypatch.setattr(Experiment, "save_model", save_and_capture)
    return models


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def pairwise_auc(labels: pd.Series, scores: pd.Series):
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return np.mean((np.sign(score_diffs) + 1) / 2)


def win_differential(games: pd.DataFrame, zone: str) -> pd.Series:
    team_seasons = query_duckdb(nfl_sql.TEAM_SEASONS_SQL, zone).to_pandas()
    wins = team_seasons.set_index(["team", "season"]).wins.to_dict()
    home_wins, away_wins = (
        np.array([wins.get(key, 0) for key in zip(games[team_col], games.season - 1)])
        for team_col in ("home_team", "away_team")
    )
    return pd.Series(home_wins - away_wins, games.index)


def test_classification_metrics_match_manual_calculation(spark):
    rng = Random(5)
    rows = [(rng.random() < 0.4, rng.randrange(-20, 20) / 7) for _ in range(300)]
    df = create_df(spark, "won BOOLEAN, score DOUBLE", *rows).selectExpr(
        "*", "score > 0 AS picked"
    )
    actual = classification_metrics(df, "won", "score", "picked", band_width=1).first()
    won, score = (pd.Series(column) for column in zip(*rows))
    predicted = score > 0
    expected = ((won == predicted).mean(), won[predicted].mean(), predicted[won].mean())
    assert actual == pytest.approx((300, *expected, pairwise_auc(won, score)))


def test_undefined_metrics_are_null_and_fail_quality_check(spark):
    df = create_df(
        spark, "won BOOLEAN, runs INT, guess DOUBLE", (False, 3, 2.0), (False, 3, 4.0)
    )
    assert to_sorted_tuples(classification_metrics(df, "won", "guess", "won")) == [
        (2, 1, None, None, None)
    ]
    metrics_df = regression_metrics(df, "runs", "guess").select(
        "*", quality_tag("r2", -9)
    )
    assert to_sorted_tuples(metrics_df) == [(2, 1, 1, None, "fail")]


def test_training_is_independent_of_partitioning(spark):
    train_df = spark.range(30_000).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(7 * id) AS y"
    )
    tree_dumps = [
        FAST_BOOSTING.fit_regressor(df, ProblemSpec(["id"], ["x"], "y"))
        .stages[-1]
        .toDebugString
        for df in (train_df, train_df.repartition(5))
    ]
    splits = [
        [line for line in dump.splitlines() if "feature 0" in line]
        for dump in tree_dumps
    ]
    assert splits[0] and splits[0] == splits[1]


def test_strikeout_model_beats_both_baselines_and_is_logged(
    spark, lake, large_zone, settings
):
    result = strikeout_model.run_strikeout_model(
        spark, large_zone, settings=settings
    ).toPandas()
    examples = query_duckdb(mlb_sql.LAG_FEATURES_SQL, large_zone).to_pandas()
    examples = examples.dropna(subset="prev_strikeouts")
    is_holdout = examples.season == examples.season.max()
    test = examples[is_holdout].merge(result, "outer", ["player_id", "season"])
    assert (test.strikeouts == test.actual_so).all()

    model_rmse = rmse(test.actual_so, test.predicted_so)
    assert model_rmse < rmse(test.actual_so, test.prev_strikeouts)
    assert model_rmse < rmse(test.actual_so, examples[~is_holdout].strikeouts.mean())
    metrics = {
        "rmse": model_rmse,
        "mae": (test.actual_so - test.predicted_so).abs().mean(),
        "r2": 1 - model_rmse**2 / test.actual_so.var(ddof=0),
    }
    (logged_run,) = Experiment(lake, strikeout_model.EXPERIMENT).runs().collect()
    assert logged_run.metrics == pytest.approx(metrics)
    assert result[list(metrics)].drop_duplicates().to_dict("records") == [
        logged_run.metrics
    ]
    assert logged_run.quality == ("pass" if metrics["r2"] >= 0.5 else "fail")
    assert (logged_run.train_rows, logged_run.test_rows) == (
        (~is_holdout).sum(),
        len(test),
    )
    saved_tree_count = PipelineModel.load(logged_run.model_path).stages[-1].getNumTrees
    assert saved_tree_count == int(logged_run.params["trees"])


def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_zone, tmp_path, settings
):
    stints = pq.read_table(f"{sample_zone}/mlb_pitching.parquet").to_pylist()
    modified_rows = [
        row | {"so": 999, "bf": 1} if row["season"] == 2024 else row for row in stints
    ]
    original_df, modified_df = (
        strikeout_model.run_strikeout_model(
            spark, zone, boosting=FAST_BOOSTING, settings=settings
        )
        for zone in (
            sample_zone,
            write_landing_file(tmp_path, "mlb_pitching", modified_rows),
        )
    )
    columns = ["player_id", "predicted_so"]
    assert_same_rows(modified_df.select(columns), original_df.select(columns))


def test_run_comparison_appends_to_log_and_flags_best_run(
    spark, lake, sample_zone, settings
):
    for max_depths in ([1], [1, 3]):
        runs = strikeout_model.compare_strikeout_runs(
            spark,
            sample_zone,
            max_depths=max_depths,
            tree_counts=[1, 3],
            settings=settings,
        ).toPandas()
    assert sorted(zip(runs.max_depth, runs.trees)) == [(1, 1), (1, 3), (3, 1), (3, 3)]
    assert runs[runs.is_best].rmse.tolist() == [runs.rmse.min()]
    assert (runs.mae <= runs.rmse).all()
    assert Experiment(lake, strikeout_model.EXPERIMENT).runs().count() == 6


def test_backtest_matches_baseline_and_last_run(spark, sample_zone, settings):
    options = {"boosting": FAST_BOOSTING, "settings": settings}
    backtest_df = strikeout_model.backtest_strikeout_model(
        spark, sample_zone, **options
    )
    baseline_sql = f"SELECT * EXCLUDE (quality) FROM ({mlb_sql.STRIKEOUT_BASELINE_SQL})"
    assert_same_rows(
        backtest_df.where("method = 'baseline'").drop("method"),
        query_duckdb(
            f"{baseline_sql} QUALIFY season > min(season) OVER ()", sample_zone
        ),
    )
    last_run = strikeout_model.run_strikeout_model(
        spark, sample_zone, **options
    ).first()
    last_season = backtest_df.where(
        f"method = 'model' AND season = {last_run.season}"
    ).first()
    assert last_season.rmse == pytest.approx(last_run.rmse)


def test_every_active_pitcher_is_projected(spark, sample_zone, settings):
    projected_df = strikeout_model.project_strikeouts(
        spark, sample_zone, settings=settings
    )
    active_sql = f"""SELECT player_id, season + 1 AS target_season, strikeouts AS last_strikeouts
                 FROM ({mlb_sql.PITCHING_SEASONS_SQL}) QUALIFY season = max(season) OVER ()"""
    assert_same_rows(
        projected_df.drop("projected_strikeouts"), query_duckdb(active_sql, sample_zone)
    )
    assert projected_df.where("NOT projected_strikeouts BETWEEN 0 AND 1000").isEmpty()
    assert projected_df.corr("projected_strikeouts", "last_strikeouts") > 0.7


@pytest.mark.parametrize(
    "job", [strikeout_model.project_strikeouts, winner_model.predict_open_games]
)
def test_reloaded_model_matches_trained_model(
    spark, sample_zone, settings, saved_models, job
):
    original_df = job(spark, sample_zone, boosting=FAST_BOOSTING, settings=settings)
    ((path, model),) = saved_models.items()
    assert (
        PipelineModel.load(path).stages[-1].toDebugString
        == model.stages[-1].toDebugString
    )
    assert_same_rows(
        job(spark, sample_zone, model_path=path, settings=settings), original_df
    )
    assert len(saved_models) == 1


def test_logged_winner_model_predicts_open_games(spark, lake, sample_zone, settings):
    winner_model.run_winner_model(
        spark, sample_zone, boosting=FAST_BOOSTING, settings=settings
    )
    (logged_run,) = Experiment(lake, winner_model.EXPERIMENT).runs().collect()
    options = {"model_path": logged_run.model_path, "settings": settings}
    preds = winner_model.predict_open_games(spark, sample_zone, **options).toPandas()
    assert preds.home_win_prob.between(0, 1).all() and preds.home_win_prob.nunique() > 1


def test_scoring_loads_logged_run_and_reproduces_predictions(
    spark, lake, sample_zone, settings
):
    def score(**options):
        return winner_model.score_logged_model(
            spark, sample_zone, settings=settings, **options
        )

    with pytest.raises(LookupError):
        score()
    first_scores = winner_model.train_and_score(
        spark, sample_zone, boosting=FAST_BOOSTING, settings=settings
    )
    first_scores = first_scores.toArrow()
    ((first_run_id,),) = set(
        to_sorted_tuples(lake.warehouse.read("marts.nfl_game_scores"), "run_id")
    )
    labeled = first_scores.drop_null().to_pandas()
    assert 0 < len(labeled) < first_scores.num_rows
    accuracy = (labeled.home_win == labeled.predicted_home_win).mean()
    assert np.allclose(labeled.logged_accuracy, accuracy)
    assert np.allclose(
        labeled.logged_auc, pairwise_auc(labeled.home_win, labeled.home_win_prob)
    )

    stump = BoostingParams(max_depth=1, trees=1)
    latest_df = winner_model.run_winner_model(
        spark, sample_zone, boosting=stump, settings=settings
    )
    columns = ("game_id", "home_win_prob")
    assert to_sorted_tuples(
        score().dropna(subset="home_win"), *columns
    ) == to_sorted_tuples(latest_df, *columns)
    assert_same_rows(score(run_id=first_run_id), first_scores)


def test_scoring_returns_empty_without_training_data(spark, empty_zone, settings):
    assert winner_model.train_and_score(spark, empty_zone, settings=settings).isEmpty()


def test_winner_model_beats_prior_season_wins_baseline(
    spark, lake, large_zone, settings
):
    result = winner_model.run_winner_model(
        spark, large_zone, settings=settings
    ).toPandas()
    games = query_duckdb(nfl_sql.STAGED_GAMES_SQL, large_zone).to_pandas()
    labeled = games.dropna(subset=["home_team", "away_team", "result"]).query(
        "result != 'tie'"
    )
    test = labeled[labeled.season == labeled.season.max()].merge(result, "outer")
    assert (test.home_win == (test.result == "home_win")).all()

    auc = pairwise_auc(test.home_win, test.home_win_prob)
    assert auc > pairwise_auc(test.home_win, win_differential(test, large_zone))
    (logged_run,) = Experiment(lake, winner_model.EXPERIMENT).runs().collect()
    assert logged_run.metrics == pytest.approx(
        {
            "accuracy": (test.home_win == test.predicted_home_win).mean(),
            "precision": test.home_win[test.predicted_home_win].mean(),
            "recall": test.predicted_home_win[test.home_win].mean(),
            "auc": auc,
        }
    )
    assert (
        set(result.quality)
        == {logged_run.quality}
        == {"pass" if auc >= 0.6 else "fail"}
    )


def test_open_game_predictions_correlate_with_prior_season_wins(
    spark, large_zone, settings
):
    preds = winner_model.predict_open_games(
        spark, large_zone, settings=settings
    ).toPandas()
    games = query_duckdb(nfl_sql.STAGED_GAMES_SQL, large_zone).to_pandas()
    open_games = games[games.result.isna()].dropna(subset=["home_team", "away_team"])
    assert sorted(preds.game_id) == sorted(open_games.game_id)
    assert preds.home_win_prob.between(0, 1).all()
    assert (
        (preds.predicted_winner == preds.home_team) == (preds.home_win_prob >= 0.5)
    ).all()
    assert preds.home_win_prob.corr(win_differential(preds, large_zone)) > 0.3


def test_expected_hits_model_beats_launch_angle_baseline(spark, large_zone, settings):
    batters = (
        expected_hits(spark, large_zone, settings=settings)
        .toPandas()
        .set_index("batter")
    )
    balls = (
        query_duckdb(mlb_sql.BATTED_BALLS_SQL, large_zone)
        .to_pandas()
        .dropna(subset="pa_event")
    )
    balls["hit"] = balls.pa_event.isin(["single", "double", "triple", "home_run"])
    balls["band"] = balls.launch_angle // 10
    train = balls[balls.season < 2024]
    test = balls[balls.season == 2024]

    assert batters.batted_balls.to_dict() == test.groupby("batter_id").size().to_dict()
    assert batters.hits.to_dict() == test.groupby("batter_id").hit.sum().to_dict()
    baseline_probs = test.band.map(train.groupby("band").hit.mean()).fillna(
        train.hit.mean()
    )
    assert batters.squared_error.sum() < ((baseline_probs - test.hit) ** 2).sum()
    assert batters.expected_hits.sum() == pytest.approx(test.hit.sum(), rel=0.05)


def test_classifiers_return_empty_for_single_class_labels(spark, tmp_path, settings):
    contact = {
        "description": "hit_into_play",
        "launch_speed": 90.0,
        "launch_angle": 9.0,
    }
    seasons = (2023, 2024)
    hits = [
        make_pitch(game_pk=n, game_date=f"{n}-05-01", pa_event="single", **contact)
        for n in seasons
    ]
    write_landing_file(tmp_path, "mlb_statcast", hits)
    home_wins = [game(game_id=n, season=n, home_score=7, away_score=0) for n in seasons]
    zone = write_landing_file(tmp_path, "nfl_schedules", [*home_wins, game()])
    write_landing_file(tmp_path, "nfl_weekly_stats", [])
    for job in (
        expected_hits,
        winner_model.run_winner_model,
        winner_model.predict_open_games,
    ):
        assert job(spark, zone, settings=settings).isEmpty()


@pytest.mark.parametrize("job", TRAINING_JOBS)
def test_training_handles_edge_case_and_empty_feeds(
    spark, odd_zone, empty_zone, settings, job
):
    edge_case_df = job(spark, odd_zone, boosting=FAST_BOOSTING, settings=settings)
    float_values = edge_case_df.toPandas().select_dtypes("float")
    assert len(float_values) and np.isfinite(float_values).all(axis=None)
    empty_df = job(spark, empty_zone, settings=settings)
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes


def test_other_models_handle_edge_case_and_empty_feeds(
    spark, odd_zone, empty_zone, settings
):
    batters = expected_hits(spark, odd_zone, settings=settings).toPandas()
    assert len(batters) and batters.expected_hits.between(0, batters.batted_balls).all()
    assert expected_hits(spark, empty_zone, settings=settings).isEmpty()
    assert strikeout_model.compare_strikeout_runs(
        spark, empty_zone, settings=settings
    ).isEmpty()
