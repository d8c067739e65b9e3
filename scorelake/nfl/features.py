"""Pre-game features for both teams. The game's own week is excluded to prevent data leakage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.nfl import staging
from scorelake.operators.games import (
    filter_games_with_teams,
    explode_team_games,
    team_records,
)
from scorelake.settings import DEFAULTS, Settings

_HOME_WIN = (
    "CASE result WHEN 'home_win' THEN true WHEN 'away_win' THEN false END AS home_win"
)
# Weight of the previous-season prior: current results outweigh it after this many games.
_PRIOR_GAMES = 6
# Fraction of the previous season's margin that is expected to carry over.
_CARRY_OVER = 0.6


def compute_team_form(games_df: DataFrame) -> DataFrame:
    """Compute game count and mean margin over earlier weeks, per team and scheduled week.

    Games are pre-aggregated by week, so each window partition has one row per week of a season.
    """
    margin = F.col("points_for") - F.col("points_against")
    season_window = Window.partitionBy("team", "season").orderBy("week")
    prior_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_games = F.sum("games").over(prior_window)
    prior_margin = F.sum("margin").over(prior_window)
    return (
        explode_team_games(filter_games_with_teams(games_df), "season", "week")
        .groupBy("team", "season", "week")
        .agg(F.count(margin).alias("games"), F.sum(margin).alias("margin"))
        .select(
            "team",
            "season",
            "week",
            F.zeroifnull(prior_games).alias("form_games"),
            F.try_divide(prior_margin, prior_games).alias("form_margin"),
        )
    )


def matchups(games_df: DataFrame, team_seasons_df: DataFrame) -> DataFrame:
    """Return games where both teams are known, with ``home`` and ``away`` feature structs.

    Each struct holds the team's :func:`compute_team_form` columns and, as ``prev``, its
    previous-season row from ``team_seasons_df`` with the mean ``margin`` added.
    """
    week_keys = ["season", "week"]
    prev_season_df = team_seasons_df.selectExpr(
        "team",
        "season + 1 AS season",
        "struct(*, (points_for - points_against) / games AS margin) AS prev",
    )
    team_features_df = (
        compute_team_form(games_df)
        .join(prev_season_df, ["team", "season"], "left")
        .select("team", *week_keys, F.struct("form_games", "form_margin", "prev"))
    )
    return (
        filter_games_with_teams(games_df)
        .join(
            team_features_df.toDF("home_team", *week_keys, "home"),
            ["home_team", *week_keys],
            "left",
        )
        .join(
            team_features_df.toDF("away_team", *week_keys, "away"),
            ["away_team", *week_keys],
            "left",
        )
    )


def game_features(games_df: DataFrame) -> DataFrame:
    """Return both teams' previous-season stats and current form per game; null where unknown."""
    return matchups(games_df, team_records(games_df)).selectExpr(
        "game_id",
        "season",
        "week",
        "home.prev.win_pct AS home_prev_win_pct",
        "away.prev.win_pct AS away_prev_win_pct",
        "home.prev.win_pct - away.prev.win_pct AS prev_win_pct_diff",
        "home.prev.margin AS home_prev_margin",
        "away.prev.margin AS away_prev_margin",
        "home.form_margin AS home_form_margin",
        "away.form_margin AS away_form_margin",
        _HOME_WIN,
    )


def compute_home_advantages(
    games_df: DataFrame, team_seasons_df: DataFrame
) -> DataFrame:
    """Compute the model features for each game as home-minus-away differences in each metric.

    Teams without history are imputed as average, so no feature is null. Features depend only on
    game results, so any model trained on them can score a schedule without other inputs.
    """
    metric_fns = {
        "strength_lead": _expected_margin,
        "prev_margin_lead": lambda side: F.zeroifnull(side.prev.margin),
        "prev_win_pct_lead": lambda side: F.coalesce(side.prev.win_pct, F.lit(0.5)),
    }
    diff_columns = [
        F.zeroifnull(metric_fn(F.col("home")) - metric_fn(F.col("away"))).alias(name)
        for name, metric_fn in metric_fns.items()
    ]
    return matchups(games_df, team_seasons_df).select(
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "result",
        *diff_columns,
        F.expr(_HOME_WIN),
    )


def build_game_features(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "features.nfl_games",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the game feature table: both teams' previous-season strength and current form.

    Unplayed games and ties are included with a null ``home_win``.
    """
    lake = Lake(spark, landing_dir, settings)
    return lake.warehouse.store(game_features(staging.SCHEDULES.read(lake)), table)


def _expected_margin(side: Column) -> Column:
    """Blend the previous-season prior with this season's margin, weighted by games played."""
    weighted_prior = _PRIOR_GAMES * _CARRY_OVER * F.zeroifnull(side.prev.margin)
    weighted_form = side.form_games * F.zeroifnull(side.form_margin)
    return (weighted_prior + weighted_form) / (_PRIOR_GAMES + side.form_games)
