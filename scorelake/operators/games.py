"""Filters, projections and per-team transformations for the staged games of any sport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.aggregates import sum_columns


def game_facts(games: DataFrame) -> DataFrame:
    """Select the game columns common to all sports, for both played and unplayed games."""
    team_cols = ("home_team", "away_team", "home_score", "away_score")
    return games.select("game_id", "season", "game_date", *team_cols, "result")


def filter_games_with_teams(games: DataFrame) -> DataFrame:
    """Return played and unplayed games where both teams are non-null."""
    return games.dropna(subset=["home_team", "away_team"])


def filter_completed_games(games: DataFrame) -> DataFrame:
    """Return games where both teams and both scores are non-null."""
    return filter_games_with_teams(games).dropna(subset=["home_score", "away_score"])


def filter_ratable_games(games: DataFrame) -> DataFrame:
    """Return completed games between two different teams."""
    return filter_completed_games(games).filter("home_team != away_team")


def explode_team_games(games: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each game into two rows, one per team, keeping the given ``columns``."""
    return games.selectExpr(
        *columns,
        """stack(2, home_team, away_team, bigint(home_score), bigint(away_score),
                    away_team, home_team, bigint(away_score), bigint(home_score))
           AS (team, opponent, points_for, points_against)""",
    )


def team_records(games: DataFrame) -> DataFrame:
    """Aggregate completed games into each team's season record and points. A tie is half a win."""
    return (
        explode_team_games(filter_completed_games(games), "season")
        .groupBy("team", "season")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(points_for > points_against) AS wins"),
            F.expr("count_if(points_for < points_against) AS losses"),
            F.expr("count_if(points_for = points_against) AS ties"),
            *sum_columns("points_for", "points_against"),
        )
        .withColumn("win_pct", F.expr("(wins + ties / 2) / games"))
    )
