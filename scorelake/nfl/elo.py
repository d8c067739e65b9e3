"""Elo ratings, updated weekly across all seasons.

Weeks must be processed sequentially, each as a distributed join. Updated ratings are partitioned
by the team's next game week, so each iteration reads and writes only the teams playing that week.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.nfl import staging
from scorelake.operators.games import filter_ratable_games, explode_team_games
from scorelake.operators.scratch import ScratchDir, materialize
from scorelake.settings import DEFAULTS, Settings

START_RATING = 1500.0
# Rating difference that corresponds to 10:1 odds of winning.
_ELO_SCALE = 400
_HISTORY_SCHEMA = "team STRING, season INT, week INT, games INT, rating_before DOUBLE, rating_after DOUBLE"


def compute_elo_ratings(
    spark: SparkSession,
    landing_dir: str,
    *,
    k_factor: float = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each team's Elo rating before and after every week in which it played.

    Every team starts at 1500 and ratings carry over between seasons. Each game transfers up to
    ``k_factor`` points between the teams, with larger updates for less expected results.
    """
    games_df = staging.SCHEDULES.read(Lake(spark, landing_dir, settings))
    return compute_rating_history(games_df, k_factor)


def compute_rating_history(games_df: DataFrame, k_factor: float) -> DataFrame:
    """Compute rating history from staged games, using start-of-week ratings for every game."""
    spark = games_df.sparkSession
    with ScratchDir(spark) as scratch:
        matchups_path = f"{scratch.folder}/meetings"
        ratings_path = f"{scratch.folder}/ratings"
        matchups_df = scratch.keep(_aggregate_matchups(games_df))
        schedule_df = scratch.keep(_build_team_schedule(matchups_df))
        matchups_df = matchups_df.join(schedule_df, ["team", "season", "week"])
        matchups_df.hint("rebalance", "turn").write.parquet(
            matchups_path, partitionBy="turn"
        )
        initial_ratings_df = schedule_df.filter("is_first").select(
            "team",
            F.lit(START_RATING).alias("rating_after"),
            F.col("turn").alias("next_turn"),
        )
        initial_ratings_df.write.parquet(ratings_path, partitionBy="next_turn")

        for *_, week_key in sorted(
            schedule_df.select("season", "week", "turn").distinct().collect()
        ):
            week_matchups_df = spark.read.schema(matchups_df.schema).parquet(
                f"{matchups_path}/turn={week_key}"
            )
            ratings_df = spark.read.schema(_HISTORY_SCHEMA).parquet(
                f"{ratings_path}/next_turn={week_key}"
            )
            _update_weekly_ratings(
                ratings_df, week_matchups_df, k_factor
            ).write.parquet(ratings_path, "append", "next_turn")
        history_df = spark.read.schema(_HISTORY_SCHEMA).parquet(
            ratings_path, recursiveFileLookup=True
        )
        return materialize(history_df.filter("games > 0"))


def _aggregate_matchups(games_df: DataFrame) -> DataFrame:
    """Count games and wins per team, week and opponent. A tie counts as half a win."""
    return (
        explode_team_games(filter_ratable_games(games_df), "season", "week")
        .groupBy("team", "season", "week", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.expr("sum(signum(points_for - points_against) + 1) / 2 AS wins"),
        )
    )


def _build_team_schedule(matchups_df: DataFrame) -> DataFrame:
    """Return each team's game weeks, with partition keys for the current and next game week."""
    team_window = Window.partitionBy("team").orderBy("season", "week")
    week_key = F.format_string("season%dweek%d", "season", "week")
    team_weeks_df = matchups_df.select("team", "season", "week").distinct()
    return team_weeks_df.select(
        "*",
        week_key.alias("turn"),
        F.lead(week_key, default="none").over(team_window).alias("next_turn"),
        (F.row_number().over(team_window) == 1).alias("is_first"),
    )


def _update_weekly_ratings(
    ratings_df: DataFrame, matchups_df: DataFrame, k_factor: float
) -> DataFrame:
    expected_score_sql = f"1 / (1 + pow(10, (opposing - rating_before) / {_ELO_SCALE}))"
    rating_delta = k_factor * F.expr(f"sum(wins - games * {expected_score_sql})")
    return (
        matchups_df.join(
            ratings_df.selectExpr("team AS opponent", "rating_after AS opposing"),
            "opponent",
        )
        .join(ratings_df.selectExpr("team", "rating_after AS rating_before"), "team")
        .groupBy("team", "season", "week", "rating_before", "next_turn")
        .agg(
            F.expr("int(sum(games)) AS games"),
            (F.col("rating_before") + rating_delta).alias("rating_after"),
        )
    )
