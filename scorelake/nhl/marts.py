"""NHL marts: the player dimension, player seasons and team seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.aggregates import total, sum_columns
from scorelake.lake import Lake
from scorelake.nhl import staging
from scorelake.operators.games import game_facts, team_records
from scorelake.operators.players import player_dimension
from scorelake.plans.definitions import Mart
from scorelake.plans.transform import publish_mart
from scorelake.settings import DEFAULTS, Settings

_SEASON_KEY = ["player_id", "season"]


def player_seasons(game_lines: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Aggregate game stats per player and season, across all of the player's teams.

    Average time on ice ignores missing or unparseable values.
    """
    return (
        game_lines.groupBy(_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            *sum_columns("goals", "assists"),
            (total("goals") + total("assists")).alias("points"),
            *sum_columns("shots", "penalty_minutes"),
            F.try_divide(total("goals"), total("shots")).alias("shooting_pct"),
            F.avg("toi_seconds").alias("avg_toi_seconds"),
        )
        .join(season_stats.select(*_SEASON_KEY, "faceoff_pct"), _SEASON_KEY, "left")
    )


PLAYERS = Mart(
    name="dim_nhl_players",
    build=player_dimension,
    inputs=[staging.GAME_STATS, staging.PLAYER_STATS],
    key=["player_id"],
    not_null=["first_season", "last_season"],
)
PLAYER_SEASONS = Mart(
    name="fct_nhl_player_season",
    build=player_seasons,
    inputs=[staging.GAME_STATS, staging.PLAYER_STATS],
    key=_SEASON_KEY,
    not_null=["games", "goals", "points"],
    control_total="goals",
)
GAMES = Mart(
    name="fct_nhl_games",
    build=game_facts,
    inputs=[staging.SCHEDULES],
    key=["game_id"],
    not_null=["season"],
)
TEAM_SEASONS = Mart(
    name="fct_nhl_team_season",
    build=team_records,
    inputs=[staging.SCHEDULES],
    key=["team", "season"],
    not_null=["games", "points_for", "win_pct"],
)


def build_players(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.dim_nhl_players``: one row per player in the box scores or stats."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYERS)


def build_player_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_nhl_player_season``: scoring, ice time and faceoffs."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYER_SEASONS)


def build_team_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_nhl_team_season``: each team's record and goals per season."""
    return publish_mart(Lake(spark, landing_dir, settings), TEAM_SEASONS)
