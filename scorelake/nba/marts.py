"""NBA marts: the player dimension and the player-season and team-season fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.aggregates import total, sum_columns
from scorelake.lake import Lake
from scorelake.nba import staging
from scorelake.operators.games import game_facts, team_records
from scorelake.operators.players import player_dimension
from scorelake.plans.definitions import Mart
from scorelake.plans.transform import publish_mart
from scorelake.settings import DEFAULTS, Settings

_SEASON_KEY = ["player_id", "season"]


def player_seasons(game_lines: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Aggregate by player and season across teams. Only games with playing time count as played."""
    games_played = F.count_if(F.col("seconds") > 0)
    return (
        game_lines.groupBy(_SEASON_KEY)
        .agg(
            games_played.alias("games_played"),
            *sum_columns("seconds", "points", "rebounds", "assists"),
            F.try_divide(total("points"), games_played).alias("points_per_game"),
            F.try_divide(total("fgm"), total("fga")).alias("fg_pct"),
            F.try_divide(total("ftm"), total("fta")).alias("ft_pct"),
        )
        .join(season_stats.select(*_SEASON_KEY, "usage_pct"), _SEASON_KEY, "left")
    )


PLAYERS = Mart(
    name="dim_nba_players",
    build=player_dimension,
    inputs=[staging.GAME_LOGS, staging.PLAYER_STATS],
    key=["player_id"],
    not_null=["first_season", "last_season"],
)
PLAYER_SEASONS = Mart(
    name="fct_nba_player_season",
    build=player_seasons,
    inputs=[staging.GAME_LOGS, staging.PLAYER_STATS],
    key=_SEASON_KEY,
    not_null=["games_played", "points"],
    control_total="points",
)
GAMES = Mart(
    name="fct_nba_games",
    build=game_facts,
    inputs=[staging.SCHEDULES],
    key=["game_id"],
    not_null=["season"],
)
TEAM_SEASONS = Mart(
    name="fct_nba_team_season",
    build=team_records,
    inputs=[staging.SCHEDULES],
    key=["team", "season"],
    not_null=["games", "points_for", "win_pct"],
)


def build_players(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.dim_nba_players``: one row per player in the game logs or stats."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYERS)


def build_player_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_nba_player_season``: totals, shooting and usage per season."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYER_SEASONS)


def build_team_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_nba_team_season``: each team's record and points per season."""
    return publish_mart(Lake(spark, landing_dir, settings), TEAM_SEASONS)
