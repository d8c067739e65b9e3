"""NBA staging views: the latest version of each record, with columns cast and renamed."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.cleaning import (
    clock_seconds,
    matches_fully,
    trimmed,
    valid_date,
)
from scorelake.lake import Lake
from scorelake.nba import feeds
from scorelake.operators.ranking import latest_records_sql
from scorelake.plans.definitions import View
from scorelake.plans.transform import publish_view
from scorelake.settings import DEFAULTS, Settings
from scorelake.sources.responses import RECORD_ORDER
from scorelake.sources.schedules import select_games


def select_game_lines(game_logs: str) -> str:
    """Return SQL for the latest row per player and game. ``A vs. B`` is home, ``A @ B`` is away."""
    is_valid_matchup = matches_fully("matchup", r"\S+ (?:vs\.|@) \S+")
    return f"""
        SELECT player_id, game_id, season, {valid_date('game_date')} AS game_date,
               {trimmed('player_name')} AS player_name, team,
               if({is_valid_matchup}, substring_index(matchup, ' ', -1), NULL) AS opponent,
               if({is_valid_matchup}, contains(matchup, ' vs. '), NULL) AS is_home,
               {clock_seconds('minutes')} AS seconds,
               pts AS points, reb AS rebounds, ast AS assists, fgm, fga, fg3m, ftm, fta
        FROM {latest_records_sql(game_logs, feeds.GAME_LOG_KEY)}"""


def select_season_stats(player_stats: str) -> str:
    """Return SQL for the latest row per player and season."""
    return f"""
        SELECT player_id, season, {trimmed('player_name')} AS player_name, position, age, usage_pct
        FROM {latest_records_sql(player_stats, ['player_id', 'season'], RECORD_ORDER)}
        WHERE player_id IS NOT NULL"""


GAME_LOGS = View(
    name="stg_nba_game_logs",
    select=select_game_lines,
    feeds=[feeds.GAME_LOGS],
    key=feeds.GAME_LOG_KEY,
    control_total="points",
)
PLAYER_STATS = View(
    name="stg_nba_player_stats",
    select=select_season_stats,
    feeds=[feeds.PLAYER_STATS],
    key=["player_id", "season"],
)
SCHEDULES = View(
    name="stg_nba_schedules",
    select=select_games,
    feeds=[feeds.SCHEDULES],
    key=["game_id"],
)


def stage_game_logs(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nba_game_logs``: the latest row per player and game."""
    return publish_view(Lake(spark, landing_dir, settings), GAME_LOGS)


def stage_player_stats(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nba_player_stats``: the latest row per player and season."""
    return publish_view(Lake(spark, landing_dir, settings), PLAYER_STATS)


def stage_schedules(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nba_schedules``: the latest row per game, with its result."""
    return publish_view(Lake(spark, landing_dir, settings), SCHEDULES)
