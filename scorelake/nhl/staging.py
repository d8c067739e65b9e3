"""NHL staging views: the latest version of each record, flattened, cast and renamed."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.cleaning import clock_seconds, trimmed, valid_date
from scorelake.functions.games import is_home, opponent
from scorelake.lake import Lake
from scorelake.nhl import feeds
from scorelake.operators.ranking import latest_records_sql
from scorelake.plans.definitions import View
from scorelake.plans.transform import publish_view
from scorelake.settings import DEFAULTS, Settings
from scorelake.sources.responses import RECORD_ORDER
from scorelake.sources.schedules import select_games

_PLAYER_GAME_KEY = ("game_id", "player_id")


def select_game_lines(box_scores: str) -> str:
    """Return SQL that explodes each game's latest box score into one row per player.

    If a player has duplicate entries, the last one in the array is kept.
    """
    entries = f"""(
        SELECT game_id, season, game_date, home.abbrev AS home_team, away.abbrev AS away_team,
               place, entry.*
        FROM {latest_records_sql(box_scores, feeds.BOX_SCORE_KEY)}
        LATERAL VIEW OUTER posexplode(players) AS place, entry
        WHERE entry.player_id IS NOT NULL)"""
    return f"""
        SELECT game_id, player_id, season, {valid_date('game_date')} AS game_date,
               {trimmed('player_name')} AS player_name, team,
               {opponent('team')} AS opponent, {is_home('team')} AS is_home,
               goals, assists, shots, pim AS penalty_minutes, {clock_seconds('toi')} AS toi_seconds
        FROM {latest_records_sql(entries, _PLAYER_GAME_KEY, ['place'])}"""


def select_season_stats(player_stats: str) -> str:
    """Return SQL for the latest record per player and season."""
    return f"""
        SELECT player_id, season, {trimmed('player_name')} AS player_name, position, age,
               faceoff_pct
        FROM {latest_records_sql(player_stats, ['player_id', 'season'], RECORD_ORDER)}
        WHERE player_id IS NOT NULL"""


GAME_STATS = View(
    name="stg_nhl_game_stats",
    select=select_game_lines,
    feeds=[feeds.GAME_STATS],
    key=_PLAYER_GAME_KEY,
    control_total="goals",
)
PLAYER_STATS = View(
    name="stg_nhl_player_stats",
    select=select_season_stats,
    feeds=[feeds.PLAYER_STATS],
    key=["player_id", "season"],
)
SCHEDULES = View(
    name="stg_nhl_schedules",
    select=select_games,
    feeds=[feeds.SCHEDULES],
    key=["game_id"],
)


def stage_game_stats(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nhl_game_stats``: one current row per player and game."""
    return publish_view(Lake(spark, landing_dir, settings), GAME_STATS)


def stage_player_stats(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nhl_player_stats``: the latest record per player and season."""
    return publish_view(Lake(spark, landing_dir, settings), PLAYER_STATS)


def stage_schedules(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nhl_schedules``: the latest record per game, with its result."""
    return publish_view(Lake(spark, landing_dir, settings), SCHEDULES)
