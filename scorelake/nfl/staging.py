"""NFL staging views: the latest version of each record, with columns cast and renamed."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.cleaning import (
    finite_or_null,
    normalize_lowercase_code,
    matches_fully,
    trimmed,
    upper_code,
    valid_date,
)
from scorelake.functions.games import game_result, opponent
from scorelake.lake import Lake
from scorelake.nfl import feeds
from scorelake.operators.ranking import latest_records_sql
from scorelake.plans.definitions import View
from scorelake.plans.transform import publish_view
from scorelake.settings import DEFAULTS, Settings


def select_plays(play_by_play: str) -> str:
    """Return SQL for the latest record per play. Null flags default to false."""
    return f"""
        SELECT game_id, play_id, season, drive, qtr AS quarter, posteam AS offense, down,
               ydstogo AS yards_to_go, yardline_100 AS yards_to_goal,
               {normalize_lowercase_code('play_type')} AS play_type,
               {finite_or_null('yards_gained')} AS yards_gained,
               touchdown IS TRUE AS is_touchdown, turnover IS TRUE AS is_turnover,
               player_id, played_at
        FROM {latest_records_sql(play_by_play, feeds.PLAY_KEY)}"""


def select_plays_with_defense(play_by_play: str, schedules: str) -> str:
    """Return SQL that left-joins :func:`select_plays` to the schedule for the week and defense.

    The games are already partitioned by the join key. Without the REBALANCE hint, Spark would reuse
    that partitioning and could not split the plays of a skewed game across multiple tasks.
    """
    return f"""
        SELECT game_id, play_id, play.season, week, drive, quarter, offense,
               {opponent('offense')} AS defense, down, yards_to_go, yards_to_goal, play_type,
               yards_gained, is_touchdown, is_turnover, player_id, played_at
        FROM ({select_plays(play_by_play)}) play
        LEFT JOIN (SELECT /*+ REBALANCE */ * FROM ({select_games(schedules)})) game
        USING (game_id)"""


def select_player_weeks(weekly_stats: str) -> str:
    """Return SQL for the latest record per player and week.

    The feed often sends null instead of 0; those nulls are preserved.
    """
    return f"""
        SELECT player_id, season, week, team,
               attempts AS pass_attempts, completions, passing_yards, passing_tds, interceptions,
               carries, rushing_yards, rushing_tds, receptions, receiving_yards, receiving_tds
        FROM {latest_records_sql(weekly_stats, feeds.PLAYER_WEEK_KEY)}"""


def select_rosters(rosters: str) -> str:
    """Return SQL for the latest record per player and roster week.

    Jersey numbers may arrive in formats such as ``00`` or ``12.0``.
    """
    return f"""
        SELECT player_id, season, week, team,
               {trimmed('full_name')} AS player_name, {upper_code('pos')} AS position,
               CASE WHEN {matches_fully('jersey', '[0-9]{1,2}(?:[.]0)?')}
                    THEN int(substring_index(jersey, '.', 1)) END AS jersey_number,
               birth_date, {finite_or_null('weight')} AS weight_lb, roster_status
        FROM {latest_records_sql(rosters, feeds.PLAYER_WEEK_KEY)}
        WHERE player_id IS NOT NULL"""


def select_games(schedules: str) -> str:
    """Return SQL for the latest record per game, including unplayed games."""
    return f"""
        SELECT game_id, season, week, {valid_date('gameday')} AS game_date, home_team, away_team,
               home_score, away_score, overtime, {finite_or_null('spread_line')} AS spread_line,
               {game_result()} AS result
        FROM {latest_records_sql(schedules, feeds.GAME_KEY)}"""


PLAY_BY_PLAY = View(
    name="stg_nfl_play_by_play",
    select=select_plays_with_defense,
    feeds=[feeds.PLAY_BY_PLAY, feeds.SCHEDULES],
    key=feeds.PLAY_KEY,
)
WEEKLY_STATS = View(
    name="stg_nfl_weekly_stats",
    select=select_player_weeks,
    feeds=[feeds.WEEKLY_STATS],
    key=feeds.PLAYER_WEEK_KEY,
    control_total="passing_yards",
)
ROSTERS = View(
    name="stg_nfl_rosters",
    select=select_rosters,
    feeds=[feeds.ROSTERS],
    key=feeds.PLAYER_WEEK_KEY,
)
SCHEDULES = View(
    name="stg_nfl_schedules",
    select=select_games,
    feeds=[feeds.SCHEDULES],
    key=feeds.GAME_KEY,
)


def stage_play_by_play(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nfl_play_by_play``: the latest record per play."""
    return publish_view(Lake(spark, landing_dir, settings), PLAY_BY_PLAY)


def stage_weekly_stats(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nfl_weekly_stats``: the latest record per player and week."""
    return publish_view(Lake(spark, landing_dir, settings), WEEKLY_STATS)


def stage_rosters(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nfl_rosters``: the latest record per player and roster week."""
    return publish_view(Lake(spark, landing_dir, settings), ROSTERS)


def stage_schedules(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_nfl_schedules``: the latest record per game, with its result."""
    return publish_view(Lake(spark, landing_dir, settings), SCHEDULES)
