"""MLB staging views: the latest version of each record, with columns cast and renamed."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.cleaning import (
    finite_or_null,
    matches_fully,
    cast_if_matches,
    trimmed,
    upper_code,
    valid_date,
)
from scorelake.functions.games import is_home
from scorelake.lake import Lake
from scorelake.mlb import feeds
from scorelake.operators.ranking import latest_records_sql
from scorelake.plans.definitions import View
from scorelake.plans.transform import publish_view
from scorelake.settings import DEFAULTS, Settings

# The feed uses UN for pitches that the tracker could not classify.
KNOWN_PITCH_TYPE = f"nullif({upper_code('pitch_type')}, 'UN')"


def select_pitches(statcast: str) -> str:
    """Build SQL for one row per pitch, nulling NaN and infinite readings but not other outliers."""
    return f"""
        SELECT game_pk AS game_id, at_bat_number, pitch_number,
               {valid_date('game_date')} AS game_date, season, inning,
               CASE inning_topbot WHEN 'Top' THEN away_team WHEN 'Bot' THEN home_team END
                   AS batting_team,
               batter AS batter_id, pitcher AS pitcher_id, balls, strikes,
               int(on_1b IS NOT NULL) + int(on_2b IS NOT NULL) + int(on_3b IS NOT NULL) AS runners,
               {KNOWN_PITCH_TYPE} AS pitch_type,
               {finite_or_null('release_speed')} AS speed_mph,
               {finite_or_null('release_spin_rate')} AS spin_rpm,
               {finite_or_null('launch_speed')} AS exit_speed_mph,
               {finite_or_null('launch_angle')} AS launch_angle,
               description AS pitch_result, pa_event
        FROM {latest_records_sql(statcast, feeds.PITCH_KEY)}"""


def select_batting(batting: str) -> str:
    """Build SQL for one row per batter, season and stint with a team."""
    return f"""
        SELECT player_id, season, stint,
               {trimmed('name')} AS player_name, {upper_code('team')} AS team, age,
               g AS games, pa AS plate_appearances, ab AS at_bats, r AS runs, h AS hits,
               doubles, triples, hr AS home_runs, rbi, bb AS walks, so AS strikeouts,
               hbp AS hit_by_pitch, sf AS sacrifice_flies, sb AS stolen_bases
        FROM {latest_records_sql(batting, feeds.STINT_KEY)}
        WHERE player_id IS NOT NULL"""


def select_pitching(pitching: str) -> str:
    """Build SQL for one row per pitcher, season and stint. ``6.2`` innings is 6 * 3 + 2 outs."""
    return f"""
        SELECT player_id, season, stint,
               {trimmed('name')} AS player_name, {upper_code('team')} AS team, age,
               CASE WHEN {matches_fully('ip', '[0-9]{1,4}[.][0-2]')}
                    THEN 3 * int(substring_index(ip, '.', 1)) + int(right(ip, 1)) END AS outs,
               {finite_or_null('era')} AS reported_era,
               g AS games, gs AS starts, w AS wins, l AS losses, sv AS saves,
               bf AS batters_faced, h AS hits, er AS earned_runs, hr AS home_runs, bb AS walks,
               so AS strikeouts
        FROM {latest_records_sql(pitching, feeds.STINT_KEY)}
        WHERE player_id IS NOT NULL"""


def select_listings(schedules: str) -> str:
    """Build SQL for one row per team and scheduled game, from that team's perspective."""
    attendance = cast_if_matches("replace(attendance, ',')", "[0-9]{1,9}", "INT")
    return f"""
        SELECT circuit_id, team, game_date AS date_text, home_team, away_team, game_number, season,
               {valid_date('game_date')} AS game_date,
               {is_home('team')} AS is_home,
               r AS runs_for, ra AS runs_against,
               CASE WHEN r > ra THEN 'W' WHEN r < ra THEN 'L' WHEN r = ra THEN 'T' END AS outcome,
               {attendance} AS attendance
        FROM {latest_records_sql(schedules, feeds.SCHEDULE_KEY)}"""


STATCAST = View(
    name="stg_mlb_statcast",
    select=select_pitches,
    feeds=[feeds.STATCAST],
    key=["game_id", "at_bat_number", "pitch_number"],
)
BATTING = View(
    name="stg_mlb_batting",
    select=select_batting,
    feeds=[feeds.BATTING],
    key=feeds.STINT_KEY,
    control_total="home_runs",
)
PITCHING = View(
    name="stg_mlb_pitching",
    select=select_pitching,
    feeds=[feeds.PITCHING],
    key=feeds.STINT_KEY,
    control_total="strikeouts",
)
SCHEDULES = View(
    name="stg_mlb_schedules",
    select=select_listings,
    feeds=[feeds.SCHEDULES],
    key=["circuit_id", "team", "date_text", "home_team", "away_team", "game_number"],
)


def stage_statcast(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_mlb_statcast``: the latest record per pitch."""
    return publish_view(Lake(spark, landing_dir, settings), STATCAST)


def stage_batting(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_mlb_batting``: the latest record per batting stint."""
    return publish_view(Lake(spark, landing_dir, settings), BATTING)


def stage_pitching(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_mlb_pitching``: the latest record per pitching stint."""
    return publish_view(Lake(spark, landing_dir, settings), PITCHING)


def stage_schedules(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish view ``staging.stg_mlb_schedules``: the latest record per team and game."""
    return publish_view(Lake(spark, landing_dir, settings), SCHEDULES)
