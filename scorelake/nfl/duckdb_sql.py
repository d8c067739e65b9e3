"""DuckDB reference queries that define the expected output of the NFL jobs in tests."""

from scorelake.plans.duckdb_sql import (
    ingest_report_sql,
    load_report_sql,
    transform_report_sql,
)
from scorelake.sources.duckdb_sql import (
    GAME_RESULT,
    latest_records,
    day,
    nan_to_null,
    finite_or_null,
    sums,
    trim_to_null,
)

_TABLES = {
    "play_by_play": ("nfl_play_by_play", "game_id", nan_to_null("yards_gained")),
    "weekly_stats": ("nfl_weekly_stats", "player_id", "passing_yards"),
    "rosters": ("nfl_rosters", "player_id", nan_to_null("weight")),
    "schedules": ("nfl_schedules", "game_id", nan_to_null("spread_line")),
}
INGEST_REPORT_SQL = ingest_report_sql(_TABLES, "null_measures")
LOAD_REPORT_SQL = load_report_sql(_TABLES)

STAGED_GAMES_SQL = f"""
    SELECT game_id, season, week, {day('gameday')} AS game_date, home_team, away_team, home_score,
           away_score, overtime, {finite_or_null('spread_line')} AS spread_line, {GAME_RESULT} AS result
    FROM {latest_records('nfl_schedules')}"""

STAGED_PLAYS_SQL = f"""
    SELECT game_id, play_id, play.season, week, drive, qtr AS quarter, posteam AS offense,
           CASE WHEN posteam = home_team THEN away_team
                WHEN posteam = away_team THEN home_team END AS defense,
           down, ydstogo AS yards_to_go, yardline_100 AS yards_to_goal,
           lower({trim_to_null('play_type')}) AS play_type, {finite_or_null('yards_gained')} AS yards_gained,
           coalesce(touchdown, false) AS is_touchdown, coalesce(turnover, false) AS is_turnover,
           player_id, played_at
    FROM {latest_records('nfl_play_by_play')} play LEFT JOIN {latest_records('nfl_schedules')} USING (game_id)"""

STAGED_WEEKLY_STATS_SQL = f"""
    SELECT * EXCLUDE (fetched_at) RENAME (attempts AS pass_attempts)
    FROM {latest_records('nfl_weekly_stats')}"""

STAGED_ROSTERS_SQL = f"""
    SELECT player_id, season, week, team, {trim_to_null('full_name')} AS player_name,
           upper({trim_to_null('pos')}) AS "position",
           try_cast(regexp_extract(jersey, '^([0-9][0-9]?)([.]0)?$', 1) AS INT) AS jersey_number,
           birth_date, {finite_or_null('weight')} AS weight_lb, roster_status
    FROM {latest_records('nfl_rosters')} WHERE player_id IS NOT NULL"""

_LAST_NON_NULL_TEMPLATE = (
    'last("{0}" ORDER BY season, week) FILTER ("{0}" IS NOT NULL) AS "{0}"'
)
_ATTRIBUTES = ["player_name", "position", "team", "birth_date", "roster_status"]
PLAYERS_SQL = f"""
    SELECT player_id, {', '.join(map(_LAST_NON_NULL_TEMPLATE.format, _ATTRIBUTES))},
           min(season) AS first_season, max(season) AS last_season,
           count(DISTINCT team)::INT AS teams
    FROM ({STAGED_ROSTERS_SQL}) GROUP BY player_id"""

_GAMES_WITH_TEAMS_SQL = (
    f"(FROM ({STAGED_GAMES_SQL}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL)"
)
_TEAM_GAMES_SQL = f"""(
    SELECT home_team AS team, season, week, home_score::BIGINT AS scored, away_score AS allowed
    FROM {_GAMES_WITH_TEAMS_SQL} WHERE result IS NOT NULL
    UNION ALL
    SELECT away_team, season, week, away_score, home_score
    FROM {_GAMES_WITH_TEAMS_SQL} WHERE result IS NOT NULL)"""

TEAM_SEASONS_SQL = f"""
    WITH records AS (
        SELECT team, season, count(*) AS games, count(*) FILTER (scored > allowed) AS wins,
               count(*) FILTER (scored < allowed) AS losses,
               count(*) FILTER (scored = allowed) AS ties,
               {sums(points_for='scored', points_against='allowed')},
               avg((sign(scored - allowed) + 1) / 2) AS win_pct
        FROM {_TEAM_GAMES_SQL} GROUP BY team, season)
    SELECT records.*, {sums(passing_yards='passing_yards', rushing_yards='rushing_yards')},
           {sums(interceptions='interceptions')}
    FROM records LEFT JOIN {latest_records('nfl_weekly_stats')} USING (team, season)
    GROUP BY ALL"""

PLAYER_WEEKS_SQL = f"""
    SELECT stat.player_id, stat.season, stat.week, stat.team, "position",
           coalesce(passing_yards, 0) AS passing_yards, coalesce(rushing_yards, 0) AS rushing_yards,
           coalesce(receiving_yards, 0) AS receiving_yards, coalesce(receptions, 0) AS receptions,
           coalesce(interceptions, 0) AS interceptions,
           list_sum([0, rushing_yards, receiving_yards])::BIGINT AS scrimmage_yards,
           list_sum([0, passing_tds, rushing_tds, receiving_tds])::BIGINT AS touchdowns,
           (sum(scrimmage_yards) OVER (PARTITION BY stat.player_id, stat.season ORDER BY stat.week)
           )::BIGINT AS scrimmage_yards_to_date
    FROM {latest_records('nfl_weekly_stats')} stat
    ASOF LEFT JOIN ({STAGED_ROSTERS_SQL}) roster
        ON stat.player_id = roster.player_id AND stat.season = roster.season
       AND stat.week >= roster.week"""

TRANSFORM_REPORT_SQL = transform_report_sql(
    [
        ("staging", "stg_nfl_play_by_play", STAGED_PLAYS_SQL, None),
        ("staging", "stg_nfl_weekly_stats", STAGED_WEEKLY_STATS_SQL, "passing_yards"),
        ("staging", "stg_nfl_rosters", STAGED_ROSTERS_SQL, None),
        ("staging", "stg_nfl_schedules", STAGED_GAMES_SQL, None),
        ("marts", "dim_nfl_players", PLAYERS_SQL, None),
        ("marts", "fct_nfl_team_season", TEAM_SEASONS_SQL, "points_for"),
        ("marts", "fct_nfl_player_weekly", PLAYER_WEEKS_SQL, "passing_yards"),
    ]
)

DRIVES_SQL = f"""
    SELECT game_id, drive,
           first(offense ORDER BY play_id) FILTER (offense IS NOT NULL) AS offense,
           first(yards_to_goal ORDER BY play_id) FILTER (yards_to_goal IS NOT NULL)
               AS start_yards_to_goal,
           (count(*) FILTER (play_type IN ('pass', 'run')))::INT AS plays,
           coalesce(sum(yards_gained) FILTER (play_type IN ('pass', 'run')), 0) AS yards,
           CASE WHEN bool_or(is_touchdown) THEN 'touchdown'
                WHEN bool_or(is_turnover) THEN 'turnover'
                WHEN last(play_type ORDER BY play_id) = 'field_goal' THEN 'field_goal'
                WHEN last(play_type ORDER BY play_id) = 'punt' THEN 'punt'
                ELSE 'other' END AS outcome,
           (max(epoch_us(played_at)) - min(epoch_us(played_at))) // 1000000 AS duration_seconds
    FROM ({STAGED_PLAYS_SQL}) WHERE drive IS NOT NULL GROUP BY game_id, drive"""

TEAM_HISTORY_SQL = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season, week)
                  - row_number() OVER (PARTITION BY player_id, team ORDER BY season, week) AS run
        FROM ({STAGED_ROSTERS_SQL}) WHERE team IS NOT NULL),
    spells AS (
        SELECT player_id, team, min(season) AS from_season,
               first(week ORDER BY season, week) AS from_week, count(*)::INT AS snapshots
        FROM runs GROUP BY player_id, team, run)
    SELECT player_id, (row_number() OVER career)::INT AS spell, team, from_season, from_week,
           lead(from_season) OVER career AS to_season, lead(from_week) OVER career AS to_week,
           snapshots, to_season IS NULL AS is_current
    FROM spells WINDOW career AS (PARTITION BY player_id ORDER BY from_season, from_week)"""


def _prior_average_sql(side: str, metric: str, period_filter: str) -> str:
    return f"(SELECT avg({metric}) FROM sides past WHERE team = game.{side}_team AND {period_filter})"


_WIN_SHARE = "(sign(scored - allowed) + 1) / 2"
_LAST_SEASON = "past.season = game.season - 1"
_EARLIER_WEEKS = "past.season = game.season AND past.week < game.week"
GAME_FEATURES_SQL = f"""
    WITH sides AS {_TEAM_GAMES_SQL}
    SELECT game_id, season, week, home_prev_win_pct, away_prev_win_pct,
           home_prev_win_pct - away_prev_win_pct AS prev_win_pct_diff,
           home_prev_margin, away_prev_margin, home_form_margin, away_form_margin,
           nullif(result, 'tie') = 'home_win' AS home_win
    FROM (SELECT *, {_prior_average_sql('home', _WIN_SHARE, _LAST_SEASON)} AS home_prev_win_pct,
                 {_prior_average_sql('away', _WIN_SHARE, _LAST_SEASON)} AS away_prev_win_pct,
                 {_prior_average_sql('home', 'scored - allowed', _LAST_SEASON)} AS home_prev_margin,
                 {_prior_average_sql('away', 'scored - allowed', _LAST_SEASON)} AS away_prev_margin,
                 {_prior_average_sql('home', 'scored - allowed', _EARLIER_WEEKS)} AS home_form_margin,
                 {_prior_average_sql('away', 'scored - allowed', _EARLIER_WEEKS)} AS away_form_margin
          FROM {_GAMES_WITH_TEAMS_SQL} game)"""

SPREAD_BASELINE_SQL = f"""
    WITH ranked AS (
        SELECT season, result = 'home_win' AS won, spread_line > 0 AS picked,
               rank() OVER (PARTITION BY season ORDER BY spread_line)
                   + (count(*) OVER (PARTITION BY season, spread_line) - 1) / 2 AS mid_rank
        FROM ({STAGED_GAMES_SQL}) WHERE home_score != away_score AND spread_line IS NOT NULL)
    SELECT season, count(*) AS examples, avg((won = picked)::INT) AS accuracy,
           avg(won::INT) FILTER (picked) AS "precision", avg(picked::INT) FILTER (won) AS recall,
           (avg(mid_rank) FILTER (won) - (count(*) FILTER (won) + 1) / 2)
               / nullif(count(*) FILTER (NOT won), 0) AS auc,
           if(auc >= 0.6, 'pass', 'fail') AS quality
    FROM ranked GROUP BY season"""

EXPECTED_POINTS_SQL = f"""
    WITH changes AS (
        SELECT play.*, qtr <= 2 AS first_half, if(posteam = home_team, 1, -1) AS side,
               home_points::BIGINT - away_points - lag(home_points::BIGINT - away_points, 1, 0)
                   OVER (PARTITION BY game_id ORDER BY play_id) AS change
        FROM {latest_records('nfl_play_by_play')} play JOIN {latest_records('nfl_schedules')} USING (game_id)
        WHERE qtr::BIGINT + down + ydstogo + yardline_100 + home_points + away_points IS NOT NULL
          AND coalesce(posteam = home_team, false) != coalesce(posteam = away_team, false)),
    scores AS (
        SELECT *, side * coalesce(first_value(nullif(change, 0) IGNORE NULLS) OVER (
                      PARTITION BY game_id, first_half ORDER BY play_id
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS next_score
        FROM changes),
    valued AS (
        SELECT *, avg(next_score) OVER (
                      PARTITION BY down, least(ydstogo, 10), floor(yardline_100 / 10))
                      AS expected_points
        FROM scores)
    SELECT game_id, play_id, season, posteam, next_score, expected_points,
           if(change != 0, side * change,
              coalesce(if(lead(posteam) OVER half = posteam, 1, -1)
                       * lead(expected_points) OVER half, 0)) - expected_points AS points_added
    FROM valued WINDOW half AS (PARTITION BY game_id, first_half ORDER BY play_id)"""
