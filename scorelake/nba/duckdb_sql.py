"""DuckDB reference queries that define the expected output of the NBA jobs in tests."""

from scorelake.operators.duckdb_sql import player_dimension_sql, team_records_sql
from scorelake.plans.duckdb_sql import (
    ingest_report_sql,
    load_report_sql,
    transform_report_sql,
)
from scorelake.sources.duckdb_sql import (
    parse_clock_seconds,
    latest_records,
    day,
    entries,
    last_record_per_key,
    latest_schedule_entries,
    listings,
    extract_json_value,
    sums,
    trim_to_null,
)


def _extract_by_header(header: str, sql_type: str) -> str:
    index_sql = (
        f"list_position(json_extract_string(page, '$.headers[*]'), '{header}') - 1"
    )
    return extract_json_value("entry", f"'$[' || ({index_sql}) || ']'", sql_type)


RAW_STAT_RECORDS = f"""(
    SELECT {_extract_by_header('PLAYER_ID', 'BIGINT')} AS player_id, season,
           {_extract_by_header('PLAYER_NAME', 'VARCHAR')} AS player_name,
           {_extract_by_header('POSITION', 'VARCHAR')} AS "position", {_extract_by_header('AGE', 'INT')} AS age,
           {_extract_by_header('USG_PCT', 'DOUBLE')} AS usage_pct, fetched_at, response_id, place
    FROM {entries('nba_player_stats', '$.rowSet[*]')})"""
_STAT_RECORDS = f"(SELECT * REPLACE ({trim_to_null('player_name')} AS player_name) FROM {RAW_STAT_RECORDS})"

_TABLES = {
    "game_logs": ("nba_game_logs", "game_id", "game_id"),
    "player_stats": (_STAT_RECORDS, "player_id", "player_id"),
    "schedules": (listings("nba_schedules"), "game_id", "game_id"),
}
INGEST_REPORT_SQL = ingest_report_sql(_TABLES, "null_ids")
LOAD_REPORT_SQL = load_report_sql(_TABLES)

_MATCHUP_PATTERN = r"'^[^[:space:]]+ (vs[.]|@) ([^[:space:]]+)$'"
STAGED_GAME_LOGS_SQL = f"""
    SELECT player_id, game_id, season, {day('game_date')} AS game_date,
           {trim_to_null('player_name')} AS player_name, team,
           nullif(regexp_extract(matchup, {_MATCHUP_PATTERN}, 2), '') AS opponent,
           nullif(regexp_extract(matchup, {_MATCHUP_PATTERN}, 1), '') = 'vs.' AS is_home,
           {parse_clock_seconds('minutes')} AS seconds, pts AS points, reb AS rebounds, ast AS assists,
           fgm, fga, fg3m, ftm, fta
    FROM {latest_records('nba_game_logs')}"""

STAGED_PLAYER_STATS_SQL = f"""
    SELECT * FROM {last_record_per_key(_STAT_RECORDS, 'player_id, season')} WHERE player_id IS NOT NULL"""

STAGED_GAMES_SQL = latest_schedule_entries("nba_schedules")

PLAYERS_SQL = player_dimension_sql(STAGED_GAME_LOGS_SQL, STAGED_PLAYER_STATS_SQL)

PLAYER_SEASONS_SQL = f"""
    SELECT seasons.*, usage_pct
    FROM (SELECT player_id, season, count(*) FILTER (seconds > 0) AS games_played,
                 {sums(seconds='seconds', points='points', rebounds='rebounds', assists='assists')},
                 coalesce(sum(points), 0) / nullif(games_played, 0) AS points_per_game,
                 coalesce(sum(fgm), 0) / nullif(sum(fga), 0) AS fg_pct,
                 coalesce(sum(ftm), 0) / nullif(sum(fta), 0) AS ft_pct
          FROM ({STAGED_GAME_LOGS_SQL}) GROUP BY player_id, season) seasons
    LEFT JOIN ({STAGED_PLAYER_STATS_SQL}) USING (player_id, season)"""

TRANSFORM_REPORT_SQL = transform_report_sql(
    [
        ("staging", "stg_nba_game_logs", STAGED_GAME_LOGS_SQL, "points"),
        ("staging", "stg_nba_player_stats", STAGED_PLAYER_STATS_SQL, None),
        ("staging", "stg_nba_schedules", STAGED_GAMES_SQL, None),
        ("marts", "dim_nba_players", PLAYERS_SQL, None),
        ("marts", "fct_nba_player_season", PLAYER_SEASONS_SQL, "points"),
    ]
)

TEAM_SEASONS_SQL = team_records_sql(STAGED_GAMES_SQL)
