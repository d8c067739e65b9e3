"""DuckDB reference queries that compute the expected output of the NHL jobs for tests."""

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

RAW_STAT_RECORDS = f"""(
    SELECT {extract_json_value('entry', "'$.playerId'", 'BIGINT')} AS player_id, season,
           {extract_json_value('entry', "'$.name.default'", 'VARCHAR')} AS player_name,
           {extract_json_value('entry', "'$.position'", 'VARCHAR')} AS "position",
           {extract_json_value('entry', "'$.age'", 'INT')} AS age,
           {extract_json_value('entry', "'$.faceoffPct'", 'DOUBLE')} AS faceoff_pct,
           fetched_at, response_id, place
    FROM {entries('nhl_player_stats', '$.data[*]')})"""
_STAT_RECORDS = f"(SELECT * REPLACE ({trim_to_null('player_name')} AS player_name) FROM {RAW_STAT_RECORDS})"

_TABLES = {
    "game_stats": ("nhl_game_stats", "game_id", "game_id"),
    "player_stats": (_STAT_RECORDS, "player_id", "player_id"),
    "schedules": (listings("nhl_schedules"), "game_id", "game_id"),
}
INGEST_REPORT_SQL = ingest_report_sql(_TABLES, "null_ids")
LOAD_REPORT_SQL = load_report_sql(_TABLES)

# Merge-patching an empty JSON object with a struct drops the struct's null fields.
FLAT_BOX_SCORES_SQL = """
    SELECT game_id, season, game_date,
           json_merge_patch('{}', to_json(home))::VARCHAR AS home,
           json_merge_patch('{}', to_json(away))::VARCHAR AS away,
           to_json(list_transform(players, lambda entry: json_merge_patch('{}', to_json(entry)))
           )::VARCHAR AS players,
           fetched_at
    FROM nhl_game_stats"""

STAGED_GAME_LINES_SQL = f"""
    SELECT game_id, entry.player_id, season, {day('game_date')} AS game_date,
           {trim_to_null('entry.player_name')} AS player_name, entry.team,
           CASE WHEN entry.team = home.abbrev THEN away.abbrev
                WHEN entry.team = away.abbrev THEN home.abbrev END AS opponent,
           CASE WHEN entry.team = home.abbrev THEN true
                WHEN entry.team = away.abbrev THEN false END AS is_home,
           entry.goals, entry.assists, entry.shots, entry.pim AS penalty_minutes,
           {parse_clock_seconds('entry.toi')} AS toi_seconds
    FROM (SELECT *, unnest(players) AS entry, generate_subscripts(players, 1) AS place
          FROM {latest_records('nhl_game_stats')})
    WHERE entry.player_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY game_id, entry.player_id)"""

STAGED_PLAYER_STATS_SQL = f"""
    SELECT * FROM {last_record_per_key(_STAT_RECORDS, 'player_id, season')} WHERE player_id IS NOT NULL"""

STAGED_GAMES_SQL = latest_schedule_entries("nhl_schedules")

PLAYERS_SQL = player_dimension_sql(STAGED_GAME_LINES_SQL, STAGED_PLAYER_STATS_SQL)

PLAYER_SEASONS_SQL = f"""
    SELECT player_id, season, games, goals, assists, goals + assists AS points, shots,
           penalty_minutes, goals / nullif(shots, 0) AS shooting_pct, avg_toi_seconds, faceoff_pct
    FROM (SELECT player_id, season, count(*) AS games, avg(toi_seconds) AS avg_toi_seconds,
                 {sums(goals='goals', assists='assists', shots='shots')},
                 {sums(penalty_minutes='penalty_minutes')}
          FROM ({STAGED_GAME_LINES_SQL}) GROUP BY player_id, season)
    LEFT JOIN ({STAGED_PLAYER_STATS_SQL}) USING (player_id, season)"""

TRANSFORM_REPORT_SQL = transform_report_sql(
    [
        ("staging", "stg_nhl_game_stats", STAGED_GAME_LINES_SQL, "goals"),
        ("staging", "stg_nhl_player_stats", STAGED_PLAYER_STATS_SQL, None),
        ("staging", "stg_nhl_schedules", STAGED_GAMES_SQL, None),
        ("marts", "dim_nhl_players", PLAYERS_SQL, None),
        ("marts", "fct_nhl_player_season", PLAYER_SEASONS_SQL, "goals"),
    ]
)

TEAM_SEASONS_SQL = team_records_sql(STAGED_GAMES_SQL)
