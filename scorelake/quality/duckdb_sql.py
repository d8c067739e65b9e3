"""DuckDB reference queries that give tests the expected output of the feed profiling jobs."""

from scorelake.mlb.duckdb_sql import BRONZE_PITCHES, RECORDS_BY_ENDPOINT
from scorelake.nba import duckdb_sql as nba
from scorelake.nfl import duckdb_sql as nfl
from scorelake.nhl import duckdb_sql as nhl
from scorelake.sources.duckdb_sql import (
    VERSIONED_DATASET_KEYS,
    raw_schedule_entries,
    union,
)
from scorelake.sources.schemas import ENDPOINTS

_REQUIRED_COLUMNS = {
    "mlb_statcast": "game_pk game_date batter pitcher pitch_type release_speed",
    "mlb_batting": "player_id season ab h hr",
    "mlb_pitching": "player_id season so era",
    "nfl_schedules": "game_id gameday home_team away_team",
    "nfl_rosters": "player_id team",
    "nba_game_logs": "player_id game_id pts",
}
MISSING_VALUES_SQL = union(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
                   count(*) FILTER ({column} IS NULL OR typeof({column}) = 'DOUBLE'
                                    AND isnan(try_cast({column} AS DOUBLE))) AS failing_rows,
                   failing_rows = 0 AS passed
            FROM {table}"""
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns.split()
    ]
)


def _key_profile_sql(table: str) -> str:
    key = VERSIONED_DATASET_KEYS[table]
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
               (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows,
               count(*) AS distinct_keys, count(*) FILTER (n > 1) AS duplicate_keys,
               count(*) FILTER (fetches > 1) AS refetched_keys,
               coalesce(sum(n - fetches), 0)::BIGINT AS repeated_rows,
               coalesce(max(n), 0) AS max_rows_per_key, duplicate_keys = 0 AS passed
        FROM (SELECT count(*) AS n, count(DISTINCT fetched_at) AS fetches
              FROM {table} WHERE {key_not_null} GROUP BY {key})"""


_KEYED_TABLES = """
    mlb_statcast mlb_batting mlb_pitching nfl_play_by_play nfl_weekly_stats nba_game_logs
    nhl_game_stats"""
KEY_UNIQUENESS_SQL = union([_key_profile_sql(table) for table in _KEYED_TABLES.split()])


def _corrections_sql(table: str, relation: str, key: str, sparse: bool = False) -> str:
    lag_comparison = (
        "!= lag(same IGNORE NULLS)" if sparse else "IS DISTINCT FROM lag(same)"
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    value_columns = f"COLUMNS(* EXCLUDE ({key}, fetched_at))"
    return f"""
        WITH cells AS (
            FROM (SELECT {key}, fetched_at, {value_columns}::VARCHAR FROM {relation} WHERE {key_not_null})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({value_columns}))),
        versions AS (
            SELECT *, fetched_at > lag(fetched_at) OVER record
                          AND same {lag_comparison} OVER record AS changed,
                   epoch_us(fetched_at) - epoch_us(first(fetched_at) OVER record) AS delay
            FROM (SELECT *, if(cell = '-0.0', '0.0', cell) AS same FROM cells)
            WINDOW record AS (PARTITION BY {key}, column_name ORDER BY fetched_at)),
        records AS (
            SELECT column_name, max(delay) FILTER (changed) // 86400000000 AS days
            FROM versions GROUP BY {key}, column_name HAVING max(delay) > 0)
        SELECT '{table}' AS table_name, column_name, count(*) AS refetched_keys,
               count(days) AS corrected_keys, max(days) AS max_delay_days
        FROM records GROUP BY column_name"""


def _page_corrections_sql(endpoint: str, records_sql: str) -> str:
    key = "game_id" if endpoint.endswith("schedules") else "player_id, season"
    sparse = endpoint == "custom_batter"
    agg_func = "arg_max" if sparse else "arg_max_null"
    versions_sql = f"""(
        SELECT {key}, fetched_at,
               {agg_func}(COLUMNS(* EXCLUDE ({key}, fetched_at, response_id, place, arrival)), arrival)
        FROM (SELECT *, row_number() OVER (ORDER BY response_id, place) AS arrival FROM {records_sql})
        GROUP BY {key}, fetched_at)"""
    return _corrections_sql(f"api_responses.{endpoint}", versions_sql, key, sparse)


_PAGE_RECORDS = RECORDS_BY_ENDPOINT | {
    "nba_player_stats": nba.RAW_STAT_RECORDS,
    "nhl_player_stats": nhl.RAW_STAT_RECORDS,
    "nba_schedules": raw_schedule_entries("nba_schedules"),
    "nhl_schedules": raw_schedule_entries("nhl_schedules"),
}
FEED_CORRECTIONS_SQL = union(
    [
        _corrections_sql(table, table, key)
        for table, key in VERSIONED_DATASET_KEYS.items()
    ]
    + [
        _page_corrections_sql(endpoint, records_sql)
        for endpoint, records_sql in _PAGE_RECORDS.items()
    ]
)

_TABLES_WITH_SEASONS = (
    {name: name for name in VERSIONED_DATASET_KEYS}
    | {"mlb_statcast": BRONZE_PITCHES}
    | {
        f"api_responses.{name}": (
            f"(FROM api_responses WHERE endpoint = '{name}' AND http_status = 200)"
        )
        for name in ENDPOINTS
    }
)
_SEASON_COUNTS_SQL = union(
    [
        f"""SELECT '{table}' AS table_name, season, count(*) AS n
            FROM {relation} WHERE season IS NOT NULL GROUP BY season"""
        for table, relation in _TABLES_WITH_SEASONS.items()
    ]
)
FEED_VOLUMES_SQL = f"""
    WITH sizes AS ({_SEASON_COUNTS_SQL}),
    seasons AS (
        SELECT unnest(generate_series(min(season), max(season)))::INT AS season
        FROM (SELECT season FROM sizes GROUP BY season HAVING count(*) > 1)),
    grid AS (SELECT unnest({list(_TABLES_WITH_SEASONS)}) AS table_name, season FROM seasons)
    SELECT table_name, season, coalesce(n, 0) AS row_count,
           median(n) OVER (PARTITION BY table_name) AS median_rows,
           CASE WHEN n IS NULL OR 2 * n < median_rows THEN 'low'
                WHEN n > 2 * median_rows THEN 'high' ELSE 'ok' END AS status
    FROM grid FULL JOIN sizes USING (table_name, season)"""

_TEAM_CODES_SQL = "SELECT abbrev FROM mlb_teams"
UNKNOWN_CODES_SQL = union(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                   {column}::VARCHAR AS bad_value, count(*) AS failing_rows
            FROM {table} WHERE {column} NOT IN ({accepted_values}) GROUP BY {column}"""
        for table, column, accepted_values in [
            ("mlb_statcast", "pitch_type", "'FF', 'SI', 'FC', 'SL', 'CH', 'CU'"),
            ("mlb_statcast", "balls", "0, 1, 2, 3"),
            ("mlb_statcast", "strikes", "0, 1, 2"),
            (
                "nfl_play_by_play",
                "play_type",
                "'pass', 'run', 'punt', 'field_goal', 'no_play'",
            ),
            ("nfl_rosters", "pos", "'QB', 'RB', 'WR', 'TE', 'K', 'OL'"),
            ("mlb_batting", "team", _TEAM_CODES_SQL),
            ("mlb_pitching", "team", _TEAM_CODES_SQL),
            ("mlb_schedules", "home_team", _TEAM_CODES_SQL),
            ("mlb_schedules", "away_team", _TEAM_CODES_SQL),
        ]
    ]
)

_LOAD_TIMES_SQL = union(
    [f"SELECT '{table}', fetched_at FROM {table}" for table in VERSIONED_DATASET_KEYS]
    + [f"SELECT '{table}', NULL" for table in VERSIONED_DATASET_KEYS]
    + ["""SELECT 'api_responses.' || endpoint, if(http_status = 200, fetched_at, NULL)
           FROM api_responses"""]
)
SOURCE_FRESHNESS_SQL = f"""
    SELECT source_name, max(loaded_at) FILTER (age >= 0) AS last_loaded_at,
           min(age) FILTER (age >= 0) // 3600000000 AS age_hours,
           CASE WHEN age_hours IS NULL OR age_hours > 336 THEN 'error'
                WHEN age_hours > 168 THEN 'warn' ELSE 'pass' END AS status,
           count(*) FILTER (age >= 0 AND age < 168 * 3600000000) AS rows_last_week
    FROM (SELECT *, epoch_us(TIMESTAMP '2025-01-01') - epoch_us(loaded_at) AS age
          FROM ({_LOAD_TIMES_SQL}) loads (source_name, loaded_at))
    GROUP BY source_name"""

GAME_COVERAGE_SQL = union(
    [
        f"""WITH games AS ({games_sql})
            SELECT '{sport}' AS sport, wanted::INT AS season,
                   (SELECT count(*) FROM games WHERE season = wanted) AS scheduled,
                   (SELECT count(result) FROM games WHERE season = wanted) AS finished,
                   (SELECT count(result) FROM games ANTI JOIN {detail_table} USING (game_id)
                    WHERE season = wanted) AS finished_without_detail,
                   (SELECT count(DISTINCT game_id) FROM {detail_table} ANTI JOIN games USING (game_id)
                    WHERE season = wanted) AS unscheduled_games,
                   EXISTS (FROM games WHERE season = wanted) AS covered
            FROM range(2018, 2025) seasons (wanted)"""
        for sport, games_sql, detail_table in [
            ("NFL", nfl.STAGED_GAMES_SQL, "nfl_play_by_play"),
            ("NBA", nba.STAGED_GAMES_SQL, "nba_game_logs"),
            ("NHL", nhl.STAGED_GAMES_SQL, "nhl_game_stats"),
        ]
    ]
)

BOX_SCORE_GAPS_SQL = union(
    [
        f"""WITH line AS ({box_scores_sql})
            SELECT '{sport}' AS sport, game.game_id, {side}_team AS team, game.season,
                   {side}_score::BIGINT AS final_score,
                   coalesce(sum({score_column}), 0)::BIGINT AS summed_score, count(line.team) AS players
            FROM ({games_sql}) game
            LEFT JOIN line ON line.game_id = game.game_id AND line.team = {side}_team
            WHERE result IS NOT NULL AND home_team || away_team IS NOT NULL
                  AND game.game_id IN (SELECT game_id FROM line)
            GROUP BY ALL HAVING summed_score != final_score OR players = 0"""
        for sport, games_sql, box_scores_sql, score_column in [
            ("NBA", nba.STAGED_GAMES_SQL, nba.STAGED_GAME_LOGS_SQL, "points"),
            ("NHL", nhl.STAGED_GAMES_SQL, nhl.STAGED_GAME_LINES_SQL, "goals"),
        ]
        for side in ("home", "away")
    ]
)
