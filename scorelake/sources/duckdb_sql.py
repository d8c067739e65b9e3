"""Pieces of DuckDB SQL that read the landed datasets.

Each package has a module of this name, which states what its jobs return in plain SQL for a
second engine. The tests compare the two; the jobs share no code with these modules.
"""

VERSIONED_DATASET_KEYS = {
    "mlb_statcast": "game_pk, at_bat_number, pitch_number",
    "mlb_batting": "player_id, season, stint",
    "mlb_pitching": "player_id, season, stint",
    "mlb_schedules": "circuit_id, team, game_date, home_team, away_team, game_number",
    "nfl_schedules": "game_id",
    "nfl_play_by_play": "game_id, play_id",
    "nfl_weekly_stats": "player_id, season, week",
    "nfl_rosters": "player_id, season, week",
    "nba_game_logs": "player_id, game_id",
    "nhl_game_stats": "game_id",
}
RUN_TIME = "'2025-01-01T00:00:00'"
GAME_RESULT = """
    CASE sign(home_score::BIGINT - away_score)
        WHEN 1 THEN 'home_win' WHEN -1 THEN 'away_win' WHEN 0 THEN 'tie' END"""


def latest_records(dataset: str) -> str:
    """The newest row of each record of a dataset."""
    key = VERSIONED_DATASET_KEYS[dataset]
    return (
        f"(SELECT DISTINCT ON ({key}) * FROM {dataset} ORDER BY {key}, fetched_at DESC)"
    )


def last_record_per_key(records: str, key: str) -> str:
    """The last of each key's records in the order in which responses deliver them."""
    return f"""(
        SELECT DISTINCT ON ({key}) * EXCLUDE (fetched_at, response_id, place) FROM {records}
        ORDER BY {key}, fetched_at DESC, response_id DESC, place DESC)"""


def day(text: str) -> str:
    """A valid date."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
                         AND {text} >= '1900' THEN try_cast({text} AS DATE) END"""


def trim_to_null(text: str) -> str:
    """Non-empty text without outer spaces."""
    return f"nullif(trim({text}, ' '), '')"


def finite_or_null(number: str) -> str:
    """A finite number."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def nan_to_null(number: str) -> str:
    """A number other than NaN. DuckDB skips a ``nullif`` with NaN, trusting the file's range."""
    return f"if(isnan({number}), NULL, {number})"


def whole(text: str, sql_type: str) -> str:
    """Integer text."""
    return f"try_cast(regexp_extract({text}, '^-?[0-9]+$') AS {sql_type})"


def parse_decimal(text: str) -> str:
    """Decimal text."""
    return f"try_cast(regexp_extract({text}, '^-?([0-9]*[.])?[0-9]+$') AS DOUBLE)"


def parse_clock_seconds(text: str) -> str:
    """The seconds of ``m`` or ``m:ss``."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,3}}(:[0-5][0-9])?')
                    THEN try_cast(split_part({text}, ':', 1) AS INT) * 60
                         + coalesce(try_cast(split_part({text}, ':', 2) AS INT), 0) END"""


def sums(**columns: str) -> str:
    """A select list of integer sums in which nulls count as 0."""
    return ", ".join(
        f"coalesce(sum({of}), 0)::BIGINT AS {name}" for name, of in columns.items()
    )


def extract_json_value(json: str, path: str, sql_type: str) -> str:
    """The JSON value at the SQL expression ``path``, if it is of the fitting kind."""
    kinds = {"VARCHAR": "'VARCHAR'", "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'"}
    return f"""CASE WHEN json_type({json}, {path}) IN ({kinds.get(sql_type, "'BIGINT', 'UBIGINT'")})
                    THEN try_cast(json_extract_string({json}, {path}) AS {sql_type}) END"""


def entries(endpoint: str, path: str) -> str:
    """One ``entry`` per element that ``path`` finds in the endpoint's sound JSON pages."""
    return f"""(
        SELECT season, fetched_at, response_id, page,
               unnest(found) AS entry, generate_subscripts(found, 1) AS place
        FROM (SELECT *, if(json_valid(body), body, NULL) AS page,
                     json_extract(page, '{path}') AS found
              FROM api_responses WHERE endpoint = '{endpoint}' AND http_status = 200))"""


def listings(endpoint: str) -> str:
    """Every game entry of a schedule endpoint, with a typed date."""
    return f"(SELECT * REPLACE ({day('game_date')} AS game_date) FROM {raw_schedule_entries(endpoint)})"


def raw_schedule_entries(endpoint: str) -> str:
    """Every game entry of a schedule endpoint, as it is written."""
    return f"""(
        SELECT {extract_json_value('entry', "'$.gameId'", 'BIGINT')} AS game_id, season,
               {extract_json_value('entry', "'$.gameDate'", 'VARCHAR')} AS game_date,
               {extract_json_value('entry', "'$.homeTeam.abbrev'", 'VARCHAR')} AS home_team,
               {extract_json_value('entry', "'$.awayTeam.abbrev'", 'VARCHAR')} AS away_team,
               {extract_json_value('entry', "'$.homeTeam.score'", 'INT')} AS home_score,
               {extract_json_value('entry', "'$.awayTeam.score'", 'INT')} AS away_score,
               fetched_at, response_id, place
        FROM {entries(endpoint, '$.games[*]')})"""


def latest_schedule_entries(endpoint: str) -> str:
    """Each game of a schedule endpoint as last listed."""
    return f"""
        SELECT *, {GAME_RESULT} AS result FROM {last_record_per_key(listings(endpoint), 'game_id')}
        WHERE game_id IS NOT NULL"""


def union(selects: list[str]) -> str:
    """All rows of several queries."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
