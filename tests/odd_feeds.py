"""Generate a small landing zone of edge-case rows.

All values, names and corrupted pages are synthetic. The rows satisfy only the constraints that
real feeds guarantee: seasons, weeks and keys are non-null, except for some player ids, and rows
with the same key and ``fetched_at`` are exact duplicates. Keys have low cardinality so that
records have multiple versions.
"""

import json
import math
from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa

from scorelake.sources.duckdb_sql import VERSIONED_DATASET_KEYS
from tests.support import write_landing_file, landed_schema, make_teams, utc

_TIMESTAMPS = [
    utc(iso_time)
    for iso_time in (
        "1969-12-31T23:59:59.5",
        "2023-03-12T07:30:00",
        "2024-06-30T23:59:59.999999",
        "2024-07-01T00:00:00",
        "2024-08-31T23:59:59.999999",
        "2024-09-01T00:00:00",
        "2024-11-03T05:30:00",
        "2024-11-03T06:30:00",
        "2024-12-25T00:00:00",
        "2025-01-01T00:00:00.000001",
    )
]
_SEASONS = [2019, 2020, 2022, 2023, 2024]
_PLAYER_IDS = [-3, 0, 7, *range(5_000_000_001, 5_000_000_012)]
_GAME_IDS = [-1, *range(20_000_004_090, 20_000_004_100)]
_TEAM_CODES = ["AAA", "AAB", "AAG", "aaa", " AAB ", "", "ZZZ"]
_VALID_DATES = [
    "2019-12-31",
    "2020-01-02",
    "2020-02-29",
    "2022-05-01",
    "2023-06-01",
    "2024-03-27",
]
_VALID_DATES += [
    "2024-03-28",
    "2024-04-03",
    "2024-04-04",
    "2024-04-25",
    "2024-09-29",
    "2024-09-30",
]
_INVALID_DATES = [
    "2023-02-29",
    "2024-04-31",
    "1899-12-31",
    "2024-4-03",
    "2024-04-03 ",
    "2024-04-03\n",
]
_INVALID_DATES += ["2024-04-03T10", "04/09/2024", "２０２４-04-03", ""]
_DATES = 3 * _VALID_DATES + _INVALID_DATES
_NAMES = ["Éa O'Lin", "  Łu Ka ", "\tTab", 'Jo "Q", Jr.', "back\\slash", "🏒", " ", ""]
_CLOCKS = [
    "0",
    "7",
    "0:00",
    "12:05",
    "999:59",
    "1000",
    "12:75",
    "1:5",
    "DNP",
    "12:05\n",
    "",
]
_SCORES = [0, 1, 2, 3, 7, 7, -2, 2**31 - 1]

_VALUES_BY_TYPE = {
    "int32": [0, 1, 2, 3, 9, -4, 2**31 - 1],
    "int64": [0, 1, 5, 40, 260, 502, -30, 2**33],
    "double": [0.0, -0.0, 3.5, -7.0, 26.0, 30.0, 1e9, math.nan, math.inf, -math.inf],
    "float": [210.5, 0.1, math.nan, math.inf],
    "bool": [True, False, False, False, False],
    "string": ["x", "", " ", 'a "quote",\r\nand a break', "é" * 40_000],
    "date32[day]": [date(1999, 2, 28), date(1500, 1, 1)],
    "timestamp[us, tz=UTC]": _TIMESTAMPS,
}
_VALUES_BY_COLUMN_GROUP = {
    "season": _SEASONS,
    "player_id": _PLAYER_IDS,
    "batter pitcher": _PLAYER_IDS[1:4],
    "game_id": _GAME_IDS,
    "game_pk": [*_GAME_IDS, *range(40)],
    "circuit_id": [1, 6_000_000_000],
    "stint game_number drive": [1, 2],
    "week at_bat_number": [1, 2, 3, 5, 9, 10],
    "pitch_number": [0, 1, 1, 1, 2, 2, 3, 10],
    "play_id": range(12),
    "team home_team away_team posteam abbrev": 3 * _TEAM_CODES[:3] + _TEAM_CODES,
    "game_date gameday": _DATES,
    "name full_name player_name": _NAMES,
    "minutes toi": _CLOCKS,
    "home_score away_score": _SCORES,
    "on_1b on_2b on_3b": [None, 0, 7],
    "inning_topbot": ["Top", "Bot", "top", ""],
    "pitch_type": ["FF", "FF", " ff ", "SI", "SL", "UN", "un", "", "XX"],
    "release_speed": [
        29.9,
        30.0,
        91.99,
        92.0,
        95.123,
        110.0,
        110.1,
        999.9,
        math.nan,
        math.inf,
    ],
    "launch_speed": [60.0, 94.9, 95.0, 98.0, 101.0, 400.0, -5.0, math.nan, math.inf],
    "description": [*6 * ["hit_into_play"], "ball", "foul", "swinging_strike", "Foul"],
    "pa_event": [
        None,
        "single",
        "home_run",
        "walk",
        "strikeout",
        "field_out",
        "Walk",
        "",
    ],
    "ip": [
        *4 * ["162.0", "161.2", "0.0", "6.1", "9999.2"],
        "6.3",
        "6",
        "10000.0",
        "6.1\n",
        "",
    ],
    "attendance": [
        "12,480",
        "007",
        "999999999",
        "1234567890",
        "Unknown",
        ",",
        "-5",
        "12\n",
        "",
    ],
    "play_type": ["pass", " RUN ", "punt", "Field_Goal", "no_play", " ", ""],
    "pos": ["QB", " wr ", "K", " ", ""],
    "jersey": ["00", "7", "12.0", "12.5", "100", "N/A", "7\n", ""],
    "matchup": [
        "A vs. B",
        "A @ B",
        "@ vs. @",
        "vs. @ vs.",
        "A vsx B",
        "A  @ B",
        "A @ B\n",
        " @ B",
    ],
}
_VALUES_BY_COLUMN = {
    name: values
    for names, values in _VALUES_BY_COLUMN_GROUP.items()
    for name in names.split()
}
_ROW_COUNTS = {"mlb_statcast": 2000, "mlb_schedules": 1500}
_NULLABLE_PLAYER_DATASETS = ("mlb_batting", "mlb_pitching", "nfl_rosters")

_CSV_METRICS = [
    "pa",
    "xba",
    "xslg",
    "xwoba",
    "barrel_pct",
    "hard_hit_pct",
    "sprint_speed",
    "extra",
]
_CSV_IDS = [
    *map(str, _PLAYER_IDS),
    "007",
    '"7"',
    "n/a",
    "7.0",
    " 7",
    "+7",
    "9" * 20,
    "",
]
_CSV_NUMBERS = [
    ".280",
    "-.5",
    "31.25",
    "640",
    '"12"',
    "3000000000",
    "1.",
    "1e3",
    "NaN",
    "--",
    "",
]
_INVALID_JSON_VALUES = [None, "n/a", "7", 1.5, True, [7], {"id": 7}, 10**20]


def land_edge_case_feeds(landing_dir: Path, seed: int) -> str:
    """Write every dataset to ``landing_dir`` and return its path."""
    random = Random(seed)
    for dataset, key in VERSIONED_DATASET_KEYS.items():
        write_landing_file(
            landing_dir,
            dataset,
            _generate_rows(random, dataset, [*key.split(", "), "fetched_at"]),
        )
    write_landing_file(landing_dir, "api_responses", _generate_responses(random))
    return write_landing_file(landing_dir, "mlb_teams", make_teams())


def _generate_rows(random: Random, dataset: str, key_columns: list[str]) -> list[dict]:
    required_columns = {*key_columns, "season", "week"}
    if dataset in _NULLABLE_PLAYER_DATASETS:
        required_columns.remove("player_id")
    schema, rows_by_key = landed_schema(dataset), {}
    for _ in range(_ROW_COUNTS.get(dataset, 250)):
        row = {
            field.name: _generate_value(random, field, field.name in required_columns)
            for field in schema
        }
        if dataset == "nfl_schedules":
            row["game_id"] += random.randrange(20) * 7
        rows_by_key[tuple(row[column] for column in key_columns)] = row
    rows = list(rows_by_key.values())
    return rows + random.choices(rows, k=len(rows) // 5)


def _generate_value(random: Random, field: pa.Field, required: bool = False) -> object:
    if not required and random.random() < 0.12:
        return None
    if pa.types.is_struct(field.type):
        return {
            subfield.name: _generate_value(random, subfield) for subfield in field.type
        }
    if pa.types.is_list(field.type):
        return [
            _generate_value(random, field.type.value_field)
            for _ in range(random.randrange(14))
        ]
    return random.choice(
        _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[str(field.type)]
    )


def _generate_responses(random: Random) -> list[dict]:
    page_generators = {
        "expected_batter": _generate_csv_page,
        "expected_pitcher": _generate_csv_page,
        "custom_batter": _generate_csv_page,
        "counts_hitting": _generate_counts_page,
        "counts_pitching": _generate_counts_page,
        "nba_player_stats": _generate_row_set_page,
        "nhl_player_stats": _generate_skaters_page,
        "nba_schedules": _generate_games_page,
        "nhl_schedules": _generate_games_page,
    }
    return [
        {
            "response_id": response_id,
            "endpoint": endpoint,
            "season": random.choice(_SEASONS),
            "http_status": random.choice([*8 * [200], 403, 204]),
            "body": _maybe_corrupt_body(random, page_generators[endpoint](random)),
            "fetched_at": random.choice(_TIMESTAMPS),
        }
        for response_id, endpoint in enumerate(40 * list(page_generators))
    ]


def _maybe_corrupt_body(random: Random, body: str) -> str | None:
    truncated = body[: random.randrange(len(body))]
    edge_cases = [None, "", "<HTML>Are you human?</HTML>", "{}", "null", "7"]
    if body.startswith("{"):
        edge_cases += [
            f"[{body}]",
            body + body,
            f"{body},{body}",
            f"{body}]",
            f" {body}\n",
        ]
    return random.choice(
        [*6 * [body], truncated, random.choice(edge_cases), random.choice(edge_cases)]
    )


def _generate_csv_page(random: Random) -> str:
    values_by_column = dict.fromkeys(_CSV_METRICS, _CSV_NUMBERS) | {
        "player_id": _CSV_IDS,
        '"last_name, first_name"': [
            '"' + name.replace('"', '""') + '"' for name in _NAMES
        ],
    }
    header = random.sample(list(values_by_column), random.choice([6, 9, 10, 10]))
    lines = [header]
    for _ in range(random.randrange(8)):
        fields = [random.choice(values_by_column[column]) for column in header]
        lines.append(random.choice([*6 * [fields], fields[1:], [*fields, ""], []]))
    line_ending = random.choice(["\n", "\r\n"])
    text = line_ending.join(map(",".join, lines))
    return random.choice(["", "\N{BOM}"]) + text + random.choice(["", line_ending])


def _to_fuzzed_json(random: Random, page: dict) -> str:
    """Serialize ``page`` to JSON, randomly dropping values or replacing them with wrong types."""

    def fuzz(value: object) -> object:
        if random.random() < 0.07:
            return random.choice(_INVALID_JSON_VALUES)
        if isinstance(value, dict):
            return {
                key: fuzz(child)
                for key, child in value.items()
                if random.random() < 0.95
            }
        return [fuzz(child) for child in value] if isinstance(value, list) else value

    fuzzed_page = {key: fuzz(child) for key, child in page.items()}
    return json.dumps(fuzzed_page, ensure_ascii=random.random() < 0.5)


def _sample_ids(random: Random, ids: list[int]) -> list[int]:
    return random.choices(ids, k=random.randrange(7))


def _generate_counts_page(random: Random) -> str:
    def make_split(player_id: int) -> dict:
        count_fields = (
            "atBats",
            "hits",
            "homeRuns",
            "rbi",
            "wins",
            "losses",
            "strikeOuts",
        )
        rate_values = [".333", "3.00", ".---", "-.--", "NaN"]
        return {
            "player": {"id": player_id, "fullName": random.choice(_NAMES)},
            "stat": {name: random.choice([*_SCORES, 2**31]) for name in count_fields}
            | {
                name: random.choice(rate_values)
                for name in ("avg", "obp", "slg", "era")
            },
        }

    groups = [
        {"splits": list(map(make_split, _sample_ids(random, _PLAYER_IDS)))}
        for _ in range(2)
    ]
    return _to_fuzzed_json(random, {"stats": groups[: random.choice([0, 1, 2, 2])]})


def _generate_row_set_page(random: Random) -> str:
    values_by_column = {
        "PLAYER_ID": [*_PLAYER_IDS, 99],
        "PLAYER_NAME": _NAMES,
        "POSITION": ["G", " f", ""],
        "AGE": [19, 40],
        "USG_PCT": [13.5, 20, 1e-7],
    }
    headers = random.sample(list(values_by_column), random.choice([4, 5, 5]))
    rows = [
        [random.choice(values_by_column[name]) for name in headers]
        for _ in range(random.randrange(7))
    ]
    rows = [random.choice([row, row, row, row[:-1], [*row, 1]]) for row in rows]
    return _to_fuzzed_json(random, {"headers": headers, "rowSet": rows})


def _generate_skaters_page(random: Random) -> str:
    skaters = [
        {
            "playerId": player_id,
            "name": {"default": random.choice(_NAMES)},
            "position": random.choice(["C", "G", ""]),
            "age": random.randrange(18, 40),
            "faceoffPct": random.choice([48.7, 50, 0.0]),
        }
        for player_id in _sample_ids(random, [*_PLAYER_IDS, 99])
    ]
    return _to_fuzzed_json(random, {"data": skaters})


def _generate_games_page(random: Random) -> str:
    def make_team() -> dict:
        return {"abbrev": random.choice(_TEAM_CODES), "score": random.choice(_SCORES)}

    games = [
        {
            "gameId": game_id,
            "gameDate": random.choice(_DATES),
            "homeTeam": make_team(),
            "awayTeam": make_team(),
        }
        for game_id in _sample_ids(random, [*_GAME_IDS[2:], *range(20)])
    ]
    return _to_fuzzed_json(random, {"games": games})
