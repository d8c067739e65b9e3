"""Factories for valid, synthetic feed rows whose default values tests can override."""

from pathlib import Path

from tests.support import write_landing_file, make_teams, utc

MAY, JUNE, JULY = (utc(f"2024-0{month}-05T12:00:00") for month in (5, 6, 7))


def make_pitch(**values: object) -> dict:
    """Build an ``mlb_statcast`` row."""
    key = {"game_pk": 1, "at_bat_number": 1, "pitch_number": 1}
    return (
        key
        | {"game_date": "2024-04-01", "pitcher": 1, "batter": 2, "fetched_at": MAY}
        | values
    )


def stint(**values: object) -> dict:
    """Build an ``mlb_batting`` or ``mlb_pitching`` row."""
    return {
        "player_id": 1,
        "season": 2024,
        "stint": 1,
        "team": "AAA",
        "fetched_at": MAY,
    } | values


def listing(**values: object) -> dict:
    """Build an ``mlb_schedules`` row from the home team's perspective."""
    game = {
        "circuit_id": 1,
        "season": 2024,
        "game_date": "2024-04-01",
        "game_number": 1,
    }
    teams = {"team": "AAA", "home_team": "AAA", "away_team": "AAB"}
    return game | teams | {"fetched_at": MAY} | values


def game(**values: object) -> dict:
    """Build an ``nfl_schedules`` row."""
    teams = {"home_team": "A", "away_team": "B"}
    return {"game_id": 1, "season": 2024, "week": 1, "fetched_at": MAY} | teams | values


def response(endpoint: str, body: str | None, **values: object) -> dict:
    """Build an ``api_responses`` row."""
    request = {
        "response_id": 1,
        "endpoint": endpoint,
        "season": 2024,
        "fetched_at": MAY,
    }
    return request | {"http_status": 200, "body": body} | values


def land_baseball(landing_dir: Path) -> str:
    """Write a small 2023-2024 sample of the baseball feeds and return the landing zone path."""
    game_dates = ["2023-06-01", "2024-04-01", "2024-04-02", "04/03/2024"]
    write_landing_file(
        landing_dir,
        "mlb_statcast",
        [make_pitch(game_pk=n, game_date=day) for n, day in enumerate(game_dates)],
    )
    write_landing_file(
        landing_dir, "mlb_batting", [stint(season=2023, hr=10), stint(hr=20)]
    )
    write_landing_file(landing_dir, "mlb_pitching", [stint(so=100, ip="90.1")])
    write_landing_file(
        landing_dir,
        "mlb_schedules",
        [listing(r=3, ra=1), listing(team="AAB", r=1, ra=3)],
    )
    return write_landing_file(landing_dir, "mlb_teams", make_teams())
