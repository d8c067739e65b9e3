"""DuckDB reference queries that compute the expected results of the cross-sport jobs in tests."""

from scorelake.mlb import duckdb_sql as mlb
from scorelake.nba import duckdb_sql as nba
from scorelake.nfl import duckdb_sql as nfl
from scorelake.nhl import duckdb_sql as nhl
from scorelake.sources.duckdb_sql import union

_GAMES = {
    "MLB": mlb.GAMES_SQL,
    "NFL": nfl.STAGED_GAMES_SQL,
    "NBA": nba.STAGED_GAMES_SQL,
    "NHL": nhl.STAGED_GAMES_SQL,
}

DAILY_SCHEDULE_SQL = union(
    [
        f"""SELECT game_date, '{sport}' AS sport, home_team, away_team, result FROM ({games_sql})
            WHERE game_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL"""
        for sport, games_sql in _GAMES.items()
    ]
)

SCHEDULE_SUMMARY_SQL = f"""
    SELECT sport, year(game_date)::INT AS calendar_year, count(*) AS games,
           count(DISTINCT game_date) AS game_days,
           min(game_date) AS first_date, max(game_date) AS last_date
    FROM ({DAILY_SCHEDULE_SQL}) GROUP BY ALL"""

_SCORES = union(
    [f"""SELECT '{sport}' AS sport, season, home_team, away_team, home_score, away_score
            FROM ({games_sql})""" for sport, games_sql in _GAMES.items()]
)
GAME_MARTS_SUMMARY_SQL = f"""
    SELECT sport, season, count(*) AS games, count(*) FILTER (done) AS completed,
           coalesce(list_unique(flatten(list([home_team, away_team]) FILTER (done))), 0)::BIGINT
               AS teams,
           count(*) FILTER (done AND home_score != away_score) AS wins,
           coalesce(sum(home_score::BIGINT + away_score) FILTER (done), 0)::BIGINT AS points
    FROM (SELECT *, home_team IS NOT NULL AND away_team IS NOT NULL
                    AND home_score IS NOT NULL AND away_score IS NOT NULL AS done
          FROM ({_SCORES}))
    GROUP BY sport, season"""
