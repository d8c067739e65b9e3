"""SQL builders for parsing NBA and NHL schedule pages, which share a format."""

from scorelake.functions.bodies import json_value
from scorelake.functions.cleaning import valid_date
from scorelake.functions.games import game_result
from scorelake.operators.ranking import latest_records_sql
from scorelake.sources.responses import (
    RECORD_ORDER,
    RECORD_LINEAGE_COLUMNS,
    json_records,
)

_TEAM_STRUCT = "STRUCT<abbrev VARIANT, score VARIANT>"
_PAGE_SCHEMA = f"games ARRAY<STRUCT<gameId VARIANT, gameDate VARIANT, homeTeam {_TEAM_STRUCT}, awayTeam {_TEAM_STRUCT}>>"

GAME_COLUMNS = (
    "game_id",
    "season",
    f"{valid_date('game_date')} AS game_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    f"{game_result()} AS result",
)


def select_listings(responses: str, endpoint: str) -> str:
    """Build a query that flattens the pages of ``endpoint`` into one row per game entry."""
    return f"""
        SELECT {json_value('record.gameId', 'BIGINT')} AS game_id,
               {json_value('record.gameDate', 'STRING')} AS game_date,
               {json_value('record.homeTeam.abbrev', 'STRING')} AS home_team,
               {json_value('record.awayTeam.abbrev', 'STRING')} AS away_team,
               {json_value('record.homeTeam.score', 'INT')} AS home_score,
               {json_value('record.awayTeam.score', 'INT')} AS away_score,
               {RECORD_LINEAGE_COLUMNS}
        FROM {json_records(responses, endpoint, _PAGE_SCHEMA, 'page.games')}"""


def select_games(listings: str) -> str:
    """Build a query for the latest entry per game, with the parsed date and game result."""
    return f"""
        SELECT {', '.join(GAME_COLUMNS)}
        FROM {latest_records_sql(listings, ['game_id'], RECORD_ORDER)}
        WHERE game_id IS NOT NULL"""
