"""Definitions of the three NBA feeds."""

from functools import partial

from scorelake.functions.bodies import json_value, value_by_name
from scorelake.functions.quoting import literal
from scorelake.plans.definitions import Feed
from scorelake.sources.responses import RECORD_LINEAGE_COLUMNS, json_records
from scorelake.sources.schedules import select_listings

GAME_LOG_KEY = ("player_id", "game_id")

_STATS_PAGE_SCHEMA = "headers ARRAY<STRING>, rowSet ARRAY<ARRAY<VARIANT>>"


def select_stat_records(responses: str) -> str:
    """Return SQL that flattens each page's ``rowSet``, resolving columns by that page's headers."""

    def extract_field(header: str, sql_type: str) -> str:
        return json_value(value_by_name(literal(header), "shared", "record"), sql_type)

    records_sql = json_records(
        responses,
        "nba_player_stats",
        _STATS_PAGE_SCHEMA,
        "page.rowSet",
        shared="page.headers",
    )
    return f"""
        SELECT {extract_field('PLAYER_ID', 'BIGINT')} AS player_id,
               {extract_field('PLAYER_NAME', 'STRING')} AS player_name,
               {extract_field('POSITION', 'STRING')} AS position,
               {extract_field('AGE', 'INT')} AS age,
               {extract_field('USG_PCT', 'DOUBLE')} AS usage_pct,
               {RECORD_LINEAGE_COLUMNS}
        FROM {records_sql}"""


GAME_LOGS = Feed(
    sport="nba",
    name="game_logs",
    landed="nba_game_logs",
    source="nba_api.game_logs",
    id_column="game_id",
)
PLAYER_STATS = Feed(
    sport="nba",
    name="player_stats",
    landed="api_responses",
    source="nba_api.player_stats",
    id_column="player_id",
    select=select_stat_records,
)
SCHEDULES = Feed(
    sport="nba",
    name="schedules",
    landed="api_responses",
    source="nba_api.schedules",
    id_column="game_id",
    select=partial(select_listings, endpoint="nba_schedules"),
)
ALL_FEEDS = (GAME_LOGS, PLAYER_STATS, SCHEDULES)
