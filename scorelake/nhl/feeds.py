"""NHL feed definitions: game stats, player stats and schedules."""

from functools import partial

from pyspark.sql.types import StructType

from scorelake.functions.bodies import json_value
from scorelake.operators.conform import select_nested
from scorelake.plans.definitions import Feed
from scorelake.sources.responses import RECORD_LINEAGE_COLUMNS, json_records
from scorelake.sources.schedules import select_listings
from scorelake.sources.schemas import LANDED_SCHEMAS

BOX_SCORE_KEY = ("game_id",)

_STATS_PAGE_SCHEMA = """
    data ARRAY<STRUCT<playerId VARIANT, name STRUCT<default VARIANT>, position VARIANT,
                      age VARIANT, faceoffPct VARIANT>>"""


def select_stat_records(responses: str) -> str:
    """Return SQL that flattens player stats responses into one row per entry."""
    return f"""
        SELECT {json_value('record.playerId', 'BIGINT')} AS player_id,
               {json_value('record.name.default', 'STRING')} AS player_name,
               {json_value('record.position', 'STRING')} AS position,
               {json_value('record.age', 'INT')} AS age,
               {json_value('record.faceoffPct', 'DOUBLE')} AS faceoff_pct,
               {RECORD_LINEAGE_COLUMNS}
        FROM {json_records(responses, 'nhl_player_stats', _STATS_PAGE_SCHEMA, 'page.data')}"""


def select_served_box_scores(served: str) -> str:
    """Return SQL that parses the nested box score columns stored as JSON in bronze and serving."""
    return select_nested(served, StructType.fromDDL(LANDED_SCHEMAS["nhl_game_stats"]))


GAME_STATS = Feed(
    sport="nhl",
    name="game_stats",
    landed="nhl_game_stats",
    source="nhl_api.game_stats",
    id_column="game_id",
    select_served=select_served_box_scores,
)
PLAYER_STATS = Feed(
    sport="nhl",
    name="player_stats",
    landed="api_responses",
    source="nhl_api.player_stats",
    id_column="player_id",
    select=select_stat_records,
)
SCHEDULES = Feed(
    sport="nhl",
    name="schedules",
    landed="api_responses",
    source="nhl_api.schedules",
    id_column="game_id",
    select=partial(select_listings, endpoint="nhl_schedules"),
)
ALL_FEEDS = (GAME_STATS, PLAYER_STATS, SCHEDULES)
