"""Ingest official hitting and pitching stats from nested MLB Stats API JSON responses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.bodies import json_value
from scorelake.functions.cleaning import decimal
from scorelake.lake import Lake
from scorelake.mlb.marts import SEASON_KEY
from scorelake.operators.frames import query
from scorelake.operators.ranking import get_latest_records
from scorelake.plans.ingest import ingest_and_read
from scorelake.settings import DEFAULTS, Settings
from scorelake.sources.responses import RECORD_ORDER, json_records

SOURCE = "mlb_stats_api.season"
# Each page has an array of stats, each with an array of splits. A split holds one player's stats.
ALL_SPLITS = "flatten(array_compact(page.stats.splits))"


@dataclass(frozen=True)
class StatGroup:
    """An API stat group. ``counts`` and ``rates`` map output columns to the fields of a split.

    Counts arrive as numbers, and rates as strings such as ``.280``, or ``.---`` if undefined.
    """

    name: str
    endpoint: str
    counts: Mapping[str, str]
    rates: Mapping[str, str]

    def select_splits(self, responses: str) -> str:
        """Build the SQL that flattens this group's responses into one row per split."""
        stat_fields = ", ".join(
            f"{field} VARIANT" for field in {**self.counts, **self.rates}.values()
        )
        page_schema = f"""stats ARRAY<STRUCT<splits ARRAY<STRUCT<
                       player STRUCT<id VARIANT, fullName VARIANT>, stat STRUCT<{stat_fields}>>>>>"""
        stat_exprs = [
            f"{json_value(f'record.stat.{field}', 'INT')} AS {column}"
            for column, field in self.counts.items()
        ] + [
            f"{decimal(json_value(f'record.stat.{field}', 'STRING'))} AS {column}"
            for column, field in self.rates.items()
        ]
        return f"""
            SELECT '{self.name}' AS stat_group,
                   {json_value('record.player.id', 'BIGINT')} AS player_id, season,
                   {json_value('record.player.fullName', 'STRING')} AS player_name,
                   {', '.join([*stat_exprs, *RECORD_ORDER])}
            FROM {json_records(responses, self.endpoint, page_schema, ALL_SPLITS)}"""


HITTING = StatGroup(
    name="hitting",
    endpoint="counts_hitting",
    counts={"at_bats": "atBats", "hits": "hits", "home_runs": "homeRuns", "rbi": "rbi"},
    rates={"batting_avg": "avg", "obp": "obp", "slg": "slg"},
)
PITCHING = StatGroup(
    name="pitching",
    endpoint="counts_pitching",
    counts={"wins": "wins", "losses": "losses", "strikeouts": "strikeOuts"},
    rates={"era": "era"},
)


def official_counts(responses: DataFrame, stat_group: StatGroup) -> DataFrame:
    """Return the latest ``stat_group`` split for each player and season."""
    splits_df = query(stat_group.select_splits, responses).filter(
        "player_id IS NOT NULL"
    )
    return get_latest_records(splits_df, SEASON_KEY, RECORD_ORDER).drop(*RECORD_ORDER)


def ingest_official_counts(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "mlb.official_counts",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the official hitting and pitching stats into one typed table.

    The table has one row per stat group, player and season. The other group's columns are null.
    """
    lake = Lake(spark, landing_dir, settings)
    responses = lake.landing.read("api_responses")
    hitting_df = official_counts(responses, HITTING)
    pitching_df = official_counts(responses, PITCHING)
    counts_df = hitting_df.unionByName(pitching_df, allowMissingColumns=True)
    return ingest_and_read(lake, counts_df, SOURCE, table).select(*counts_df.columns)
