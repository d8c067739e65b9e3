"""Scheduled NFL jobs: ingestion, serving load and full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.lake import Lake
from scorelake.nfl import feeds, marts, staging
from scorelake.plans.definitions import Sport
from scorelake.plans.ingest import ingest_feeds
from scorelake.plans.load import load_feeds
from scorelake.plans.transform import transform
from scorelake.settings import DEFAULTS, Settings

NFL = Sport(
    name="nfl",
    feeds=feeds.ALL,
    views=[
        staging.PLAY_BY_PLAY,
        staging.WEEKLY_STATS,
        staging.ROSTERS,
        staging.SCHEDULES,
    ],
    marts=[marts.PLAYERS, marts.TEAM_SEASONS, marts.PLAYER_WEEKS],
    games=marts.GAMES,
    team_seasons=marts.TEAM_SEASONS,
)

_MAIN_MEASURES = {
    feeds.PLAY_BY_PLAY: "yards_gained",
    feeds.WEEKLY_STATS: "passing_yards",
    feeds.ROSTERS: "weight",
    feeds.SCHEDULES: "spread_line",
}


def ingest(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int | None = None,
    namespace: str = NFL.name,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the four NFL feeds and count the nulls in each feed's main measure.

    The tables are overwritten in parallel, in full or for one ``season``. Duplicates and older
    versions are retained, and empty feeds are skipped. Returns one row per table and season,
    computed from the stored tables.
    """
    lake = Lake(spark, landing_dir, settings)
    return ingest_feeds(lake, namespace, _MAIN_MEASURES, "null_measures", season)


def load_serving(
    spark: SparkSession,
    landing_dir: str,
    *,
    namespace: str = NFL.name,
    schema: str = NFL.schema,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the four NFL bronze tables into the serving schema and reconcile row counts.

    Each target table is overwritten, and a count mismatch in any season fails the run. Bronze is
    not modified. Returns one row per table and season.
    """
    return load_feeds(Lake(spark, landing_dir, settings), NFL.feeds, namespace, schema)


def rebuild_marts(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test the four NFL staging views and three marts from ``raw_nfl``.

    Returns one row per model, with control totals that must match between staging and marts.
    """
    return transform(Lake(spark, landing_dir, settings), NFL)
