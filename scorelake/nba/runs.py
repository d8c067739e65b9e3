"""Scheduled NBA jobs: ingestion, serving load and full mart rebuild."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.lake import Lake
from scorelake.nba import feeds, marts, staging
from scorelake.plans.definitions import Sport
from scorelake.plans.ingest import ingest_feeds
from scorelake.plans.load import load_feeds
from scorelake.plans.transform import transform
from scorelake.settings import DEFAULTS, Settings

NBA = Sport(
    name="nba",
    feeds=feeds.ALL_FEEDS,
    views=[staging.GAME_LOGS, staging.PLAYER_STATS, staging.SCHEDULES],
    marts=[marts.PLAYERS, marts.PLAYER_SEASONS],
    games=marts.GAMES,
    team_seasons=marts.TEAM_SEASONS,
)


def ingest(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int | None = None,
    namespace: str = NBA.name,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the three NBA feeds as flat tables and count rows with a null ID.

    Player stats and schedules are flattened to one row per JSON entry. Tables are overwritten in
    parallel, in full or for one ``season``. Duplicates and older versions are retained, and empty
    feeds are skipped. Returns metrics computed on the written tables, one row per table and season.
    """
    id_columns = {feed: feed.id_column for feed in NBA.feeds}
    return ingest_feeds(
        Lake(spark, landing_dir, settings), namespace, id_columns, "null_ids", season
    )


def load_serving(
    spark: SparkSession,
    landing_dir: str,
    *,
    namespace: str = NBA.name,
    schema: str = NBA.schema,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the three NBA bronze tables into the serving schema and reconcile row counts.

    Each target table is overwritten, and a count mismatch in any season fails the run. Bronze
    tables are not modified. Returns one row per table and season.
    """
    return load_feeds(Lake(spark, landing_dir, settings), NBA.feeds, namespace, schema)


def rebuild_marts(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test the three NBA staging views and two marts from ``raw_nba``.

    Returns one row per model, with control totals that must match between staging and marts.
    """
    return transform(Lake(spark, landing_dir, settings), NBA)
