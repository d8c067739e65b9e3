"""Scheduled NHL jobs: ingestion, serving load and full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.lake import Lake
from scorelake.nhl import feeds, marts, staging
from scorelake.operators.conform import normalize_types
from scorelake.plans.definitions import Sport
from scorelake.plans.ingest import ingest_feeds
from scorelake.plans.load import load_feeds
from scorelake.plans.transform import transform
from scorelake.settings import DEFAULTS, Settings

NHL = Sport(
    name="nhl",
    feeds=feeds.ALL_FEEDS,
    views=[staging.GAME_STATS, staging.PLAYER_STATS, staging.SCHEDULES],
    marts=[marts.PLAYERS, marts.PLAYER_SEASONS],
    games=marts.GAMES,
    team_seasons=marts.TEAM_SEASONS,
)


def flatten_box_scores(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return box scores as stored in bronze and serving, with nested columns serialized to JSON."""
    return normalize_types(
        feeds.GAME_STATS.fetch(Lake(spark, landing_dir, settings).landing)
    )


def ingest(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int | None = None,
    namespace: str = NHL.name,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the three NHL feeds as flat tables and count the rows with a null ID.

    Player stats and schedules are exploded to one row per JSON entry. The tables are overwritten in
    parallel, in full or for one ``season``. Duplicates and older versions are retained, and empty
    feeds are skipped. Returns one row per table and season, computed from the stored tables.
    """
    id_cols = {feed: feed.id_column for feed in NHL.feeds}
    return ingest_feeds(
        Lake(spark, landing_dir, settings), namespace, id_cols, "null_ids", season
    )


def load_serving(
    spark: SparkSession,
    landing_dir: str,
    *,
    namespace: str = NHL.name,
    schema: str = NHL.schema,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the three NHL bronze tables into the serving schema and reconcile row counts.

    Each target table is overwritten, and a count mismatch in any season fails the run. Bronze is
    not modified. Returns one row per table and season.
    """
    return load_feeds(Lake(spark, landing_dir, settings), NHL.feeds, namespace, schema)


def rebuild_marts(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test the three NHL staging views and two marts from ``raw_nhl``.

    Returns one row per model, with control totals that must match between staging and marts.
    """
    return transform(Lake(spark, landing_dir, settings), NHL)
