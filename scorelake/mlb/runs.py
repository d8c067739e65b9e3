"""Scheduled MLB jobs: per-feed ingestion, the weekly refresh and the full rebuild.

Ingestion stores every selected row unchanged, including duplicates and older versions, so that
downstream values can always be traced back to bronze. It overwrites the whole table or, with
``keep_other_seasons``, only the seasons present in the input. If no rows are selected, the table
is left unchanged and an empty DataFrame is returned.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorelake.lake import Lake
from scorelake.mlb import feeds, marts, staging
from scorelake.mlb.teams import TEAMS, load_team_seed
from scorelake.plans.definitions import Feed, Sport
from scorelake.plans.gate import publish_if_fresh
from scorelake.plans.ingest import Fetch, ingest_and_read
from scorelake.plans.load import load_feeds
from scorelake.plans.refresh import RefreshJob
from scorelake.plans.transform import transform
from scorelake.settings import DEFAULTS, Settings
from scorelake.sinks.compaction import TARGET_FILE_BYTES, compact_versions
from scorelake.sources.landing import LandingZone

# Default season and its start and end dates.
SEASON = 2024
FIRST_DAY = "2024-03-28"
LAST_DAY = "2024-09-29"

MLB = Sport(
    name="mlb",
    feeds=feeds.ALL_FEEDS,
    seeds=[TEAMS],
    views=[staging.STATCAST, staging.BATTING, staging.PITCHING, staging.SCHEDULES],
    marts=[marts.PLAYERS, marts.BATTING_SEASONS, marts.PITCHING_SEASONS],
    games=marts.GAMES,
    team_seasons=marts.TEAM_SEASONS,
)
_MART_BY_FEED = {
    feeds.BATTING: marts.BATTING_SEASONS,
    feeds.PITCHING: marts.PITCHING_SEASONS,
    feeds.SCHEDULES: marts.GAMES,
}


def ingest_statcast(
    spark: SparkSession,
    landing_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    table: str = "mlb.statcast",
    keep_other_seasons: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the pitches in an inclusive date range and return the bronze table.

    Pitches with an unparseable date never match a range; the backfill quarantines them. To
    overwrite specific days and keep the rest of their season, use ``reingest_days``.
    """
    lake = Lake(spark, landing_dir, settings)
    pitches = feeds.fetch_pitches(lake.landing, first_day, last_day)
    bronze_df = ingest_and_read(
        lake, pitches, feeds.STATCAST.source, table, keep_other_seasons
    )
    return bronze_df.selectExpr("* EXCEPT (season)", "season")


def ingest_batting(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int = SEASON,
    table: str = "mlb.batting",
    keep_other_seasons: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest one season of batting totals and return the bronze table."""
    lake = Lake(spark, landing_dir, settings)
    stints = feeds.fetch_season(lake.landing, feeds.BATTING, season)
    return ingest_and_read(
        lake, stints, feeds.BATTING.source, table, keep_other_seasons
    )


def ingest_pitching(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int = SEASON,
    table: str = "mlb.pitching",
    keep_other_seasons: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest one season of pitching totals and return the bronze table."""
    lake = Lake(spark, landing_dir, settings)
    stints = feeds.fetch_season(lake.landing, feeds.PITCHING, season)
    return ingest_and_read(
        lake, stints, feeds.PITCHING.source, table, keep_other_seasons
    )


def ingest_schedules(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int = SEASON,
    teams: Sequence[str] | None = None,
    table: str = "mlb.schedules",
    keep_other_seasons: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest one season of schedules for ``teams`` (default: all) and return the bronze table."""
    lake = Lake(spark, landing_dir, settings)
    listings = feeds.fetch_schedules(lake.landing, season, teams)
    return ingest_and_read(
        lake, listings, feeds.SCHEDULES.source, table, keep_other_seasons
    )


def build_landing_fetchers(
    landing: LandingZone,
    season: int = SEASON,
    first_day: str | None = None,
    last_day: str | None = None,
) -> dict[Feed, Fetch]:
    """Map each feed to the function that reads its weekly refresh input from the landing zone.

    If a season's start and end dates are unknown, the range defaults to the full calendar year.
    """
    first_day = first_day or (FIRST_DAY if season == SEASON else f"{season}-01-01")
    last_day = last_day or (LAST_DAY if season == SEASON else f"{season}-12-31")
    return {
        feeds.STATCAST: partial(feeds.fetch_pitches, landing, first_day, last_day),
        feeds.BATTING: partial(feeds.fetch_season, landing, feeds.BATTING, season),
        feeds.PITCHING: partial(feeds.fetch_season, landing, feeds.PITCHING, season),
        feeds.SCHEDULES: partial(feeds.fetch_schedules, landing, season),
    }


def weekly_refresh(
    spark: SparkSession,
    landing_dir: str,
    *,
    season: int = SEASON,
    first_day: str | None = None,
    last_day: str | None = None,
    keep_other_seasons: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest a season's four feeds concurrently, then run the serving load if all succeeded.

    Empty feeds are skipped in both stages. Returns one row per stage and table.
    """
    lake = Lake(spark, landing_dir, settings)
    fetchers = build_landing_fetchers(lake.landing, season, first_day, last_day)
    return RefreshJob(lake, MLB, fetchers, keep_other_seasons).run()


def run_resumable_refresh(
    spark: SparkSession,
    landing_dir: str,
    *,
    run_id: str,
    season: int = SEASON,
    first_day: str | None = None,
    last_day: str | None = None,
    keep_other_seasons: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the weekly refresh, skipping tasks already completed under the same ``run_id``.

    If one source is down, the other three need not be reingested, and serving keeps last week's
    tables until all four succeed. Returns one row per task, across all attempts.
    """
    lake = Lake(spark, landing_dir, settings)
    fetchers = build_landing_fetchers(lake.landing, season, first_day, last_day)
    return RefreshJob(lake, MLB, fetchers, keep_other_seasons).resume(run_id)


def load_serving(
    spark: SparkSession,
    landing_dir: str,
    *,
    namespace: str = MLB.name,
    schema: str = MLB.schema,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the four MLB bronze tables into the serving schema and reconcile row counts.

    Each copy overwrites its target table, and a count mismatch in any season fails the run.
    Bronze is not modified. Returns one row per table and season.
    """
    return load_feeds(Lake(spark, landing_dir, settings), MLB.feeds, namespace, schema)


def rebuild_marts(
    spark: SparkSession,
    landing_dir: str,
    *,
    teams_csv: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and test the team seed, four staging views and three marts on ``raw_mlb``.

    Returns one row per model, with control totals that must match between staging and marts.
    """
    lake = Lake(spark, landing_dir, settings)
    load_team_seed(lake, teams_csv)
    return transform(lake, MLB)


def rebuild_fresh_marts(
    spark: SparkSession,
    landing_dir: str,
    *,
    as_of: str | None = None,
    warn_after_hours: int = 7 * 24,
    error_after_hours: int = 14 * 24,
    alert_table: str = "ops.mlb_freshness_alerts",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the batting, pitching and game marts, each only if its ``raw_mlb`` source is fresh.

    Freshness is measured at ``as_of`` (UTC), which defaults to the run time. A source exceeding
    either threshold is logged and added to ``alert_table``; if it exceeds the error threshold, its
    mart is also left unchanged. Returns one row per source.
    """
    lake = Lake(spark, landing_dir, settings)
    as_of = as_of or lake.run_time
    return publish_if_fresh(
        lake, _MART_BY_FEED, as_of, warn_after_hours, error_after_hours, alert_table
    )


def compact_statcast(
    spark: SparkSession,
    landing_dir: str,
    *,
    retention_cut: str,
    table: str = "mlb.statcast",
    target_file_bytes: int = TARGET_FILE_BYTES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compact the bronze pitch table, dropping versions superseded as of ``retention_cut`` (UTC).

    Point-in-time queries remain correct from ``retention_cut`` onward. Concurrent writes to the
    table are not allowed, and replaced files are left for the retention job to clean up.
    Returns file and row counts per season, before and after compaction.
    """
    warehouse = Lake(spark, landing_dir, settings).warehouse
    return compact_versions(
        warehouse, table, feeds.PITCH_KEY, retention_cut, target_file_bytes
    )
