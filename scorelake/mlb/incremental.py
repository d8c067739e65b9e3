"""Incremental updates for pitches and batting facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.quoting import utc_timestamp
from scorelake.lake import Lake
from scorelake.mlb import feeds, staging
from scorelake.mlb.marts import SEASON_KEY, batting_seasons
from scorelake.operators.conform import union_with_schema_drift
from scorelake.operators.frames import query
from scorelake.operators.lineage import add_lineage_columns
from scorelake.operators.scratch import ScratchDir
from scorelake.settings import DEFAULTS, Settings
from scorelake.sinks.journal import Journal
from scorelake.sinks.merge import CurrentTable, build_id_filter
from scorelake.sources.landing import FILE_VERSION_SCHEMA

CURRENT_PITCHES = "mlb.statcast_current"
CURRENT_BATTING = "marts.fct_mlb_batting_season_current"


def reingest_days(
    spark: SparkSession,
    landing_dir: str,
    *,
    first_day: str,
    last_day: str,
    table: str = "mlb.statcast",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite a date range in an existing bronze pitch table, preserving all other dates.

    Only season partitions with landed pitches in the range are rewritten, so an empty fetch is a
    no-op. Returns row counts by season and ingestion run for the seasons the range covers.
    """
    lake = Lake(spark, landing_dir, settings)
    incoming = feeds.fetch_pitches(lake.landing, first_day, last_day)
    seasons = [season for (season,) in incoming.select("season").distinct().collect()]
    outside_range = F.col("season").isin(seasons) & ~feeds.played_between(
        first_day, last_day
    )
    retained = lake.bronze.read(table).filter(outside_range)
    combined = union_with_schema_drift(
        [retained, add_lineage_columns(incoming, feeds.STATCAST.source, lake.run_time)]
    )
    lake.bronze.replace_partitions(combined, table, "season")

    year_bounds = (date.fromisoformat(day).year for day in (first_day, last_day))
    # Cast to date: min/max on a string column makes Spark sort all rows in each task.
    game_date = F.col("game_date").try_cast("date")
    return (
        lake.bronze.read(table)
        .filter(F.col("season").between(*year_bounds))
        .groupBy("season", "ingested_at")
        .agg(
            F.count("*").alias("row_count"),
            F.min(game_date).alias("first_date"),
            F.max(game_date).alias("last_date"),
        )
    )


def merge_statcast(
    spark: SparkSession,
    landing_dir: str,
    *,
    fetched_since: str | None = None,
    table: str = CURRENT_PITCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert landed pitches into the current pitches table, applying corrections.

    New pitches are inserted, existing ones are updated only by a later fetch, and nothing is
    deleted. The job is safe to interrupt and rerun. ``fetched_since`` is a UTC watermark that
    lets periodic runs skip files that were already merged; overlapping ranges are safe.
    """
    lake = Lake(spark, landing_dir, settings)
    pitches = feeds.STATCAST.fetch(lake.landing)
    if fetched_since:
        pitches = pitches.filter(f"fetched_at >= {utc_timestamp(fetched_since)}")
    return merge_pitches(lake, pitches, table)


def refresh_batting_seasons(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = CURRENT_BATTING,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute batting facts for the player-seasons in files landed since the last run.

    Each affected player-season is recomputed from all of its stints, so the table matches a full
    rebuild regardless of arrival order. Files are marked as processed only after the upsert, so
    if a run stops between the two steps, the next run reprocesses them.

    Returns the table, with this run's ``action`` on each row.
    """
    lake = Lake(spark, landing_dir, settings)
    target = CurrentTable(lake.warehouse, table, SEASON_KEY, version=())
    processed_files = Journal(
        spark, lake.warehouse.progress_folder(table), FILE_VERSION_SCHEMA
    )
    table_exists = lake.warehouse.exists(table)
    landed_files = lake.landing.files(feeds.BATTING.landed)
    new_files = (
        landed_files.subtract(processed_files.read()) if table_exists else landed_files
    ).toArrow()
    if new_files.num_rows or not table_exists:
        batting = lake.landing.read(feeds.BATTING.landed)
        is_new = F.col("_metadata.file_path").isin(new_files["file_path"].to_pylist())
        with ScratchDir(spark) as scratch:
            affected_keys = scratch.keep(
                batting.filter(is_new).select(*SEASON_KEY).distinct()
            )
            player_filter = build_id_filter(affected_keys, "player_id")
            recomputed = batting_seasons(
                query(staging.select_batting, player_filter(batting))
            )
            target.merge(
                recomputed.join(affected_keys, list(SEASON_KEY)),
                lake.run_time,
                player_filter,
            )
        processed_files.add(zip(*new_files.to_pydict().values()))
    return target.read_with_action(lake.run_time)


def merge_pitches(
    lake: Lake, pitches: DataFrame, table: str = CURRENT_PITCHES
) -> DataFrame:
    """Upsert fetched ``pitches`` and return the table, with this run's ``action`` on each row."""
    target = CurrentTable(lake.warehouse, table, feeds.PITCH_KEY)
    target.merge_refetch(
        add_lineage_columns(pitches, feeds.STATCAST.source, lake.run_time),
        lake.run_time,
    )
    return target.read_with_action(lake.run_time)
