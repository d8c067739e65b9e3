"""Resumable backfill of the full pitch history into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.mlb import feeds
from scorelake.operators.frames import union_all
from scorelake.operators.lineage import add_lineage_columns
from scorelake.operators.partitioning import create_partitioned_writer
from scorelake.operators.scratch import ScratchDir
from scorelake.plans.ingest import ingest
from scorelake.plans.progress import ProgressTracker
from scorelake.settings import DEFAULTS, Settings
from scorelake.sinks.store import partition_filter

_QUARANTINE_TASK = "quarantine"


def backfill_statcast(
    spark: SparkSession,
    landing_dir: str,
    *,
    run_id: str,
    max_seasons: int | None = None,
    table: str = "mlb.statcast",
    quarantine_table: str = "quarantine.mlb_statcast",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest all pitches by season, oldest first, and quarantine those without a valid date.

    Progress is checkpointed after each season, and a later call with the same ``run_id`` resumes
    from there. An interrupted season is rewritten in full, overwriting only its own partition, so
    no rows are lost or duplicated. ``max_seasons`` limits the seasons per attempt, so a long
    backfill can be spread over off-peak hours; an attempt without it completes the run.

    Each attempt reads the landing files once into a staging copy partitioned by season, then
    publishes from that copy.

    Returns one summary row per completed season, plus a null-season row for quarantined pitches.
    """
    lake = Lake(spark, landing_dir, settings)
    pitches = feeds.STATCAST.fetch(lake.landing)
    source = feeds.STATCAST.source
    progress = ProgressTracker(lake.warehouse, "mlb_backfill", run_id)
    progress.start(["backfill"])

    existing_seasons = (
        lake.bronze.partitions(table, "season") if lake.bronze.exists(table) else set()
    )
    skip_seasons = {
        season for season in existing_seasons if str(season) in progress.finished
    }
    is_quarantine_done = _QUARANTINE_TASK in progress.finished and lake.bronze.exists(
        quarantine_table
    )
    if is_quarantine_done or max_seasons is not None:
        skip_seasons.add(None)

    with ScratchDir(spark) as scratch:
        staging_path = f"{scratch.folder}/pitches"
        create_partitioned_writer(
            pitches.filter(~partition_filter("season", skip_seasons)), "season"
        ).parquet(staging_path)
        pending_df = spark.read.schema(pitches.schema).parquet(staging_path)
        pending_seasons = sorted(
            pending_df.select("season").dropna().distinct().collect()
        )
        for (season,) in pending_seasons[:max_seasons]:
            season_df = pending_df.filter(F.col("season") == season)
            write_result = ingest(
                lake, season_df, source, table, keep_other_seasons=True
            )
            progress.finish(str(season), write_result.row_count)
        if None not in skip_seasons:
            quarantine_df = add_lineage_columns(
                pending_df.filter("season IS NULL"), source, lake.run_time
            )
            write_result = lake.bronze.replace(quarantine_df, quarantine_table)
            progress.finish(_QUARANTINE_TASK, write_result.row_count)

    bronze_dfs = map(
        lake.bronze.read, filter(lake.bronze.exists, [table, quarantine_table])
    )
    projected_dfs = (
        df.select("season", "game_pk", "game_date")
        for df in [pitches.limit(0), *bronze_dfs]
    )
    return _summarise_backfill(union_all(projected_dfs), progress)


def _summarise_backfill(bronze_df: DataFrame, progress: ProgressTracker) -> DataFrame:
    game_date = F.when(F.col("season").isNotNull(), F.col("game_date").cast("date"))
    summary_df = bronze_df.groupBy("season").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("game_pk").alias("games"),
        F.min(game_date).alias("first_date"),
        F.max(game_date).alias("last_date"),
    )
    task_key = F.coalesce(F.col("season").cast("string"), F.lit(_QUARANTINE_TASK))
    attempts_df = progress.tasks().selectExpr("task", "finished_in AS attempt")
    return summary_df.join(attempts_df, task_key == F.col("task")).drop("task")
