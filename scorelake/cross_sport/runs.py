"""Jobs that refresh all four sports and compact merged tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.cross_sport.games import (
    SPORTS,
    publish_games_and_records,
    refresh_game_marts,
)
from scorelake.cross_sport.schedule import DAILY_SCHEDULE
from scorelake.lake import Lake
from scorelake.mlb.runs import MLB
from scorelake.mlb.teams import load_team_seed
from scorelake.operators.frames import create_report_df
from scorelake.plans.definitions import Sport
from scorelake.plans.parallel import run_in_parallel
from scorelake.plans.refresh import refresh_history
from scorelake.plans.transform import transform
from scorelake.settings import DEFAULTS, Settings
from scorelake.sinks.merge import compact


def refresh_all_sports(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild every sport from landing to marts, then the daily schedule from the stored tables.

    Bronze and serving are rewritten only for seasons whose landed rows have changed, and an empty
    feed leaves its tables unchanged. Sports run in parallel; a failure in one blocks the daily
    schedule but not the other sports. Returns a summary of the schedule by sport and calendar year.
    """
    lake = Lake(spark, landing_dir, replace(settings, from_stored=True))
    rebuilt_sports: list[Sport] = []

    def rebuild_sport(sport: Sport) -> None:
        if sport is MLB:
            load_team_seed(lake)
        loads = refresh_history(lake, sport)
        # Team records are built with the game marts.
        marts = [mart for mart in sport.marts if mart is not sport.team_seasons]
        transform(lake, replace(sport, marts=marts), loads)
        rebuilt_sports.append(sport)

    try:
        run_in_parallel(spark, rebuild_sport, SPORTS)
    except Exception:
        run_in_parallel(spark, partial(publish_games_and_records, lake), rebuilt_sports)
        raise
    refresh_game_marts(spark, landing_dir, settings=lake.settings)
    schedule_df = DAILY_SCHEDULE.stored(lake)
    return schedule_df.groupBy("sport", F.year("game_date").alias("calendar_year")).agg(
        F.count("*").alias("games"),
        F.count_distinct("game_date").alias("game_days"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def compact_table(
    spark: SparkSession, landing_dir: str, *, table: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact a table maintained by merges or streaming, dropping superseded row versions.

    The current rows are unchanged and reads become faster. Not safe with concurrent writers.
    """
    write_result = compact(Lake(spark, landing_dir, settings).warehouse, table)
    return create_report_df(
        spark, [(table, write_result.row_count)], "table_name STRING, row_count BIGINT"
    )
