"""NFL reports: drive summaries and player team history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import first_non_null, total
from scorelake.lake import Lake
from scorelake.nfl import feeds, staging
from scorelake.operators.frames import query
from scorelake.settings import DEFAULTS, Settings


def drive_summary(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate plays by drive: offense, starting field position, duration and outcome.

    Only passes and runs count towards plays and yards. The outcome is, in order of precedence, any
    touchdown in the drive, any turnover, a field goal or punt on the last play, or ``other``.
    """
    lake = Lake(spark, landing_dir, settings)
    plays = query(staging.select_plays, feeds.PLAY_BY_PLAY.read(lake))
    is_scrimmage_play = F.col("play_type").isin("pass", "run")
    outcome = """
        CASE WHEN any(is_touchdown) THEN 'touchdown'
             WHEN any(is_turnover) THEN 'turnover'
             WHEN max_by(play_type, play_id) IN ('field_goal', 'punt')
                 THEN max_by(play_type, play_id)
             ELSE 'other' END"""
    duration = "(unix_micros(max(played_at)) - unix_micros(min(played_at))) DIV 1000000"
    return (
        plays.filter("drive IS NOT NULL")
        .groupBy("game_id", "drive")
        .agg(
            first_non_null("offense", "play_id"),
            first_non_null("yards_to_goal", "play_id").alias("start_yards_to_goal"),
            F.count_if(is_scrimmage_play).cast("int").alias("plays"),
            total(F.when(is_scrimmage_play, F.col("yards_gained"))).alias("yards"),
            F.expr(outcome).alias("outcome"),
            F.expr(duration).alias("duration_seconds"),
        )
    )


def player_team_history(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of each player's team from roster snapshots.

    Each interval's exclusive end is the start of the next; a missing snapshot doesn't close it.
    All windows are partitioned by player and share a single shuffle.
    """
    rosters = staging.ROSTERS.read(Lake(spark, landing_dir, settings))
    window = Window.partitionBy("player_id").orderBy("season", "week")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    snapshots_left = (
        F.count("*").over(unbounded_window) - F.row_number().over(window) + 1
    )
    team_changes = (
        rosters.filter("team IS NOT NULL")
        .withColumns(
            {"came_from": F.lag("team").over(window), "snapshots_left": snapshots_left}
        )
        .filter("came_from IS DISTINCT FROM team")
    )
    next_snapshots_left = F.lead("snapshots_left", default=0).over(window)
    return team_changes.select(
        "player_id",
        F.row_number().over(window).alias("spell"),
        "team",
        F.col("season").alias("from_season"),
        F.col("week").alias("from_week"),
        F.lead("season").over(window).alias("to_season"),
        F.lead("week").over(window).alias("to_week"),
        (F.col("snapshots_left") - next_snapshots_left).cast("int").alias("snapshots"),
    ).withColumn("is_current", F.isnull("to_season"))
