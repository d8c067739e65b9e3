"""Shared definitions of hits, swings, valid pitch speeds and batted balls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HITS = ["single", "double", "triple", "home_run"]
SWINGS = ["swinging_strike", "foul", "hit_into_play"]
FASTBALLS = ["FF", "SI"]


def valid_speed_or_null(column: str) -> Column:
    """Null out pitch speeds below 30 or above 110 mph; a faulty tracker reports 0 or 999.9."""
    return F.when(F.col(column).between(30, 110), F.col(column))


def batted_balls(pitches: DataFrame) -> DataFrame:
    """Filter staged pitches to balls in play with a season, batter, exit speed and launch angle."""
    return pitches.filter("pitch_result = 'hit_into_play'").dropna(
        subset=["season", "batter_id", "exit_speed_mph", "launch_angle"]
    )
