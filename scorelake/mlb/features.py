"""Pitcher lag features computed from prior seasons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.mlb.marts import PITCHING_SEASONS, SEASON_KEY
from scorelake.settings import DEFAULTS, Settings

FEATURE_TABLE = "features.mlb_pitcher_seasons"
LAG_COLUMNS = ("strikeouts", "batters_faced", "walks", "games", "starts")


def lag_features(seasons: DataFrame) -> DataFrame:
    """Return each pitcher-season's strikeouts with features from earlier seasons only.

    ``prev_*`` columns cover the previous calendar season and are null if the pitcher missed it.
    ``last_*`` cover the most recent earlier season regardless of gaps, and ``prior_*`` are
    cumulative over all earlier seasons.
    """
    player_window = Window.partitionBy("player_id").orderBy("season")
    prior_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    last_season = F.lag("season").over(player_window)
    prev_stats = {
        column: F.when(
            F.col("season") - last_season == 1, F.lag(column).over(player_window)
        )
        for column in LAG_COLUMNS
    }
    return seasons.select(
        *SEASON_KEY,
        "strikeouts",
        *(expr.alias(f"prev_{column}") for column, expr in prev_stats.items()),
        F.try_divide(prev_stats["strikeouts"], prev_stats["batters_faced"]).alias(
            "prev_so_rate"
        ),
        last_season.alias("last_season"),
        F.lag("strikeouts").over(player_window).alias("last_strikeouts"),
        F.count("*").over(prior_window).cast("int").alias("prior_seasons"),
        F.zeroifnull(F.sum("strikeouts").over(prior_window)).alias("prior_strikeouts"),
    )


def write_lag_features(lake: Lake, table: str = FEATURE_TABLE) -> DataFrame:
    """Overwrite ``table`` with lag features built from the pitching season facts and return it."""
    return lake.warehouse.store(lag_features(PITCHING_SEASONS.read(lake)), table)


def build_lag_features(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = FEATURE_TABLE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the pitcher feature table: lag features with each season's strikeouts as the target."""
    return write_lag_features(Lake(spark, landing_dir, settings), table)
