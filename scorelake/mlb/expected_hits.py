"""Estimate the hit probability of a batted ball from its exit speed and launch angle.

With only two features, binned hit rates perform as well as tree models and need a single pass
over the data. Estimates are computed from coarse to fine bins, each level shrunk towards the
previous one, so sparse bins stay close to the coarser estimate and dense bins to their own rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.aggregates import sum_columns
from scorelake.lake import Lake
from scorelake.mlb import staging
from scorelake.mlb.pitches import HITS, batted_balls
from scorelake.operators.scratch import ScratchDir
from scorelake.settings import DEFAULTS, Settings

# Bin sizes as (degrees, mph), from coarse to fine. The first level ignores exit speed.
_BIN_SIZES = ((10, 1000), (10, 10), (5, 5), (2.5, 2.5))
# Prior weight of the coarser estimate, as a pseudo-count of batted balls.
_PRIOR_BALLS = 40


def expected_hits(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual and expected hits per batter for the latest season.

    The model is trained on earlier seasons only; the result is empty unless they contain both
    hits and outs. ``squared_error`` sums the model's Brier score over the batter's batted balls.
    """
    pitches = staging.STATCAST.read(Lake(spark, landing_dir, settings))
    labeled, metrics = ScratchDir(spark).keep_measured(
        batted_balls(pitches)
        .filter("pa_event IS NOT NULL")
        .select(
            F.col("batter_id").alias("batter"),
            "season",
            "exit_speed_mph",
            "launch_angle",
            F.col("pa_event").isin(HITS).cast("int").alias("hit"),
        ),
        last=F.max("season"),
    )
    season = F.col("season")
    latest_season = F.lit(metrics["last"])
    scored = add_hit_probability(
        labeled.filter(season == latest_season),
        training=labeled.filter(season < latest_season),
    )
    return scored.groupBy("batter", "season").agg(
        F.count("*").alias("batted_balls"),
        F.sum("hit").alias("hits"),
        F.sum("hit_chance").alias("expected_hits"),
        F.sum(F.pow(F.col("hit_chance") - F.col("hit"), 2)).alias("squared_error"),
    )


def add_hit_probability(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``hit_chance`` to ``df``, estimated from the 0/1 label ``hit`` in ``training``.

    Returns an empty DataFrame unless ``training`` contains both classes.
    """
    finest_bin = _bin_lower_bounds(*_BIN_SIZES[-1])
    finest_counts, metrics = ScratchDir(training.sparkSession).keep_measured(
        training.groupBy(finest_bin.alias("cell"))
        .agg(F.count("*").alias("tries"), F.sum("hit").alias("successes"))
        .select("cell.*", "tries", "successes"),
        hit_rate=F.try_divide(F.sum("successes"), F.sum("tries")),
    )
    scored = df.withColumn("hit_chance", F.lit(metrics["hit_rate"]).cast("double"))
    if metrics["hit_rate"] in (None, 0, 1):
        return scored.limit(0)

    smoothed_rate = (F.col("successes") + _PRIOR_BALLS * F.col("hit_chance")) / (
        F.col("tries") + _PRIOR_BALLS
    )
    for bin_size in _BIN_SIZES:
        bin_counts = finest_counts.groupBy(
            _bin_lower_bounds(*bin_size).alias("cell")
        ).agg(*sum_columns("tries", "successes"))
        # Safe to broadcast: values are clamped, so even the finest grid has at most 73 x 53 bins.
        scored = (
            scored.join(
                F.broadcast(bin_counts),
                _bin_lower_bounds(*bin_size) == F.col("cell"),
                "left",
            )
            .withColumn("hit_chance", F.coalesce(smoothed_rate, "hit_chance"))
            .drop(*bin_counts.columns)
        )
    return scored


def _bin_lower_bounds(angle_step: float, speed_step: float) -> Column:
    """Return the lower bounds of the angle and speed bins, clamping values to the physical range."""

    def floor_to_bin(
        column: str, min_value: int, max_value: int, step: float
    ) -> Column:
        clamped = F.greatest(F.lit(min_value), F.least(column, F.lit(max_value)))
        return (F.floor(clamped / step) * step).alias(column)

    angle = floor_to_bin("launch_angle", -90, 90, angle_step)
    speed = floor_to_bin("exit_speed_mph", 0, 130, speed_step)
    return F.struct(angle, speed)
