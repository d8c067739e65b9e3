"""Reports on the pitch feed, by far the largest table.

The data can be heavily skewed toward one pitcher, batter or game, so windows on those keys never
run over pitch-level rows. Rows are first pre-aggregated to a grain whose cardinality is bounded
by the calendar or the rules of the game.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import last_non_null, sum_columns
from scorelake.lake import Lake
from scorelake.mlb import feeds, staging
from scorelake.mlb.pitches import FASTBALLS, SWINGS, batted_balls, valid_speed_or_null
from scorelake.operators.cumulative import add_bucketed_running_totals
from scorelake.operators.ranking import get_latest_records
from scorelake.operators.scratch import materialize
from scorelake.settings import DEFAULTS, Settings

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def pitcher_arsenal(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute usage, speed, spin and whiff rate per pitcher, season and pitch type.

    Unclassified pitches are reported as ``UN``, and out-of-range speeds are ignored. The median
    is exact. It is derived from the counts per distinct speed, which avoids collecting all of a
    pitcher's readings in a single task.
    """
    lake = Lake(spark, landing_dir, settings)
    group_cols = ["pitcher", "season", "pitch_type"]
    speed_histogram = (
        staging.STATCAST.read(lake)
        .withColumnRenamed("pitcher_id", "pitcher")
        .dropna(subset=["pitcher", "season"])
        .fillna("UN", ["pitch_type"])
        .groupBy(*group_cols, valid_speed_or_null("speed_mph").alias("speed"))
        .agg(
            F.count("*").alias("pitches"),
            F.sum("spin_rpm").alias("spin"),
            F.count("spin_rpm").alias("spun"),
            F.count_if(F.col("pitch_result").isin(SWINGS)).alias("swings"),
            F.count_if(F.col("pitch_result") == "swinging_strike").alias("whiffs"),
        )
        .withColumn("timed", F.expr("if(speed IS NULL, 0, pitches)"))
    )
    running_totals = add_bucketed_running_totals(
        materialize(speed_histogram), group_cols, "speed", ["timed"], band_width=1
    )

    is_median_row = (
        "timed > 0 AND timed_overall / 2 BETWEEN timed_below AND timed_below + timed"
    )
    pitch_type_stats = running_totals.groupBy(*group_cols).agg(
        F.sum("pitches").alias("pitches"),
        F.expr("try_divide(sum(speed * timed), sum(timed)) AS avg_speed"),
        F.expr(f"avg(speed) FILTER (WHERE {is_median_row}) AS median_speed"),
        F.max("speed").alias("max_speed"),
        F.expr("try_divide(sum(spin), sum(spun)) AS avg_spin"),
        *sum_columns("swings", "whiffs"),
    )
    return pitch_type_stats.selectExpr(
        *group_cols,
        "pitches",
        "pitches / sum(pitches) OVER (PARTITION BY pitcher, season) AS usage_share",
        "avg_speed",
        "median_speed",
        "max_speed",
        "avg_spin",
        "swings",
        "try_divide(whiffs, swings) AS whiff_rate",
    )


def batted_ball_profile(
    spark: SparkSession,
    landing_dir: str,
    *,
    min_batted_balls: int = 25,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute contact metrics per batter and season, ranking qualified batters by hard-hit rate.

    A hard-hit ball has an exit speed of at least 95 mph. A barrel requires at least 98 mph and a
    launch angle of 26 to 30 degrees. The percentile is the share of the season's qualified batters
    with an equal or lower rate; it is null for batters with fewer than ``min_batted_balls``.
    """
    pitches = staging.STATCAST.read(Lake(spark, landing_dir, settings))
    is_barrel = "exit_speed_mph >= 98 AND launch_angle BETWEEN 26 AND 30"
    profiles = materialize(
        batted_balls(pitches)
        .groupBy(F.col("batter_id").alias("batter"), "season")
        .agg(
            F.count("*").alias("batted_balls"),
            F.avg("exit_speed_mph").alias("avg_exit_speed"),
            F.max("exit_speed_mph").alias("max_exit_speed"),
            F.expr("count_if(exit_speed_mph >= 95) / count(*) AS hard_hit_rate"),
            F.expr(f"count_if({is_barrel}) / count(*) AS barrel_rate"),
        )
    )
    is_qualified = F.col("batted_balls") >= min_batted_balls
    qualified = profiles.filter(is_qualified)
    rate_histogram = qualified.groupBy("season", "hard_hit_rate").agg(
        F.count("*").alias("batters")
    )
    running_totals = add_bucketed_running_totals(
        rate_histogram, ["season"], "hard_hit_rate", ["batters"], band_width=0.001
    )
    percentiles = running_totals.selectExpr(
        "season",
        "hard_hit_rate",
        "(batters_below + batters) / batters_overall AS hard_hit_percentile",
    )
    ranked = qualified.join(percentiles, ["season", "hard_hit_rate"])
    return profiles.filter(~is_qualified).unionByName(ranked, allowMissingColumns=True)


def plate_appearances(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate pitches into plate appearances, flagging those with missing pitches.

    The pitch sequence is formatted like ``FF-?-SL``, with ``?`` for an unclassified pitch. An
    appearance is complete if its pitches are numbered consecutively from 1 and the last has an
    outcome. Pitches are deduplicated first, so duplicates cannot inflate the collected arrays.
    """
    lake = Lake(spark, landing_dir, settings)
    pitches = get_latest_records(feeds.STATCAST.read(lake), feeds.PITCH_KEY).withColumn(
        "pitch_type", F.expr(f"coalesce({staging.KNOWN_PITCH_TYPE}, '?')")
    )
    sorted_pitch_types = (
        "sort_array(collect_list(struct(pitch_number, pitch_type))).pitch_type"
    )
    appearance_key = ["game_pk", "at_bat_number"]
    # Deduplication spreads an appearance across partitions, so map-side aggregation would not help.
    grouped = pitches.repartition(*appearance_key).groupBy(*appearance_key)
    return grouped.agg(
        last_non_null("batter", "pitch_number"),
        last_non_null("pitcher", "pitch_number"),
        F.count("*").cast("int").alias("pitches"),
        F.expr(f"array_join({sorted_pitch_types}, '-') AS pitch_sequence"),
        last_non_null("pa_event", "pitch_number"),
        F.try_subtract(
            F.max_by("post_bat_score", "pitch_number"),
            F.min_by("bat_score", "pitch_number"),
        ).alias("runs"),
        F.expr("""min(pitch_number) = 1 AND max(pitch_number) = count(*)
               AND max_by(pa_event, pitch_number) IS NOT NULL AS is_complete"""),
    )


def pitcher_workload(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rest days, rolling pitch counts and fastball speed per pitcher and game date.

    Rising counts with falling speed are the usual sign of fatigue. The rolling windows cover 7
    and 28 calendar days, including the current day. Rest days are null for a year's first outing.
    """
    pitches = staging.STATCAST.read(Lake(spark, landing_dir, settings))
    fastball_speed = F.when(
        F.col("pitch_type").isin(FASTBALLS), valid_speed_or_null("speed_mph")
    )
    daily_totals = (
        pitches.dropna(subset=["pitcher_id", "game_date"])
        .groupBy(F.col("pitcher_id").alias("pitcher"), "game_date")
        .agg(
            F.count("*").alias("pitches"),
            F.count_distinct("game_id").alias("games"),
            F.sum(fastball_speed).alias("speeds"),
            F.count(fastball_speed).alias("fastballs"),
        )
        .withColumn("day", F.unix_date("game_date"))
    )
    pitcher_window = Window.partitionBy("pitcher").orderBy("day")
    window_7d = pitcher_window.rangeBetween(-6, 0)
    window_28d = pitcher_window.rangeBetween(-27, 0)
    previous_date = F.lag("game_date").over(pitcher_window)
    is_same_year = F.year(previous_date) == F.year("game_date")
    rest_days = F.when(is_same_year, F.datediff("game_date", previous_date) - 1)
    return daily_totals.select(
        "pitcher",
        "game_date",
        "pitches",
        "games",
        rest_days.alias("rest_days"),
        F.sum("pitches").over(window_7d).alias("pitches_7d"),
        F.sum("pitches").over(window_28d).alias("pitches_28d"),
        F.try_divide(
            F.sum("speeds").over(window_28d), F.sum("fastballs").over(window_28d)
        ).alias("fastball_speed_28d"),
    )


def run_expectancy(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the expected runs in the rest of the half-inning for each base-out state.

    Each at-bat counts once, in the state at its first pitch; ``1-3`` means runners on first and
    third. The ninth and later innings are excluded because the end of the game can cut them short.
    """
    lake = Lake(spark, landing_dir, settings)
    half_inning_key = ["game_pk", "inning", "inning_topbot"]
    state_cols = {"outs": F.col("outs_when_up"), "bat_score": F.col("bat_score")}
    state_cols |= {base: F.isnotnull(base) for base in ("on_1b", "on_2b", "on_3b")}
    initial_state = [
        F.min_by(col, "pitch_number").alias(name) for name, col in state_cols.items()
    ]
    states = (
        get_latest_records(feeds.STATCAST.read(lake), feeds.PITCH_KEY)
        .filter("inning BETWEEN 1 AND 8 AND inning_topbot IS NOT NULL")
        .groupBy(*half_inning_key, "at_bat_number")
        .agg(*initial_state, F.max("post_bat_score").alias("score"))
        .groupBy(*half_inning_key, *state_cols)
        .agg(F.count("*").alias("at_bats"), F.max("score").alias("score"))
    )
    final_score = F.max("score").over(Window.partitionBy(*half_inning_key))
    bases = F.expr(
        "if(on_1b, '1', '-') || if(on_2b, '2', '-') || if(on_3b, '3', '-') AS bases"
    )
    return (
        states.withColumn("runs", final_score.cast("long") - F.col("bat_score"))
        .filter("outs IN (0, 1, 2) AND runs IS NOT NULL")
        .groupBy("outs", bases)
        .agg(
            F.sum("at_bats").alias("at_bats"),
            F.expr("sum(runs * at_bats) / sum(at_bats) AS expected_runs"),
            F.expr("sum(if(runs > 0, at_bats, 0)) / sum(at_bats) AS scoring_share"),
        )
    )


def estimate_speed_percentiles(
    spark: SparkSession,
    landing_dir: str,
    *,
    rank_error: float = 0.001,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate league-wide speed percentiles per pitch type, by season and overall (null season).

    Each task builds quantile sketches of its own rows, so only sketches are shuffled.
    ``rank_error`` is the maximum relative error in a percentile's rank.
    """
    pitches = staging.STATCAST.read(Lake(spark, landing_dir, settings))
    estimates = F.percentile_approx(
        "speed_mph", list(_PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        pitches.filter(
            F.col("season").isNotNull() & valid_speed_or_null("speed_mph").isNotNull()
        )
        .fillna("UN", ["pitch_type"])
        .groupingSets(
            [["season", "pitch_type"], ["pitch_type"]], "season", "pitch_type"
        )
        .agg(F.count("*").alias("pitches"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[i] for i, name in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )


def estimate_distinct_matchups(
    spark: SparkSession,
    landing_dir: str,
    *,
    sketch_size_log2: int = 14,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct games, pitchers, batters and matchups, by season and overall (null season).

    This is a cheap sanity check of the raw feed: one scan and no row-level shuffle. Theta sketches
    are exact up to their size, accurate to about 1% beyond it by default, and unaffected by row
    order or duplicates. The overall row is computed from the union of the per-season sketches.
    """
    pitches = feeds.STATCAST.read(Lake(spark, landing_dir, settings))
    has_player_ids = F.col("pitcher").isNotNull() & F.col("batter").isNotNull()
    id_cols = {
        "games": F.col("game_pk"),
        "pitchers": F.col("pitcher"),
        "batters": F.col("batter"),
        "matchups": F.when(has_player_ids, F.xxhash64("pitcher", "batter")),
    }
    sketches = [
        F.theta_sketch_agg(col, sketch_size_log2).alias(n) for n, col in id_cols.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, sketch_size_log2)).alias(name)
        for name in id_cols
    ]
    return (
        pitches.filter("season IS NOT NULL")
        .groupBy("season")
        .agg(F.count("*").alias("row_count"), *sketches)
        .rollup("season")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
