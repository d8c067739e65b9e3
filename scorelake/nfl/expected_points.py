"""Expected points per game situation and expected points added (EPA) per play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.nfl import feeds, staging
from scorelake.operators.frames import broadcast_if_small
from scorelake.operators.neighbours import add_previous_values
from scorelake.operators.ranking import get_latest_records
from scorelake.operators.scratch import ScratchDir, materialize
from scorelake.settings import DEFAULTS, Settings

_REQUIRED_COLUMNS = (
    "posteam",
    "qtr",
    "down",
    "ydstogo",
    "yardline_100",
    "home_points",
    "away_points",
)
_SITUATION = (
    "struct(down, least(ydstogo, 10) AS distance, floor(yardline_100 / 10) AS zone)"
)


def expected_points_added(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected points added (EPA) for each play.

    ``next_score`` is the first score change from this play to the end of the half, relative to the
    team in possession. ``expected_points`` is its mean over all plays with the same down, yards to
    go (capped at ten) and ten-yard zone. ``points_added`` is the play's own score change, or else
    the expected points of the next play in the half, minus ``expected_points``.

    Plays are excluded if their situation or score is incomplete, or if the team in possession
    cannot be identified as home or away from the schedule.
    """
    lake = Lake(spark, landing_dir, settings)
    plays_df = _get_valid_plays(
        feeds.PLAY_BY_PLAY.read(lake), staging.SCHEDULES.read(lake)
    )
    with ScratchDir(spark) as scratch:
        plays_df = materialize(_add_play_outcomes(scratch.keep(plays_df)))
    expected_points_df = plays_df.groupBy("situation").agg(
        F.avg("next_score").alias("expected_points")
    )
    lookup_df = broadcast_if_small(materialize(expected_points_df))
    outcome_sql = "coalesce(side * change, side * next_side * next_expected_points, 0)"
    return (
        plays_df.join(lookup_df, "situation")
        .join(
            lookup_df.toDF("next_situation", "next_expected_points"),
            "next_situation",
            "left",
        )
        .selectExpr(
            *feeds.PLAY_KEY,
            "season",
            "posteam",
            "next_score",
            "expected_points",
            f"{outcome_sql} - expected_points AS points_added",
        )
    )


def _get_valid_plays(raw_plays_df: DataFrame, games_df: DataFrame) -> DataFrame:
    """Deduplicate and filter plays, setting ``side`` to 1 for home possession and -1 for away.

    The games are rebalanced so that Spark can split skewed play partitions in the join.
    """
    game_teams_df = games_df.select("game_id", "home_team", "away_team").hint(
        "rebalance"
    )
    return (
        get_latest_records(raw_plays_df, feeds.PLAY_KEY)
        .dropna(subset=_REQUIRED_COLUMNS)
        .join(game_teams_df, "game_id")
        .selectExpr(
            *feeds.PLAY_KEY,
            "season",
            "posteam",
            "int(posteam <=> home_team) - int(posteam <=> away_team) AS side",
            "if(qtr <= 2, 1, 2) AS half",
            f"{_SITUATION} AS situation",
            "bigint(home_points) - away_points AS home_lead",
        )
        .filter("side != 0")
    )


def _add_play_outcomes(plays_df: DataFrame) -> DataFrame:
    """Add the ``change`` in the home lead (null if none), next-play columns and ``next_score``."""
    play_order = F.col("play_id").cast("long")
    plays_df = add_previous_values(
        plays_df, ["game_id"], play_order, {"lead_before": F.col("home_lead")}
    )
    plays_df = plays_df.withColumn(
        "change", F.expr("nullif(home_lead - zeroifnull(lead_before), 0)")
    )
    next_columns = {
        f"next_{column}": F.col(column) for column in ("change", "side", "situation")
    }
    return (
        add_previous_values(plays_df, ["game_id", "half"], -play_order, next_columns)
        .withColumn("next_score", F.expr("side * coalesce(change, next_change, 0)"))
        .drop("half", "home_lead", "lead_before", "next_change")
    )
