"""NFL marts: the player dimension, team seasons and player weeks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import last_non_null, sum_columns
from scorelake.lake import Lake
from scorelake.nfl import feeds, staging
from scorelake.operators.games import game_facts, team_records
from scorelake.plans.definitions import Mart
from scorelake.plans.transform import publish_mart
from scorelake.settings import DEFAULTS, Settings

_ATTRIBUTES = ("player_name", "position", "team", "birth_date", "roster_status")
_OFFENSE = ("passing_yards", "rushing_yards", "interceptions")
_YARDS = ("passing_yards", "rushing_yards", "receiving_yards")
_WEEKLY_COUNTS = (*_YARDS, "receptions", "interceptions")


def players(rosters: DataFrame) -> DataFrame:
    """Return one row per rostered player, with the latest non-null value of each attribute."""
    return rosters.groupBy("player_id").agg(
        *(last_non_null(attribute, "season", "week") for attribute in _ATTRIBUTES),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("team").cast("int").alias("teams"),
    )


def team_seasons(games: DataFrame, weekly_stats: DataFrame) -> DataFrame:
    """Return each team's season record, joined with its players' offensive totals."""
    offense = weekly_stats.groupBy("team", "season").agg(*sum_columns(*_OFFENSE))
    return (
        team_records(games)
        .join(offense, ["team", "season"], "left")
        .fillna(0, list(_OFFENSE))
    )


def player_weeks(weekly_stats: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return one row per player and week, with the as-of position and season-to-date yardage.

    Roster rows are unioned with the weekly stats and forward-filled, giving an as-of join that
    shares its shuffle with the running total. Each window partition is one player's season.
    """
    stats = weekly_stats.fillna(0).selectExpr(
        *feeds.PLAYER_WEEK_KEY,
        "team",
        *_WEEKLY_COUNTS,
        "bigint(rushing_yards) + receiving_yards AS scrimmage_yards",
        "bigint(passing_tds) + rushing_tds + receiving_tds AS touchdowns",
    )
    # Wrap the position in a struct so that a null position is forward-filled like any other value.
    positions = rosters.select(
        *feeds.PLAYER_WEEK_KEY, F.struct("position").alias("listing")
    )
    window = Window.partitionBy("player_id", "season").orderBy("week")
    return (
        stats.unionByName(positions, allowMissingColumns=True)
        .select(
            *feeds.PLAYER_WEEK_KEY,
            "team",
            F.last("listing", ignorenulls=True)
            .over(window)["position"]
            .alias("position"),
            *_WEEKLY_COUNTS,
            "scrimmage_yards",
            "touchdowns",
            F.sum("scrimmage_yards").over(window).alias("scrimmage_yards_to_date"),
            "listing",
        )
        .filter("listing IS NULL")
        .drop("listing")
    )


PLAYERS = Mart(
    name="dim_nfl_players",
    build=players,
    inputs=[staging.ROSTERS],
    key=["player_id"],
    not_null=["first_season", "last_season"],
)
GAMES = Mart(
    name="fct_nfl_games",
    build=game_facts,
    inputs=[staging.SCHEDULES],
    key=["game_id"],
    not_null=["season"],
)
TEAM_SEASONS = Mart(
    name="fct_nfl_team_season",
    build=team_seasons,
    inputs=[staging.SCHEDULES, staging.WEEKLY_STATS],
    key=["team", "season"],
    not_null=["games", "points_for", "win_pct"],
    control_total="points_for",
)
PLAYER_WEEKS = Mart(
    name="fct_nfl_player_weekly",
    build=player_weeks,
    inputs=[staging.WEEKLY_STATS, staging.ROSTERS],
    key=feeds.PLAYER_WEEK_KEY,
    not_null=["passing_yards", "scrimmage_yards", "touchdowns"],
    control_total="passing_yards",
)


def build_players(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.dim_nfl_players``: one row per rostered player."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYERS)


def build_team_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_nfl_team_season``: record, points and offense per season."""
    return publish_mart(Lake(spark, landing_dir, settings), TEAM_SEASONS)


def build_player_weeks(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_nfl_player_weekly``: weekly stats with season-to-date yardage."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYER_WEEKS)
