"""Daily schedule mart that combines the games of all sports in one table."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.errors import DataQualityError
from scorelake.lake import Lake
from scorelake.mlb import feeds as mlb_feeds
from scorelake.mlb import marts as mlb_marts
from scorelake.nba import staging as nba_staging
from scorelake.nfl import staging as nfl_staging
from scorelake.nhl import staging as nhl_staging
from scorelake.operators.frames import union_with_label
from scorelake.plans.definitions import Mart
from scorelake.plans.transform import publish_mart
from scorelake.quality.checks import find_missing_values
from scorelake.settings import DEFAULTS, Settings

SCHEDULES = {
    "MLB": mlb_feeds.SCHEDULES,
    "NFL": nfl_staging.SCHEDULES,
    "NBA": nba_staging.SCHEDULES,
    "NHL": nhl_staging.SCHEDULES,
}
_REQUIRED = ("game_date", "sport", "home_team", "away_team")


def daily_schedule(*schedules: DataFrame) -> DataFrame:
    """Union the per-sport schedules into one row per game that has a date and both teams.

    Inputs must be in ``SCHEDULES`` order. A doubleheader can produce identical rows.
    """
    games_by_sport = {
        sport: schedule_df.select("game_date", "home_team", "away_team", "result")
        for sport, schedule_df in zip(SCHEDULES, schedules, strict=True)
    }
    return (
        union_with_label(games_by_sport, "sport")
        .select(*_REQUIRED, "result")
        .dropna(subset=_REQUIRED)
    )


def _build_schedule_from_listings(
    mlb_listings: DataFrame, *other_games: DataFrame
) -> DataFrame:
    return daily_schedule(mlb_marts.games(mlb_listings), *other_games)


DAILY_SCHEDULE = Mart(
    name="fct_daily_schedule",
    build=_build_schedule_from_listings,
    inputs=list(SCHEDULES.values()),
    not_null=_REQUIRED,
    accepted={"sport": list(SCHEDULES)},
)


def build_daily_schedule(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_daily_schedule``: every game of all four sports once.

    It answers "what is on today" without knowing how each league publishes its schedule. Every
    sport with loaded data has to be in it, or else the earlier table stays and the job fails.
    """
    return publish_daily_schedule(Lake(spark, landing_dir, settings), DAILY_SCHEDULE)


def publish_daily_schedule(lake: Lake, mart: Mart) -> DataFrame:
    """Publish the schedule built by ``mart``, failing if a sport with loaded data is missing."""

    def require_loaded_sports(schedule_df: DataFrame) -> None:
        for sport in find_missing_values(schedule_df, "sport", list(SCHEDULES)):
            if not SCHEDULES[sport].read(lake).isEmpty():
                raise DataQualityError(
                    f"{sport} has loaded games, but none with date and teams."
                )

    return publish_mart(lake, mart, require_loaded_sports)
