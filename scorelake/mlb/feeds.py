"""Definitions of the four MLB feeds and helpers to read them by date range, season or team."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.cleaning import valid_date
from scorelake.operators.frames import broadcast_if_small
from scorelake.plans.definitions import Feed
from scorelake.sources.landing import LandingZone

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
STINT_KEY = ("player_id", "season", "stint")
GAME_KEY = ("circuit_id", "game_date", "home_team", "away_team", "game_number")
SCHEDULE_KEY = (*GAME_KEY, "team")


def select_with_season(landed: str) -> str:
    """Build SQL that adds ``season``: the year of ``game_date``, or null if the date is invalid."""
    return f"SELECT *, year({valid_date('game_date')}) AS season FROM {landed}"


# The source labels name the client function that fetches each feed.
STATCAST = Feed(
    sport="mlb",
    name="statcast",
    landed="mlb_statcast",
    source="pybaseball.statcast",
    id_column="game_pk",
    select=select_with_season,
)
BATTING = Feed(
    sport="mlb",
    name="batting",
    landed="mlb_batting",
    source="pybaseball.batting_stats_bref",
    id_column="player_id",
)
PITCHING = Feed(
    sport="mlb",
    name="pitching",
    landed="mlb_pitching",
    source="pybaseball.pitching_stats_bref",
    id_column="player_id",
)
SCHEDULES = Feed(
    sport="mlb",
    name="schedules",
    landed="mlb_schedules",
    source="pybaseball.schedule_and_record",
    id_column="circuit_id",
)
ALL_FEEDS = (STATCAST, BATTING, PITCHING, SCHEDULES)


def played_between(first_day: str, last_day: str) -> Column:
    """Return a predicate for valid game dates from ``first_day`` to ``last_day``, inclusive.

    ISO dates sort lexicographically, so the filter uses the raw column to allow file skipping.
    """
    bounds = (date.fromisoformat(day).isoformat() for day in (first_day, last_day))
    return F.col("game_date").between(*bounds) & F.col("season").isNotNull()


def fetch_pitches(landing: LandingZone, first_day: str, last_day: str) -> DataFrame:
    """Read pitches in an inclusive date range from the landing zone."""
    seasons = range(
        date.fromisoformat(first_day).year, date.fromisoformat(last_day).year + 1
    )
    return STATCAST.fetch(landing, seasons).filter(played_between(first_day, last_day))


def fetch_season(landing: LandingZone, feed: Feed, season: int) -> DataFrame:
    """Read one season of a feed from the landing zone."""
    return feed.fetch(landing, [season])


def fetch_schedules(
    landing: LandingZone, season: int, teams: Sequence[str] | None = None
) -> DataFrame:
    """Read one season's schedules for ``teams`` (default: all of ``mlb_teams``) in one scan."""
    schedules = fetch_season(landing, SCHEDULES, season)
    if teams is not None:
        return schedules.filter(F.col("team").isin(list(teams)))
    known_teams = landing.read("mlb_teams").selectExpr("abbrev AS team")
    return schedules.join(
        broadcast_if_small(known_teams), schedules.team == known_teams.team, "left_semi"
    )
