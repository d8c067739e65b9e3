"""MLB marts: the player dimension and the season and game fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.aggregates import last_non_null, sum_columns
from scorelake.functions.cleaning import valid_date
from scorelake.functions.games import game_result
from scorelake.lake import Lake
from scorelake.mlb import feeds, staging
from scorelake.mlb.teams import TEAMS
from scorelake.operators.frames import broadcast_if_small
from scorelake.operators.games import team_records
from scorelake.plans.definitions import Mart
from scorelake.plans.transform import publish_mart
from scorelake.settings import DEFAULTS, Settings

SEASON_KEY = ("player_id", "season")

_BATTING_COUNTS = (
    "games",
    "plate_appearances",
    "at_bats",
    "runs",
    "hits",
    "home_runs",
    "rbi",
    "walks",
    "strikeouts",
    "stolen_bases",
)
_PITCHING_COUNTS = (
    "games",
    "starts",
    "wins",
    "losses",
    "saves",
    "batters_faced",
    "earned_runs",
    "walks",
    "strikeouts",
)


def players(batting: DataFrame, pitching: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per player with their last known name and team, plus league and division."""
    columns = [*feeds.STINT_KEY, "player_name", "team"]
    stints = batting.selectExpr(*columns, "false AS pitched").unionByName(
        pitching.selectExpr(*columns, "true AS pitched")
    )
    careers = stints.groupBy("player_id").agg(
        last_non_null("player_name", "season", "stint", "pitched"),
        last_non_null("team", "season", "stint", "pitched"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").cast("int").alias("seasons"),
        F.bool_or(~F.col("pitched")).alias("is_batter"),
        F.bool_or("pitched").alias("is_pitcher"),
    )
    team_lookup = teams.selectExpr(
        "abbrev AS team", "name AS team_name", "league", "division"
    )
    return careers.join(broadcast_if_small(team_lookup), "team", "left").select(
        "player_id",
        "player_name",
        *team_lookup.columns,
        "first_season",
        "last_season",
        "seasons",
        "is_batter",
        "is_pitcher",
    )


def batting_seasons(stints: DataFrame) -> DataFrame:
    """Aggregate stints by batter and season. Rates use season totals, not per-stint rates."""
    sums = sum_columns(
        *_BATTING_COUNTS, "doubles", "triples", "hit_by_pitch", "sacrifice_flies"
    )
    return (
        _aggregate_stints(stints, *sums)
        .selectExpr(
            *SEASON_KEY,
            "stints",
            "team",
            *_BATTING_COUNTS,
            "try_divide(hits, at_bats) AS batting_avg",
            """try_divide(hits + walks + hit_by_pitch,
                          at_bats + walks + hit_by_pitch + sacrifice_flies) AS obp""",
            "try_divide(hits + doubles + 2 * triples + 3 * home_runs, at_bats) AS slg",
        )
        .withColumn("ops", F.col("obp") + F.col("slg"))
    )


def pitching_seasons(stints: DataFrame) -> DataFrame:
    """Aggregate stints by pitcher and season. Rates are computed from outs recorded."""
    return _aggregate_stints(
        stints, *sum_columns(*_PITCHING_COUNTS, "hits"), total_outs()
    ).selectExpr(
        *SEASON_KEY,
        "stints",
        "team",
        *_PITCHING_COUNTS,
        "outs",
        "try_divide(27 * earned_runs, outs) AS era",
        "try_divide(3 * (hits + walks), outs) AS whip",
        "try_divide(27 * strikeouts, outs) AS so_per_9",
    )


def total_outs() -> Column:
    """Sum ``outs``, or return null if any value is null, as a partial sum would inflate rates."""
    return F.expr("if(count(outs) = count(*), sum(outs), NULL) AS outs")


def games(listings: DataFrame) -> DataFrame:
    """Deduplicate both teams' raw schedule listings into one row per game with a valid date.

    The score comes from the latest listing, with ties broken in favor of the home team's. A
    single aggregation deduplicates across both record versions and teams.
    """
    is_home_listing = F.col("team") == F.col("home_team")
    score_struct = F.struct(
        "season",
        F.when(is_home_listing, F.col("r")).otherwise(F.col("ra")).alias("home_score"),
        F.when(is_home_listing, F.col("ra")).otherwise(F.col("r")).alias("away_score"),
    )
    team_count = F.max(is_home_listing.cast("int")) + F.max(
        (~is_home_listing).cast("int")
    )
    return (
        listings.withColumn("game_date", F.expr(valid_date("game_date")))
        .filter("game_date IS NOT NULL AND team IN (home_team, away_team)")
        .groupBy(*feeds.GAME_KEY)
        .agg(
            F.max_by(score_struct, F.struct("fetched_at", is_home_listing)).alias(
                "decided"
            ),
            team_count.alias("listings"),
        )
        .selectExpr(
            *feeds.GAME_KEY,
            "decided.*",
            f"{game_result('decided.home_score', 'decided.away_score')} AS result",
            "listings",
        )
    )


def named_games(listings: DataFrame, teams: DataFrame) -> DataFrame:
    """Return :func:`games` enriched with the full home and away team names."""
    team_names = broadcast_if_small(teams.select("abbrev", "name"))
    games_df = games(listings)
    return (
        games_df.join(team_names.toDF("home_team", "home_name"), "home_team", "left")
        .join(team_names.toDF("away_team", "away_name"), "away_team", "left")
        .select(*games_df.columns, "home_name", "away_name")
    )


def _aggregate_stints(stints: DataFrame, *measures: Column) -> DataFrame:
    return stints.groupBy(*SEASON_KEY).agg(
        F.count("*").cast("int").alias("stints"),
        F.max_by("team", "stint").alias("team"),
        *measures,
    )


PLAYERS = Mart(
    name="dim_mlb_players",
    build=players,
    inputs=[staging.BATTING, staging.PITCHING, TEAMS],
    key=["player_id"],
    not_null=["first_season", "last_season"],
)
BATTING_SEASONS = Mart(
    name="fct_mlb_batting_season",
    build=batting_seasons,
    inputs=[staging.BATTING],
    key=SEASON_KEY,
    not_null=["at_bats", "hits", "home_runs"],
    control_total="home_runs",
)
PITCHING_SEASONS = Mart(
    name="fct_mlb_pitching_season",
    build=pitching_seasons,
    inputs=[staging.PITCHING],
    key=SEASON_KEY,
    not_null=["wins", "earned_runs", "strikeouts"],
    control_total="strikeouts",
)
GAMES = Mart(
    name="fct_mlb_games",
    build=named_games,
    inputs=[feeds.SCHEDULES, TEAMS],
    key=feeds.GAME_KEY,
    not_null=["season"],
    control_total="home_score",
)
TEAM_SEASONS = Mart(
    name="fct_mlb_team_season",
    build=team_records,
    inputs=[GAMES],
    key=["team", "season"],
    not_null=["games", "points_for", "win_pct"],
)


def build_players(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.dim_mlb_players``: one row per batter or pitcher."""
    return publish_mart(Lake(spark, landing_dir, settings), PLAYERS)


def build_batting_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_mlb_batting_season``: totals and rates across trades."""
    return publish_mart(Lake(spark, landing_dir, settings), BATTING_SEASONS)


def build_pitching_seasons(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_mlb_pitching_season``: totals and rates across stints."""
    return publish_mart(Lake(spark, landing_dir, settings), PITCHING_SEASONS)


def build_games(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and test ``marts.fct_mlb_games``: one row per game, two per doubleheader."""
    return publish_mart(Lake(spark, landing_dir, settings), GAMES)
