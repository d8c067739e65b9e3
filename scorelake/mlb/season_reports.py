"""Reports on season totals and schedules: leaders, division totals and standings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import sum_columns
from scorelake.lake import Lake
from scorelake.mlb import staging
from scorelake.mlb.marts import total_outs
from scorelake.mlb.teams import TEAMS
from scorelake.operators.frames import broadcast_if_small
from scorelake.operators.ranking import top
from scorelake.settings import DEFAULTS, Settings


def batting_leaders(
    spark: SparkSession,
    landing_dir: str,
    *,
    places: int = 10,
    min_plate_appearances: int = 502,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each season's batters by home runs, hits, RBI and, if qualified, batting average.

    Traded players are ranked on their full-season totals. Ties are broken by player ID, so ranks
    are unique. The default qualifying threshold is 3.1 plate appearances per game over 162 games.
    """
    stints = staging.BATTING.read(Lake(spark, landing_dir, settings))
    player_totals = stints.groupBy("season", "player_id").agg(
        F.max_by("player_name", "stint").alias("player_name"),
        *sum_columns("plate_appearances", "at_bats", "hits", "home_runs", "rbi"),
    )
    is_qualified = (F.col("plate_appearances") >= min_plate_appearances) & (
        F.col("at_bats") > 0
    )
    categories = {
        "home_runs": F.col("home_runs"),
        "hits": F.col("hits"),
        "rbi": F.col("rbi"),
        "batting_avg": F.when(is_qualified, F.try_divide("hits", "at_bats")),
    }
    return _rank_leaders(
        player_totals, ["player_id", "player_name"], categories, places
    )


def pitching_leaders(
    spark: SparkSession,
    landing_dir: str,
    *,
    places: int = 10,
    min_outs: int = 486,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank pitchers by strikeouts, wins and, if qualified, ERA, per season and for all time.

    All-time rows have a null season. Qualifying requires ``min_outs`` (default: one inning per
    game over 162 games) and no stint with unparseable innings. Ties are broken by player ID.
    """
    stints = staging.PITCHING.read(Lake(spark, landing_dir, settings))
    player_totals = stints.groupingSets(
        [["player_id", "season"], ["player_id"]], "player_id", "season"
    ).agg(*sum_columns("strikeouts", "wins", "earned_runs"), total_outs())
    categories = {
        "strikeouts": F.col("strikeouts"),
        "wins": F.col("wins"),
        "era": F.when(
            F.col("outs") >= min_outs, F.expr("try_divide(27 * earned_runs, outs)")
        ),
    }
    return _rank_leaders(
        player_totals, ["player_id"], categories, places, lowest_wins=["era"]
    )


def division_batting(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each season's batting totals by team, division and league.

    Each stint is attributed to its own team. Teams missing from the team seed are grouped under
    ``unknown``, so every level adds up to the season total.
    """
    lake = Lake(spark, landing_dir, settings)
    team_lookup = broadcast_if_small(TEAMS.read(lake))
    stints = (
        staging.BATTING.read(lake)
        .join(team_lookup, F.col("team") == F.col("abbrev"), "left")
        .withColumn("team", F.col("abbrev"))
        .fillna("unknown", ["league", "division", "team"])
    )
    levels = ["season", "league", "division", "team"]
    player_count = F.count_distinct("player_id").alias("players")
    return (
        stints.groupingSets([levels[:depth] for depth in (1, 2, 3, 4)], *levels)
        .agg(player_count, *sum_columns("at_bats", "hits", "home_runs"))
        .selectExpr(
            """CASE WHEN team IS NOT NULL THEN 'team'
                    WHEN division IS NOT NULL THEN 'division'
                    WHEN league IS NOT NULL THEN 'league'
                    ELSE 'season' END AS level""",
            "*",
            "try_divide(hits, at_bats) AS batting_avg",
        )
    )


def standings(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the teams in each division by the win-loss record from their own schedules.

    Tied games are excluded from ``win_pct``, and teams with equal ``win_pct`` share a rank.
    ``games_back`` is half the gap to the division's best win-loss differential.
    """
    lake = Lake(spark, landing_dir, settings)
    records = (
        staging.SCHEDULES.read(lake)
        .filter("outcome IS NOT NULL")
        .groupBy("circuit_id", "season", "team")
        .agg(
            F.expr("count_if(outcome = 'W') AS wins"),
            F.expr("count_if(outcome = 'L') AS losses"),
            F.expr("count_if(outcome = 'T') AS ties"),
            F.expr("sum(runs_for) - sum(runs_against) AS run_diff"),
        )
        .withColumn("win_pct", F.expr("coalesce(try_divide(wins, wins + losses), 0)"))
    )
    team_lookup = TEAMS.read(lake).selectExpr("abbrev AS team", "league", "division")
    division_window = Window.partitionBy("circuit_id", "season", "league", "division")
    win_loss_diff = F.col("wins") - F.col("losses")
    return records.join(broadcast_if_small(team_lookup), "team").select(
        "circuit_id",
        "season",
        *team_lookup.columns,
        "wins",
        "losses",
        "ties",
        "run_diff",
        "win_pct",
        F.rank()
        .over(division_window.orderBy(F.desc("win_pct")))
        .alias("division_rank"),
        ((F.max(win_loss_diff).over(division_window) - win_loss_diff) / 2).alias(
            "games_back"
        ),
    )


def _rank_leaders(
    player_totals: DataFrame,
    player_cols: Sequence[str],
    categories: Mapping[str, Column],
    places: int,
    lowest_wins: Sequence[str] = (),
) -> DataFrame:
    """Return the top players per season and category, excluding null (unqualified) values."""
    stat_cols = [
        value.cast("double").alias(category) for category, value in categories.items()
    ]
    unpivoted = (
        player_totals.select("season", *player_cols, *stat_cols)
        .unpivot(["season", *player_cols], list(categories), "category", "stat_value")
        .filter("stat_value IS NOT NULL")
    )
    sort_direction = F.when(F.col("category").isin(list(lowest_wins)), 1).otherwise(-1)
    order_by = [sort_direction * F.col("stat_value"), F.col("player_id")]
    return top(unpivoted, ["season", "category"], order_by, places).select(
        "season", "category", "place", *player_cols, "stat_value"
    )
