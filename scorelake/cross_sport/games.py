"""Refresh the game marts of all sports together with their downstream tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.cross_sport.schedule import (
    DAILY_SCHEDULE,
    daily_schedule,
    publish_daily_schedule,
)
from scorelake.functions.aggregates import total
from scorelake.lake import Lake
from scorelake.mlb.runs import MLB
from scorelake.nba.runs import NBA
from scorelake.nfl.runs import NFL
from scorelake.nhl.runs import NHL
from scorelake.operators.frames import union_with_label
from scorelake.plans.definitions import Sport, View
from scorelake.plans.parallel import run_in_parallel
from scorelake.plans.transform import publish_mart, publish_view
from scorelake.settings import DEFAULTS, Settings

SPORTS = (MLB, NFL, NBA, NHL)

_SCHEDULE_FROM_MARTS = replace(
    DAILY_SCHEDULE, build=daily_schedule, inputs=[sport.games for sport in SPORTS]
)


def refresh_game_marts(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild each sport's games and team records from serving, and then the daily schedule.

    Team records and the schedule are derived from the newly published games, so all three stay
    consistent. If a mart fails a data quality test, its previous table is kept and its downstream
    tables are skipped. Returns one row per sport and season with game counts and team record totals.
    """
    lake = Lake(spark, landing_dir, replace(settings, from_stored=True))
    summaries = run_in_parallel(spark, partial(publish_games_and_records, lake), SPORTS)
    publish_daily_schedule(lake, _SCHEDULE_FROM_MARTS)
    return union_with_label(
        {sport.name.upper(): df for sport, df in summaries.items()}, "sport"
    )


def publish_games_and_records(lake: Lake, sport: Sport) -> DataFrame:
    """Publish one sport's game mart and team records, and return a per-season summary of both."""
    _, *other_inputs = sport.team_seasons.inputs
    for source in (*sport.games.inputs, *other_inputs):
        if isinstance(source, View):
            publish_view(lake, source)
    games_df = publish_mart(lake, sport.games)
    records_df = publish_mart(
        lake, replace(sport.team_seasons, inputs=[sport.games, *other_inputs])
    )

    game_counts_df = games_df.groupBy("season").agg(
        F.count("*").alias("games"),
        F.expr("count(home_team, away_team, home_score, away_score) AS completed"),
    )
    record_totals_df = records_df.groupBy("season").agg(
        F.count("*").alias("teams"),
        total("wins").alias("wins"),
        total("points_for").alias("points"),
    )
    return game_counts_df.join(record_totals_df, "season", "left").fillna(
        0, ["teams", "wins", "points"]
    )
