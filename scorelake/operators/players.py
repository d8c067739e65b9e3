"""The player dimension for sports that provide game lines and season stats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.aggregates import last_non_null

_GAME_ORDER = ("season", "game_date", "game_id")


def player_dimension(game_lines: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Build the player dimension, with one row per player found in either input.

    Name and team are the latest non-null values from the player's games, with undated games
    sorted first within their season. The latest season stats supply the position, and the name
    if none of the player's games has one.
    """
    game_summary_df = game_lines.groupBy("player_id").agg(
        last_non_null("player_name", *_GAME_ORDER),
        last_non_null("team", *_GAME_ORDER),
        F.min("season").alias("first_played"),
        F.max("season").alias("last_played"),
    )
    season_summary_df = season_stats.groupBy("player_id").agg(
        F.max_by("player_name", "season").alias("listed_name"),
        F.max_by("position", "season").alias("position"),
        F.min("season").alias("first_listed"),
        F.max("season").alias("last_listed"),
    )
    return game_summary_df.join(season_summary_df, "player_id", "full").selectExpr(
        "player_id",
        "coalesce(player_name, listed_name) AS player_name",
        "team",
        "position",
        "least(first_played, first_listed) AS first_season",
        "greatest(last_played, last_listed) AS last_season",
    )
