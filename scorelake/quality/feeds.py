"""Jobs that profile the landed feeds before downstream processing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import total, sum_columns
from scorelake.lake import Lake
from scorelake.mlb import feeds as mlb
from scorelake.mlb.teams import TEAMS, find_team_list_error
from scorelake.nba import feeds as nba
from scorelake.nba import staging as nba_staging
from scorelake.nfl import feeds as nfl
from scorelake.nfl import staging as nfl_staging
from scorelake.nhl import feeds as nhl
from scorelake.nhl import staging as nhl_staging
from scorelake.operators.frames import union_with_label, create_report_df
from scorelake.operators.games import filter_completed_games, explode_team_games
from scorelake.operators.scratch import materialize
from scorelake.plans.parallel import run_in_parallel
from scorelake.quality.checks import (
    count_column_corrections,
    check_freshness,
    profile_key_uniqueness,
    count_nulls,
    check_season_volumes,
    find_unaccepted_values,
    find_unmatched_values,
)
from scorelake.quality.page_records import get_records_by_endpoint
from scorelake.settings import DEFAULTS, Settings
from scorelake.sources.schemas import ENDPOINTS

REQUIRED_COLUMNS = {
    "mlb_statcast": [
        "game_pk",
        "game_date",
        "batter",
        "pitcher",
        "pitch_type",
        "release_speed",
    ],
    "mlb_batting": ["player_id", "season", "ab", "h", "hr"],
    "mlb_pitching": ["player_id", "season", "so", "era"],
    "nfl_schedules": ["game_id", "gameday", "home_team", "away_team"],
    "nfl_rosters": ["player_id", "team"],
    "nba_game_logs": ["player_id", "game_id", "pts"],
}
NATURAL_KEYS = {
    "mlb_statcast": mlb.PITCH_KEY,
    "mlb_batting": mlb.STINT_KEY,
    "mlb_pitching": mlb.STINT_KEY,
    "nfl_play_by_play": nfl.PLAY_KEY,
    "nfl_weekly_stats": nfl.PLAYER_WEEK_KEY,
    "nba_game_logs": nba.GAME_LOG_KEY,
    "nhl_game_stats": nhl.BOX_SCORE_KEY,
}
RECORD_KEYS = NATURAL_KEYS | {
    "mlb_schedules": mlb.SCHEDULE_KEY,
    "nfl_schedules": nfl.GAME_KEY,
    "nfl_rosters": nfl.PLAYER_WEEK_KEY,
}
ACCEPTED_CODES = {
    "mlb_statcast": {
        "pitch_type": ["FF", "SI", "FC", "SL", "CH", "CU"],
        "balls": [0, 1, 2, 3],
        "strikes": [0, 1, 2],
    },
    "nfl_play_by_play": {"play_type": ["pass", "run", "punt", "field_goal", "no_play"]},
    "nfl_rosters": {"pos": ["QB", "RB", "WR", "TE", "K", "OL"]},
}
TEAM_COLUMNS = {
    "mlb_batting": ["team"],
    "mlb_pitching": ["team"],
    "mlb_schedules": ["home_team", "away_team"],
}
TABULAR_FEEDS = [*mlb.ALL_FEEDS, *nfl.ALL, nba.GAME_LOGS, nhl.GAME_STATS]
SCHEDULES_AND_DETAIL = {
    "NFL": (nfl_staging.SCHEDULES, nfl.PLAY_BY_PLAY),
    "NBA": (nba_staging.SCHEDULES, nba.GAME_LOGS),
    "NHL": (nhl_staging.SCHEDULES, nhl.GAME_STATS),
}
SCHEDULES_AND_BOX_SCORES = {
    "NBA": (nba_staging.SCHEDULES, nba_staging.GAME_LOGS, "points"),
    "NHL": (nhl_staging.SCHEDULES, nhl_staging.GAME_STATS, "goals"),
}


def missing_values(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls and NaNs in each ID, date, team and key metric column of the feeds.

    All landed rows are counted, including duplicates and older versions. Each feed is scanned
    once, and a failing column is reported without stopping the other checks.
    """
    landing = Lake(spark, landing_dir, settings).landing
    reports = {
        dataset: count_nulls(landing.read(dataset), columns)
        for dataset, columns in REQUIRED_COLUMNS.items()
    }
    return union_with_label(reports, "table_name")


def key_uniqueness(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feed's natural key, distinguishing duplicate deliveries from corrections.

    Both are expected and deduplicated in staging, but a spike in either suggests a faulty fetcher.
    """
    landing = Lake(spark, landing_dir, settings).landing
    reports = {
        name: profile_key_uniqueness(landing.read(name), key)
        for name, key in NATURAL_KEYS.items()
    }
    return union_with_label(reports, "table_name")


def feed_corrections(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which columns of each feed are corrected after the first fetch, and how much later.

    Use this to size the lookback window of a periodic fetch and to decide which values are
    provisional. Records from an endpoint's pages are listed as ``api_responses.<endpoint>``.
    A feed with no refetched records produces no rows.
    """
    landing = Lake(spark, landing_dir, settings).landing
    records_by_endpoint = get_records_by_endpoint(landing.read("api_responses"))
    page_records = {
        f"api_responses.{endpoint}": records
        for endpoint, records in records_by_endpoint.items()
    }

    def count_feed_corrections(feed: str) -> DataFrame:
        if records := page_records.get(feed):
            return count_column_corrections(
                materialize(records.versions()), records.key, records.sparse
            )
        return count_column_corrections(landing.read(feed), RECORD_KEYS[feed])

    return union_with_label(
        run_in_parallel(spark, count_feed_corrections, [*RECORD_KEYS, *page_records]),
        "table_name",
    )


def feed_volumes(
    spark: SparkSession,
    landing_dir: str,
    *,
    min_ratio: float = 0.5,
    max_ratio: float = 2.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag the seasons in which a feed has far fewer or far more rows than in its median season.

    This catches truncated or repeated fetches, which pass every row-level check. A missing season
    is listed with 0 rows. For endpoints, volume is the number of successful responses.
    """
    landing = Lake(spark, landing_dir, settings).landing
    feed_season_dfs = {
        feed.landed: feed.from_landing(landing).select("season")
        for feed in TABULAR_FEEDS
    }
    successful_df = landing.read("api_responses").filter("http_status = 200")
    page_seasons_df = successful_df.selectExpr(
        "'api_responses.' || endpoint AS table_name", "season"
    )
    combined_df = union_with_label(feed_season_dfs, "table_name").union(page_seasons_df)
    sources = [
        *feed_season_dfs,
        *(f"api_responses.{endpoint}" for endpoint in ENDPOINTS),
    ]
    return check_season_volumes(
        combined_df, "table_name", sources, min_ratio, max_ratio
    )


def unknown_codes(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the codes outside each column's accepted set, including teams not on the team list.

    The comparison is exact, so padded and lowercase codes are reported; nulls are ignored. A new
    code in this report is an early sign that a source has changed the codes it uses.
    """
    lake = Lake(spark, landing_dir, settings)
    teams_df = TEAMS.from_landing(lake.landing)
    if error := find_team_list_error(teams_df):
        lake.warn(error)
    reports = {
        dataset: find_unaccepted_values(lake.landing.read(dataset), accepted_values)
        for dataset, accepted_values in ACCEPTED_CODES.items()
    } | {
        dataset: find_unmatched_values(
            lake.landing.read(dataset), columns, teams_df.select("abbrev")
        )
        for dataset, columns in TEAM_COLUMNS.items()
    }
    return union_with_label(reports, "table_name")


def source_freshness(
    spark: SparkSession,
    landing_dir: str,
    *,
    warn_after_hours: int = 168,
    error_after_hours: int = 336,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the freshness of each feed and endpoint as of the run time.

    An endpoint with only error responses is reported as never loaded.
    """
    lake = Lake(spark, landing_dir, settings)
    thresholds = {
        "warn_after_hours": warn_after_hours,
        "error_after_hours": error_after_hours,
    }
    feed_reports = {
        feed.landed: check_freshness(
            lake.landing.read(feed.landed), lake.run_time, **thresholds
        )
        for feed in TABULAR_FEEDS
    }
    responses_df = lake.landing.read("api_responses").selectExpr(
        "'api_responses.' || endpoint AS source_name",
        "if(http_status = 200, fetched_at, NULL) AS fetched_at",
    )
    endpoint_report_df = check_freshness(
        responses_df, lake.run_time, by=["source_name"], **thresholds
    )
    return union_with_label(feed_reports, "source_name").unionByName(endpoint_report_df)


def game_coverage(
    spark: SparkSession,
    landing_dir: str,
    *,
    seasons: Iterable[int] = range(2018, 2025),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that finished games have detail rows and that detail rows belong to scheduled games.

    Every sport gets a row for each of ``seasons``, so seasons that were never loaded are reported.
    """
    landing = Lake(spark, landing_dir, settings).landing
    seasons = sorted(set(seasons))
    flags_by_sport = {
        sport: _flag_game_coverage(
            games.from_landing(landing), detail.from_landing(landing), seasons
        )
        for sport, (games, detail) in SCHEDULES_AND_DETAIL.items()
    }
    expected_keys = [
        (sport, season) for sport in SCHEDULES_AND_DETAIL for season in seasons
    ]
    return (
        create_report_df(spark, expected_keys, "sport STRING, season INT")
        .unionByName(
            union_with_label(flags_by_sport, "sport"), allowMissingColumns=True
        )
        .groupBy("sport", "season")
        .agg(
            *sum_columns(
                "scheduled", "finished", "finished_without_detail", "unscheduled_games"
            )
        )
        .withColumn("covered", F.col("scheduled") > 0)
    )


def box_score_totals(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile NBA and NHL player scores with each team's final score and return the mismatches.

    Schedules and box scores come from different endpoints, so a mismatch means missing player
    rows or a correction applied to only one source. A team with no player rows is also reported,
    unless the whole game has none, which is covered by :func:`game_coverage`.
    """
    lake = Lake(spark, landing_dir, settings)
    mismatches = {
        sport: _find_score_mismatches(
            games.read(lake), box_scores.read(lake), score_column
        )
        for sport, (games, box_scores, score_column) in SCHEDULES_AND_BOX_SCORES.items()
    }
    return union_with_label(mismatches, "sport")


def _find_score_mismatches(
    games_df: DataFrame, box_scores_df: DataFrame, score_column: str
) -> DataFrame:
    final_scores_df = explode_team_games(
        filter_completed_games(games_df), "game_id", "season"
    ).selectExpr("game_id", "team", "season", "points_for AS final_score")
    summed_scores_df = box_scores_df.groupBy("game_id", "team").agg(
        total(score_column).alias("summed_score"), F.count("*").alias("players")
    )
    return (
        final_scores_df.join(summed_scores_df, ["game_id", "team"], "full")
        .withColumn(
            "has_lines", F.count("players").over(Window.partitionBy("game_id")) > 0
        )
        .filter(
            "has_lines AND final_score IS NOT NULL AND NOT final_score <=> summed_score"
        )
        .drop("has_lines")
        .fillna(0, ["summed_score", "players"])
    )


def _flag_game_coverage(
    games_df: DataFrame, detail_df: DataFrame, seasons: list[int]
) -> DataFrame:
    """Return 0/1 coverage flags per scheduled game, and per unscheduled game and detail season."""
    is_expected_season = F.col("season").isin(seasons)
    detail_seasons_df = detail_df.groupBy("game_id").agg(
        F.collect_set(F.when(is_expected_season, F.col("season"))).alias(
            "detail_seasons"
        )
    )
    return (
        games_df.selectExpr("game_id", "array(season) AS scheduled_in", "result")
        .join(detail_seasons_df, "game_id", "full")
        .selectExpr(
            "explode(coalesce(scheduled_in, detail_seasons)) AS season",
            "int(scheduled_in IS NOT NULL) AS scheduled",
            "int(result IS NOT NULL) AS finished",
            "int(result IS NOT NULL AND detail_seasons IS NULL) AS finished_without_detail",
            "int(scheduled_in IS NULL) AS unscheduled_games",
        )
        .filter(is_expected_season)
    )
