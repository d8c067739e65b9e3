"""Parse and ingest expected-statistics leaderboards from CSV responses.

An expected statistic, such as ``xba`` for batting average, estimates a player's results from
quality of contact, independent of fielding. Column order and presence vary between pages, so each
page is parsed using its own header. Values that are missing or not plain numbers become null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.aggregates import last_non_null
from scorelake.functions.cleaning import decimal, integer
from scorelake.functions.quoting import validate_identifier
from scorelake.lake import Lake
from scorelake.mlb import counts
from scorelake.mlb.marts import SEASON_KEY
from scorelake.operators.frames import query
from scorelake.operators.ranking import get_latest_records
from scorelake.operators.scratch import ScratchDir
from scorelake.plans.ingest import ingest_and_read
from scorelake.settings import DEFAULTS, Settings
from scorelake.sources.responses import RECORD_ORDER, csv_records

CONTACT_METRICS = ("xba", "xslg", "xwoba", "barrel_pct", "hard_hit_pct")
CUSTOM_ENDPOINT = "custom_batter"
_NAME_HEADER = "last_name, first_name"


@dataclass(frozen=True)
class Leaderboard:
    """Configuration of the expected-statistics leaderboard for one role (batter or pitcher)."""

    role: str
    endpoint: str
    source: str
    metrics: Sequence[str]


BATTERS = Leaderboard(
    role="batter",
    endpoint="expected_batter",
    source="baseball_savant.leaderboard.batter",
    metrics=(*CONTACT_METRICS, "sprint_speed"),
)
PITCHERS = Leaderboard(
    role="pitcher",
    endpoint="expected_pitcher",
    source="baseball_savant.leaderboard.pitcher",
    metrics=CONTACT_METRICS,
)


def typed_lines(
    responses: DataFrame, endpoint: str, metrics: Sequence[str]
) -> DataFrame:
    """Parse an endpoint's CSV responses into typed records, dropping those with no player ID."""
    column_headers = {"player_id": "player_id", "player_name": _NAME_HEADER, "pa": "pa"}
    column_headers |= {validate_identifier(metric): metric for metric in metrics}
    column_exprs = {
        "player_id": integer("player_id", "BIGINT"),
        "season": "season",
        "player_name": "nullif(player_name, '')",
        "pa": integer("pa"),
        **{metric: decimal(metric) for metric in metrics},
    }
    return (
        query(
            lambda relation: csv_records(relation, endpoint, column_headers), responses
        )
        .selectExpr(
            *(f"{expr} AS {column}" for column, expr in column_exprs.items()),
            *RECORD_ORDER,
        )
        .filter("player_id IS NOT NULL")
    )


def leaderboard(responses: DataFrame, config: Leaderboard) -> DataFrame:
    """Return the latest leaderboard record for each player and season."""
    records = typed_lines(responses, config.endpoint, config.metrics)
    return get_latest_records(records, SEASON_KEY, RECORD_ORDER).drop(*RECORD_ORDER)


def build_custom_leaderboard(responses: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Merge pages with different columns into one row per batter and season.

    Each metric takes its latest non-null value, so a page that omits it never overwrites it.
    """
    return (
        typed_lines(responses, CUSTOM_ENDPOINT, metrics)
        .groupBy(*SEASON_KEY)
        .agg(
            *(last_non_null(metric, *RECORD_ORDER) for metric in metrics),
            F.count("*").alias("line_count"),
        )
    )


def join_leaderboards_with_counts(responses: DataFrame) -> DataFrame:
    """Left join the batter and pitcher leaderboards to the official counting stats and union them.

    Both sides are already partitioned by player and season, so the joins add no shuffle.
    """

    def join_counts(
        config: Leaderboard, group: counts.StatGroup, *stat_columns: str
    ) -> DataFrame:
        official_stats = counts.official_counts(responses, group)
        return (
            leaderboard(responses, config)
            .join(official_stats, list(SEASON_KEY), "left")
            .withColumns(
                {"role": F.lit(config.role), "has_counts": F.isnotnull("stat_group")}
            )
            .select("role", *SEASON_KEY, "xba", "xwoba", "has_counts", *stat_columns)
        )

    batters = join_counts(BATTERS, counts.HITTING, "home_runs", "batting_avg")
    pitchers = join_counts(PITCHERS, counts.PITCHING, "strikeouts", "era")
    return batters.unionByName(pitchers, allowMissingColumns=True)


def ingest_batter_leaderboard(
    spark: SparkSession,
    landing_dir: str,
    *,
    min_plate_appearances: int | None = None,
    table: str = "mlb.leaderboard_batter",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest batter expected statistics, optionally for qualified players only."""
    return _ingest_leaderboard(
        Lake(spark, landing_dir, settings), BATTERS, min_plate_appearances, table
    )


def ingest_pitcher_leaderboard(
    spark: SparkSession,
    landing_dir: str,
    *,
    min_plate_appearances: int | None = None,
    table: str = "mlb.leaderboard_pitcher",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest pitcher expected statistics, optionally for qualified players only."""
    return _ingest_leaderboard(
        Lake(spark, landing_dir, settings), PITCHERS, min_plate_appearances, table
    )


def ingest_custom_leaderboard(
    spark: SparkSession,
    landing_dir: str,
    *,
    metrics: Sequence[str] = ("xba", "xwoba", "barrel_pct", "sprint_speed"),
    table: str = "mlb.leaderboard_custom",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the selected batter ``metrics`` from the custom leaderboard.

    Columns vary between pages, so one player's metrics may come from several pages.
    """
    lake = Lake(spark, landing_dir, settings)
    df = build_custom_leaderboard(lake.landing.read("api_responses"), metrics)
    source = "baseball_savant.leaderboard.custom"
    return ingest_and_read(lake, df, source, table).select(*df.columns)


def ingest_leaderboards_with_counts(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "mlb.leaderboard_with_counts",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest both leaderboards joined with official stats to compare expected and actual results."""
    lake = Lake(spark, landing_dir, settings)
    df = join_leaderboards_with_counts(lake.landing.read("api_responses"))
    source = f"baseball_savant.leaderboard+{counts.SOURCE}"
    return ingest_and_read(lake, df, source, table).select(*df.columns)


def _ingest_leaderboard(
    lake: Lake, config: Leaderboard, min_plate_appearances: int | None, table: str
) -> DataFrame:
    """Parse the responses once, warn if the result is empty or has all-null columns, then write."""
    df = leaderboard(lake.landing.read("api_responses"), config)
    if min_plate_appearances is not None:
        df = df.filter(F.col("pa") >= min_plate_appearances)
    with ScratchDir(lake.spark) as scratch:
        df, non_null_counts = scratch.keep_measured(
            df, **{name: F.count(name) for name in df.columns}
        )
        if not non_null_counts["player_id"]:
            lake.warn(
                f"No page of {config.endpoint} has a usable line; {table} stays as it is."
            )
        elif all_null_columns := [
            column for column, count in non_null_counts.items() if not count
        ]:
            lake.warn(
                f"No page of {config.endpoint} has the expected columns {all_null_columns}."
            )
        return ingest_and_read(lake, df, config.source, table)
