"""Data quality audits specific to the MLB sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.bodies import csv_header, csv_lines, json_object
from scorelake.functions.quoting import literal
from scorelake.lake import Lake
from scorelake.mlb import counts, feeds
from scorelake.mlb.leaderboards import BATTERS, CONTACT_METRICS, PITCHERS
from scorelake.operators.scratch import materialize
from scorelake.settings import DEFAULTS, Settings

_CSV_ENDPOINTS = (BATTERS.endpoint, PITCHERS.endpoint)
_JSON_ENDPOINTS = (counts.HITTING.endpoint, counts.PITCHING.endpoint)
_MINIMAL_JSON_SCHEMA = (
    "stats ARRAY<STRUCT<splits ARRAY<STRUCT<player STRUCT<id VARIANT>>>>>"
)
_EXPECTED_HEADER = f"array({', '.join(map(literal, ('pa', *CONTACT_METRICS)))})"
_UNUSABLE_PREDICATE = "verdict IN ('http_error', 'unparsable')"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return leaderboard and count responses with ``verdict``, ``records`` and ``bad_lines``.

    The verdict is the first match among ``http_error``, ``unparsable``, ``empty``,
    ``missing_columns`` and ``ok``. A CSV line is bad if its field count differs from the header's.
    """
    is_csv = F.col("endpoint").isin(*_CSV_ENDPOINTS)
    is_http_ok = F.col("http_status") == 200
    filtered_df = responses.filter(
        F.col("endpoint").isin(*_CSV_ENDPOINTS, *_JSON_ENDPOINTS)
    )
    parsed_df = filtered_df.hint("rebalance").withColumns(
        {
            "header": F.when(is_http_ok & is_csv, F.expr(csv_header("body"))),
            "lines": F.when(is_http_ok & is_csv, F.expr(csv_lines("body"))),
            "page": F.when(
                is_http_ok & ~is_csv, F.expr(json_object("body", _MINIMAL_JSON_SCHEMA))
            ),
        }
    )
    record_count_sql = f"""
        if(array_contains(header, 'player_id'),
           array_size(filter(lines, fields -> size(fields) = size(header))),
           array_size({counts.ALL_SPLITS}))"""
    return parsed_df.withColumn("found", F.expr(record_count_sql)).selectExpr(
        *responses.columns,
        f"""CASE WHEN http_status != 200 THEN 'http_error'
                 WHEN found IS NULL THEN 'unparsable'
                 WHEN found = 0 THEN 'empty'
                 WHEN array_size(array_except({_EXPECTED_HEADER}, header)) > 0
                     THEN 'missing_columns'
                 ELSE 'ok' END AS verdict""",
        "coalesce(found, 0) AS records",
        "coalesce(array_size(lines) - found, 0) AS bad_lines",
    )


def find_listing_discrepancies(listings: DataFrame) -> DataFrame:
    """Find games missing from one team's schedule or whose latest listings differ in score."""

    def get_latest_listing(side: str) -> Column:
        team_fetched_at = F.when(
            F.col("team") == F.col(f"{side}_team"), F.col("fetched_at")
        )
        return F.max_by(F.struct("r", "ra"), team_fetched_at).alias(side)

    return (
        listings.filter("team IN (home_team, away_team)")
        .groupBy(*feeds.GAME_KEY)
        .agg(get_latest_listing("home"), get_latest_listing("away"))
        .selectExpr(
            *feeds.GAME_KEY,
            """CASE WHEN home IS NULL THEN 'home_missing'
                    WHEN away IS NULL THEN 'away_missing'
                    WHEN NOT (home.r <=> away.ra AND home.ra <=> away.r) THEN 'score_mismatch'
               END AS problem""",
            "home.r AS home_r",
            "home.ra AS home_ra",
            "away.r AS away_r",
            "away.ra AS away_ra",
        )
        .filter("problem IS NOT NULL")
    )


def audit_responses(
    spark: SparkSession,
    landing_dir: str,
    *,
    quarantine_table: str = "quarantine.mlb_responses",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify each leaderboard and count response, and quarantine the unusable ones.

    The ingestion jobs skip unreadable data. This job reports how much is skipped and saves the
    failed and unparsable responses so they can be refetched.
    """
    lake = Lake(spark, landing_dir, settings)
    classified_df = classify_responses(lake.landing.read("api_responses"))
    # Materialize so both outputs share one parse; keep bodies only for quarantined responses.
    classified_df = materialize(
        classified_df.withColumn(
            "body", F.expr(f"if({_UNUSABLE_PREDICATE}, body, NULL)")
        )
    )
    lake.warehouse.replace(
        classified_df.filter(_UNUSABLE_PREDICATE).drop("records", "bad_lines"),
        quarantine_table,
    )
    return classified_df.select(
        "response_id", "endpoint", "season", "verdict", "records", "bad_lines"
    )


def audit_schedule_listings(
    spark: SparkSession, landing_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find games that only one team lists or whose home and away listings disagree.

    Standings use each team's own listings, so these games explain any win/loss imbalance.
    """
    landing = Lake(spark, landing_dir, settings).landing
    return find_listing_discrepancies(feeds.SCHEDULES.from_landing(landing))
