"""Streaming jobs for landed API responses: live schedules and endpoint health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.nba import feeds as nba
from scorelake.nhl import feeds as nhl
from scorelake.operators.frames import union_with_label, query
from scorelake.operators.scratch import ScratchDir
from scorelake.settings import DEFAULTS, Settings
from scorelake.sinks.merge import CurrentTable
from scorelake.sources.responses import RECORD_ORDER
from scorelake.sources.schedules import GAME_COLUMNS
from scorelake.streaming.runner import run_stream


def stream_schedules(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "marts.live_schedule",
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert NBA and NHL games as schedule pages land, updating scheduled games with results.

    The latest record by fetch time is kept for each game, regardless of arrival order, so a
    late-arriving pre-game entry never overwrites a score.
    """
    lake = Lake(spark, landing_dir, settings)
    responses_df = lake.landing.stream("api_responses")
    entries_by_sport = {
        feed.sport.upper(): query(feed.select, responses_df)
        for feed in (nba.SCHEDULES, nhl.SCHEDULES)
    }
    games_df = (
        union_with_label(entries_by_sport, "sport")
        .filter("game_id IS NOT NULL")
        .selectExpr("sport", *GAME_COLUMNS, *RECORD_ORDER)
    )
    schedule_table = CurrentTable(
        lake.warehouse, table, ("game_id", "sport"), RECORD_ORDER
    )

    def write_batch(batch_df: DataFrame, batch_time: str) -> None:
        # Materialize the batch: the merge reads its input twice, and parsing pages is expensive.
        with ScratchDir(spark) as scratch:
            schedule_table.merge(scratch.keep(batch_df), batch_time)

    run_stream(lake, games_df, table, write_batch, every)
    return schedule_table.read().select(games_df.drop(*RECORD_ORDER).columns)


def stream_fetch_health(
    spark: SparkSession,
    landing_dir: str,
    *,
    alert_above: float = 0.2,
    table: str = "ops.fetch_health",
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track weekly failure rates per endpoint to detect sources that fail or block requests.

    The streaming state is one row per endpoint and week, regardless of response volume. Start with
    a low ``spark.sql.shuffle.partitions``, since every batch commits a state store per partition.
    """
    lake = Lake(spark, landing_dir, settings)
    weekly_health_df = compute_weekly_health(
        lake.landing.stream("api_responses"), alert_above
    )

    def write_batch(batch_df: DataFrame, _batch_time: str) -> None:
        lake.warehouse.replace(batch_df, table)

    run_stream(
        lake, weekly_health_df, table, write_batch, every, output_mode="complete"
    )
    return lake.warehouse.read(table)


def compute_weekly_health(responses_df: DataFrame, alert_above: float) -> DataFrame:
    """Count responses and failures per endpoint and week in a streaming or batch DataFrame.

    In addition to HTTP errors, a 200 response counts as a failure if its body is empty or is an
    HTML page, which indicates a CAPTCHA challenge.
    """
    # Windows align to the Unix epoch, a Thursday; a 3-day offset starts them on Sunday 00:00 UTC.
    week = F.window("fetched_at", "7 days", startTime="3 days")
    is_http_ok = F.col("http_status") == 200
    return (
        responses_df.groupBy("endpoint", week.alias("week"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_http_ok).alias("http_errors"),
            F.count_if(is_http_ok & F.expr("body IS NULL OR body = ''")).alias(
                "empty_bodies"
            ),
            F.count_if(is_http_ok & F.expr("lower(left(body, 5)) = '<html'")).alias(
                "blocked_pages"
            ),
        )
        .selectExpr(
            "endpoint",
            "week.start AS week_start",
            "responses",
            "http_errors",
            "empty_bodies",
            "blocked_pages",
            "(http_errors + empty_bodies + blocked_pages) / responses AS failure_rate",
        )
        .withColumn("alert", F.col("failure_rate") > alert_above)
    )
