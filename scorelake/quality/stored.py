"""Jobs that audit the tables written by previous runs. They do not read the landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorelake.lake import Lake
from scorelake.mlb.runs import MLB
from scorelake.nba.runs import NBA
from scorelake.nfl.runs import NFL
from scorelake.nhl.runs import NHL
from scorelake.operators.frames import union_with_label
from scorelake.plans.definitions import Sport
from scorelake.quality.bronze import check_bronze_tables
from scorelake.quality.reconcile import compare_contents
from scorelake.settings import DEFAULTS, Settings

SPORTS = {sport.name: sport for sport in (MLB, NFL, NBA, NHL)}


def audit_bronze(
    spark: SparkSession,
    landing_dir: str,
    *,
    sports: Sequence[str] = tuple(SPORTS),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that each feed has a bronze table with lineage columns, season partitions and rows."""
    store = Lake(spark, landing_dir, settings).bronze
    findings = {
        sport: check_bronze_tables(
            store, sport, [feed.name for feed in SPORTS[sport].feeds]
        )
        for sport in sports
    }
    return union_with_label(findings, "sport")


def audit_serving(
    spark: SparkSession,
    landing_dir: str,
    *,
    sports: Sequence[str] = tuple(SPORTS),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile each serving table with its bronze table at row level, per season.

    Loads only validate row counts. This audit detects drift since the last load, such as
    ingested data that was never loaded or rows edited directly in the serving database.
    """
    lake = Lake(spark, landing_dir, settings)
    return union_with_label(
        {sport: _compare_serving_tables(lake, SPORTS[sport]) for sport in sports},
        "sport",
    )


def _compare_serving_tables(lake: Lake, sport: Sport) -> DataFrame:
    diffs_by_table = {
        feed.name: compare_contents(
            lake.bronze.read(f"{sport.name}.{feed.name}"),
            lake.serving.read(f"{sport.schema}.{feed.name}"),
        )
        for feed in sport.feeds
    }
    return union_with_label(diffs_by_table, "table_name")
