"""Reconcile scraped season totals with official counts to assess switching sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.mlb import counts, staging
from scorelake.mlb.marts import SEASON_KEY
from scorelake.operators.frames import union_with_label
from scorelake.operators.scratch import ScratchDir, materialize
from scorelake.settings import DEFAULTS, Settings

_SOURCES = ((staging.BATTING, counts.HITTING), (staging.PITCHING, counts.PITCHING))
# Maps each statistic to its column name in the scraped feeds.
_SCRAPED_NAMES = {
    "at_bats": "ab",
    "hits": "h",
    "home_runs": "hr",
    "rbi": "rbi",
    "wins": "w",
    "losses": "l",
    "strikeouts": "so",
}


def compare_sources(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "ops.mlb_source_differences",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count matches and mismatches between scraped and official totals, per season and statistic.

    Every player total that differs or exists in only one source is written to ``table`` with both
    values. ``mean_abs_diff`` covers only players with a value in both sources.
    """
    lake = Lake(spark, landing_dir, settings)
    responses = lake.landing.read("api_responses")
    stats_by_group = {
        group.name: _join_source_stats(view.read(lake), responses, group)
        for view, group in _SOURCES
    }
    with ScratchDir(spark) as scratch:
        comparison_df = scratch.keep(union_with_label(stats_by_group, "stat_group"))
        lake.warehouse.replace(
            comparison_df.filter("scraped IS DISTINCT FROM official"), table
        )
        summary = comparison_df.groupBy("stat_group", "season", "stat").agg(
            F.expr("count_if(official IS NULL) AS only_scraped"),
            F.expr("count_if(scraped IS NULL) AS only_official"),
            F.expr("count_if(scraped = official) AS agreeing"),
            F.expr("count_if(scraped != official) AS differing"),
            F.expr("avg(abs(double(scraped) - official)) AS mean_abs_diff"),
        )
        return materialize(summary)


def _join_source_stats(
    stints: DataFrame, responses: DataFrame, group: counts.StatGroup
) -> DataFrame:
    """Full outer join the sources once, then unpivot to one row per player, season and stat."""
    sums = F.struct(*(F.sum(stat).alias(stat) for stat in group.counts))
    scraped = stints.groupBy(*SEASON_KEY).agg(sums.alias("sums"))
    stack_args = ", ".join(
        f"'{_SCRAPED_NAMES[stat]}', sums.{stat}, bigint({stat})"
        for stat in group.counts
    )
    unpivot_expr = (
        f"stack({len(group.counts)}, {stack_args}) AS (stat, scraped, official)"
    )
    return (
        scraped.join(counts.official_counts(responses, group), list(SEASON_KEY), "full")
        .selectExpr(*SEASON_KEY, unpivot_expr)
        .dropna("all", subset=["scraped", "official"])
    )
