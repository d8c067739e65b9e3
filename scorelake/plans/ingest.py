"""Ingest feeds from the landing zone into bronze tables partitioned by season."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.quoting import quoted
from scorelake.lake import Lake
from scorelake.operators.conform import normalize_types
from scorelake.operators.frames import union_with_label
from scorelake.operators.lineage import add_lineage_columns
from scorelake.plans.definitions import Feed
from scorelake.plans.parallel import run_in_parallel
from scorelake.quality.bronze import require_bronze_tables
from scorelake.quality.reconcile import find_changed_seasons
from scorelake.sinks.store import WriteResult, partition_filter

_LOG = logging.getLogger(__name__)

Fetch = Callable[[], DataFrame]


def ingest(
    lake: Lake, df: DataFrame, source: str, table: str, keep_other_seasons: bool = False
) -> WriteResult:
    """Write ``df`` to a bronze table in a single pass, without a shuffle.

    Overwrites the whole table or, with ``keep_other_seasons``, only the season partitions in
    ``df``. Empty input is skipped, so a source outage cannot wipe the table.
    """
    bronze_df = add_lineage_columns(df, source, lake.run_time)
    if keep_other_seasons:
        result = lake.bronze.replace_partitions(bronze_df, table, "season")
    else:
        result = lake.bronze.replace(bronze_df, table, "season", skip_empty=True)
    _LOG.info("Ingest of %s: %s, %d rows", table, result.status, result.row_count)
    return result


def ingest_and_read(
    lake: Lake, df: DataFrame, source: str, table: str, keep_other_seasons: bool = False
) -> DataFrame:
    """Run :func:`ingest` and return the table, or an empty DataFrame if the write was skipped."""
    result = ingest(lake, df, source, table, keep_other_seasons)
    return _read_back(lake, df, table, result)


def ingest_feeds(
    lake: Lake,
    namespace: str,
    null_check_cols: Mapping[Feed, str],
    null_count_col: str,
    season: int | None = None,
) -> DataFrame:
    """Ingest feeds in parallel, in full or for one ``season``, and validate the bronze tables.

    ``null_check_cols`` maps each feed to ingest to the column to check for nulls. Returns one row
    per written table and season, with the null count in ``null_count_col``.
    """
    season_filter = F.lit(True) if season is None else F.col("season") == season

    def ingest_feed(feed: Feed) -> DataFrame:
        df = feed.fetch(lake.landing, None if season is None else [season])
        table = f"{namespace}.{feed.name}"
        result = ingest(
            lake, df, feed.source, table, keep_other_seasons=season is not None
        )
        if not result.skipped:
            require_bronze_tables(lake.bronze, namespace, [feed.name])
        by_season = (
            _read_back(lake, df, table, result).filter(season_filter).groupBy("season")
        )
        return by_season.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(feed.id_column).alias("distinct_ids"),
            F.count_if(F.isnull(null_check_cols[feed])).alias(null_count_col),
            lineage_rows(),
        )

    summaries = run_in_parallel(lake.spark, ingest_feed, null_check_cols)
    return union_with_label(
        {feed.name: df for feed, df in summaries.items()}, "table_name"
    )


def ingest_changed_seasons(lake: Lake, feed: Feed, table: str) -> set[int | None]:
    """Incrementally ingest the seasons of ``feed`` that are new or differ from bronze.

    Seasons with no landing data are left unchanged. A missing table is created even if the feed is
    empty, because downstream layers depend on it. Returns the seasons that were written.
    """
    df = feed.fetch(lake.landing)
    if not lake.bronze.exists(table):
        lake.bronze.replace(
            add_lineage_columns(df, feed.source, lake.run_time), table, "season"
        )
        return lake.bronze.partitions(table, "season")
    if changed_seasons := find_changed_seasons(
        normalize_types(df), lake.bronze.read(table)
    ):
        changed_df = df.filter(partition_filter("season", changed_seasons))
        ingest(lake, changed_df, feed.source, table, keep_other_seasons=True)
    return changed_seasons


def lineage_rows() -> Column:
    """Return an aggregate that counts rows with non-null ``ingested_at`` and ``source``."""
    return F.expr("count(ingested_at, source) AS lineage_rows")


def _read_back(lake: Lake, df: DataFrame, table: str, result: WriteResult) -> DataFrame:
    empty_df = add_lineage_columns(df, source="", ingested_at=lake.run_time).limit(0)
    return (
        empty_df
        if result.skipped
        else lake.bronze.read(table).select(*map(quoted, empty_df.columns))
    )
