"""Load bronze tables into the serving schema."""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorelake.errors import DataQualityError
from scorelake.lake import Lake
from scorelake.operators.frames import create_report_df
from scorelake.operators.lineage import find_missing_lineage_columns
from scorelake.plans.definitions import Feed
from scorelake.plans.ingest import lineage_rows
from scorelake.plans.parallel import run_in_parallel
from scorelake.quality.reconcile import compare_counts
from scorelake.sinks.store import Store, partition_filter
from scorelake.sinks.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    table_name STRING, season INT, bronze_rows BIGINT, serving_rows BIGINT, lineage_rows BIGINT,
    distinct_ids BIGINT"""


@dataclass(frozen=True)
class LoadResult:
    """Per-season row counts of the bronze and serving tables after a load.

    Attributes:
        seasons: One row per season, with both counts and any additional measures.
    """

    bronze_rows: Counter[int | None]
    serving_rows: Counter[int | None]
    seasons: pa.Table


def load_table(
    lake: Lake,
    source: str,
    target: str,
    changed_only: bool = False,
    tolerance: float = 0.0,
    ingested: Collection[int | None] = (),
    measures: Sequence[Column] = (),
) -> LoadResult:
    """Overwrite serving table ``target`` with bronze table ``source``, copying on the executors.

    With ``changed_only``, seasons that have not been ingested since their last load are left
    unchanged. Seasons the caller has just ``ingested`` are copied without change detection. A
    database target has no season partitions and always gets a full load.

    The row count reconciliation scan also computes ``measures`` for each season in the target.

    Raises:
        DataQualityError: The target is missing a lineage column, or a season's row counts differ
            by more than the relative ``tolerance``.
    """
    bronze_df = lake.bronze.read(source)
    if changed_only and _has_season_partitions(lake.serving, target):
        stale_seasons = _find_stale_seasons(
            bronze_df, lake.serving.read(target), lake.run_time, ingested
        )
        changed_df = bronze_df.filter(partition_filter("season", stale_seasons))
        lake.serving.replace_partitions(
            changed_df, target, "season", emptied=stale_seasons
        )
    else:
        lake.serving.replace(bronze_df, target, "season")
    serving_df = lake.serving.read(target)
    if missing_cols := find_missing_lineage_columns(serving_df):
        raise DataQualityError(f"{target} lacks the lineage columns {missing_cols}.")
    reconciliation = compare_counts(
        bronze_df, serving_df, tolerance, measures
    ).toArrow()
    season_counts = reconciliation.to_pylist()
    if mismatches := [row for row in season_counts if not row["counts_match"]]:
        raise DataQualityError(f"{target} does not match {source}: {mismatches}")
    _LOG.info(
        "Load of %s: %d rows", target, sum(row["serving_rows"] for row in season_counts)
    )
    return LoadResult(
        Counter({row["season"]: row["bronze_rows"] for row in season_counts}),
        Counter({row["season"]: row["serving_rows"] for row in season_counts}),
        reconciliation,
    )


def load_tables(
    lake: Lake,
    tables: Sequence[str],
    namespace: str,
    schema: str,
    changed_only: bool = False,
) -> dict[str, LoadResult]:
    """Load ``tables`` from bronze ``namespace`` into serving ``schema`` in parallel."""

    def load(table: str) -> LoadResult:
        return load_table(
            lake, f"{namespace}.{table}", f"{schema}.{table}", changed_only
        )

    return run_in_parallel(lake.spark, load, tables)


def load_feeds(
    lake: Lake, feeds: Sequence[Feed], namespace: str, schema: str
) -> DataFrame:
    """Load the bronze tables of ``feeds`` in parallel and report counts per table and season."""

    def load_and_report(feed: Feed) -> list[tuple]:
        target = f"{schema}.{feed.name}"
        result = load_table(lake, f"{namespace}.{feed.name}", target)
        by_season = lake.serving.read(target).groupBy("season")
        season_counts = by_season.agg(
            lineage_rows(), F.count_distinct(feed.id_column)
        ).collect()
        return [
            (
                feed.name,
                season,
                result.bronze_rows[season],
                result.serving_rows[season],
                *counts,
            )
            for season, *counts in season_counts
        ]

    reports = run_in_parallel(lake.spark, load_and_report, feeds).values()
    return create_report_df(
        lake.spark, [row for rows in reports for row in rows], _REPORT_SCHEMA
    )


def _has_season_partitions(store: Store, table: str) -> bool:
    in_warehouse = isinstance(store, Warehouse) and store.exists(table)
    return in_warehouse and bool(store.partitions(table, "season"))


def _find_stale_seasons(
    bronze_df: DataFrame,
    serving_df: DataFrame,
    run_time: str,
    ingested: Collection[int | None],
) -> set[int | None]:
    """Return seasons ingested in this run or whose per-batch row counts differ between tables."""

    def get_batch_counts(
        df: DataFrame, known_stale: Collection[int | None]
    ) -> set[Row]:
        remaining_df = df.filter(~partition_filter("season", known_stale))
        return set(remaining_df.groupBy("season", "ingested_at").count().collect())

    bronze_batches = get_batch_counts(bronze_df, ingested)
    stale_seasons = {
        *ingested,
        *(batch.season for batch in bronze_batches if batch.ingested_at == run_time),
    }
    return stale_seasons | {
        batch.season
        for batch in bronze_batches ^ get_batch_counts(serving_df, stale_seasons)
    }
