"""End-to-end refresh jobs for one sport, starting from the landing zone."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorelake.lake import Lake
from scorelake.operators.frames import create_report_df
from scorelake.plans.definitions import Feed, Sport
from scorelake.plans.ingest import Fetch, ingest, ingest_changed_seasons
from scorelake.plans.load import LoadResult, load_table, load_tables
from scorelake.plans.parallel import run_in_parallel
from scorelake.plans.progress import ProgressTracker
from scorelake.quality.checks import freshness_aggregates
from scorelake.sinks.store import SKIPPED_WRITE, WriteResult

_REPORT_SCHEMA = "stage STRING, table_name STRING, status STRING, row_count BIGINT"
_LOAD_TASK = "load"


@dataclass(frozen=True)
class RefreshJob:
    """A periodic job that ingests feeds in parallel and loads their output only if all succeed.

    Attributes:
        fetches: The fetch function for each feed.
        keep_other_seasons: Ingest and load only the fetched seasons rather than whole tables.
    """

    lake: Lake
    sport: Sport
    fetches: Mapping[Feed, Fetch]
    keep_other_seasons: bool = False

    def run(self) -> DataFrame:
        """Run all tasks and return a report with one row per stage and table."""
        ingests = run_in_parallel(self.lake.spark, self._ingest, self.fetches)
        loads = self._load(
            [feed.name for feed, result in ingests.items() if not result.skipped]
        )
        report_rows = [
            (stage, feed.name, result.status, result.row_count)
            for feed, ingest_result in ingests.items()
            for stage, result in (
                ("ingest", ingest_result),
                ("load", loads.get(feed.name, SKIPPED_WRITE)),
            )
        ]
        return create_report_df(self.lake.spark, report_rows, _REPORT_SCHEMA)

    def resume(self, run_id: str) -> DataFrame:
        """Run the tasks that previous attempts of ``run_id`` did not complete.

        A completed task is rerun only if its table is missing or, for the load task, if an ingest
        ran after it. Returns a report with one row per task, across all attempts.
        """
        progress = ProgressTracker(self.lake.warehouse, f"{self.sport}_refresh", run_id)

        def ingest_and_record(feed: Feed) -> None:
            progress.finish(feed.name, self._ingest(feed).row_count)

        if pending := [
            feed for feed in self.fetches if not self._is_ingested(feed, progress)
        ]:
            progress.start(feed.name for feed in pending)
            run_in_parallel(self.lake.spark, ingest_and_record, pending)

        tables = [
            feed.name for feed in self.fetches if progress.finished[feed.name].row_count
        ]
        if not self._is_loaded(tables, progress):
            progress.start([_LOAD_TASK])
            progress.finish(
                _LOAD_TASK, sum(load.row_count for load in self._load(tables).values())
            )
        return progress.tasks()

    def _is_ingested(self, feed: Feed, progress: ProgressTracker) -> bool:
        ingest_task = progress.finished.get(feed.name)
        if ingest_task is None:
            return False
        return ingest_task.row_count == 0 or self.lake.bronze.exists(
            f"{self.sport}.{feed.name}"
        )

    def _is_loaded(self, tables: list[str], progress: ProgressTracker) -> bool:
        load_task = progress.finished.get(_LOAD_TASK)
        if (
            load_task is None
            or load_task.attempt < max(progress.finished.values()).attempt
        ):
            return False
        return all(
            self.lake.serving.exists(f"{self.sport.schema}.{table}") for table in tables
        )

    def _ingest(self, feed: Feed) -> WriteResult:
        df = self.fetches[feed]()
        table = f"{self.sport}.{feed.name}"
        return ingest(self.lake, df, feed.source, table, self.keep_other_seasons)

    def _load(self, tables: list[str]) -> dict[str, WriteResult]:
        namespace = self.sport.name
        schema = self.sport.schema
        loads = load_tables(
            self.lake, tables, namespace, schema, self.keep_other_seasons
        )
        return {
            table: WriteResult(result.serving_rows.total())
            for table, result in loads.items()
        }


def refresh_history(lake: Lake, sport: Sport) -> dict[Feed, LoadResult]:
    """Sync all landed seasons to the bronze and serving layers, writing only changed seasons.

    Returns each feed's load result, including the row count and freshness of its serving table.
    """
    freshness_aggs = freshness_aggregates(lake.run_time)

    def ingest_and_load(feed: Feed) -> LoadResult:
        bronze_table = f"{sport}.{feed.name}"
        serving_table = f"{sport.schema}.{feed.name}"
        ingested = ingest_changed_seasons(lake, feed, bronze_table)
        return load_table(
            lake,
            bronze_table,
            serving_table,
            changed_only=True,
            ingested=ingested,
            measures=freshness_aggs,
        )

    return run_in_parallel(lake.spark, ingest_and_load, sport.feeds)
