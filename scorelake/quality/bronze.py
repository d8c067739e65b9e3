"""Validate that bronze tables have lineage columns, season partitions and at least one row."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from scorelake.errors import DataQualityError
from scorelake.operators.frames import create_report_df
from scorelake.operators.lineage import find_missing_lineage_columns
from scorelake.sinks.store import PartitionedStore

_REPORT_SCHEMA = """
    table_name STRING, present BOOLEAN, missing_columns STRING, season_partitions INT,
    row_count BIGINT, passed BOOLEAN"""


class _TableCheckResult(NamedTuple):
    table_name: str
    present: bool
    missing_columns: str | None = None
    season_partitions: int | None = None
    row_count: int | None = None
    passed: bool = False


def check_bronze_tables(
    store: PartitionedStore, namespace: str, tables: Sequence[str]
) -> DataFrame:
    """Return one check result per expected table, using only the catalog and the stored data."""
    return create_report_df(
        store.spark,
        [_check_table(store, namespace, name) for name in tables],
        _REPORT_SCHEMA,
    )


def require_bronze_tables(
    store: PartitionedStore, namespace: str, tables: Sequence[str]
) -> None:
    """Raise ``DataQualityError`` unless all ``tables`` pass :func:`check_bronze_tables`."""
    results = [_check_table(store, namespace, name) for name in tables]
    if failures := [result._asdict() for result in results if not result.passed]:
        raise DataQualityError(f"Unsound bronze tables in {namespace}: {failures}")


def _check_table(
    store: PartitionedStore, namespace: str, name: str
) -> _TableCheckResult:
    table = f"{namespace}.{name}"
    if not store.exists(table):
        return _TableCheckResult(name, present=False)
    df = store.read(table)
    missing_columns = find_missing_lineage_columns(df)
    row_count = df.count()
    partition_count = len(store.partitions(table, "season"))
    passed = not missing_columns and partition_count > 0 and row_count > 0
    return _TableCheckResult(
        name, True, ",".join(missing_columns), partition_count, row_count, passed
    )
