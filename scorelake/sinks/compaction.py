"""Bronze table maintenance: compact small files and drop expired record versions."""

import logging
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.quoting import utc_timestamp
from scorelake.operators.frames import create_report_df
from scorelake.operators.partitioning import estimate_sort_partitions
from scorelake.operators.ranking import get_latest_records
from scorelake.sinks.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2
_REPORT_SCHEMA = """
    season INT, files_before BIGINT, rows_before BIGINT, files_after BIGINT, rows_after BIGINT"""


class _PartitionSize(NamedTuple):
    files: int = 0
    rows: int = 0
    stored_bytes: int = 0


def retained_versions(
    df: DataFrame, key: Sequence[str], retention_cut: str
) -> DataFrame:
    """Return each record's version as of the cutoff and all later versions, deduplicated."""
    after_cutoff = F.expr(
        f"if(fetched_at > {utc_timestamp(retention_cut)}, fetched_at, NULL)"
    )
    return get_latest_records(
        df.withColumn("after_cut", after_cutoff), [*key, "after_cut"]
    ).drop("after_cut")


def compact_versions(
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    retention_cut: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a season-partitioned table to its :func:`retained_versions`, one key range per file.

    A file holds far more rows than a task can sort, so small key ranges are sorted separately
    and each file is assembled from those sorted runs.

    A correction can move a record to another season, so all seasons are rewritten and published
    together. A failure before publishing leaves the existing table intact. The output file count
    is derived from the table's current size in bytes. Superseded files are deleted if this run
    wrote them; those from previous runs are listed by :meth:`Warehouse.unused_files`.

    Returns the file and row counts per season, before and after compaction.
    """
    if target_file_bytes <= 0:
        raise ValueError("The target file size must be positive.")
    sizes_before = _get_partition_sizes(warehouse.read(table))
    num_files = ceil(
        sum(size.stored_bytes for size in sizes_before.values()) / target_file_bytes
    )
    df = warehouse.read(table)
    if num_partitions := estimate_sort_partitions(df, key):
        df = df.repartitionByRange(num_partitions, *key)
    retained_df = retained_versions(df, key, retention_cut)
    clustered_df = retained_df.repartitionByRange(
        max(num_files, 1), "season", *key, "fetched_at"
    )
    warehouse.replace(clustered_df, table, "season")
    warehouse.discard_own_versions(table)

    sizes_after = _get_partition_sizes(warehouse.read(table))
    report_rows = []
    for season, old_size in sizes_before.items():
        new_size = sizes_after.get(season, _PartitionSize())
        report_rows.append(
            (season, old_size.files, old_size.rows, new_size.files, new_size.rows)
        )
        _LOG.info(
            "%s, season %s: %d files of %d rows became %d of %d",
            table,
            *report_rows[-1],
        )
    return create_report_df(warehouse.spark, report_rows, _REPORT_SCHEMA)


def _get_partition_sizes(df: DataFrame) -> dict[int | None, _PartitionSize]:
    """Return the size of each season partition without reading any data columns."""
    metadata_df = df.select("season", "_metadata.file_path", "_metadata.file_size")
    file_stats_df = metadata_df.groupBy(*metadata_df.columns).count()
    season_stats_df = file_stats_df.groupBy("season").agg(
        F.count("*"), F.sum("count"), F.sum("file_size")
    )
    return {
        season: _PartitionSize(*size) for season, *size in season_stats_df.collect()
    }
