"""Run a streaming query with a ``foreachBatch`` writer, resuming from its checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from scorelake.errors import DataQualityError
from scorelake.folders import get_hadoop_fs_and_path
from scorelake.lake import Lake
from scorelake.operators.frames import create_report_df
from scorelake.settings import utc_now


def run_stream(
    lake: Lake,
    stream_df: DataFrame,
    table: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch not yet processed for ``table`` and its timestamp.

    Without ``every``, this returns once all available files are processed. With a trigger
    interval such as ``"5 minutes"``, it polls for new files until the query is stopped.
    """
    checkpoint_dir = lake.warehouse.progress_folder(table)
    if not _table_exists(lake, table) and _has_committed_batches(lake, checkpoint_dir):
        raise DataQualityError(
            f"{table} is gone, but {checkpoint_dir} says that input has reached it. "
            "Restore the table, or start afresh under another name."
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_batch(batch_df, utc_now() if every else lake.run_time)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # No batch runs until the first file lands, so create an empty table for downstream readers.
    if not _table_exists(lake, table):
        process_batch(create_report_df(lake.spark, [], stream_df.schema.toDDL()), 0)


def _table_exists(lake: Lake, table: str) -> bool:
    return lake.warehouse.exists(table) or lake.bronze.exists(table)


def _has_committed_batches(lake: Lake, checkpoint_dir: str) -> bool:
    fs, commit_pattern = get_hadoop_fs_and_path(
        lake.spark, f"{checkpoint_dir}/commits/[0-9]*"
    )
    return bool(fs.globStatus(commit_pattern))
