"""Bronze table storage in an Apache Iceberg catalog. Requires the Iceberg Spark runtime."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scorelake.sinks.store import (
    SKIPPED_WRITE,
    PartitionedStore,
    WriteResult,
    split_table_name,
)


class IcebergStore(PartitionedStore):
    """Iceberg-backed store. Each write is a single atomic commit, so no staging is needed."""

    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        skip_empty: bool = False,
    ) -> WriteResult:
        if skip_empty and df.isEmpty():
            return SKIPPED_WRITE
        self.create_namespace(split_table_name(table)[0])

        def write(observed_df: DataFrame) -> None:
            writer = observed_df.writeTo(self.name(table)).using("iceberg")
            writer = writer.tableProperty("write.spark.accept-any-schema", "true")
            (
                writer.partitionedBy(partition_by) if partition_by else writer
            ).createOrReplace()

        return _write_and_count(df, write)

    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: str
    ) -> WriteResult:
        if df.isEmpty():
            return SKIPPED_WRITE
        if not self.exists(table):
            return self.replace(df, table, partition_by)

        def write(observed_df: DataFrame) -> None:
            observed_df.writeTo(self.name(table)).option(
                "mergeSchema", "true"
            ).overwritePartitions()

        return _write_and_count(df, write)

    def append(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> None:
        if self.exists(table):
            df.writeTo(self.name(table)).append()
        else:
            self.replace(df, table, partition_by)

    def partitions(self, table: str, column: str) -> set[int | None]:
        partitions_df = self.spark.table(f"{self.name(table)}.partitions")
        if "partition" not in partitions_df.columns or partitions_df.select(
            "partition.*"
        ).columns != [column]:
            return set()
        return {value for (value,) in partitions_df.select("partition.*").collect()}


def _write_and_count(
    df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> WriteResult:
    """Write ``df`` with ``write_fn`` and count its rows in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("row_count")))
    return WriteResult(observation.get["row_count"])
