"""Parquet tables and views in the session catalog.

Overwriting a Parquet table in place deletes the old files first, so a failed job would leave a
partially written table. Each overwrite is therefore staged in a new directory, and the catalog is
pointed at that directory once the write completes. Readers of the previous files are unaffected,
and a table can be overwritten by a query that reads from it.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scorelake.folders import (
    to_absolute_path,
    get_hadoop_fs_and_path,
    generate_unique_name,
)
from scorelake.functions.quoting import validate_identifier, literal
from scorelake.operators.conform import align_to_schema, merge_schemas
from scorelake.operators.partitioning import create_partitioned_writer
from scorelake.sinks.store import (
    SKIPPED_WRITE,
    PartitionedStore,
    WriteResult,
    partition_filter,
    temp_table_name,
    split_table_name,
)

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _StagedWrite:
    """A completed write that has not yet been published to the catalog."""

    folder: str
    row_count: int


class Warehouse(PartitionedStore):
    """Tables under a shared directory, laid out as ``<root>/<namespace>/<table>/<version>``."""

    def __init__(self, spark: SparkSession, root: str, environment: str | None = None):
        super().__init__(spark, "spark_catalog", environment)
        self.root = to_absolute_path(root)
        self._own_versions: dict[str, list[str]] = {}

    def folder(self, table: str) -> str:
        """Return the base directory for everything stored under the name ``table``."""
        namespace, short_name = split_table_name(table)
        return f"{self._namespace_folder(namespace)}/{short_name}"

    def progress_folder(self, table: str) -> str:
        """Return the checkpoint directory for the input offsets or watermarks of ``table``.

        Checkpoints must not outlive the catalog, or a new application would skip input loaded into
        a table it cannot see. Without a metastore, they are therefore scoped to the application.
        """
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            return (
                f"{self.folder(table)}_progress/{self.spark.sparkContext.applicationId}"
            )
        return f"{self.folder(table)}_progress/metastore"

    def create_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace_name(namespace)} "
            f"LOCATION {literal(self._namespace_folder(namespace))}"
        )

    @contextmanager
    def throwaway_namespace(self) -> Iterator[str]:
        """Yield a temporary namespace that is dropped with its tables on exit."""
        namespace = f"trial_{generate_unique_name()}"
        self.create_namespace(namespace)
        try:
            yield namespace
        finally:
            self.spark.sql(f"DROP NAMESPACE {self.namespace_name(namespace)} CASCADE")

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a persistent view."""
        self.create_namespace(split_table_name(view)[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def register(
        self,
        table: str,
        schema_ddl: str,
        location: str,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Register existing files as the external table ``table``.

        The table is fully defined under a staging name before it is swapped in, so readers
        never see it with missing partitions.
        """
        staging_table = temp_table_name(table)
        clauses = [f"USING {file_format}", f"LOCATION {literal(location)}"]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({validate_identifier(partition_by)})")
        if options:
            options_sql = ", ".join(
                f"{key} {literal(value)}" for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({options_sql})")
        self.create_namespace(split_table_name(table)[0])
        self.spark.sql(
            f"CREATE TABLE {self.name(staging_table)} ({schema_ddl}) {' '.join(clauses)}"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(staging_table)} RECOVER PARTITIONS")
        self._swap_in(staging_table, table)

    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        skip_empty: bool = False,
    ) -> WriteResult:
        staged = self._write(df, table, partition_by)
        if skip_empty and not staged.row_count:
            return SKIPPED_WRITE
        self._publish(staged, table, df.schema, partition_by)
        return WriteResult(staged.row_count)

    @contextmanager
    def replacing(self, df: DataFrame, table: str) -> Iterator[DataFrame]:
        """Stage ``df``, yield it for validation and replace ``table`` unless the block raises."""
        staged = self._write(df, table, partition_by=None)
        yield self.spark.read.schema(df.schema).parquet(staged.folder)
        self._publish(staged, table, df.schema, partition_by=None)

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        partition_by: str,
        emptied: Collection[int] = (),
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and leave the others untouched.

        Partitions in ``emptied`` are dropped unless ``df`` has rows for them. New columns are added
        to the table schema. The full table is only rewritten if a column's type must be widened.
        """
        if not self.exists(table):
            return self.replace(df, table, partition_by, skip_empty=True)
        existing_df = self.read(table)
        schema = merge_schemas([existing_df.schema, df.schema])
        if any(
            schema[field.name].dataType != field.dataType
            for field in existing_df.schema
        ):
            return self._retype(df, table, partition_by, emptied, schema)

        staged = self._write(align_to_schema(df, schema), table, partition_by)
        new_fields = StructType(
            [field for field in schema if field.name not in existing_df.columns]
        )
        if new_fields and staged.row_count:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_nullable_ddl(new_fields)})"
            )
        self._swap_partitions(staged, table, partition_by, emptied)
        return (
            WriteResult(staged.row_count)
            if staged.row_count or emptied
            else SKIPPED_WRITE
        )

    def append(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> None:
        if not self.exists(table):
            self.replace(df, table, partition_by)
            return
        create_partitioned_writer(df, partition_by).saveAsTable(
            self.name(table), "parquet", "append"
        )
        # The DataFrame may belong to a streaming query's session, whose writes are not visible
        # to this session until the table is refreshed.
        self.spark.catalog.refreshTable(self.name(table))

    def partitions(self, table: str, column: str) -> set[int | None]:
        if self._describe(table).get("partition_columns") != [column]:
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {_parse_partition_value(row.partition) for row in partition_rows}

    def unused_files(self, table: str) -> list[str]:
        """List orphan files in the table directory, left by superseded or unpublished versions.

        They are not deleted, as only the operator knows how long readers and writers may run.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        all_files = reader.load(self.folder(table)).inputFiles()
        return sorted(set(all_files) - set(self.read(table).inputFiles()))

    def discard_own_versions(self, table: str) -> None:
        """Delete versions of ``table`` written by this instance that are no longer referenced."""
        referenced_segments = {
            segment
            for file in self.read(table).inputFiles()
            for segment in file.split("/")
        }
        referenced_segments.update(self._describe(table)["location"].split("/"))
        version_dirs = self._own_versions.get(table, [])
        for unused_dir in [
            version_dir
            for version_dir in version_dirs
            if version_dir.rpartition("/")[2] not in referenced_segments
        ]:
            fs, path = get_hadoop_fs_and_path(self.spark, unused_dir)
            fs.delete(path, True)
            version_dirs.remove(unused_dir)

    def _describe(self, table: str) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(table)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def _namespace_folder(self, namespace: str) -> str:
        return f"{self.root}/{validate_identifier(namespace)}{self._suffix}"

    def _write(
        self, df: DataFrame, table: str, partition_by: str | None
    ) -> _StagedWrite:
        """Stage a new table version and count its rows in the same pass."""
        version_dir = f"{self.folder(table)}/{generate_unique_name()}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("row_count"))
        create_partitioned_writer(observed_df, partition_by).parquet(version_dir)
        self._own_versions.setdefault(table, []).append(version_dir)
        return _StagedWrite(version_dir, observation.get["row_count"])

    def _partitions_in(self, version_dir: str) -> frozenset[int | None]:
        fs, path = get_hadoop_fs_and_path(self.spark, version_dir)
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return frozenset(_parse_partition_value(name) for name in names if "=" in name)

    def _publish(
        self,
        staged: _StagedWrite,
        table: str,
        schema: StructType,
        partition_by: str | None,
    ) -> None:
        """Point ``table`` at the staged files, in one statement if its definition is unchanged."""
        schema_ddl = _nullable_ddl(schema)
        if not partition_by and self._is_plain_table(table, schema_ddl):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} SET LOCATION {literal(staged.folder)}"
            )
        else:
            self.register(table, schema_ddl, staged.folder, partition_by=partition_by)

    def _is_plain_table(self, table: str, schema_ddl: str) -> bool:
        if (
            not self.exists(table)
            or _nullable_ddl(self.read(table).schema) != schema_ddl
        ):
            return False
        metadata = self._describe(table)
        type_and_provider = (metadata["type"], metadata.get("provider"))
        return type_and_provider == ("EXTERNAL", "parquet") and not metadata.get(
            "partition_columns"
        )

    def _swap_partitions(
        self,
        staged: _StagedWrite,
        table: str,
        partition_by: str,
        emptied: Collection[int],
    ) -> None:
        alter_sql = f"ALTER TABLE {self.name(table)}"
        existing_partitions = self.partitions(table, partition_by)
        staged_partitions = self._partitions_in(staged.folder)
        for value in staged_partitions | existing_partitions.intersection(emptied):
            partition_spec = f"PARTITION ({partition_by} = {literal(value)})"
            path = f"{staged.folder}/{partition_by}={_NULL_PARTITION if value is None else value}"
            if value not in staged_partitions:
                self.spark.sql(f"{alter_sql} DROP {partition_spec}")
            elif value in existing_partitions:
                self.spark.sql(
                    f"{alter_sql} {partition_spec} SET LOCATION {literal(path)}"
                )
            else:
                self.spark.sql(
                    f"{alter_sql} ADD {partition_spec} LOCATION {literal(path)}"
                )

    def _retype(
        self,
        df: DataFrame,
        table: str,
        partition_by: str,
        emptied: Collection[int],
        schema: StructType,
    ) -> WriteResult:
        """Rewrite the full table with ``schema``, overwriting the partitions present in ``df``."""
        row_counts = dict(df.groupBy(partition_by).count().collect())
        if not row_counts and not emptied:
            return SKIPPED_WRITE
        retained_df = self.read(table).filter(
            ~partition_filter(partition_by, {*row_counts, *emptied})
        )
        self.replace(
            align_to_schema(retained_df, schema).unionByName(
                align_to_schema(df, schema)
            ),
            table,
            partition_by,
        )
        return WriteResult(sum(row_counts.values()))


def _parse_partition_value(name: str) -> int | None:
    value = name.partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)


def _nullable_ddl(schema: StructType) -> str:
    return StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toDDL()
