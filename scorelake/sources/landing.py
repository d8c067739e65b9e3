"""The landing zone: one file or directory per dataset, named ``<dataset>.<format>``."""

from collections.abc import Container, Iterator
from functools import cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from scorelake.folders import to_absolute_path, get_hadoop_fs_and_path
from scorelake.operators.conform import align_to_schema, merge_schemas
from scorelake.operators.frames import create_report_df, union_all
from scorelake.sources.schemas import LANDED_SCHEMAS

FILE_VERSION_SCHEMA = (
    "file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP"
)
# The reader already fills in missing nested fields and treats timezone-naive timestamps as UTC.
_READ_AS_DECLARED = (ArrayType, StructType, TimestampType, TimestampNTZType)
# RFC 4180 CSV with a header row, which must list the declared columns in order.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {"mode": "FAILFAST", "timeZone": "UTC", **CSV_OPTIONS},
}


class LandingZone:
    """Reads landed datasets as partitioned scans, with predicate pushdown and column pruning."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in _READ_OPTIONS:
            raise ValueError(f"Landed files must be one of {', '.join(_READ_OPTIONS)}.")
        self.spark = spark
        self.folder = to_absolute_path(folder)
        self.file_format = file_format
        self.options = _READ_OPTIONS[file_format]

    def path(self, dataset: str) -> str:
        """Return the landing path of ``dataset``."""
        return f"{self.folder}/{dataset}.{self.file_format}"

    def options_of(self, dataset: str) -> dict[str, str]:
        """Return reader options, enabling partition discovery only if ``dataset`` has a season."""
        has_season = "season" in _get_declared_schema(dataset).names
        return self.options | {"recursiveFileLookup": str(not has_season).lower()}

    def partition_column(self, dataset: str) -> str | None:
        """Return ``season`` if ``dataset`` is partitioned by that column, otherwise None."""
        partitioned = "season" in _get_declared_schema(
            dataset
        ).names and self._season_folders(dataset)
        return "season" if partitioned else None

    def read(self, dataset: str) -> DataFrame:
        """Read ``dataset`` with its declared schema."""
        return self._load(dataset, [self.path(dataset)], LANDED_SCHEMAS[dataset])

    def files(self, dataset: str) -> DataFrame:
        """List each landed file's metadata (:data:`FILE_VERSION_SCHEMA`) without opening it."""
        return self._files([self.path(dataset)])

    def read_all_columns(
        self, dataset: str, seasons: Container[int] | None = None
    ) -> DataFrame:
        """Read the declared columns, followed by any undeclared columns in the files.

        This lets new source columns reach bronze before they are declared. A column whose type
        has drifted is widened to fit the values in all files.

        If the dataset has ``season=`` partitions, only those in ``seasons`` are read.
        """
        declared_schema = _get_declared_schema(dataset)
        paths = [self.path(dataset)]
        if seasons is not None and (partitions := self._season_folders(dataset)):
            paths = [path for season, path in partitions.items() if season in seasons]
        groups = self._by_schema(dataset, paths) if paths else []
        if not groups:
            return create_report_df(self.spark, [], LANDED_SCHEMAS[dataset])
        dfs = [
            self._load(
                dataset, files, _resolve_read_schema(declared_schema, file_schema)
            )
            for file_schema, files in groups
        ]
        schema = merge_schemas([declared_schema, *(df.schema for df in dfs)])
        return union_all(
            df if df.schema == schema else align_to_schema(df, schema) for df in dfs
        )

    def stream(
        self, dataset: str, max_bytes_per_batch: int = 256 * 1024**3
    ) -> DataFrame:
        """Stream files as they arrive in the ``dataset`` directory or its subdirectories.

        A backlog is processed in size-limited micro-batches to reduce reprocessing after a failure.
        """
        return self.spark.readStream.load(
            self.path(dataset),
            self.file_format,
            LANDED_SCHEMAS[dataset],
            maxBytesPerTrigger=max_bytes_per_batch,
            recursiveFileLookup=True,
            # By default, Spark skips files modified more than a week before the newest file.
            maxFileAge="36500d",
            **self.options,
        )

    def _load(
        self,
        dataset: str,
        paths: list[str],
        schema: StructType | str | None,
        **overrides: object,
    ) -> DataFrame:
        options = self.options_of(dataset) | overrides
        if paths != [self.path(dataset)]:
            options["basePath"] = self.path(dataset)
        return self.spark.read.load(paths, self.file_format, schema, **options)

    def _files(self, paths: list[str]) -> DataFrame:
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.select("_metadata.*").select(
            StructType.fromDDL(FILE_VERSION_SCHEMA).names
        )

    def _season_folders(self, dataset: str) -> dict[int, str]:
        fs, pattern = get_hadoop_fs_and_path(
            self.spark, f"{self.path(dataset)}/season=[0-9]*"
        )
        paths = (status.getPath().toString() for status in fs.globStatus(pattern) or ())
        return {int(path.rpartition("=")[2]): path for path in paths}

    def _by_schema(
        self, dataset: str, paths: list[str]
    ) -> list[tuple[StructType, list[str]]]:
        """Group the files under ``paths`` by compatible schema.

        Text formats have no embedded schema, and an empty Parquet directory produces no group.
        """
        if self.file_format != "parquet":
            return [(StructType(), paths)]
        if (merged_schema := self._merged_schema(dataset, paths)) is not None:
            return [(merged_schema, paths)] if merged_schema else []
        # Schemas drift over time, so files sorted by modification time need only a few splits.
        file_metadata = (
            self._files(paths).select("file_modification_time", "file_path").collect()
        )
        groups: dict[StructType, list[str]] = {}
        for schema, files in self._halved(
            dataset, [unquote(path) for _, path in sorted(file_metadata)]
        ):
            groups.setdefault(schema, []).extend(files)
        return list(groups.items())

    def _halved(
        self, dataset: str, files: list[str]
    ) -> Iterator[tuple[StructType, list[str]]]:
        """Recursively bisect ``files`` with conflicting types until each group's schemas merge."""
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            if (merged_schema := self._merged_schema(dataset, half)) is None:
                yield from self._halved(dataset, half)
            else:
                yield merged_schema, half

    def _merged_schema(self, dataset: str, paths: list[str]) -> StructType | None:
        """Return the merged schema of all files under ``paths``, or None if types conflict."""
        try:
            return self._load(dataset, paths, None, mergeSchema=True).schema
        except (PySparkException, Py4JJavaError) as error:
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return StructType()
            if "CANNOT_MERGE_SCHEMAS" in str(error):
                return None
            raise


@cache
def _get_declared_schema(dataset: str) -> StructType:
    return StructType.fromDDL(LANDED_SCHEMAS[dataset])


def _resolve_read_schema(
    declared_schema: StructType, file_schema: StructType
) -> StructType:
    """Return the declared schema, updated with new columns and drifted types from ``file_schema``.

    An undeclared ``season`` column is excluded, because such datasets derive their own season.
    """
    fields = {field.name: field for field in declared_schema}
    for field in file_schema:
        name = field.name.lower()
        if name not in fields:
            if name != "season":
                fields[name] = field
        elif not all(
            isinstance(f.dataType, _READ_AS_DECLARED) for f in (field, fields[name])
        ):
            fields[name] = StructField(name, field.dataType)
    return StructType(list(fields.values()))
