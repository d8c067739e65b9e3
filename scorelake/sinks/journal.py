"""Append-only logs: task progress, watermarks and model runs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorelake.folders import get_hadoop_fs_and_path, generate_unique_name
from scorelake.operators.frames import create_report_df


class Journal:
    """Parquet log in a shared directory, with a subdirectory per entry to avoid write conflicts."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def add(self, rows: Iterable[tuple]) -> None:
        """Append ``rows`` as a single file so that the write is atomic."""
        entry_df = create_report_df(self.spark, rows, self.schema)
        entry_df.coalesce(1).write.parquet(f"{self.folder}/{generate_unique_name()}")

    def read(self) -> DataFrame:
        """Return all logged rows."""
        fs, path = get_hadoop_fs_and_path(self.spark, self.folder)
        if not fs.exists(path):
            return create_report_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )
