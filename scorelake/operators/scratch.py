"""Materialize intermediate results in shared storage so that they survive executor loss.

Results that are reused or built on iteratively are written as Parquet. Unlike caching, this
truncates the lineage. Unlike checkpointing, it computes the result only once and lets each
reader prune columns.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scorelake.folders import (
    get_hadoop_fs_and_path,
    get_shared_dir,
    generate_unique_name,
)


class ScratchDir:
    """A temporary directory, deleted when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession):
        self.folder = (
            f"{get_shared_dir(spark)}/scorelake-scratch/{generate_unique_name()}"
        )
        self._files, self._path = get_hadoop_fs_and_path(spark, self.folder)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{generate_unique_name()}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_files(self, df: DataFrame, **options: object) -> list[str]:
        """Materialize ``df`` and return the Parquet file paths, for tasks to open directly."""
        path = f"{self.folder}/{generate_unique_name()}"
        df.write.options(**options).parquet(path)
        files = df.sparkSession.read.schema(df.schema).parquet(path).inputFiles()
        return sorted(f"{path}/{file.rpartition('/')[2]}" for file in files)

    def keep_measured(
        self, df: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`keep`, but also return the aggregate ``measures`` from the same pass."""
        observation = Observation()
        measure_exprs = [measure.alias(name) for name, measure in measures.items()]
        return self.keep(df.observe(observation, *measure_exprs)), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a result that stays readable until the application exits."""
    return ScratchDir(df.sparkSession).keep(df)
