"""Helpers for running Python code in Spark tasks on Arrow batches of bounded byte size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from scorelake.llm.arrays import find_run_starts, unpack_binary

_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split ``texts`` into balanced slices, each at most ``max_bytes`` excluding its last text."""
    data, offsets = unpack_binary(texts)
    num_slices = len(data) // max_bytes + 1
    starts = find_run_starts(offsets[:-1] * num_slices // (len(data) + 1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def map_texts(
    func: Callable[..., Sequence],
    return_type: str,
    *texts: Column | str,
    max_bytes: int = 2**20,
) -> Column:
    """Apply ``func`` in chunks as an Arrow UDF, returning a column of ``return_type``.

    ``func`` receives a list of bytes for each column in ``texts`` and returns one value per row.
    """
    _prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(*(column[chunk].to_pylist() for column in columns)), arrow_type
            )
            for chunk in slice_by_bytes(columns[0], max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(*map(utf8, texts))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    ``func`` yields each output batch as a sequence of columns matching ``schema_ddl``.
    """
    _prepare_workers(df.sparkSession)
    spark_schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` and cap the Arrow batch size if it is unset.

    Both the JVM and the Python worker hold several copies of each batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, 8_000_000)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
