"""Partitioning helpers that keep per-task memory bounded for writes and sorts as tables grow.

Spark sizes tasks by compressed bytes, but a pitch record is about 30 times larger in memory.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SORT = 250_000
_KEY_BUCKETS = 1024
_MAX_WRITERS_OPTION = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32


@dataclass(frozen=True)
class SizeStats:
    """Statistics from an earlier pass: the total row count and an upper bound on rows per key."""

    rows: int
    most_per_key: int


def create_partitioned_writer(
    df: DataFrame, partition_col: str | None
) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_col``, if given, without sorting first.

    By default, Spark sorts each task's rows by the partition column. Unless already configured,
    this enables concurrent writers for the rest of the session: tasks keep one file open per
    partition value and sort only if there are many. Later scans cannot split a row group, so row
    groups are capped at the number of rows one task can sort.
    """
    if not partition_col:
        return df.write
    if df.sparkSession.conf.get(_MAX_WRITERS_OPTION, None) is None:
        df.sparkSession.conf.set(_MAX_WRITERS_OPTION, _MAX_CONCURRENT_WRITERS)
    return df.write.partitionBy(partition_col).option(
        "parquet.block.row.count.limit", ROWS_PER_SORT
    )


def estimate_sort_partitions(
    df: DataFrame, key: Sequence[str], size: SizeStats | None = None
) -> int | None:
    """Estimate the partition count needed to sort wide rows that are hash-partitioned by ``key``.

    Returns None if a skewed key would overload its task. Such data must be deduplicated before any
    shuffle. Scans ``df`` unless the ``size`` statistics already rule out a skewed key.
    """
    if size and size.most_per_key <= ROWS_PER_SORT:
        return max(ceil(size.rows / ROWS_PER_SORT), 1)
    buckets_df = df.groupBy(F.pmod(F.xxhash64(*key), F.lit(_KEY_BUCKETS))).count()
    bucket_sizes = [count for _, count in buckets_df.collect()]
    if (
        max(bucket_sizes, default=0)
        > ROWS_PER_SORT + 2 * sum(bucket_sizes) / _KEY_BUCKETS
    ):
        return None
    return max(ceil(sum(bucket_sizes) / ROWS_PER_SORT), 1)


def repartition_by_key(
    df: DataFrame, key: Sequence[str], size: SizeStats | None = None
) -> DataFrame:
    """Repartition ``df`` into enough partitions for a window over ``key``, unless it is skewed.

    Without this, a top-k window also sorts each scan task's input, which is worthwhile only when
    rows are narrow or most of them are dropped.
    """
    num_partitions = estimate_sort_partitions(df, key, size)
    if num_partitions is None:
        return df
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*key)
    return df.repartition(num_partitions, *key)


def create_sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session like ``spark`` with scan and shuffle partitions sized for ``row_count``.

    Intended for stored views, whose shuffles cannot be tuned with :func:`repartition_by_key`. Use
    it only for reads: ``spark`` would not detect a table overwritten by another session.
    """
    num_partitions = ceil(row_count / ROWS_PER_SORT)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return spark
    session = spark.newSession()
    for option, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # The session builder may have set cluster-level options, which no session can modify.
        with suppress(AnalysisException):
            session.conf.set(option, value)
    for option in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
        session.conf.set(option, max(num_partitions, int(spark.conf.get(option) or 0)))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
