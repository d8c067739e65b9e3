"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorelake.folders import generate_unique_name

# Only keys and narrow lookup rows are broadcast, so this limit amounts to a few megabytes.
BROADCAST_ROW_LIMIT = 100_000


def query(build_sql: Callable[..., str], *dfs: DataFrame) -> DataFrame:
    """Register ``dfs`` as temp views and run the SQL that ``build_sql`` returns for their names."""
    spark = dfs[0].sparkSession
    view_names = [f"input_{generate_unique_name()}" for _ in dfs]
    for name, df in zip(view_names, dfs):
        df.createTempView(name)
    try:
        return spark.sql(build_sql(*view_names))
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few status rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint if ``lookup_df`` has at most ``max_rows``; otherwise let it shuffle."""
    return (
        F.broadcast(lookup_df)
        if lookup_df.limit(max_rows + 1).count() <= max_rows
        else lookup_df
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a shuffle sort-merge hint to one side of a join.

    Spark estimates size from compressed files, so it can mistake millions of keys for a table
    small enough to broadcast.
    """
    return df.hint("merge")
