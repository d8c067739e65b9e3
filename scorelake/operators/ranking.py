"""Deduplication and top-k selection per group.

These helpers filter on ``row_number``, which Spark optimizes with a window group limit on both
sides of the shuffle. Each map task therefore emits at most ``k`` rows per group, so even a skewed
key with a third of the input sends its reducer only a few rows per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FETCH_ORDER = ("fetched_at",)


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Deduplicate ``df`` by ``key``, keeping exactly one full row: the latest by ``order``."""
    return (
        df.selectExpr("*", _recency_rank_sql(key, order))
        .filter("recency = 1")
        .drop("recency")
    )


def latest_records_sql(
    relation: str, key: Sequence[str], order: Sequence[str] = FETCH_ORDER
) -> str:
    """Return a subquery equivalent to :func:`get_latest_records`, for use in view definitions."""
    ranked_sql = f"SELECT *, {_recency_rank_sql(key, order)} FROM {relation}"
    return f"(SELECT * EXCEPT (recency) FROM ({ranked_sql}) WHERE recency = 1)"


def top(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, ranked from 1 in column ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _recency_rank_sql(key: Sequence[str], order: Sequence[str]) -> str:
    latest_first = ", ".join(f"{column} DESC" for column in order)
    return f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {latest_first}) AS recency"
