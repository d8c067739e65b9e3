"""Lag and lead lookups for groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import last_non_null
from scorelake.operators.frames import hint_shuffle_join


def add_previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    value_exprs: Mapping[str, Column],
    band_width: int = 2**16,
) -> DataFrame:
    """Add the last non-null value of each of ``value_exprs`` from the group's preceding rows.

    ``position`` must be an integer that is unique within a group; negate it to look ahead. Neither
    it nor ``group_cols`` may be null. Groups are bucketed by position, and only each bucket's last
    values are carried forward. With 32-bit positions, this caps each window at about 65,536 rows.
    """
    bucket_cols = [*group_cols, "_band"]
    bucketed_df = df.withColumns(
        {"_place": position, "_band": F.floor(position / band_width)}
    )
    bucketed_df = bucketed_df.withColumns(dict(value_exprs))
    frame_bounds = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*bucket_cols).orderBy("_place").rowsBetween(*frame_bounds)
    )
    group_window = (
        Window.partitionBy(*group_cols).orderBy("_band").rowsBetween(*frame_bounds)
    )

    last_values_df = bucketed_df.groupBy(*bucket_cols).agg(
        *(last_non_null(name, "_place") for name in value_exprs)
    )
    carryover = F.struct(
        *(F.last(name, True).over(group_window).alias(name) for name in value_exprs)
    )
    carryover_df = hint_shuffle_join(
        last_values_df.select(*bucket_cols, carryover.alias("_carried"))
    )
    previous_values = {
        name: F.coalesce(
            F.last(name, True).over(bucket_window), F.col("_carried")[name]
        )
        for name in value_exprs
    }
    return (
        bucketed_df.join(carryover_df, bucket_cols)
        .withColumns(previous_values)
        .select(*df.columns, *value_exprs)
    )
