"""Exact running totals, including for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_below`` and ``<weight>_overall`` for each weight column.

    ``df`` must have one row per group and ``value_col`` value. ``_below`` sums the weight over the
    group's smaller values, and ``_overall`` over the whole group. Exact medians, percentile ranks
    and ROC AUC can all be derived from these two columns.

    Each group is sorted in a single task, so use this only for low-cardinality values.
    """
    window = Window.partitionBy(*group_cols)
    return df.select(
        "*",
        *(
            _below(name, window.orderBy(value_col)).alias(f"{name}_below")
            for name in weight_cols
        ),
        *(F.sum(name).over(window).alias(f"{name}_overall") for name in weight_cols),
    )


def add_bucketed_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    band_width: float,
) -> DataFrame:
    """Like :func:`add_running_totals`, but for values of any cardinality. Scans ``df`` twice.

    Values are split into buckets of width ``band_width`` that are summed independently, so the
    group-wide window processes only one total per bucket.
    """
    bucketed_df = df.withColumn(
        "band",
        F.struct(*group_cols, F.floor(F.col(value_col) / band_width).alias("at")),
    )
    totals_df = bucketed_df.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = add_running_totals(
        totals_df, [f"band.{column}" for column in group_cols], "band.at", weight_cols
    )

    bucket_window = Window.partitionBy("band").orderBy(value_col)
    running_totals = {
        f"{name}_below": F.col(f"{name}_below") + _below(name, bucket_window)
        for name in weight_cols
    }
    return (
        bucketed_df.join(offsets_df.drop(*weight_cols), "band")
        .withColumns(running_totals)
        .drop("band")
    )


def _below(weight_col: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
