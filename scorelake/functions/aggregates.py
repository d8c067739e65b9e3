"""Aggregates that use constant memory per group and support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: str | Column) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.zeroifnull(F.sum(column))


def sum_columns(*columns: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def last_non_null(column: str, *order_by: str) -> Column:
    """Return the last non-null value of ``column`` when sorted by ``order_by``."""
    return F.max_by(column, _order_key_if_not_null(column, order_by)).alias(column)


def first_non_null(column: str, *order_by: str) -> Column:
    """Return the first non-null value of ``column`` when sorted by ``order_by``."""
    return F.min_by(column, _order_key_if_not_null(column, order_by)).alias(column)


def _order_key_if_not_null(column: str, order_by: tuple[str, ...]) -> Column:
    # A numeric key, unlike a struct, lets Spark use hash aggregation instead of sort aggregation.
    order_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    return F.when(F.isnotnull(column), order_key)
