"""Data-quality checks that report on a DataFrame and leave failure handling to the caller."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.aggregates import total, sum_columns
from scorelake.functions.quoting import utc_timestamp
from scorelake.operators.frames import broadcast_if_small, create_report_df
from scorelake.operators.ranking import get_latest_records
from scorelake.operators.scratch import materialize

_MICROSECONDS_PER_HOUR = 3_600_000_000


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and NaN values, returning one row per column."""
    dtypes = dict(df.dtypes)

    def is_missing(column: str) -> Column:
        is_float = dtypes[column] in ("float", "double")
        return F.isnull(column) | F.isnan(column) if is_float else F.isnull(column)

    return (
        df.agg(
            F.count("*").alias("total_rows"),
            *(F.count_if(is_missing(column)).alias(column) for column in columns),
        )
        .unpivot("total_rows", list(columns), "column_name", "failing_rows")
        .selectExpr(
            "column_name", "total_rows", "failing_rows", "failing_rows = 0 AS passed"
        )
    )


def profile_key_uniqueness(
    df: DataFrame, key: Sequence[str], version_column: str = "fetched_at"
) -> DataFrame:
    """Return a single row of uniqueness metrics for ``key``.

    Duplicate keys come either from a repeated delivery (same ``version_column`` value) or from
    a refetch of the record. Rows with a null in the key are counted but not checked for duplicates.
    """
    key_counts_df = (
        df.groupBy(*key, version_column)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    )
    key_not_null = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key))
    row_count = F.when(key_not_null, F.col("copies"))
    version_count = F.when(key_not_null, F.col("versions"))
    return key_counts_df.agg(
        total("copies").alias("total_rows"),
        (total("copies") - total(row_count)).alias("null_key_rows"),
        F.count(row_count).alias("distinct_keys"),
        F.count_if(row_count > 1).alias("duplicate_keys"),
        F.count_if(version_count > 1).alias("refetched_keys"),
        total(row_count - version_count).alias("repeated_rows"),
        F.zeroifnull(F.max(row_count)).alias("max_rows_per_key"),
    ).withColumn("passed", F.col("duplicate_keys") == 0)


def count_column_corrections(
    df: DataFrame, key: Sequence[str], sparse: bool = False
) -> DataFrame:
    """Count the records changed by a later fetch, returning one row per non-key column.

    Each version is compared with the previous one. ``max_delay_days`` is the longest time from
    a record's first fetch to a change. Rows with a null in the key are excluded.

    If ``sparse`` is set, null means a value was not requested, so only non-nulls are compared.
    """
    key, df = list(key), df.dropna(subset=key)
    value_dtypes = {
        name: dtype for name, dtype in df.dtypes if name not in (*key, "fetched_at")
    }
    fetch_times_df = df.groupBy(key).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    refetched_df = materialize(
        fetch_times_df.filter("first_fetch < last_fetch").drop("last_fetch")
    )
    hashed_df = df.select(
        *key,
        "fetched_at",
        *(_hash_if_large(*column) for column in value_dtypes.items()),
    )
    versions_df = get_latest_records(
        hashed_df.join(broadcast_if_small(refetched_df), key), [*key, "fetched_at"]
    )

    over_clause = f"OVER (PARTITION BY {', '.join(key)} ORDER BY fetched_at)"
    change_template = (
        "{0} != lag({0}) IGNORE NULLS" if sparse else "{0} IS DISTINCT FROM lag({0})"
    )
    delay_exprs = (
        f"""if(fetched_at > first_fetch AND {change_template.format(name)} {over_clause},
               {_hours_between('first_fetch', 'fetched_at')} DIV 24, NULL) AS {name}"""
        for name in value_dtypes
    )
    return (
        versions_df.selectExpr(*key, *delay_exprs)
        .groupBy(key)
        .agg(*(F.max(name).alias(name) for name in value_dtypes))
        .unpivot([], list(value_dtypes), "column_name", "delay")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("refetched_keys"),
            F.count("delay").alias("corrected_keys"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def check_season_volumes(
    df: DataFrame, by: str, groups: Collection[str], min_ratio: float, max_ratio: float
) -> DataFrame:
    """Compare each group's row count per season with the group's median to flag volume anomalies.

    All ``groups`` are expected in every season from the first to the last one shared by at least
    two groups. A missing season is reported as ``low`` and is excluded from the median.
    """
    count_rows = (
        df.filter(F.col(by).isin(*groups))
        .groupBy(by, "season")
        .count()
        .dropna()
        .collect()
    )
    counts = {(group, season): row_count for group, season, row_count in count_rows}
    shared_seasons = [
        season
        for season, group_count in Counter(season for _, season in counts).items()
        if group_count > 1
    ]
    expected_seasons = (
        range(min(shared_seasons), max(shared_seasons) + 1) if shared_seasons else ()
    )
    filled_counts = dict.fromkeys(product(groups, expected_seasons), 0) | counts
    report_rows = (
        (*group_season, row_count) for group_season, row_count in filled_counts.items()
    )
    ratio = F.zeroifnull(F.col("row_count") / F.col("median_rows"))
    status = (
        F.when(ratio < min_ratio, "low").when(ratio > max_ratio, "high").otherwise("ok")
    )
    return (
        create_report_df(
            df.sparkSession, report_rows, f"{by} STRING, season INT, row_count BIGINT"
        )
        .withColumn(
            "median_rows",
            F.median(F.nullifzero("row_count")).over(Window.partitionBy(by)),
        )
        .withColumn("status", status)
    )


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Collection]
) -> DataFrame:
    """Return one row per column and non-null value outside that column's accepted set.

    All columns are checked in one scan, and only failing values are shuffled.
    """
    violations = {
        column: ~F.col(column).isin(*values)
        for column, values in accepted_values.items()
    }
    return (
        df.filter(reduce(or_, violations.values()))
        .select(
            *(
                F.when(condition, F.col(column).cast("string")).alias(column)
                for column, condition in violations.items()
            )
        )
        .unpivot([], list(accepted_values), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("failing_rows"))
    )


def find_unmatched_values(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Like :func:`find_unaccepted_values`, but check string columns against a one-column lookup.

    Values are aggregated before the join, so a frequent value is only looked up once per column.
    """
    return (
        df.unpivot([], list(columns), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("failing_rows"))
        .join(lookup_df.toDF("bad_value"), "bad_value", "left_anti")
        .select("column_name", "bad_value", "failing_rows")
    )


def find_missing_values(df: DataFrame, column: str, expected_values: Sequence) -> list:
    """Return the ``expected_values`` absent from ``column``. Intended for short lists of values."""
    found_rows = (
        df.select(column)
        .filter(F.col(column).isin(*expected_values))
        .distinct()
        .collect()
    )
    return [value for value in expected_values if (value,) not in found_rows]


def freshness_aggregates(as_of: str, loaded_at: str = "fetched_at") -> list[Column]:
    """Return the aggregates for :func:`check_freshness`, so an existing scan can compute them."""
    now = utc_timestamp(as_of)
    in_last_week = f"{loaded_at} <= {now} AND {_hours_between(loaded_at, now)} < 7 * 24"
    return [
        F.expr(
            f"max({loaded_at}) FILTER (WHERE {loaded_at} <= {now}) AS last_loaded_at"
        ),
        F.expr(f"count_if({in_last_week}) AS rows_last_week"),
    ]


def check_freshness(
    df: DataFrame,
    as_of: str,
    *,
    loaded_at: str = "fetched_at",
    by: Sequence[str] = (),
    warn_after_hours: int = 7 * 24,
    error_after_hours: int = 14 * 24,
    measured: bool = False,
) -> DataFrame:
    """Report the age of the latest row as of a UTC timestamp, for the table or per ``by`` group.

    Rows after ``as_of`` are ignored, so past checks can be reproduced. The defaults suit weekly
    feeds: one missed delivery is a warning and two are an error.

    If ``measured`` is set, each row holds precomputed :func:`freshness_aggregates` for a partition.
    """
    age_hours = _hours_between("last_loaded_at", utc_timestamp(as_of))
    if measured:
        agg_exprs = [
            F.max("last_loaded_at").alias("last_loaded_at"),
            *sum_columns("rows_last_week"),
        ]
    else:
        agg_exprs = freshness_aggregates(as_of, loaded_at)
    return (
        df.groupBy(*by)
        .agg(*agg_exprs)
        .selectExpr(
            *by,
            "last_loaded_at",
            f"{age_hours} AS age_hours",
            f"""CASE WHEN {age_hours} <= {warn_after_hours} THEN 'pass'
                     WHEN {age_hours} <= {error_after_hours} THEN 'warn'
                     ELSE 'error' END AS status""",
            "rows_last_week",
        )
    )


def _hash_if_large(name: str, dtype: str) -> Column:
    """Hash string, struct and array columns, whose values can be large; pass others through."""
    if dtype.startswith(("string", "struct", "array")):
        return F.when(F.isnotnull(name), F.xxhash64(F.to_json(F.struct(name)))).alias(
            name
        )
    return F.col(name)


def _hours_between(start: str, end: str) -> str:
    """Return SQL for whole elapsed hours.

    Avoids interval arithmetic, which is affected by daylight saving time in the session time zone.
    """
    return f"(unix_micros({end}) - unix_micros({start})) DIV {_MICROSECONDS_PER_HOUR}"
