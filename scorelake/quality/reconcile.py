"""Reconcile a serving table with its source bronze table, per season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.quoting import quoted
from scorelake.operators.conform import align_to_schema, merge_schemas


def compare_counts(
    bronze_df: DataFrame,
    serving_df: DataFrame,
    tolerance: float = 0.0,
    metrics: Sequence[Column] = (),
) -> DataFrame:
    """Return both row counts per season and whether they match within the relative ``tolerance``.

    ``metrics`` are aggregated over the serving rows in the same scan. They must ignore nulls.
    """
    counts_df = _count_row_occurrences(bronze_df.select("season"), serving_df, *metrics)
    count_diff = F.abs(F.col("bronze_rows") - F.col("serving_rows"))
    return counts_df.withColumn(
        "counts_match", count_diff <= F.col("bronze_rows") * tolerance
    )


def compare_contents(bronze_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Compare full rows as multisets, detecting differences even when the row counts match.

    ``missing_rows`` counts bronze rows with no match in serving, and ``surplus_rows`` the reverse.
    Each duplicate needs its own match. Rows are matched on a 128-bit hash, so only 16 bytes are
    shuffled per row regardless of its width.
    """
    occurrences_df = _count_row_occurrences(
        _hash_rows(bronze_df), _hash_rows(align_to_schema(serving_df, bronze_df.schema))
    )
    return (
        occurrences_df.groupBy("season")
        .agg(
            F.sum("bronze_rows").alias("bronze_rows"),
            F.sum("serving_rows").alias("serving_rows"),
            F.sum(F.least("bronze_rows", "serving_rows")).alias("matched_rows"),
        )
        .selectExpr(
            "season",
            "bronze_rows",
            "serving_rows",
            "bronze_rows - matched_rows AS missing_rows",
            "serving_rows - matched_rows AS surplus_rows",
            "bronze_rows = serving_rows AS counts_match",
            "matched_rows = greatest(bronze_rows, serving_rows) AS contents_match",
        )
    )


def find_changed_seasons(
    fetched_df: DataFrame, stored_df: DataFrame
) -> set[int | None]:
    """Return the fetched seasons whose checksum (sum of row hashes) differs from the stored data."""
    schema = merge_schemas([fetched_df.schema, stored_df.schema])[
        : len(fetched_df.columns)
    ]
    checksum_exprs = [
        F.sum(F.col(column).cast("decimal(20)"))
        for column in ("digest_high", "digest_low")
    ]
    fetched_checksums, stored_checksums = (
        set(
            _hash_rows(align_to_schema(df, schema))
            .groupBy("season")
            .agg(*checksum_exprs)
            .collect()
        )
        for df in (fetched_df, stored_df)
    )
    return {row.season for row in fetched_checksums - stored_checksums}


def _count_row_occurrences(
    bronze_df: DataFrame, serving_df: DataFrame, *metrics: Column
) -> DataFrame:
    """Count each distinct row in both DataFrames, grouping by the columns of ``bronze_df``."""
    return (
        bronze_df.withColumn("served", F.lit(False))
        .unionByName(
            serving_df.withColumn("served", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*bronze_df.columns)
        .agg(
            F.count_if(~F.col("served")).alias("bronze_rows"),
            F.count_if("served").alias("serving_rows"),
            *metrics,
        )
    )


def _hash_rows(df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls. Without the null flags, moving a value to an adjacent null column
    # would not change the hash.
    hash_inputs = [
        f"isnull({quoted(column)}), {quoted(column)}" for column in df.columns
    ]
    return df.selectExpr(
        "season",
        f"xxhash64(1, {', '.join(hash_inputs)}) AS digest_high",
        f"xxhash64(2, {', '.join(reversed(hash_inputs))}) AS digest_low",
    )
