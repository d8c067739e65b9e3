"""Deterministic sampling and range partitioning, independent of how the input is partitioned."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 32


def hash_to_unit_interval(*key: Column | str) -> Column:
    """Hash ``key`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes."""
    candidates = df.filter(
        hash_to_unit_interval(key) * df.count() <= 1.2 * max_rows + 100
    )
    return candidates.orderBy(hash_to_unit_interval(key), *df.columns).limit(max_rows)


def limit_by_bytes(sample: DataFrame, content_col: str, max_bytes: int) -> DataFrame:
    """Limit a bounded sample to ``max_bytes``, dropping rows over an eighth of that limit."""
    size = F.octet_length(content_col)
    eligible_size = F.when(size <= max_bytes // 8, size)
    preceding_rows = Window.orderBy(hash_to_unit_interval(content_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Filtering before the window would make Spark evaluate ``content_col`` a second time.
    with_totals = sample.withColumn(
        "so_far",
        F.zeroifnull(F.sum(eligible_size).over(preceding_rows)) + eligible_size,
    )
    return with_totals.filter(F.col("so_far") <= max_bytes).drop("so_far")


def compute_range_boundaries(
    df: DataFrame, key: Column, weight: Column, num_ranges: int
) -> Column:
    """Return up to ``num_ranges - 1`` ascending values of struct ``key`` that split ``df`` evenly.

    ``weight`` is each row's fraction of the total, by count or by size. Spark's built-in range
    partitioning resamples on every shuffle, so identical input can produce different boundaries.
    """
    sampled = df.filter(
        hash_to_unit_interval(key) < weight * num_ranges * _SAMPLES_PER_RANGE
    ).select(key.alias("key"))
    sorted_keys = sampled.distinct().repartition(1).sortWithinPartitions("key")
    boundary_keys = sorted_keys.filter(
        (F.monotonically_increasing_id() + 1) % _SAMPLES_PER_RANGE == 0
    )
    boundaries = [
        boundary
        for (boundary,) in boundary_keys.select(F.to_json("key")).take(num_ranges - 1)
    ]
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(sampled.schema["key"].dataType)
    )


def find_range_partition(key: Column, boundaries: Column, num_ranges: int) -> Column:
    """Return the index of the range partition containing ``key``, using binary search."""
    steps = F.lit([2**bit for bit in reversed(range(num_ranges.bit_length()))])

    def advance(low: Column, step: Column) -> Column:
        return F.when(F.get(boundaries, low + step - 1) <= key, low + step).otherwise(
            low
        )

    return F.aggregate(steps, F.lit(0), advance)
