"""Test that previous-value lookups are independent of the bucket width."""

from random import Random

import pytest
from pyspark.sql import functions as F

from scorelake.operators.neighbours import add_previous_values
from tests.support import create_df, to_sorted_tuples


@pytest.mark.parametrize("band_width", [1, 7, 2**16])
@pytest.mark.parametrize("direction", [1, -1])
def test_previous_non_null_value_matches_sequential_scan(spark, band_width, direction):
    rng, rows, expected = Random(3), [], []
    for group in range(3):
        last_value = None
        for position in sorted(rng.sample(range(-100, 100), 60), reverse=direction < 0):
            value = rng.randrange(1000) if group and rng.random() < 0.2 else None
            rows.append((group, position, value))
            expected.append((group, position, value, last_value))
            last_value = last_value if value is None else value
    df = create_df(spark, "game INT, place INT, value INT", *rows)
    order_col = F.col("place") * direction
    actual_df = add_previous_values(
        df, ["game"], order_col, {"seen": F.col("value")}, band_width
    )
    assert to_sorted_tuples(actual_df) == sorted(expected)
