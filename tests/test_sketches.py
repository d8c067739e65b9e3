"""Test that approximate reports match exact results within their stated error bounds."""

import numpy as np
import pytest

from scorelake.mlb import duckdb_sql
from scorelake.mlb.pitch_reports import (
    estimate_distinct_matchups,
    estimate_speed_percentiles,
)
from tests.support import query_duckdb, sample_dir, to_sorted_tuples

SPEEDS_SQL = f"""
    SELECT season, coalesce(pitch_type, 'UN'), count(*), list(speed_mph)
    FROM ({duckdb_sql.STAGED_PITCHES_SQL}) WHERE season IS NOT NULL AND speed_mph BETWEEN 30 AND 110
    GROUP BY pitch_type, ROLLUP (season)"""
DISTINCT_COUNTS_SQL = f"""
    SELECT season, count(*), count(DISTINCT game_pk), count(DISTINCT pitcher),
           count(DISTINCT batter), count(DISTINCT pitcher || ' ' || batter)
    FROM {duckdb_sql.BRONZE_PITCHES} WHERE season IS NOT NULL
    GROUP BY ROLLUP (season) HAVING count(*) > 0"""


def assert_close_counts(estimates_df, landing_dir):
    exact_counts = query_duckdb(DISTINCT_COUNTS_SQL, landing_dir)
    for estimate, exact in zip(
        to_sorted_tuples(estimates_df), to_sorted_tuples(exact_counts), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_speed_percentiles_are_within_rank_error(spark, zone, settings):
    estimates = to_sorted_tuples(
        estimate_speed_percentiles(spark, zone, settings=settings)
    )
    for estimate, (*key_and_count, speeds) in zip(
        estimates, to_sorted_tuples(query_duckdb(SPEEDS_SQL, zone)), strict=True
    ):
        assert list(estimate[:3]) == key_and_count
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert np.less(speeds, value).sum() <= (quantile + 0.001) * len(speeds) + 1
            assert (
                np.less_equal(speeds, value).sum()
                >= (quantile - 0.001) * len(speeds) - 1
            )


def test_distinct_counts_are_within_tolerance(spark, zone, settings):
    assert_close_counts(
        estimate_distinct_matchups(spark, zone, settings=settings), zone
    )


def test_distinct_counts_are_within_tolerance_when_cardinality_exceeds_sketch_size(
    spark, settings
):
    landing_dir = sample_dir("sf0.1")
    estimates_df = estimate_distinct_matchups(
        spark, landing_dir, sketch_size_log2=12, settings=settings
    )
    assert max(to_sorted_tuples(estimates_df, "matchups")) > (2**13,)
    assert_close_counts(estimates_df, landing_dir)
