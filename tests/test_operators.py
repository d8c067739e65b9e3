"""Test the DataFrame operators shared by all sports."""

import math
from datetime import date, timedelta
from itertools import permutations
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from scorelake.operators.components import connected_components
from scorelake.operators.conform import (
    normalize_types,
    select_nested,
    union_with_schema_drift,
)
from scorelake.operators.cumulative import (
    add_bucketed_running_totals,
    add_running_totals,
)
from scorelake.operators.frames import broadcast_if_small, hint_shuffle_join, query
from scorelake.operators.ranking import get_latest_records, top
from scorelake.operators.scratch import ScratchDir
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    session_config,
    to_sorted_tuples,
    utc,
)


def test_normalize_types_preserves_scalars_and_converts_nan_to_null(spark):
    schema = (
        "id BIGINT, flag BOOLEAN, small TINYINT, `K/9.x` DOUBLE, weight FLOAT, day DATE"
    )
    day = date(2024, 1, 1)
    df = create_df(
        spark,
        schema,
        (2**60 + 1, True, 3, math.inf, math.nan, day),
        (None, None, None, math.nan, 1.5, None),
    )
    actual_df = normalize_types(df)
    assert actual_df.dtypes == [
        (name, dtype.replace("tiny", "")) for name, dtype in df.dtypes
    ]
    assert to_sorted_tuples(actual_df) == [
        (*4 * [None], 1.5, None),
        (2**60 + 1, True, 3, math.inf, None, day),
    ]


def test_normalize_types_serializes_other_types_to_strings(spark):
    df = spark.sql(
        """SELECT named_struct('b', 'é', 'a', int(NULL)) AS side, array(1, NULL) AS list,
                  array() AS none, map('k', 1) AS pairs, X'0AFF' AS bytes, NULL AS void,
                  cast(NULL AS ARRAY<INT>) AS absent"""
    )
    assert to_sorted_tuples(normalize_types(df)) == [
        ('{"b":"é"}', "[1,null]", "[]", '{"k":1}', "0AFF", None, None)
    ]
    assert {dtype for _, dtype in normalize_types(df).dtypes} == {"string"}


def test_nested_values_round_trip_through_json(spark):
    timestamp = utc("2024-11-03T05:30:00.123456")
    df = create_df(
        spark,
        "id INT, plays ARRAY<STRUCT<text STRING, at TIMESTAMP>>",
        (1, [{"text": 'a "b"\n🏒', "at": timestamp}, None, {}]),
        (2, []),
        (3, None),
    )
    restored_df = query(
        lambda flat_df: select_nested(flat_df, df.schema), normalize_types(df)
    )
    assert restored_df.toArrow().to_pylist() == df.toArrow().to_pylist()


def test_union_with_schema_drift_is_order_independent(spark):
    batches = [
        create_df(spark, "id INT, runs INT, crowd INT", (1, 3, 700)),
        create_df(
            spark, "crowd STRING, runs DOUBLE, id BIGINT", ("Unknown", math.nan, 2)
        ),
        create_df(spark, "id INT, note STRING", (3, "new")).withColumn(
            "runs", F.lit(None)
        ),
    ]
    expected_df = create_df(
        spark,
        "id BIGINT, runs DOUBLE, crowd STRING, note STRING",
        (1, 3.0, "700", None),
        (2, None, "Unknown", None),
        (3, None, None, "new"),
    )
    for ordering in permutations(batches):
        assert_same_rows(
            union_with_schema_drift(ordering).select(expected_df.columns), expected_df
        )


def test_get_latest_records_deduplicates_without_merging_versions(spark):
    earlier = utc("2024-05-01T00:00:00")
    later = earlier + timedelta(microseconds=1)
    df = create_df(
        spark,
        "id INT, value INT, fetched_at TIMESTAMP",
        (1, 10, earlier),
        (1, None, later),
        (1, None, later),
        (2, 20, earlier),
    )
    assert to_sorted_tuples(get_latest_records(df, ["id"]), "id", "value") == [
        (1, None),
        (2, 20),
    ]


def test_top_rows_are_ranked_per_group(spark):
    df = create_df(
        spark, "club STRING, id INT, runs INT", ("A", 1, 5), ("A", 2, 9), ("A", 3, 5)
    )
    top_df = top(df, ["club"], [F.desc("runs"), F.col("id")], k=2)
    assert to_sorted_tuples(top_df, "place", "id") == [(1, 2), (2, 1)]


@pytest.mark.parametrize("band_width", [0.01, 3, 1000])
def test_running_totals_are_independent_of_bucket_width(spark, band_width):
    rng = Random(3)
    rows = [(group, rng.uniform(-9, 9), rng.randrange(5)) for group in 40 * ["a", None]]
    df = create_df(spark, "club STRING, value DOUBLE, n BIGINT", *rows)
    totals_df = add_bucketed_running_totals(df, ["club"], "value", ["n"], band_width)
    assert_same_rows(totals_df, add_running_totals(df, ["club"], "value", ["n"]))
    assert totals_df.count() == len(rows)
    for row in totals_df.collect():
        group = [(value, n) for club, value, n in rows if club == row.club]
        assert row.n_below == sum(n for value, n in group if value < row.value)
        assert row.n_overall == sum(n for _, n in group)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(100, node) for node in range(101, 130)]
    edges_df = create_df(
        spark, "a INT, b INT", *chain, *star, *star, (200, 201), (300, 300)
    )
    with ScratchDir(spark) as scratch:
        grouped = connected_components(edges_df, scratch).groupBy("component")
        components = sorted(
            sorted(row[1]) for row in grouped.agg(F.collect_list("node")).collect()
        )
    assert components == [list(range(61)), list(range(100, 130)), [200, 201], [300]]


def test_lookup_is_broadcast_only_within_row_limit(spark):
    def get_join_plan(max_rows):
        lookup_df = broadcast_if_small(spark.range(5), max_rows)
        return physical_plan(spark.range(9).join(lookup_df, "id"))

    with session_config(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in get_join_plan(max_rows=5)
        assert "Broadcast" not in get_join_plan(max_rows=4)


def test_shuffle_join_hint_prevents_auto_broadcast(spark):
    assert "Broadcast" in physical_plan(spark.range(9).join(spark.range(5), "id"))
    joined_df = spark.range(9).join(hint_shuffle_join(spark.range(5)), "id")
    assert "Broadcast" not in physical_plan(joined_df)


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_df = ScratchDir(spark).keep(spark.range(2))
    with ScratchDir(spark) as scratch:
        df, metrics = scratch.keep_measured(spark.range(5), highest=F.max("id"))
        assert (df.count(), metrics) == (5, {"highest": 4})
        assert scratch.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.folder).exists()
    assert other_df.count() == 2
