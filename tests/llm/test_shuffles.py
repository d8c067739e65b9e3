"""Tests for block-based shuffles and for partitioning-independent samples and range boundaries."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorelake.llm.batches import map_batches, map_texts
from scorelake.llm.exchange import BLOCKS_SCHEMA, Exchange
from scorelake.llm.sampling import (
    bounded_sample,
    find_range_partition,
    compute_range_boundaries,
    limit_by_bytes,
)
from tests.llm.corpus import to_sorted_tuples
from tests.support import physical_plan


@pytest.mark.parametrize("fan_out_bits", [1, 8])
def test_routes_each_record_to_its_shard_exactly_once(spark, fan_out_bits):
    exchange = Exchange(7, fan_out_bits)

    def send_batches(batches):
        for batch in batches:
            yield exchange.send(batch["id"].to_numpy() % 6 + 1, pa.table(batch))

    def collect_shard_ids(shard):
        ids = sorted(
            record_id
            for table in shard.tables()
            for record_id in table["id"].to_pylist()
        )
        yield [shard.number], [shard.name], [ids]

    blocks_df = map_batches(
        spark.range(100, numPartitions=5), send_batches, BLOCKS_SCHEMA
    )
    result_df = exchange.receive(
        blocks_df,
        collect_shard_ids,
        "shard int, name string, ids array<long>",
        "abcdefg",
    )
    expected = [
        (remainder + 1, name, list(range(remainder, 100, 6)))
        for remainder, name in enumerate("bcdefg")
    ]
    assert to_sorted_tuples(result_df) == [(0, "a", []), *expected]


def test_samples_are_bounded_and_deterministic(spark):
    first_df, second_df = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 40) for n in (1, 7)
    )
    assert first_df.count() == 40 and to_sorted_tuples(first_df) == to_sorted_tuples(
        second_df
    )
    assert (
        limit_by_bytes(first_df.selectExpr("lpad(id, 10) AS text"), "text", 255).count()
        == 25
    )


def test_limit_by_bytes_evaluates_python_udf_once(spark):
    udf_df = (
        spark.range(9)
        .select(map_texts(list, "binary", "id").alias("content"))
        .distinct()
    )
    assert (
        physical_plan(limit_by_bytes(udf_df, "content", 99)).count(") ArrowEvalPython")
        == 1
    )


def test_range_partitions_are_ordered_and_balanced_for_skewed_keys(spark):
    skewed_df = spark.range(20_000).selectExpr("id * id * id AS id")
    key = F.struct("id")
    partition_id = find_range_partition(
        key, compute_range_boundaries(skewed_df, key, F.lit(1 / 20_000), 10), 10
    )
    partition_stats = sorted(
        skewed_df.groupBy(partition_id)
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .collect()
    )
    bounds = [bound for _, low, high, _ in partition_stats for bound in (low, high)]
    assert bounds == sorted(bounds) and max(size for *_, size in partition_stats) < 4000
