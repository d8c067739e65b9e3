"""Tests for the JDBC serving layer, using the in-memory Derby engine bundled with Spark."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriterV2

from scorelake.errors import DataQualityError
from scorelake.lake import Lake
from scorelake.nfl import feeds
from scorelake.nhl import duckdb_sql, runs
from scorelake.plans.ingest import ingest
from scorelake.plans.load import load_table
from scorelake.plans.refresh import refresh_history
from tests.support import (
    assert_same_rows,
    query_duckdb,
    with_failing_task,
    physical_plan,
    sample_dir,
    to_sorted_tuples,
)

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@pytest.fixture
def settings(spark, settings, tmp_path):
    spark.conf.set("spark.sql.catalog.serving", _CATALOG_CLASS)
    spark.conf.set(
        "spark.sql.catalog.serving.url", "jdbc:derby:memory:serving;create=true"
    )
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return replace(settings, jdbc_catalog="serving")


@pytest.mark.parametrize("feed", [feeds.PLAY_BY_PLAY, feeds.ROSTERS], ids=str)
def test_load_preserves_values_and_is_idempotent(spark, settings, feed):
    lake = Lake(spark, sample_dir("sf0.001"), settings)
    ingest(lake, feed.fetch(lake.landing), feed.source, "nfl.trial")
    for _ in range(2):
        load_table(lake, "nfl.trial", "raw_nfl.trial")
    assert_same_rows(lake.serving.read("raw_nfl.trial"), lake.bronze.read("nfl.trial"))


def test_partitioned_read_returns_all_rows(spark, lake):
    ids_df = spark.range(1000).selectExpr("nullif(id, 7) AS id")
    serving_df = lake.serving.store(ids_df, "raw_nfl.ids")
    assert serving_df.rdd.getNumPartitions() == lake.serving.connections
    assert_same_rows(serving_df, ids_df)


def test_reads_tables_without_partition_column_or_bounds(spark, lake):
    for df in (spark.range(0), spark.sql("SELECT 2024 AS season")):
        assert_same_rows(lake.serving.store(df, "raw_nfl.ids"), df)


def test_failed_load_preserves_existing_table_and_leaves_no_temp_tables(spark, lake):
    lake.serving.replace(spark.range(2), "raw_nfl.ids")
    with pytest.raises(PySparkException, match="broke off"):
        lake.serving.replace(with_failing_task(spark.range(5)), "raw_nfl.ids")
    tables_df = spark.sql(f"SHOW TABLES IN {lake.serving.namespace_name('raw_nfl')}")
    assert to_sorted_tuples(tables_df.selectExpr("lower(tableName)")) == [("ids",)]
    assert to_sorted_tuples(lake.serving.read("raw_nfl.ids")) == [(0,), (1,)]


def test_rejects_load_with_duplicates_from_task_retry(spark, lake, monkeypatch):
    lake.serving.replace(spark.range(1), "raw_nfl.ids")
    original_append = DataFrameWriterV2.append
    monkeypatch.setattr(
        DataFrameWriterV2,
        "append",
        lambda writer: (original_append(writer), original_append(writer)),
    )
    with pytest.raises(DataQualityError, match="6 rows instead of 3"):
        lake.serving.replace(spark.range(3), "raw_nfl.ids")
    assert to_sorted_tuples(lake.serving.read("raw_nfl.ids")) == [(0,)]


def test_marts_are_built_from_jdbc_tables(spark, settings):
    landing_dir = sample_dir("sf0.001")
    refresh_history(Lake(spark, landing_dir, settings), runs.NHL)
    report_df = runs.rebuild_marts(spark, landing_dir, settings=settings)
    assert_same_rows(
        report_df, query_duckdb(duckdb_sql.TRANSFORM_REPORT_SQL, landing_dir)
    )
    staged_df = Lake(spark, landing_dir, settings).warehouse.read(
        "staging.stg_nhl_game_stats"
    )
    assert "JDBC" in physical_plan(staged_df)
    assert_same_rows(
        staged_df, query_duckdb(duckdb_sql.STAGED_GAME_LINES_SQL, landing_dir)
    )
