"""Test landing zone file formats, directory layouts and CSV seeds."""

from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from scorelake.folders import get_shared_dir
from scorelake.mlb import duckdb_sql, feeds, runs, staging
from scorelake.mlb.teams import TEAMS, load_team_seed
from scorelake.sources.landing import LandingZone
from scorelake.sources.seeds import read_seed, write_seed
from tests.rows import land_baseball, listing, stint
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    write_landing_file,
    sample_dir,
    make_teams,
    to_sorted_tuples,
    utc,
)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_landing_zone_supports_text_formats(spark, tmp_path, settings, file_format):
    sample_path = sample_dir("sf0.001")
    landing_zone = LandingZone(spark, tmp_path, file_format)
    source_df = LandingZone(spark, sample_path).read("mlb_statcast")
    source_df.write.save(
        landing_zone.path("mlb_statcast"), file_format, header=True, escape='"'
    )
    text_settings = replace(settings, landing_format=file_format)
    staged_df = staging.stage_statcast(
        spark, landing_zone.folder, settings=text_settings
    )
    assert_same_rows(
        staged_df, query_duckdb(duckdb_sql.STAGED_PITCHES_SQL, sample_path)
    )


def test_ingest_merges_schemas_across_files(spark, lake, tmp_path, settings):
    landing_dir = write_landing_file(tmp_path, "mlb_batting", [stint()])
    evolved_df = create_df(
        spark, "player_id BIGINT, season INT, bat_speed DOUBLE", (2, 2024, 71.5)
    )
    evolved_df.write.parquet(lake.landing.path("mlb_batting"), "append")
    bronze_df = runs.ingest_batting(spark, landing_dir, settings=settings)
    assert to_sorted_tuples(bronze_df, "player_id", "bat_speed") == [
        (1, None),
        (2, 71.5),
    ]


def test_ingest_handles_type_drift_across_files(spark, lake, tmp_path, settings):
    landing_dir = write_landing_file(
        tmp_path, "mlb_schedules", [listing(attendance="Unknown", r=3)]
    )
    schema = "season INT, team STRING, attendance INT, r DOUBLE"
    for row in [
        (2024, "AAA", 12480, 2.5),
        (2024, "AAA", 900, None),
        (2023, "AAA", 1, 1.0),
    ]:
        create_df(spark, schema, row).write.parquet(
            lake.landing.path("mlb_schedules"), "append"
        )
    bronze_df = runs.ingest_schedules(
        spark, landing_dir, teams=["AAA"], settings=settings
    )
    assert to_sorted_tuples(bronze_df, "attendance", "r") == [
        ("12480", 2.5),
        ("900", None),
        ("Unknown", 3.0),
    ]


def test_season_partitioned_feeds_support_partition_pruning(
    spark, lake, tmp_path, settings
):
    unpartitioned_zone = LandingZone(spark, land_baseball(tmp_path / "flat"))
    landing_dir = str(tmp_path)
    for feed in (feeds.STATCAST, feeds.BATTING):
        feed.from_landing(unpartitioned_zone).write.parquet(
            lake.landing.path(feed.landed), partitionBy="season"
        )
    assert staging.stage_statcast(spark, landing_dir, settings=settings).count() == 4
    staged_df = staging.stage_batting(spark, landing_dir, settings=settings)
    assert to_sorted_tuples(staged_df, "season") == [(2023,), (2024,)]

    for partition_dir in tmp_path.glob("*.parquet/season=2023"):
        (partition_dir / "broken.parquet").write_text(
            "Deliberately corrupted for the test."
        )
    pitches_df = runs.ingest_statcast(spark, landing_dir, settings=settings)
    assert to_sorted_tuples(pitches_df, "game_pk", "season") == [(1, 2024), (2, 2024)]
    batting_df = runs.ingest_batting(spark, landing_dir, settings=settings)
    assert to_sorted_tuples(batting_df, "season", "hr") == [(2024, 20)]
    assert runs.ingest_batting(
        spark, landing_dir, season=1999, settings=settings
    ).isEmpty()


def test_naive_fetch_timestamp_is_treated_as_utc(spark, lake, tmp_path, settings):
    naive_df = create_df(
        spark, "season INT, fetched_at TIMESTAMP_NTZ", (2024, datetime(2024, 5, 5, 12))
    )
    naive_df.write.parquet(lake.landing.path("mlb_batting"))
    bronze_df = runs.ingest_batting(spark, str(tmp_path), settings=settings)
    assert to_sorted_tuples(bronze_df, "fetched_at") == [(utc("2024-05-05T12:00:00"),)]


def test_team_seed_loads_csv_and_rejects_mismatched_header(lake, tmp_path):
    teams_csv = tmp_path / "teams.csv"
    codes = [team["abbrev"] for team in make_teams()]
    lines = "".join(f'{code},"Éa, the ""A"" Club",North,East\n' for code in codes)
    teams_csv.write_text(f"abbrev,name,league,division\n{lines}")
    load_team_seed(lake, str(teams_csv))
    teams_csv.write_text("name,abbrev,league,division\nB Club,BBB,North,East\n")
    with pytest.raises(Py4JJavaError, match="header"):
        load_team_seed(lake, str(teams_csv))
    expected = [(code, 'Éa, the "A" Club', "North", "East") for code in codes]
    assert to_sorted_tuples(TEAMS.stored(lake)) == expected


def test_seed_round_trip_preserves_strings(spark, tmp_path):
    schema = "code STRING, name STRING"
    seed_df = create_df(spark, schema, ("A", ' a "b",\nc '), ("B", ""), ("C", None))
    write_seed(seed_df, str(tmp_path / "seed"))
    assert_same_rows(read_seed(spark, str(tmp_path / "seed"), schema), seed_df)


def test_empty_landing_directory_ingests_no_rows(spark, lake, tmp_path, settings):
    (tmp_path / "mlb_batting.parquet").mkdir()
    assert runs.ingest_batting(spark, str(tmp_path), settings=settings).isEmpty()
    assert not lake.bronze.exists("mlb.batting")


def test_warehouse_root_is_under_spark_warehouse_dir(spark, lake):
    assert lake.warehouse.root.startswith(spark.conf.get("spark.sql.warehouse.dir"))


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"
