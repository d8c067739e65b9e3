"""Test the output, execution order and failure handling of ingest, load and transform jobs."""

from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.errors import AnalysisException, PySparkException

from scorelake.cross_sport.runs import refresh_all_sports
from scorelake.errors import DataQualityError
from scorelake.lake import Lake
from scorelake.mlb import feeds, marts, runs, season_reports
from scorelake.nhl import runs as nhl_runs
from scorelake.plans.ingest import ingest, ingest_changed_seasons
from scorelake.plans.load import load_table
from scorelake.plans.parallel import run_in_parallel
from scorelake.plans.refresh import RefreshJob, refresh_history
from scorelake.plans.transform import publish_mart, transform
from scorelake.sources.schemas import LANDED_SCHEMAS
from tests.events import recorded
from tests.rows import land_baseball, make_pitch, stint
from tests.support import (
    assert_same_rows,
    with_failing_task,
    create_df,
    write_landing_file,
    make_teams,
    to_sorted_tuples,
    utc,
)


def get_table_types(lake, namespace):
    tables = lake.spark.catalog.listTables(lake.warehouse.namespace_name(namespace))
    return {table.name: table.tableType for table in tables if not table.isTemporary}


def with_failing_schedules(lake):
    fetchers = runs.build_landing_fetchers(lake.landing)
    return fetchers | {
        feeds.SCHEDULES: lambda: with_failing_task(fetchers[feeds.SCHEDULES]())
    }


def test_steps_run_concurrently_and_failures_are_isolated(spark):
    start_barrier = Barrier(3, timeout=30)
    completed_steps = []

    def run_step(name):
        start_barrier.wait()
        if name == "b":
            raise OSError("disk full")
        completed_steps.append(name)

    with pytest.raises(OSError, match="b failed"):
        run_in_parallel(spark, run_step, "abc")
    assert sorted(completed_steps) == ["a", "c"]


def test_ingest_statcast_accepts_single_day_range(spark, lake, tmp_path, settings):
    date_range = {"first_day": "2024-04-01", "last_day": "2024-04-01"}
    landing_dir = land_baseball(tmp_path)
    bronze_df = runs.ingest_statcast(
        spark, landing_dir, **date_range, table="trial.pitches", settings=settings
    )
    assert to_sorted_tuples(
        bronze_df, "game_date", "season", "source", "ingested_at"
    ) == [("2024-04-01", 2024, "pybaseball.statcast", "2025-01-01T00:00:00")]
    assert lake.bronze.partitions("trial.pitches", "season") == {2024}


def test_ingest_schedules_filters_by_team(spark, tmp_path, settings):
    landing_dir = land_baseball(tmp_path)
    bronze_df = runs.ingest_schedules(
        spark, landing_dir, teams=["AAB", "ACJ"], settings=settings
    )
    assert to_sorted_tuples(bronze_df, "team") == [("AAB",)]


@pytest.mark.parametrize(("keep", "seasons"), [(False, {2024}), (True, {2023, 2024})])
def test_ingest_overwrites_table_or_season_partition(
    spark, lake, tmp_path, settings, keep, seasons
):
    landing_dir = land_baseball(tmp_path)
    for season in (2023, 2024, 2024, 1999):
        ingested_df = runs.ingest_batting(
            spark,
            landing_dir,
            season=season,
            keep_other_seasons=keep,
            settings=settings,
        )
    assert ingested_df.isEmpty()
    assert lake.bronze.partitions("mlb.batting", "season") == seasons
    assert lake.bronze.read("mlb.batting").count() == len(seasons)


def test_reingesting_one_season_leaves_others_unchanged(
    spark, lake, sample_zone, settings
):
    full_ingest_pdf = nhl_runs.ingest(spark, sample_zone, settings=settings).toPandas()
    later_settings = replace(settings, run_time="2025-01-08T00:00:00")
    reingest_df = nhl_runs.ingest(
        spark, sample_zone, season=2024, settings=later_settings
    )
    assert to_sorted_tuples(reingest_df) == sorted(
        full_ingest_pdf.query("season == 2024").itertuples(index=False)
    )
    ingest_times_df = (
        lake.bronze.read("nhl.schedules").select("season", "ingested_at").distinct()
    )
    original_times = dict.fromkeys(full_ingest_pdf.season, settings.run_time)
    assert dict(to_sorted_tuples(ingest_times_df)) == original_times | {
        2024: later_settings.run_time
    }


def test_weekly_refresh_keeps_other_seasons_without_rewriting_them(
    spark, lake, tmp_path, settings
):
    def refresh_season(season, run_time):
        options = {
            "keep_other_seasons": True,
            "settings": replace(settings, run_time=run_time),
        }
        runs.weekly_refresh(spark, str(tmp_path), season=season, **options)
        return lake.serving.read("raw_mlb.batting")

    land_baseball(tmp_path)
    files_2023 = set(refresh_season(2023, "2023-11-01T00:00:00").inputFiles())
    refresh_season(2024, "2024-11-01T00:00:00")
    write_landing_file(tmp_path, "mlb_batting", [stint(hr=21)])
    serving_df = refresh_season(2024, "2024-11-01T00:00:00")

    assert to_sorted_tuples(serving_df, "season", "hr") == [(2023, 10), (2024, 21)]
    assert files_2023 < set(serving_df.inputFiles())
    assert lake.serving.partitions("raw_mlb.statcast", "season") == {2023, 2024}


def test_incremental_load_drops_seasons_missing_from_bronze(spark, lake):
    for seasons in ([2023, 2024, None], [2024]):
        ingest(
            lake, create_df(spark, "season INT", *zip(seasons)), "trial", "mlb.batting"
        )
        load_table(lake, "mlb.batting", "raw_mlb.batting", changed_only=True)
    assert to_sorted_tuples(lake.serving.read("raw_mlb.batting"), "season") == [(2024,)]


def test_load_preserves_all_values(spark, odd_zone, settings):
    lake = Lake(spark, odd_zone, settings)
    ingest(lake, feeds.STATCAST.fetch(lake.landing), "trial", "mlb.statcast")
    load_table(lake, "mlb.statcast", "raw_mlb.statcast")
    assert_same_rows(
        lake.serving.read("raw_mlb.statcast"), lake.bronze.read("mlb.statcast")
    )


def test_load_fails_when_row_loss_exceeds_tolerance(spark, lake, monkeypatch):
    ingest(
        lake, spark.range(10).selectExpr("id", "2024 AS season"), "trial", "mlb.batting"
    )
    original_replace = lake.serving.replace
    monkeypatch.setattr(
        lake.serving,
        "replace",
        lambda df, *args: original_replace(df.where("id > 0"), *args),
    )
    with pytest.raises(DataQualityError, match="does not match"):
        load_table(lake, "mlb.batting", "raw_mlb.batting")
    load_result = load_table(lake, "mlb.batting", "raw_mlb.batting", tolerance=0.1)
    assert (load_result.bronze_rows[2024], load_result.serving_rows[2024]) == (10, 9)


def test_load_fails_without_lineage_columns(spark, lake):
    lake.bronze.replace(
        create_df(spark, "id INT, season INT", (1, 2024)), "mlb.batting", "season"
    )
    with pytest.raises(DataQualityError, match="ingested_at"):
        load_table(lake, "mlb.batting", "raw_mlb.batting")


def test_failed_ingest_blocks_load_and_retry_runs_remaining_tasks(lake, tmp_path):
    land_baseball(tmp_path)
    with pytest.raises(PySparkException, match="schedules failed"):
        RefreshJob(lake, runs.MLB, with_failing_schedules(lake)).resume("2025-01-05")
    assert get_table_types(lake, "mlb").keys() == {"statcast", "batting", "pitching"}
    assert not lake.serving.exists("raw_mlb.batting")

    batting_files = lake.bronze.read("mlb.batting").inputFiles()
    for _ in range(2):
        tasks_df = RefreshJob(
            lake, runs.MLB, runs.build_landing_fetchers(lake.landing)
        ).resume("2025-01-05")
        assert to_sorted_tuples(tasks_df) == [
            ("batting", 1, 1, 1),
            ("load", 1, 2, 6),
            ("pitching", 1, 1, 1),
            ("schedules", 2, 2, 2),
            ("statcast", 1, 1, 2),
        ]
    assert lake.bronze.read("mlb.batting").inputFiles() == batting_files


def test_retry_restores_dropped_table(spark, lake, tmp_path, settings):
    landing_dir = land_baseball(tmp_path)
    runs.run_resumable_refresh(spark, landing_dir, run_id="week1", settings=settings)
    spark.sql(f"DROP TABLE {lake.bronze.name('mlb.batting')}")
    tasks_df = runs.run_resumable_refresh(
        spark, landing_dir, run_id="week1", settings=settings
    )
    assert to_sorted_tuples(tasks_df.where("finished_in = 2"), "task") == [
        ("batting",),
        ("load",),
    ]


def test_each_layer_builds_from_stored_upstream_tables(spark, lake, tmp_path, settings):
    landing_dir = land_baseball(tmp_path)
    runs.weekly_refresh(spark, landing_dir, settings=settings)
    write_landing_file(
        tmp_path, "mlb_batting", [stint(player_id=2, hr=99)], part="not_ingested"
    )

    from_stored_settings = replace(settings, from_stored=True)
    load_summary_df = runs.load_serving(
        spark, landing_dir, settings=from_stored_settings
    )
    runs.rebuild_marts(spark, landing_dir, settings=from_stored_settings)
    leaders_df = season_reports.batting_leaders(
        spark, landing_dir, settings=from_stored_settings
    )

    assert to_sorted_tuples(load_summary_df.where("table_name = 'batting'")) == [
        ("batting", 2024, 1, 1, 1, 1)
    ]
    assert lake.serving.partitions("raw_mlb.batting", "season") == {2024}
    assert to_sorted_tuples(
        leaders_df.where("category = 'home_runs'"), "player_id", "stat_value"
    ) == [(1, 20)]
    assert get_table_types(lake, "staging") == {
        view.name: "VIEW" for view in runs.MLB.views
    }
    assert get_table_types(lake, "marts") == {
        mart.name: "EXTERNAL" for mart in runs.MLB.marts
    }
    assert lake.warehouse.read("ops.mlb_source_freshness").count() == len(
        runs.MLB.feeds
    )


def test_mart_keeps_existing_rows_when_quality_check_fails(lake, tmp_path):
    land_baseball(tmp_path)
    original_rows = to_sorted_tuples(publish_mart(lake, marts.BATTING_SEASONS))

    def build_with_duplicates(stints):
        return marts.batting_seasons(stints).union(marts.batting_seasons(stints))

    with pytest.raises(DataQualityError, match="unique_key"):
        publish_mart(lake, replace(marts.BATTING_SEASONS, build=build_with_duplicates))
    assert to_sorted_tuples(marts.BATTING_SEASONS.stored(lake)) == original_rows


def test_failed_sport_blocks_daily_schedule_but_not_other_sports(
    spark, lake, tmp_path, settings
):
    for dataset in LANDED_SCHEMAS.keys() - {"nba_game_logs"}:
        write_landing_file(
            tmp_path, dataset, make_teams() if dataset == "mlb_teams" else []
        )
    with pytest.raises(AnalysisException, match="nba failed"):
        refresh_all_sports(spark, str(tmp_path), settings=settings)
    assert {name.split("_")[1] for name in get_table_types(lake, "marts")} == {
        "mlb",
        "nfl",
        "nhl",
    }


def test_full_refresh_builds_all_marts_and_preserves_data_when_source_is_empty(
    spark, lake, tmp_path
):
    for dataset in LANDED_SCHEMAS:
        write_landing_file(tmp_path, dataset, [])
    landing_dir = land_baseball(tmp_path)
    refresh_history(lake, runs.MLB)
    write_landing_file(tmp_path, "mlb_batting", [])
    runs.load_serving(spark, landing_dir, settings=lake.settings)
    refresh_all_sports(spark, landing_dir, settings=lake.settings)
    for table in ("mlb.batting", "raw_mlb.batting", "marts.fct_mlb_batting_season"):
        assert lake.warehouse.read(table).count() == 2
    game_marts = {"fct_mlb_games", "fct_nba_team_season", "fct_nhl_team_season"}
    assert game_marts < get_table_types(lake, "marts").keys()


def test_refresh_reingests_and_reloads_only_changed_seasons(lake, tmp_path):
    def get_data_files():
        tables = (
            f"{layer}.{feed}" for layer in ("mlb", "raw_mlb") for feed in runs.MLB.feeds
        )
        return {
            file for table in tables for file in lake.warehouse.read(table).inputFiles()
        }

    land_baseball(tmp_path)
    refresh_history(lake, runs.MLB)
    files_before = get_data_files()
    write_landing_file(
        tmp_path, "mlb_batting", [stint(season=2023, hr=10), stint(hr=21)]
    )
    refresh_history(lake.with_settings(run_time="2025-01-08T00:00:00"), runs.MLB)
    assert [
        "/batting/" in file and "=2024/" in file
        for file in get_data_files() - files_before
    ] == [True, True]
    assert to_sorted_tuples(lake.serving.read("raw_mlb.batting"), "hr") == [
        (10,),
        (21,),
    ]


def test_full_refresh_counts_changed_seasons_only_for_reconciliation(
    spark, lake, tmp_path
):
    for dataset in LANDED_SCHEMAS:
        write_landing_file(tmp_path, dataset, [])
    landing_dir = land_baseball(tmp_path)
    refresh_history(lake, runs.MLB)
    new_pitches = [
        make_pitch(game_pk=9, game_date=day)
        for day in ("2023-06-01", "2024-04-01", None)
    ]
    write_landing_file(tmp_path, "mlb_statcast", new_pitches * 2, part="odd")
    with recorded(spark) as events:
        refresh_all_sports(spark, landing_dir, settings=lake.settings)

    def count_scanned_rows(table):
        return events.scanned_rows(f"Scan parquet {lake.warehouse.name(table)}")

    assert lake.serving.read("raw_mlb.statcast").count() == 10
    # Change detection scans the four existing pitches; the load and reconciliation each scan all ten.
    assert count_scanned_rows("mlb.statcast") == 4 + 2 * 10
    # The serving table is scanned once for reconciliation and once by the staging view.
    assert count_scanned_rows("raw_mlb.statcast") == 2 * 10


def test_refresh_loads_seasons_previously_ingested_but_not_loaded(lake, tmp_path):
    land_baseball(tmp_path)
    write_landing_file(tmp_path, "mlb_pitching", [])
    refresh_history(lake, runs.MLB)
    write_landing_file(
        tmp_path, "mlb_batting", [stint(season=2023, hr=11), stint(season=None, hr=5)]
    )
    prior_run_lake = lake.with_settings(run_time="2025-01-08T00:00:00")
    ingest_changed_seasons(prior_run_lake, feeds.BATTING, "mlb.batting")
    write_landing_file(tmp_path, "mlb_batting", [stint(hr=21)] * 2, part="later")
    load_results = refresh_history(
        lake.with_settings(run_time="2025-01-15T00:00:00"), runs.MLB
    )
    serving_rows = to_sorted_tuples(
        lake.serving.read("raw_mlb.batting"), "season", "hr"
    )
    assert serving_rows == [(None, 5), (2023, 11), (2024, 21), (2024, 21)]
    assert [result.serving_rows.total() for result in load_results.values()] == [
        4,
        4,
        0,
        2,
    ]


def test_freshness_from_load_results_matches_serving_table(lake, tmp_path):
    land_baseball(tmp_path)
    write_landing_file(tmp_path, "mlb_pitching", [])
    fetch_times = [
        "2024-12-25",
        "2024-12-25T00:00:00.000001",
        "2024-12-31T21:30",
        "2025-01-02",
    ]
    fetches = zip([2023, 2023, None, 2024, 2024], [*map(utc, fetch_times), None])
    write_landing_file(
        tmp_path,
        "mlb_batting",
        [stint(season=year, fetched_at=ts) for year, ts in fetches] * 2,
    )
    load_results = refresh_history(lake, runs.MLB)
    reports = []
    for precomputed_results in (load_results, None):
        transform(
            lake, replace(runs.MLB, seeds=[], views=[], marts=[]), precomputed_results
        )
        reports.append(lake.warehouse.read("ops.mlb_source_freshness").toArrow())
    assert_same_rows(*reports)
    assert to_sorted_tuples(reports[0])[:2] == [
        ("raw_mlb.batting", utc("2024-12-31T21:30"), 2, "pass", 4),
        ("raw_mlb.pitching", None, None, "error", 0),
    ]
