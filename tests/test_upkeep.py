"""Tests for table maintenance jobs: freshness checks, game mart refreshes and compaction."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from scorelake.cross_sport.games import (
    SPORTS,
    publish_games_and_records,
    refresh_game_marts,
)
from scorelake.errors import DataQualityError
from scorelake.mlb import feeds, runs
from scorelake.mlb.teams import load_team_seed
from scorelake.operators.lineage import add_lineage_columns
from scorelake.plans.parallel import run_in_parallel
from scorelake.plans.refresh import refresh_history
from scorelake.sinks import compaction
from scorelake.sources.schemas import LANDED_SCHEMAS
from tests.rows import JULY, JUNE, MAY, game, land_baseball, listing, make_pitch, stint
from tests.support import with_failing_task, write_landing_file, to_sorted_tuples, utc

PITCHES_TABLE = "mlb.statcast"
CUTOFF_TIME = "2024-06-05T12:00:00"


@pytest.fixture
def served(lake, tmp_path):
    """A landing zone whose MLB feeds, all fetched in May, are loaded into the serving layer."""
    for dataset in LANDED_SCHEMAS:
        write_landing_file(tmp_path, dataset, [])
    landing_dir = land_baseball(tmp_path)
    load_team_seed(lake)
    refresh_history(lake, runs.MLB)
    return landing_dir


@pytest.fixture
def small_files(lake, tmp_path):
    """The files of a bronze table in which a correction moves a pitch to another season."""
    versions = [
        make_pitch(game_date="2023-04-01", release_speed=90.0),
        make_pitch(release_speed=91.0, fetched_at=JUNE),
        *[make_pitch(release_speed=92.0, fetched_at=JULY)] * 2,
        make_pitch(release_speed=93.0, fetched_at=utc("2024-08-05")),
        *[make_pitch(game_pk=2, game_date="soon", release_speed=80.0)] * 2,
    ]
    for index, version in enumerate(versions):
        write_landing_file(tmp_path, "mlb_statcast", [version], part=f"part{index}")
    pitches_df = add_lineage_columns(
        feeds.STATCAST.fetch(lake.landing), "tracker", "2024-09-01T00:00:00"
    )
    lake.warehouse.replace(
        pitches_df.repartitionByRange(4, "fetched_at"), PITCHES_TABLE, "season"
    )
    return lake.warehouse.read(PITCHES_TABLE).inputFiles()


def filter_existing_files(files):
    return [file for file in files if Path(unquote(urlparse(file).path)).exists()]


def test_stale_source_blocks_only_its_downstream_mart(
    spark, lake, tmp_path, served, caplog
):
    def rebuild_as_of(as_of):
        return to_sorted_tuples(
            runs.rebuild_fresh_marts(spark, served, as_of=as_of, settings=lake.settings)
        )

    write_landing_file(
        tmp_path, "mlb_batting", [stint(hr=25, fetched_at=JUNE)], part="june"
    )
    refresh_history(lake, runs.MLB)
    assert rebuild_as_of("2024-05-01T00:00:00")[0] == (
        "mlb_batting",
        None,
        "error",
        False,
        None,
        None,
    )
    assert rebuild_as_of("2024-05-19T12:59:59") == [
        ("mlb_batting", 336, "warn", True, 2, 30),
        ("mlb_pitching", 336, "warn", True, 1, 100),
        ("mlb_schedules", 336, "warn", True, 1, 3),
    ]
    write_landing_file(
        tmp_path,
        "mlb_pitching",
        [stint(so=120, fetched_at=utc("2024-05-20T12:00"))],
        part="late",
    )
    refresh_history(lake, runs.MLB)
    assert rebuild_as_of("2024-06-05T12:00:00") == [
        ("mlb_batting", 0, "pass", True, 2, 35),
        ("mlb_pitching", 384, "error", False, 1, 100),
        ("mlb_schedules", 744, "error", False, 1, 3),
    ]
    alerts_df = lake.warehouse.read("ops.mlb_freshness_alerts")
    assert to_sorted_tuples(alerts_df.groupBy("status").count()) == [
        ("error", 5),
        ("warn", 3),
    ]
    assert "mlb_schedules is 744 hours old" in caplog.text


def test_correction_propagates_to_games_records_and_schedule(
    spark, lake, tmp_path, served
):
    def refresh():
        run_in_parallel(spark, lambda sport: refresh_history(lake, sport), SPORTS)
        return to_sorted_tuples(
            refresh_game_marts(spark, served, settings=lake.settings)
        )

    write_landing_file(tmp_path, "nfl_schedules", [game(gameday="2024-09-08")])
    assert refresh() == [("MLB", 2024, 1, 1, 2, 1, 4), ("NFL", 2024, 1, 0, 0, 0, 0)]
    write_landing_file(
        tmp_path, "mlb_schedules", [listing(r=3, ra=3, fetched_at=JUNE)], part="june"
    )
    assert refresh()[0] == ("MLB", 2024, 1, 1, 2, 0, 6)
    schedule_df = lake.warehouse.read("marts.fct_daily_schedule")
    assert to_sorted_tuples(schedule_df, "sport", "result") == [
        ("MLB", "tie"),
        ("NFL", None),
    ]


def test_failed_validation_preserves_existing_games_and_records(lake, served):
    lake, sport = lake.with_settings(from_stored=True), runs.MLB
    publish_games_and_records(lake, sport)
    original_rows = [
        to_sorted_tuples(mart.stored(lake))
        for mart in (sport.games, sport.team_seasons)
    ]

    def build_duplicate_games(*inputs):
        return sport.games.build(*inputs).union(sport.games.build(*inputs))

    with pytest.raises(DataQualityError, match="unique_key"):
        publish_games_and_records(
            lake,
            replace(sport, games=replace(sport.games, build=build_duplicate_games)),
        )
    assert [
        to_sorted_tuples(mart.stored(lake))
        for mart in (sport.games, sport.team_seasons)
    ] == original_rows


def test_compaction_retains_versions_current_at_or_after_cutoff(lake, small_files):
    columns = lake.warehouse.read(PITCHES_TABLE).columns
    report_df = compaction.compact_versions(
        lake.warehouse, PITCHES_TABLE, feeds.PITCH_KEY, CUTOFF_TIME
    )
    assert to_sorted_tuples(report_df) == [
        (None, 1, 2, 1, 1),
        (2023, 1, 1, 0, 0),
        (2024, 3, 4, 1, 3),
    ]
    stored_df = lake.warehouse.read(PITCHES_TABLE)
    assert stored_df.columns == columns
    assert to_sorted_tuples(stored_df, "fetched_at", "release_speed")[:3] == [
        (MAY, 80),
        (JUNE, 91),
        (JULY, 92),
    ]
    assert set(to_sorted_tuples(stored_df, "source", "ingested_at")) == {
        ("tracker", "2024-09-01T00:00:00")
    }
    assert lake.warehouse.partitions(PITCHES_TABLE, "season") == {None, 2024}
    assert filter_existing_files(small_files) == []

    compacted_rows = to_sorted_tuples(stored_df)
    compaction.compact_versions(
        lake.warehouse, PITCHES_TABLE, feeds.PITCH_KEY, CUTOFF_TIME, 1000
    )
    assert to_sorted_tuples(lake.warehouse.read(PITCHES_TABLE)) == compacted_rows
    assert len(lake.warehouse.read(PITCHES_TABLE).inputFiles()) == 4


def test_compaction_leaves_previous_run_files_for_retention_cleanup(
    spark, lake, small_files
):
    runs.compact_statcast(
        spark, lake.landing.folder, retention_cut=CUTOFF_TIME, settings=lake.settings
    )
    assert lake.warehouse.unused_files(PITCHES_TABLE) == sorted(small_files)


def test_failed_compaction_preserves_existing_table(lake, small_files, monkeypatch):
    original_rows = to_sorted_tuples(lake.warehouse.read(PITCHES_TABLE))
    monkeypatch.setattr(
        compaction, "retained_versions", lambda df, *_: with_failing_task(df)
    )
    with pytest.raises(Exception, match="source broke off"):
        compaction.compact_versions(
            lake.warehouse, PITCHES_TABLE, feeds.PITCH_KEY, CUTOFF_TIME
        )
    assert to_sorted_tuples(lake.warehouse.read(PITCHES_TABLE)) == original_rows
    assert filter_existing_files(small_files) == small_files
