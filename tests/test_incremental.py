"""Test that backfills, re-ingestion and incremental loads match a full rebuild."""

from dataclasses import replace
from datetime import date

import pytest

from scorelake.mlb import incremental, marts
from scorelake.mlb.backfill import backfill_statcast
from scorelake.plans.progress import ProgressTracker
from tests.rows import JULY, JUNE, land_baseball, make_pitch, stint
from tests.support import assert_same_rows, write_landing_file, to_sorted_tuples

NEXT_WEEK = "2025-01-08T00:00:00"


def test_backfill_resumes_after_last_completed_season(spark, lake, tmp_path, settings):
    landing_dir = land_baseball(tmp_path)
    first_run_df = backfill_statcast(
        spark, landing_dir, run_id="all", max_seasons=1, settings=settings
    )
    assert to_sorted_tuples(first_run_df, "season") == [(2023,)]
    first_run_files = set(lake.bronze.read("mlb.statcast").inputFiles())

    assert to_sorted_tuples(
        backfill_statcast(spark, landing_dir, run_id="all", settings=settings)
    ) == [
        (None, 1, 1, None, None, 2),
        (2023, 1, 1, date(2023, 6, 1), date(2023, 6, 1), 1),
        (2024, 2, 2, date(2024, 4, 1), date(2024, 4, 2), 2),
    ]
    assert first_run_files < set(lake.bronze.read("mlb.statcast").inputFiles())
    assert to_sorted_tuples(
        lake.bronze.read("quarantine.mlb_statcast"), "game_date"
    ) == [("04/03/2024",)]


def test_backfill_retry_is_idempotent_when_progress_was_not_saved(
    spark, tmp_path, settings, monkeypatch
):
    def raise_interrupt(*_args):
        raise KeyboardInterrupt

    landing_dir = land_baseball(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ProgressTracker, "finish", raise_interrupt)
        backfill_statcast(spark, landing_dir, run_id="all", settings=settings)
    seasons_df = backfill_statcast(spark, landing_dir, run_id="all", settings=settings)
    assert to_sorted_tuples(seasons_df, "season", "row_count") == [
        (None, 1),
        (2023, 1),
        (2024, 2),
    ]


def test_reingest_preserves_rows_outside_date_range(spark, lake, tmp_path, settings):
    backfill_statcast(spark, land_baseball(tmp_path), run_id="all", settings=settings)
    refetched_rows = [
        make_pitch(game_pk=7, game_date="2024-04-02"),
        make_pitch(game_pk=8, game_date="2024-04-09"),
    ]
    landing_dir = write_landing_file(tmp_path / "new", "mlb_statcast", refetched_rows)
    next_week_settings = replace(settings, run_time=NEXT_WEEK)
    for last_day in ("2024-04-08", "2024-04-08", "2024-01-01"):
        incremental.reingest_days(
            spark,
            landing_dir,
            first_day="2024-04-02",
            last_day=last_day,
            settings=next_week_settings,
        )
        stored_rows = to_sorted_tuples(
            lake.bronze.read("mlb.statcast"), "game_pk", "ingested_at"
        )
        assert stored_rows == [
            (0, settings.run_time),
            (1, settings.run_time),
            (7, NEXT_WEEK),
        ]


def test_merge_moves_corrected_pitch_to_new_season(spark, tmp_path, settings):
    landing_dir = write_landing_file(
        tmp_path,
        "mlb_statcast",
        [make_pitch(game_date="2023-04-01"), make_pitch(game_pk=9000)],
    )
    incremental.merge_statcast(spark, landing_dir, settings=settings)
    write_landing_file(
        tmp_path,
        "mlb_statcast",
        [make_pitch(fetched_at=JUNE), make_pitch(pitch_number=2)],
        part="refetch",
    )
    merged_df = incremental.merge_statcast(
        spark, landing_dir, settings=replace(settings, run_time=NEXT_WEEK)
    )
    assert to_sorted_tuples(
        merged_df, "game_pk", "pitch_number", "season", "action"
    ) == [
        (1, 1, 2024, "updated"),
        (1, 2, 2024, "inserted"),
        (9000, 1, 2024, "unchanged"),
    ]


def test_merge_skips_rows_before_fetched_since(spark, tmp_path, settings):
    landing_dir = write_landing_file(
        tmp_path, "mlb_statcast", [make_pitch(), make_pitch(game_pk=2, fetched_at=JUNE)]
    )
    cutoff = JUNE.replace(tzinfo=None).isoformat()
    merged_df = incremental.merge_statcast(
        spark, landing_dir, fetched_since=cutoff, settings=settings
    )
    assert to_sorted_tuples(merged_df, "game_pk") == [(2,)]


@pytest.mark.parametrize("listed_ids", [0, 100])
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, settings, monkeypatch, listed_ids
):
    def refresh(run_time):
        run_settings = replace(settings, run_time=run_time)
        return incremental.refresh_batting_seasons(
            spark, str(tmp_path), settings=run_settings
        )

    monkeypatch.setattr("scorelake.sinks.merge.MAX_LISTED_IDS", listed_ids)
    write_landing_file(
        tmp_path,
        "mlb_batting",
        [stint(hr=10), stint(stint=2, hr=1), stint(player_id=2, hr=5)],
    )
    refresh("2024-06-01T00:00:00")
    new_rows = [
        stint(stint=2, hr=3),
        stint(stint=2, hr=3),
        stint(season=2019),
        stint(player_id=None),
    ]
    write_landing_file(
        tmp_path,
        "mlb_batting",
        [row | {"fetched_at": JULY} for row in new_rows],
        part="july",
    )

    facts_df = refresh("2024-08-01T00:00:00")
    assert to_sorted_tuples(facts_df, "player_id", "season", "home_runs", "action") == [
        (1, 2019, 0, "inserted"),
        (1, 2024, 13, "updated"),
        (2, 2024, 5, "unchanged"),
    ]
    rebuilt_df = marts.build_batting_seasons(spark, str(tmp_path), settings=settings)
    assert_same_rows(facts_df.select(rebuilt_df.columns), rebuilt_df)
    files = facts_df.inputFiles()
    assert refresh("2024-09-01T00:00:00").inputFiles() == files


def test_applies_late_arriving_rows_with_old_fetch_time(spark, tmp_path, settings):
    landing_dir = write_landing_file(
        tmp_path, "mlb_batting", [stint(h=1, fetched_at=JUNE)]
    )
    incremental.refresh_batting_seasons(spark, landing_dir, settings=settings)
    late_rows = [
        stint(stint=2, h=5, fetched_at=JUNE),
        stint(player_id=2, h=3),
        stint(h=99),
    ]
    write_landing_file(tmp_path, "mlb_batting", late_rows, part="late delivery")
    facts_df = incremental.refresh_batting_seasons(
        spark, landing_dir, settings=settings
    )
    assert to_sorted_tuples(facts_df, "player_id", "hits") == [(1, 6), (2, 3)]
