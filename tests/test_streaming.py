"""Streaming jobs produce the same tables regardless of arrival order and recover from crashes."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from scorelake.errors import DataQualityError
from scorelake.operators import partitioning
from scorelake.streaming import pitches, responses, runner
from tests.events import recorded
from tests.rows import JULY, JUNE, MAY, make_pitch, response
from tests.support import write_landing_file, to_sorted_tuples, utc

STREAMS = {
    pitches.stream_statcast: "mlb_statcast",
    pitches.stream_game_lines: "mlb_statcast",
    responses.stream_schedules: "api_responses",
    responses.stream_fetch_health: "api_responses",
}


@pytest.fixture(params=["in order", "backwards with crashes"])
def follow(request, spark, tmp_path, settings, monkeypatch):
    """Return a runner that lands one batch at a time and restarts the stream for each.

    Crashes are injected after a batch's tables are written but before Spark commits the
    checkpoint, so the next start replays the batch.
    """

    def run_and_crash(lake, stream, table, write_batch, *args, **kwargs):
        def write_and_crash(batch_df, batch_time):
            write_batch(batch_df, batch_time)
            raise OSError("power cut")

        runner.run_stream(lake, stream, table, write_and_crash, *args, **kwargs)

    def run(job, batches):
        inject_faults = request.param != "in order"
        for index, rows in enumerate(reversed(batches) if inject_faults else batches):
            landing_dir = write_landing_file(
                tmp_path, STREAMS[job], rows, part=f"delivery{index}"
            )
            if inject_faults:
                with monkeypatch.context() as patch:
                    patch.setattr(f"{job.__module__}.run_stream", run_and_crash)
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        job(spark, landing_dir, settings=settings)
            result_df = job(spark, landing_dir, settings=settings)
        return result_df

    return run


def make_games_response(response_id, fetched_at, *scores, endpoint="nba_schedules"):
    games = [
        {
            "gameId": 7,
            "homeTeam": {"abbrev": "A", "score": home},
            "awayTeam": {"score": away},
        }
        for home, away in scores
    ]
    body = json.dumps({"games": games})
    return response(endpoint, body, response_id=response_id, fetched_at=fetched_at)


def test_writes_each_pitch_version_to_bronze_exactly_once(follow):
    invalid_date_pitch = make_pitch(game_pk=2, game_date="soon")
    batches = [
        [make_pitch(), make_pitch(), invalid_date_pitch],
        [make_pitch(fetched_at=JUNE), make_pitch(), invalid_date_pitch],
    ]
    stored_df = follow(pitches.stream_statcast, batches)
    assert to_sorted_tuples(
        stored_df, "game_pk", "fetched_at", "season", "destination", "source"
    ) == [
        (1, MAY, 2024, "bronze", "pybaseball.statcast"),
        (1, JUNE, 2024, "bronze", "pybaseball.statcast"),
        (2, MAY, None, "quarantine", "pybaseball.statcast"),
    ]


@pytest.mark.parametrize("listed_ids", [0, 100])
def test_scans_batch_once_for_summary_and_once_per_table_receiving_rows(
    spark, tmp_path, settings, monkeypatch, listed_ids
):
    monkeypatch.setattr("scorelake.sinks.merge.MAX_LISTED_IDS", listed_ids)
    valid_date_rows = [
        make_pitch(),
        make_pitch(),
        make_pitch(game_pk=None),
        make_pitch(game_pk=None),
    ]
    mixed_rows = [
        *valid_date_rows,
        make_pitch(game_pk=2, game_date=None),
        make_pitch(game_pk=3, game_date="soon"),
    ]
    for index, (batch, expected_scans) in enumerate(
        [(mixed_rows, 3), (mixed_rows, 3), (valid_date_rows, 2), ([], 1)]
    ):
        landing_dir = write_landing_file(
            tmp_path, "mlb_statcast", batch, part=f"delivery{index}"
        )
        with recorded(spark) as events:
            stored_df = pitches.stream_statcast(spark, landing_dir, settings=settings)
        assert events.scanned_rows("Scan ExistingRDD") == expected_scans * len(batch)
    # A pitch with a null game_pk never matches a stored row, so each batch inserts it once.
    assert to_sorted_tuples(stored_df, "game_pk", "destination") == [
        *[(None, "bronze")] * 3,
        (1, "bronze"),
        (2, "quarantine"),
        (3, "quarantine"),
    ]


def test_deduplicates_hot_key_before_shuffle(spark, tmp_path, settings, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", 100)
    landing_dir = write_landing_file(
        tmp_path,
        "mlb_statcast",
        [make_pitch()] * 500 + [make_pitch(game_pk=n) for n in range(50)],
    )
    with recorded(spark) as events:
        stored_df = pitches.stream_statcast(spark, landing_dir, settings=settings)
    assert stored_df.count() == 50
    assert events.largest_shuffle_read() <= 100


def test_correction_reassigns_or_removes_pitch_in_game_lines(follow):
    initial_batch = [
        make_pitch(pa_event="walk"),
        make_pitch(game_pk=9000),
        make_pitch(game_pk=20_000, release_speed=0.0),
    ]
    corrections = [
        make_pitch(
            pitcher=2, pa_event="strikeout", release_speed=99.0, fetched_at=JUNE
        ),
        make_pitch(game_pk=9000, pitcher=None, fetched_at=JUNE),
    ]
    assert to_sorted_tuples(
        follow(pitches.stream_game_lines, [initial_batch, corrections])
    ) == [
        (1, 2, 1, 1, 1, 0, 0, 99.0),
        (20_000, 1, 1, 0, 0, 0, 0, None),
    ]


def test_keeps_latest_record_per_game(follow):
    scheduled = make_games_response(1, MAY, (None, None))
    played = make_games_response(3, JUNE, (0, 1), (9, 1))
    nhl_response = make_games_response(2, MAY, (2, 2), endpoint="nhl_schedules")
    error_response = make_games_response(4, JULY, (0, 5)) | {"http_status": 500}
    games_df = follow(
        responses.stream_schedules,
        [[scheduled, nhl_response], [played, error_response]],
    )
    assert to_sorted_tuples(games_df, "sport", "game_id", "home_score", "result") == [
        ("NBA", 7, 9, "home_win"),
        ("NHL", 7, 2, "tie"),
    ]


def test_fetch_health_counts_late_responses_in_event_time_week(follow):
    sunday = utc("2024-05-05T00:00:00")
    saturday = utc("2024-05-04T23:59:59.999999")
    first_batch = [
        response("a", "{}", fetched_at=sunday),
        response("a", "{}", fetched_at=saturday),
    ]
    # Synthetic responses simulate a blocked source and a failing source.
    second_batch = [
        response("a", "<HTML>"),
        response("a", None),
        response("a", "", http_status=429),
    ]
    assert to_sorted_tuples(
        follow(responses.stream_fetch_health, [first_batch, second_batch])
    ) == [
        ("a", utc("2024-04-28T00:00:00"), 1, 0, 0, 0, 0.0, False),
        ("a", sunday, 4, 1, 1, 1, 0.75, True),
    ]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_creates_empty_tables_before_first_batch(spark, tmp_path, settings, job):
    (tmp_path / f"{STREAMS[job]}.parquet").mkdir()
    assert job(spark, str(tmp_path), settings=settings).isEmpty()


def test_stream_fails_to_resume_after_target_table_is_dropped(
    spark, lake, tmp_path, settings
):
    landing_dir = write_landing_file(tmp_path, "mlb_statcast", [make_pitch()])
    pitches.stream_statcast(spark, landing_dir, table="mlb.live", settings=settings)
    spark.sql(f"DROP TABLE {lake.bronze.name('mlb.live')}")
    with pytest.raises(DataQualityError, match="mlb.live is gone"):
        pitches.stream_statcast(spark, landing_dir, table="mlb.live", settings=settings)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, settings
):
    landing_dir = write_landing_file(tmp_path, "api_responses", [response("a", "{}")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            responses.stream_fetch_health,
            spark,
            landing_dir,
            every="1 second",
            settings=settings,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_landing_file(
                tmp_path, "api_responses", [response("b", "{}")], part="later"
            )
            # The first call can return early if a file listing was already in progress.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result(), "endpoint") == [("a",), ("b",)]
