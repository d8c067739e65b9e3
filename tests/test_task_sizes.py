"""Per-task sort size stays bounded as tables grow, and wide rows are shuffled only when needed."""

from dataclasses import replace
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from scorelake.cli import SESSION_CONFIG
from scorelake.mlb import feeds, incremental, runs, staging
from scorelake.mlb.backfill import backfill_statcast
from scorelake.operators import partitioning
from scorelake.plans.definitions import Mart
from scorelake.plans.refresh import refresh_history
from scorelake.plans.transform import transform
from scorelake.streaming.pitches import stream_statcast
from tests.events import recorded
from tests.rows import JUNE, MAY, land_baseball, make_pitch, stint
from tests.support import create_df, write_landing_file, to_sorted_tuples

NUM_GAMES = 1500
ROWS_PER_SORT = 100


@pytest.fixture
def baseball(tmp_path):
    return land_baseball(tmp_path)


@pytest.fixture
def refetched(tmp_path, monkeypatch):
    """A landing zone with one file: two versions per pitch, 30 times the per-task sort limit."""
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", ROWS_PER_SORT)
    versions = [
        make_pitch(game_pk=n, fetched_at=fetched_at)
        for n in range(NUM_GAMES)
        for fetched_at in (MAY, JUNE)
    ]
    return write_landing_file(tmp_path, "mlb_statcast", versions)


def test_compaction_writes_large_file_with_bounded_sort_size(spark, lake, refetched):
    runs.ingest_statcast(spark, refetched, settings=lake.settings)
    with recorded(spark) as events:
        report_df = runs.compact_statcast(
            spark,
            refetched,
            retention_cut="2024-07-01T00:00:00",
            settings=lake.settings,
        )
    assert to_sorted_tuples(report_df) == [(2024, 1, 2 * NUM_GAMES, 1, NUM_GAMES)]
    retained_rows = to_sorted_tuples(
        lake.bronze.read("mlb.statcast"), *feeds.PITCH_KEY, "fetched_at"
    )
    assert retained_rows == [(n, 1, 1, JUNE) for n in range(NUM_GAMES)]
    assert events.largest_sort() <= 2 * ROWS_PER_SORT


def test_skips_repartition_for_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", ROWS_PER_SORT)
    uniform_df = spark.range(3000)
    skewed_df = uniform_df.selectExpr("if(id % 3 = 0, 0, id) AS id")
    assert partitioning.estimate_sort_partitions(uniform_df, ["id"]) == 30
    assert partitioning.repartition_by_key(skewed_df, ["id"]) is skewed_df


def test_serving_load_avoids_sort_that_could_spill(spark, lake, baseball):
    refresh_history(lake, runs.MLB)
    with recorded(spark) as events:
        report_df = runs.load_serving(spark, baseball, settings=lake.settings)
    pitch_counts = to_sorted_tuples(
        report_df.filter("table_name = 'statcast'"), "season", "serving_rows"
    )
    assert pitch_counts == [(None, 1), (2023, 1), (2024, 2)]
    assert not events.sorts_by("season")


def test_cli_session_config_loads_many_seasons_without_sorting(spark, lake, baseball):
    seasons = range(2005, 2025)
    refresh_history(lake, runs.MLB)
    pitches_df = lake.bronze.read("mlb.statcast").drop("season")
    history_df = pitches_df.crossJoin(create_df(spark, "season INT", *zip(seasons)))
    lake.bronze.replace(history_df, "mlb.statcast", "season")
    session = spark.newSession()
    single_scan_task_config = {"spark.sql.files.minPartitionNum": "1"}
    for option, value in (SESSION_CONFIG | single_scan_task_config).items():
        if session.conf.isModifiable(option):
            session.conf.set(option, value)
    with recorded(session) as events:
        report_df = runs.load_serving(session, baseball, settings=lake.settings)
    pitch_counts = to_sorted_tuples(
        report_df.filter("table_name = 'statcast'"), "season", "serving_rows"
    )
    assert pitch_counts == [(season, 4) for season in seasons]
    assert events.memory_of_writes() == 0


def test_full_refresh_collects_only_row_count_metrics(spark, lake, baseball):
    with recorded(spark) as events:
        refresh_history(lake, runs.MLB)
    assert lake.serving.partitions("raw_mlb.statcast", "season") == {None, 2023, 2024}
    assert not events.sorts_by("season")
    metrics = [node["simpleString"] for node in events.operators("CollectMetrics")]
    assert metrics and not any("collect_set" in metric for metric in metrics)


def test_reingest_days_does_not_sort_by_season(spark, settings, baseball):
    runs.ingest_statcast(spark, baseball, settings=settings)
    with recorded(spark) as events:
        report_df = incremental.reingest_days(
            spark,
            baseball,
            first_day="2024-04-02",
            last_day="2024-04-30",
            settings=settings,
        )
    assert to_sorted_tuples(report_df, "season", "row_count") == [(2024, 2)]
    assert not events.sorts_by("season")


def test_reports_date_range_per_ingest_without_sorting(spark, lake, baseball, tmp_path):
    days = ["2024-09-29", "2024-04-30", "2024-04-31", "2024-04-10", "2024-03-28"]
    write_landing_file(
        tmp_path,
        "mlb_statcast",
        [make_pitch(game_date=day) for day in days],
        part="more",
    )
    previous_run_lake = lake.with_settings(run_time="2024-10-01T00:00:00")
    runs.ingest_statcast(spark, baseball, settings=previous_run_lake.settings)
    with recorded(spark) as events:
        report_df = incremental.reingest_days(
            spark,
            baseball,
            first_day="2024-04-02",
            last_day="2024-05-31",
            settings=lake.settings,
        )
        assert to_sorted_tuples(report_df) == [
            (2024, previous_run_lake.run_time, 3, date(2024, 3, 28), date(2024, 9, 29)),
            (2024, lake.run_time, 3, date(2024, 4, 2), date(2024, 4, 30)),
        ]
    assert not events.operators("Sort")


def test_large_micro_batch_has_bounded_sort_size(spark, settings, refetched):
    with recorded(spark) as events:
        stored_df = stream_statcast(spark, refetched, settings=settings)
    assert stored_df.count() == 2 * NUM_GAMES
    assert events.largest_sort() <= 2 * ROWS_PER_SORT
    assert not events.sorts_by("season")


def test_ingest_does_not_sort(spark, settings, baseball):
    with recorded(spark) as events:
        stored_df = runs.ingest_statcast(
            spark, baseball, first_day="2023-01-01", settings=settings
        )
    assert to_sorted_tuples(stored_df, "game_pk", "season") == [
        (0, 2023),
        (1, 2024),
        (2, 2024),
    ]
    assert events.operators("WriteFiles") and not events.operators("Sort")


def test_weekly_refresh_does_not_sort_by_season(spark, settings, baseball):
    with recorded(spark) as events:
        report_df = runs.weekly_refresh(spark, baseball, settings=settings)
    assert to_sorted_tuples(report_df, "status") == [("written",)] * 8
    assert not events.sorts_by("season")


def test_column_type_change_rewrites_table_without_sorting(spark, lake):
    lake.bronze.replace(
        create_df(spark, "balls INT, season INT", (3, 2023)), "mlb.counts", "season"
    )
    changed_type_df = create_df(spark, "balls STRING, season INT", ("2", 2024))
    with recorded(spark) as events:
        lake.bronze.replace_partitions(changed_type_df, "mlb.counts", "season")
    assert to_sorted_tuples(lake.bronze.read("mlb.counts")) == [
        ("2", 2024),
        ("3", 2023),
    ]
    assert not events.sorts_by("season")


def test_resumable_refresh_does_not_sort_by_season(spark, settings, baseball):
    with recorded(spark) as events:
        report_df = runs.run_resumable_refresh(
            spark, baseball, run_id="weekly", settings=settings
        )
    assert to_sorted_tuples(report_df.filter("task = 'load'"), "row_count") == [(6,)]
    assert not events.sorts_by("season")


def test_backfill_partitions_by_season_without_sorting(spark, settings, baseball):
    with recorded(spark) as events:
        report_df = backfill_statcast(
            spark, baseball, run_id="history", settings=settings
        )
    assert to_sorted_tuples(report_df, "season", "row_count") == [
        (None, 1),
        (2023, 1),
        (2024, 2),
    ]
    assert not events.sorts_by("season")


def test_builds_marts_and_sources_without_sorting_by_season(spark, lake, baseball):
    with recorded(spark) as events:
        refresh_history(lake, runs.MLB)
        report_df = runs.rebuild_marts(spark, baseball, settings=lake.settings)
    assert to_sorted_tuples(
        report_df.filter("model = 'stg_mlb_statcast'"), "row_count"
    ) == [(4,)]
    assert not events.sorts_by("season")


def test_large_view_validation_has_bounded_shuffle_reads(
    spark, lake, baseball, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", ROWS_PER_SORT)
    num_games = 3 * ROWS_PER_SORT * spark.sparkContext.defaultParallelism
    write_landing_file(
        tmp_path,
        "mlb_statcast",
        [make_pitch(game_pk=n) for n in range(4, num_games)],
        part="more",
    )
    write_landing_file(
        tmp_path,
        "mlb_batting",
        [stint(hr=25, fetched_at=JUNE)] * num_games,
        part="copies",
    )
    refresh_history(lake, runs.MLB)
    with recorded(spark) as events:
        report_df = runs.rebuild_marts(spark, baseball, settings=lake.settings)
    metrics_by_model = {
        model: metrics
        for model, *metrics in to_sorted_tuples(
            report_df, "model", "row_count", "total"
        )
    }
    assert metrics_by_model["stg_mlb_statcast"] == [num_games, None]
    assert (
        metrics_by_model["stg_mlb_batting"]
        == metrics_by_model["fct_mlb_batting_season"]
        == [2, 35]
    )
    assert events.largest_shuffle_read() <= 2 * ROWS_PER_SORT


def test_large_season_row_groups_fit_sort_limit(spark, settings, refetched):
    (file,) = runs.ingest_statcast(spark, refetched, settings=settings).inputFiles()
    row_groups = pq.read_metadata(file).to_dict()["row_groups"]
    assert [group["num_rows"] for group in row_groups] == [ROWS_PER_SORT] * 30


def test_sized_session_inherits_config_without_modifying_parent(spark):
    num_partitions = 100 * spark.sparkContext.defaultParallelism
    options = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.executor.memory": "7g",
    }
    parent_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    original_config = parent_session.conf.getAll
    sized_session = partitioning.create_sized_session(
        parent_session, num_partitions * partitioning.ROWS_PER_SORT
    )
    assert parent_session.conf.getAll == original_config | options
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_session.conf.get("spark.sql.shuffle.partitions") == str(num_partitions)


def test_merge_shuffles_full_rows_only_for_changed_games(spark, settings, tmp_path):
    # Use synthetic random hex strings so shuffle compression cannot hide their size.
    descriptions = [Random(n).randbytes(5000).hex() for n in range(200)]
    landing_dir = write_landing_file(
        tmp_path,
        "mlb_statcast",
        [make_pitch(game_pk=n, des=text) for n, text in enumerate(descriptions)],
    )
    incremental.merge_statcast(spark, landing_dir, settings=settings)
    late_rows = [
        make_pitch(game_pk=0, des="corrected", fetched_at=JUNE),
        make_pitch(game_pk=None, des="no game"),
    ]
    write_landing_file(tmp_path, "mlb_statcast", late_rows * 2, part="june")
    with recorded(spark) as events:
        merged_df = incremental.merge_statcast(spark, landing_dir, settings=settings)
    expected = [(None, "no game"), *enumerate(["corrected", *descriptions[1:]])]
    assert to_sorted_tuples(merged_df, "game_pk", "des") == expected
    assert events.shuffled_bytes() < sum(map(len, descriptions)) / 10


def test_mart_input_view_is_validated_and_materialized_in_one_pass(
    spark, lake, baseball
):
    loads = refresh_history(lake, runs.MLB)
    passthrough_mart = Mart(
        name="stints", build=lambda stints_df: stints_df, inputs=[staging.BATTING]
    )
    sport = replace(
        runs.MLB, seeds=[], views=[staging.BATTING], marts=[passthrough_mart]
    )
    with recorded(spark) as events:
        report_df = transform(lake, sport, loads)
    assert to_sorted_tuples(
        report_df.filter("layer = 'staging'"), "row_count", "total"
    ) == [(2, 30)]
    # Only the mart build scans the materialized view; its quality check then scans the mart.
    assert events.scanned_rows("Scan parquet ") == 2 + 2


@pytest.mark.parametrize("listed_ids", [0, 100])
def test_merge_shuffles_full_rows_only_for_duplicate_or_recent_pitches(
    spark, settings, tmp_path, monkeypatch, listed_ids
):
    monkeypatch.setattr("scorelake.sinks.merge.MAX_LISTED_IDS", listed_ids)
    # Use synthetic random hex strings so shuffle compression cannot hide their size.
    descriptions = [Random(n).randbytes(5000).hex() for n in range(200)]
    initial_rows = [
        make_pitch(game_pk=n % 50, pitch_number=n, des=text)
        for n, text in enumerate(descriptions)
    ]
    corrections = [
        row | {"des": "corrected", "fetched_at": JUNE} for row in initial_rows[:50]
    ]
    for part, rows in (
        ("may", [*initial_rows, initial_rows[0]]),
        ("june", corrections),
    ):
        landing_dir = write_landing_file(tmp_path, "mlb_statcast", rows, part)
        with recorded(spark) as events:
            merged_df = incremental.merge_statcast(
                spark, landing_dir, settings=settings
            )
        assert merged_df.count() == len(descriptions)
        assert events.shuffled_bytes() < sum(map(len, descriptions)) / 10
        joins = (node["simpleString"] for node in events.operators("SortMergeJoin"))
        assert not any("LeftSemi" in join for join in joins)
    assert to_sorted_tuples(merged_df, "pitch_number", "des") == [
        *enumerate(["corrected"] * 50 + descriptions[50:])
    ]
