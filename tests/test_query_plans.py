"""Test physical plans for regressions in the optimizations that jobs need to scale."""

import re

import pytest

from scorelake.mlb import feeds, marts, pitch_reports, season_reports, staging
from scorelake.mlb.runs import MLB
from scorelake.nba import feeds as nba_feeds
from scorelake.nba.runs import NBA
from scorelake.nfl import staging as nfl_staging
from scorelake.nfl.runs import NFL
from scorelake.nhl import staging as nhl_staging
from scorelake.nhl.runs import NHL
from scorelake.sources.landing import LandingZone
from tests.rows import MAY, game
from tests.support import write_landing_file, physical_plan, session_config

MODELS = [
    model for sport in (MLB, NFL, NBA, NHL) for model in (*sport.views, *sport.marts)
]


@pytest.fixture
def landing(spark, sample_zone):
    return LandingZone(spark, sample_zone)


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with session_config(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def operators(df):
    """Return the operator names in the physical plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def get_scan_detail(df, field_name):
    return re.search(rf"^{field_name}: (.*)", physical_plan(df), re.MULTILINE)[1]


@pytest.mark.parametrize("model", MODELS, ids=str)
def test_models_avoid_python_udfs_and_use_equi_joins(landing, model):
    plan = " ".join(operators(model.from_landing(landing)))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_ingest_pushes_down_filters_and_does_not_shuffle(landing):
    pitches_df = feeds.fetch_pitches(landing, "2024-04-01", "2024-04-30")
    assert "GreaterThanOrEqual(game_date,2024-04-01)" in get_scan_detail(
        pitches_df, "PushedFilters"
    )
    schedules_df = feeds.fetch_schedules(landing, 2024)
    assert "EqualTo(season,2024)" in get_scan_detail(schedules_df, "PushedFilters")
    assert "Exchange" not in operators(pitches_df) + operators(schedules_df)


def test_endpoint_filter_is_pushed_down_and_json_is_parsed_once(landing):
    games_df = nba_feeds.SCHEDULES.from_landing(landing).where("game_id IS NOT NULL")
    assert "EqualTo(endpoint,nba_schedules)" in get_scan_detail(
        games_df, "PushedFilters"
    )
    assert physical_plan(games_df).count("parseJson") == 1


def test_report_prunes_unused_columns(spark, sample_zone):
    read_schema = get_scan_detail(
        pitch_reports.estimate_speed_percentiles(spark, sample_zone), "ReadSchema"
    )
    required_columns = {
        *feeds.PITCH_KEY,
        "fetched_at",
        "game_date",
        "pitch_type",
        "release_speed",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns


@pytest.mark.parametrize("view", [staging.STATCAST, nhl_staging.GAME_STATS], ids=str)
def test_duplicates_are_dropped_before_single_shuffle(landing, view):
    plan = operators(view.from_landing(landing))
    assert plan.count("Exchange") == 1
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")


def test_batting_leaders_applies_top_k_limit_before_shuffle(spark, sample_zone):
    plan = " ".join(operators(season_reports.batting_leaders(spark, sample_zone)))
    assert plan.count("WindowGroupLimit Exchange") == 2


def test_team_lookup_uses_broadcast_join(landing):
    plan = operators(marts.GAMES.from_landing(landing))
    assert (plan.count("BroadcastHashJoin"), plan.count("Exchange")) == (2, 1)


def test_play_by_play_join_splits_skewed_partitions(spark, tmp_path, settings):
    base_play = {"season": 2024, "fetched_at": MAY}
    plays = [
        base_play | {"game_id": n % 50 if n % 3 else 1, "play_id": n}
        for n in range(30_000)
    ]
    write_landing_file(tmp_path, "nfl_play_by_play", plays)
    zone = write_landing_file(
        tmp_path, "nfl_schedules", [game(game_id=n) for n in range(50)]
    )
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_config(spark, skew_config):
        staged_df = nfl_staging.stage_play_by_play(spark, zone, settings=settings)
        assert len(staged_df.collect()) == len(plays)
        assert "skew=true" in physical_plan(staged_df)
