"""Test that each data quality check detects the issue it targets."""

import json
import math
from dataclasses import replace
from datetime import timedelta

import pytest

from scorelake.cross_sport.schedule import build_daily_schedule
from scorelake.errors import DataQualityError
from scorelake.mlb import runs
from scorelake.mlb.audits import audit_responses
from scorelake.mlb.leaderboards import ingest_batter_leaderboard
from scorelake.mlb.teams import TEAMS, load_team_seed
from scorelake.operators.lineage import add_lineage_columns
from scorelake.quality import checks
from scorelake.quality.bronze import check_bronze_tables, require_bronze_tables
from scorelake.quality.feeds import box_score_totals, feed_corrections
from scorelake.quality.model_tests import ValidationResult, run_tests
from scorelake.quality.reconcile import compare_contents
from scorelake.quality.stored import audit_bronze, audit_serving
from scorelake.sources.schemas import LANDED_SCHEMAS
from tests.rows import JUNE, MAY, game, land_baseball, listing, response
from tests.support import (
    create_df,
    write_landing_file,
    make_teams,
    to_sorted_tuples,
    utc,
)

TEAM_CODES = [team["abbrev"] for team in make_teams()]


def test_count_nulls_includes_nan_but_not_empty_strings_or_infinity(spark):
    df = create_df(
        spark, "name STRING, era DOUBLE", ("", math.nan), ("x", math.inf), ("y", None)
    )
    assert to_sorted_tuples(checks.count_nulls(df, df.columns)) == [
        ("era", 3, 2, False),
        ("name", 3, 0, True),
    ]


def test_key_profile_distinguishes_duplicates_from_refetches(spark):
    versions = [
        (1, MAY),
        (1, MAY),
        (1, JUNE),
        (2, MAY),
        (2, MAY),
        (3, MAY),
        (None, MAY),
    ]
    profile_df = checks.profile_key_uniqueness(
        create_df(spark, "id INT, fetched_at TIMESTAMP", *versions), ["id"]
    )
    assert profile_df.first().asDict() == {
        "total_rows": 7,
        "null_key_rows": 1,
        "distinct_keys": 3,
        "duplicate_keys": 2,
        "refetched_keys": 1,
        "repeated_rows": 2,
        "max_rows_per_key": 3,
        "passed": False,
    }


def test_correction_delay_uses_fetch_time_of_changed_value(spark):
    df = create_df(
        spark,
        "id INT, runs INT, note STRING, hits INT, fetched_at TIMESTAMP",
        (1, None, "a", 1, MAY),
        (1, 2, "changed back later", 1, MAY + timedelta(days=7)),
        (1, 2, "changed back later", 1, MAY + timedelta(days=7)),
        (1, 2, "a", 1, MAY + timedelta(days=200)),
        (2, 5, "b", 3, MAY),
        (2, 5, "b", 3, MAY),
    )
    corrections_df = checks.count_column_corrections(df, ["id"])
    assert to_sorted_tuples(corrections_df) == [
        ("hits", 1, 0, None),
        ("note", 1, 1, 200),
        ("runs", 1, 1, 7),
    ]


def test_detects_corrections_in_api_responses(spark, tmp_path):
    def make_schedule_body(score):
        return json.dumps({"games": [{"gameId": 1, "homeTeam": {"score": score}}]})

    fetches = [
        ("nba_schedules", 0, make_schedule_body(7)),
        ("nba_schedules", 0, make_schedule_body(100)),
        ("nba_schedules", 7, make_schedule_body(102)),
        ("nba_schedules", 200, make_schedule_body(102)),
        ("custom_batter", 0, "player_id,xba\n1,.250"),
        ("custom_batter", 3, "player_id,xwoba\n1,.400"),
        ("custom_batter", 9, "player_id,xba\n1,.260"),
        ("custom_batter", 30, "player_id,xwoba\n1,.400"),
    ]
    responses = [
        response(
            endpoint,
            body,
            response_id=index,
            fetched_at=MAY + timedelta(days=day_offset),
        )
        for index, (endpoint, day_offset, body) in enumerate(fetches)
    ]
    for dataset in LANDED_SCHEMAS:
        zone = write_landing_file(
            tmp_path, dataset, responses if dataset == "api_responses" else []
        )
    corrections_df = feed_corrections(spark, zone).filter("corrected_keys > 0")
    assert to_sorted_tuples(
        corrections_df, "table_name", "column_name", "max_delay_days"
    ) == [
        ("api_responses.custom_batter", "xba", 9),
        ("api_responses.nba_schedules", "home_score", 7),
    ]


def test_flags_seasons_with_anomalous_row_counts(spark):
    row_counts = {2020: 1, 2021: 2, 2022: 4, 2023: 8, 2024: 9, None: 50}
    rows = [
        ("logs", season) for season, count in row_counts.items() for _ in range(count)
    ]
    feeds_df = create_df(spark, "feed STRING, season INT", *rows)
    flagged_df = checks.check_season_volumes(feeds_df, "feed", ["logs"], 0.5, 2).filter(
        "status != 'ok'"
    )
    assert to_sorted_tuples(flagged_df, "season", "status") == [
        (2020, "low"),
        (2024, "high"),
    ]


def test_flags_missing_seasons_and_feeds_as_low_volume(spark):
    rows = [
        ("a", 2021),
        ("a", 2022),
        ("a", 2023),
        ("b", 2021),
        ("b", 2023),
        ("b", 1900),
    ]
    feeds_df = create_df(spark, "feed STRING, season INT", *rows)
    flagged_df = checks.check_season_volumes(
        feeds_df, "feed", ["a", "b", "c"], 0.5, 2
    ).filter("status = 'low'")
    expected = [("b", 2022, 0), ("c", 2021, 0), ("c", 2022, 0), ("c", 2023, 0)]
    assert to_sorted_tuples(flagged_df, "feed", "season", "row_count") == expected


def test_box_score_check_reports_team_without_player_rows(spark, tmp_path, settings):
    teams = {
        "homeTeam": {"abbrev": "A", "score": 100},
        "awayTeam": {"abbrev": "B", "score": 90},
    }
    body = json.dumps({"games": [{"gameId": 1} | teams, {"gameId": 2} | teams]})
    game_log = {
        "player_id": 1,
        "game_id": 1,
        "team": "A",
        "pts": 100,
        "fetched_at": MAY,
    }
    write_landing_file(tmp_path, "api_responses", [response("nba_schedules", body)])
    write_landing_file(tmp_path, "nba_game_logs", [game_log])
    mismatches_df = box_score_totals(
        spark, write_landing_file(tmp_path, "nhl_game_stats", []), settings=settings
    )
    assert to_sorted_tuples(mismatches_df) == [("NBA", 1, "B", 2024, 90, 0, 0)]


def test_codes_are_compared_exactly(spark):
    df = create_df(spark, "code STRING", ("FF",), ("ff",), ("ff",), ("",), (None,))
    expected = [("code", "", 1), ("code", "ff", 2)]
    assert (
        to_sorted_tuples(checks.find_unaccepted_values(df, {"code": ["FF"]}))
        == expected
    )
    assert (
        to_sorted_tuples(
            checks.find_unmatched_values(df, ["code"], spark.sql("SELECT 'FF'"))
        )
        == expected
    )
    assert checks.find_missing_values(df, "code", ["FF", "SL"]) == ["SL"]


def test_freshness_uses_whole_hours_across_dst_transition(spark):
    as_of = "2024-11-05T00:00:00"
    loads = [
        (hours, utc(as_of) - timedelta(hours=hours))
        for hours in (-1, 167.9, 168.9, 169, 337)
    ]
    df = create_df(spark, "hours DOUBLE, fetched_at TIMESTAMP", *loads)
    freshness_df = checks.check_freshness(df, as_of, by=["hours"])
    assert to_sorted_tuples(freshness_df, "age_hours", "status", "rows_last_week") == [
        (None, "error", 0),
        (167, "pass", 1),
        (168, "pass", 0),
        (169, "warn", 0),
        (337, "error", 0),
    ]


def test_model_tests_count_violations_per_rule(spark):
    schema = "id INT, sport STRING, runs INT"
    df = create_df(spark, schema, (1, "MLB", 2), (1, "MLS", 3), (None, None, None))
    result = run_tests(df, ["id"], ["sport"], {"sport": ["MLB"]}, "runs")
    failed_rules = ["id_not_null", "sport_not_null", "sport_accepted", "unique_key"]
    assert result == ValidationResult(3, 5, dict.fromkeys(failed_rules, 1))


def test_bronze_tables_require_lineage_partitions_and_rows(spark, lake):
    raw_df = create_df(spark, "id INT, season INT", (1, 2023), (2, 2024))
    lineage_df = add_lineage_columns(raw_df, "trial", lake.run_time)
    lake.bronze.replace(lineage_df, "mlb.sound", "season")
    lake.bronze.replace(raw_df, "mlb.unstamped", "season")
    lake.bronze.replace(lineage_df, "mlb.flat")
    lake.bronze.replace(lineage_df.limit(0), "mlb.empty", "season")

    table_names = ["absent", "empty", "flat", "sound", "unstamped"]
    assert to_sorted_tuples(check_bronze_tables(lake.bronze, "mlb", table_names)) == [
        ("absent", False, None, None, None, False),
        ("empty", True, "", 0, 0, False),
        ("flat", True, "", 0, 2, False),
        ("sound", True, "", 2, 2, True),
        ("unstamped", True, "ingested_at,source", 2, 2, False),
    ]
    with pytest.raises(DataQualityError, match="flat"):
        require_bronze_tables(lake.bronze, "mlb", ["sound", "flat"])


def test_reconciliation_detects_changes_when_row_counts_match(spark):
    schema = "season INT, a INT, b INT"
    bronze_df = create_df(
        spark, schema, (1, 5, None), (2, 1, 1), (2, 1, 1), (2, 3, 3), (None, 0, 0)
    )
    serving_df = create_df(
        spark, schema, (1, None, 5), (2, 1, 1), (2, 3, 3), (2, 3, 3), (None, 0, 0)
    )
    assert to_sorted_tuples(
        compare_contents(bronze_df, serving_df.select("b", "a", "season"))
    ) == [
        (None, 1, 1, 0, 0, True, True),
        (1, 1, 1, 1, 1, True, False),
        (2, 3, 3, 1, 1, True, False),
    ]


def test_audits_detect_missing_bronze_and_stale_serving_tables(
    spark, tmp_path, settings
):
    zone = land_baseball(tmp_path)
    runs.weekly_refresh(spark, zone, settings=settings)
    runs.ingest_batting(
        spark, zone, season=2023, keep_other_seasons=True, settings=settings
    )

    bronze_audit_df = audit_bronze(
        spark, zone, sports=["mlb", "nba"], settings=settings
    )
    assert to_sorted_tuples(bronze_audit_df, "sport", "passed") == 4 * [
        ("mlb", True)
    ] + 3 * [("nba", False)]
    stale_df = audit_serving(spark, zone, sports=["mlb"], settings=settings).filter(
        "!contents_match"
    )
    assert to_sorted_tuples(stale_df, "table_name", "season", "missing_rows") == [
        ("batting", 2023, 1)
    ]


@pytest.mark.parametrize(
    "codes",
    [
        TEAM_CODES[1:],
        [*TEAM_CODES, "ZZZ"],
        [*TEAM_CODES[1:], TEAM_CODES[1]],
        [*TEAM_CODES[1:], "Aa"],
    ],
)
def test_invalid_team_seed_fails_transform_and_is_not_stored(
    spark, lake, tmp_path, codes
):
    zone = write_landing_file(tmp_path, "mlb_teams", make_teams())
    load_team_seed(lake)
    write_landing_file(
        tmp_path, "mlb_teams", [make_teams()[0] | {"abbrev": code} for code in codes]
    )
    with pytest.raises(DataQualityError, match="should have 30"):
        runs.rebuild_marts(spark, zone, settings=lake.settings)
    assert to_sorted_tuples(TEAMS.stored(lake), "abbrev") == list(zip(TEAM_CODES))


def test_daily_schedule_missing_a_loaded_sport_is_not_published(
    spark, lake, tmp_path, settings
):
    write_landing_file(tmp_path, "mlb_schedules", [listing()])
    write_landing_file(tmp_path, "api_responses", [])
    zone = write_landing_file(tmp_path, "nfl_schedules", [game(gameday="2024-09-08")])
    build_daily_schedule(spark, zone, settings=settings)
    write_landing_file(tmp_path, "nfl_schedules", [game(gameday="TBD")])
    with pytest.raises(DataQualityError, match="NFL has loaded games"):
        build_daily_schedule(spark, zone, settings=settings)
    assert to_sorted_tuples(
        lake.warehouse.read("marts.fct_daily_schedule"), "sport"
    ) == [("MLB",), ("NFL",)]


def test_strict_transform_fails_on_stale_sources(spark, tmp_path, settings):
    zone = land_baseball(tmp_path)
    runs.weekly_refresh(spark, zone, settings=settings)
    with pytest.raises(DataQualityError, match="stale.*raw_mlb.batting"):
        runs.rebuild_marts(spark, zone, settings=replace(settings, strict=True))


def test_strict_ingest_rejects_leaderboard_with_missing_column(spark, lake, tmp_path):
    body = "player_id,pa,xba,xslg,xwoba,barrel_pct,hard_hit_pct\n1,2,.1,.2,.3,4,5"
    zone = write_landing_file(
        tmp_path, "api_responses", [response("expected_batter", body)]
    )
    with pytest.raises(DataQualityError, match="sprint_speed"):
        ingest_batter_leaderboard(
            spark, zone, settings=replace(lake.settings, strict=True)
        )
    assert not lake.bronze.exists("mlb.leaderboard_batter")


def test_unusable_responses_are_quarantined_with_their_bodies(
    spark, lake, tmp_path, settings
):
    # These malformed responses are synthetic test data.
    responses = [
        response("counts_hitting", '{"stats":[]}', response_id=1, http_status=503),
        response("counts_hitting", '{"stats":[', response_id=2),
        response("counts_hitting", '{"stats":[]}', response_id=3),
        response("expected_batter", "player_id,pa\n1,2\n3", response_id=4),
    ]
    audit_df = audit_responses(
        spark,
        write_landing_file(tmp_path, "api_responses", responses),
        settings=settings,
    )
    assert to_sorted_tuples(
        audit_df, "response_id", "verdict", "records", "bad_lines"
    ) == [
        (1, "http_error", 0, 0),
        (2, "unparsable", 0, 0),
        (3, "empty", 0, 0),
        (4, "missing_columns", 1, 1),
    ]
    quarantined = to_sorted_tuples(
        lake.warehouse.read("quarantine.mlb_responses"), "response_id", "body"
    )
    assert quarantined == [(row["response_id"], row["body"]) for row in responses[:2]]


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_rows_are_validated_during_write(spark, tmp_path, copies):
    rows = [(1, "MLB", 2), (1, None, None), (None, "XFL", 3), (2, "MLB", 4)]
    df = create_df(spark, "id INT, sport STRING, runs INT", *rows * copies)
    test_args = (["id"], ["sport"], {"sport": ["MLB"]}, "runs")
    output_path = str(tmp_path / "rows")
    result = run_tests(
        df, *test_args, write=lambda output_df: output_df.write.parquet(output_path)
    )
    assert result == run_tests(df, *test_args)
    assert to_sorted_tuples(spark.read.parquet(output_path)) == to_sorted_tuples(df)
