"""Compare every job expressible in SQL with a DuckDB reference query over the same files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorelake.cross_sport import duckdb_sql as cross_sport_sql
from scorelake.cross_sport import runs as all_runs
from scorelake.cross_sport import schedule
from scorelake.lake import Lake
from scorelake.mlb import (
    audits,
    counts,
    leaderboards,
    pitch_reports,
    season_reports,
    source_comparison,
    strikeout_model,
)
from scorelake.mlb import duckdb_sql as mlb_sql
from scorelake.mlb import features as mlb_features
from scorelake.mlb import marts as mlb_marts
from scorelake.mlb import runs as mlb_runs
from scorelake.mlb import staging as mlb_staging
from scorelake.nba import duckdb_sql as nba_sql
from scorelake.nba import marts as nba_marts
from scorelake.nba import runs as nba_runs
from scorelake.nba import staging as nba_staging
from scorelake.nfl import baseline, expected_points
from scorelake.nfl import duckdb_sql as nfl_sql
from scorelake.nfl import features as nfl_features
from scorelake.nfl import marts as nfl_marts
from scorelake.nfl import reports as nfl_reports
from scorelake.nfl import runs as nfl_runs
from scorelake.nfl import staging as nfl_staging
from scorelake.nhl import duckdb_sql as nhl_sql
from scorelake.nhl import marts as nhl_marts
from scorelake.nhl import runs as nhl_runs
from scorelake.nhl import staging as nhl_staging
from scorelake.plans.refresh import refresh_history
from scorelake.quality import duckdb_sql as quality_sql
from scorelake.quality import feeds as feed_quality
from tests.support import assert_same_rows, query_duckdb, make_isolated_settings

CASES = [
    (mlb_runs.ingest_statcast, mlb_sql.STATCAST_INGEST_SQL),
    (mlb_runs.ingest_batting, mlb_sql.BATTING_INGEST_SQL),
    (mlb_runs.ingest_pitching, mlb_sql.PITCHING_INGEST_SQL),
    (mlb_runs.ingest_schedules, mlb_sql.SCHEDULES_INGEST_SQL),
    (leaderboards.ingest_batter_leaderboard, mlb_sql.BATTER_LEADERBOARD_SQL),
    (leaderboards.ingest_pitcher_leaderboard, mlb_sql.PITCHER_LEADERBOARD_SQL),
    (leaderboards.ingest_custom_leaderboard, mlb_sql.CUSTOM_LEADERBOARD_SQL),
    (counts.ingest_official_counts, mlb_sql.OFFICIAL_COUNTS_SQL),
    (
        leaderboards.ingest_leaderboards_with_counts,
        mlb_sql.LEADERBOARDS_WITH_COUNTS_SQL,
    ),
    (nfl_runs.ingest, nfl_sql.INGEST_REPORT_SQL),
    (nba_runs.ingest, nba_sql.INGEST_REPORT_SQL),
    (nhl_runs.ingest, nhl_sql.INGEST_REPORT_SQL),
    (nhl_runs.flatten_box_scores, nhl_sql.FLAT_BOX_SCORES_SQL),
    (mlb_runs.load_serving, mlb_sql.LOAD_REPORT_SQL),
    (nfl_runs.load_serving, nfl_sql.LOAD_REPORT_SQL),
    (nba_runs.load_serving, nba_sql.LOAD_REPORT_SQL),
    (nhl_runs.load_serving, nhl_sql.LOAD_REPORT_SQL),
    (mlb_staging.stage_statcast, mlb_sql.STAGED_PITCHES_SQL),
    (mlb_staging.stage_batting, mlb_sql.STAGED_BATTING_SQL),
    (mlb_staging.stage_pitching, mlb_sql.STAGED_PITCHING_SQL),
    (mlb_staging.stage_schedules, mlb_sql.STAGED_LISTINGS_SQL),
    (nfl_staging.stage_play_by_play, nfl_sql.STAGED_PLAYS_SQL),
    (nfl_staging.stage_weekly_stats, nfl_sql.STAGED_WEEKLY_STATS_SQL),
    (nfl_staging.stage_rosters, nfl_sql.STAGED_ROSTERS_SQL),
    (nfl_staging.stage_schedules, nfl_sql.STAGED_GAMES_SQL),
    (nba_staging.stage_game_logs, nba_sql.STAGED_GAME_LOGS_SQL),
    (nba_staging.stage_player_stats, nba_sql.STAGED_PLAYER_STATS_SQL),
    (nba_staging.stage_schedules, nba_sql.STAGED_GAMES_SQL),
    (nhl_staging.stage_game_stats, nhl_sql.STAGED_GAME_LINES_SQL),
    (nhl_staging.stage_player_stats, nhl_sql.STAGED_PLAYER_STATS_SQL),
    (nhl_staging.stage_schedules, nhl_sql.STAGED_GAMES_SQL),
    (mlb_marts.build_players, mlb_sql.PLAYERS_SQL),
    (mlb_marts.build_batting_seasons, mlb_sql.BATTING_SEASONS_SQL),
    (mlb_marts.build_pitching_seasons, mlb_sql.PITCHING_SEASONS_SQL),
    (mlb_marts.build_games, mlb_sql.GAMES_SQL),
    (nfl_marts.build_players, nfl_sql.PLAYERS_SQL),
    (nfl_marts.build_team_seasons, nfl_sql.TEAM_SEASONS_SQL),
    (nfl_marts.build_player_weeks, nfl_sql.PLAYER_WEEKS_SQL),
    (nba_marts.build_players, nba_sql.PLAYERS_SQL),
    (nba_marts.build_player_seasons, nba_sql.PLAYER_SEASONS_SQL),
    (nba_marts.build_team_seasons, nba_sql.TEAM_SEASONS_SQL),
    (nhl_marts.build_players, nhl_sql.PLAYERS_SQL),
    (nhl_marts.build_player_seasons, nhl_sql.PLAYER_SEASONS_SQL),
    (nhl_marts.build_team_seasons, nhl_sql.TEAM_SEASONS_SQL),
    (schedule.build_daily_schedule, cross_sport_sql.DAILY_SCHEDULE_SQL),
    (mlb_runs.weekly_refresh, mlb_sql.WEEKLY_REFRESH_SQL),
    (mlb_runs.rebuild_marts, mlb_sql.TRANSFORM_REPORT_SQL),
    (nfl_runs.rebuild_marts, nfl_sql.TRANSFORM_REPORT_SQL),
    (nba_runs.rebuild_marts, nba_sql.TRANSFORM_REPORT_SQL),
    (nhl_runs.rebuild_marts, nhl_sql.TRANSFORM_REPORT_SQL),
    (all_runs.refresh_all_sports, cross_sport_sql.SCHEDULE_SUMMARY_SQL),
    (feed_quality.missing_values, quality_sql.MISSING_VALUES_SQL),
    (feed_quality.key_uniqueness, quality_sql.KEY_UNIQUENESS_SQL),
    (feed_quality.unknown_codes, quality_sql.UNKNOWN_CODES_SQL),
    (feed_quality.source_freshness, quality_sql.SOURCE_FRESHNESS_SQL),
    (feed_quality.game_coverage, quality_sql.GAME_COVERAGE_SQL),
    (feed_quality.feed_volumes, quality_sql.FEED_VOLUMES_SQL),
    (feed_quality.feed_corrections, quality_sql.FEED_CORRECTIONS_SQL),
    (feed_quality.box_score_totals, quality_sql.BOX_SCORE_GAPS_SQL),
    (audits.audit_responses, mlb_sql.RESPONSE_AUDIT_SQL),
    (audits.audit_schedule_listings, mlb_sql.LISTING_PROBLEMS_SQL),
    (source_comparison.compare_sources, mlb_sql.SOURCE_COMPARISON_SQL),
    (season_reports.batting_leaders, mlb_sql.BATTING_LEADERS_SQL),
    (season_reports.pitching_leaders, mlb_sql.PITCHING_LEADERS_SQL),
    (season_reports.division_batting, mlb_sql.DIVISION_BATTING_SQL),
    (season_reports.standings, mlb_sql.STANDINGS_SQL),
    (pitch_reports.pitcher_arsenal, mlb_sql.ARSENAL_SQL),
    (pitch_reports.batted_ball_profile, mlb_sql.BATTED_BALL_PROFILE_SQL),
    (pitch_reports.plate_appearances, mlb_sql.PLATE_APPEARANCES_SQL),
    (pitch_reports.pitcher_workload, mlb_sql.WORKLOAD_SQL),
    (pitch_reports.run_expectancy, mlb_sql.RUN_EXPECTANCY_SQL),
    (nfl_reports.drive_summary, nfl_sql.DRIVES_SQL),
    (expected_points.expected_points_added, nfl_sql.EXPECTED_POINTS_SQL),
    (nfl_reports.player_team_history, nfl_sql.TEAM_HISTORY_SQL),
    (mlb_features.build_lag_features, mlb_sql.LAG_FEATURES_SQL),
    (strikeout_model.strikeout_baseline, mlb_sql.STRIKEOUT_BASELINE_SQL),
    (nfl_features.build_game_features, nfl_sql.GAME_FEATURES_SQL),
    (baseline.spread_baseline, nfl_sql.SPREAD_BASELINE_SQL),
]
SPORTS = {
    mlb_runs: mlb_runs.MLB,
    nfl_runs: nfl_runs.NFL,
    nba_runs: nba_runs.NBA,
    nhl_runs: nhl_runs.NHL,
}
STORED_LAYER_JOBS = {
    job: sport
    for runs, sport in SPORTS.items()
    for job in (runs.load_serving, runs.rebuild_marts)
}
CASE_IDS = [f"{job.__module__.split('.')[1]}.{job.__name__}" for job, _ in CASES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected case to a future. Small jobs are mostly idle, so they run concurrently."""

    def run_job(job, landing_dir):
        settings = make_isolated_settings()
        if job in STORED_LAYER_JOBS:
            refresh_history(Lake(spark, landing_dir, settings), STORED_LAYER_JOBS[job])
        return job(spark, landing_dir, settings=settings).toArrow()

    callspecs = [
        item.callspec
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [
        (
            callspec.params["job"],
            request.getfixturevalue(f"{callspec.params['zone']}_zone"),
        )
        for callspec in callspecs
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql"), CASES, ids=CASE_IDS)
def test_job_matches_reference_sql(results, zone, job, sql):
    assert_same_rows(results[job, zone].result(), query_duckdb(sql, zone))
