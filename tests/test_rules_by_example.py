"""Test mart and report business rules on small datasets with hand-computed expected results."""

import json
from datetime import date, timedelta

import pytest

from scorelake.cross_sport.schedule import build_daily_schedule
from scorelake.mlb import features, leaderboards, marts, pitch_reports, season_reports
from scorelake.mlb.source_comparison import compare_sources
from scorelake.nba import staging as nba_staging
from scorelake.nfl import features as nfl_features
from scorelake.nfl import marts as nfl_marts
from scorelake.nfl import reports as nfl_reports
from scorelake.nfl.expected_points import expected_points_added
from scorelake.nhl import staging as nhl_staging
from tests.rows import JUNE, MAY, game, listing, make_pitch, response, stint
from tests.support import write_landing_file, make_teams, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, settings):
    """Return a helper that writes datasets and the team list to the landing zone and runs a job."""

    def run_job(job, datasets, **options):
        for dataset, rows in {"mlb_teams": make_teams(), **datasets}.items():
            write_landing_file(tmp_path, dataset, rows)
        return job(spark, str(tmp_path), settings=settings, **options)

    return run_job


def make_player_week(week, **overrides):
    return {"player_id": 1, "season": 2024, "week": week, "fetched_at": MAY} | overrides


def test_batting_seasons_aggregate_latest_stints_of_traded_batter(run):
    stints = [
        stint(ab=50, h=40),
        stint(ab=100, h=30, hr=5, bb=10, fetched_at=JUNE),
        stint(stint=2, team=" aab ", ab=300, h=70, doubles=5),
    ]
    season = run(marts.build_batting_seasons, {"mlb_batting": stints}).first()
    assert (season.stints, season.team, season.at_bats, season.rbi) == (
        2,
        "AAB",
        400,
        0,
    )
    assert (season.batting_avg, season.obp, season.slg) == (
        100 / 400,
        110 / 410,
        120 / 400,
    )


def test_innings_convert_to_outs_and_invalid_stint_nulls_rates(run):
    stints = [stint(ip="6.2", er=1), stint(stint=2, ip="2.1", er=2)]
    stints += [
        stint(player_id=2, ip="9.0", er=1),
        stint(player_id=2, stint=2, ip="6.3"),
    ]
    seasons_df = run(marts.build_pitching_seasons, {"mlb_pitching": stints})
    assert to_sorted_tuples(seasons_df, "player_id", "outs", "era") == [
        (1, 27, 3.0),
        (2, None, None),
    ]


def test_daily_schedule_deduplicates_games_and_keeps_doubleheaders(run):
    first_game = [listing(r=3, ra=1), listing(team="AAB", r=4, ra=3, fetched_at=JUNE)]
    second_game = [
        listing(game_number=2, r=2, ra=2),
        listing(game_number=2, team="AAB", r=9, ra=0),
    ]
    datasets = {
        "mlb_schedules": first_game + second_game,
        "nfl_schedules": [],
        "api_responses": [],
    }
    assert to_sorted_tuples(run(build_daily_schedule, datasets)) == [
        (date(2024, 4, 1), "MLB", "AAA", "AAB", "away_win"),
        (date(2024, 4, 1), "MLB", "AAA", "AAB", "tie"),
    ]


def test_batting_average_leaders_include_only_qualified_batters(run):
    stints = [stint(pa=501, ab=10, h=9), stint(player_id=3, pa=502, ab=10, h=3)]
    stints += [
        stint(player_id=2, pa=502, ab=20, h=6),
        stint(player_id=4, pa=502, ab=-1, h=-1),
    ]
    leaders_df = run(season_reports.batting_leaders, {"mlb_batting": stints})
    avg_leaders_df = leaders_df.filter("category = 'batting_avg'")
    assert to_sorted_tuples(avg_leaders_df, "place", "player_id") == [(1, 2), (2, 3)]


def test_season_gap_nulls_previous_season_lag_but_keeps_last_played(run):
    stints = [
        stint(season=season, so=so)
        for season, so in ((2020, 10), (2021, 20), (2023, 40))
    ]
    features_df = run(features.build_lag_features, {"mlb_pitching": stints})
    assert to_sorted_tuples(
        features_df, "season", "prev_strikeouts", "last_strikeouts", "prior_strikeouts"
    ) == [
        (2020, None, None, 0),
        (2021, 10, 10, 10),
        (2023, None, 20, 30),
    ]


def test_median_speed_ignores_invalid_readings(run):
    speeds = [90.0, 90.0, 93.0, 99.0, 999.9, 0.0, None]
    pitches = [
        make_pitch(pitch_number=n, release_speed=speed)
        for n, speed in enumerate(speeds)
    ]
    arsenal_df = run(pitch_reports.pitcher_arsenal, {"mlb_statcast": pitches})
    assert to_sorted_tuples(arsenal_df, "pitch_type", "pitches", "median_speed") == [
        ("UN", 7, 91.5)
    ]


def test_missing_pitch_marks_plate_appearance_incomplete(run):
    pitches = [
        make_pitch(pitch_type=" ff "),
        make_pitch(pitch_number=2, pitch_type="UN"),
    ]
    pitches += [make_pitch(pitch_number=10, pitch_type="SL", pa_event="walk")]
    appearances_df = run(pitch_reports.plate_appearances, {"mlb_statcast": pitches})
    assert to_sorted_tuples(appearances_df, "pitch_sequence", "is_complete") == [
        ("FF-?-SL", False)
    ]


def test_leaderboard_filters_by_min_plate_appearances(run):
    csv_body = 'pa,"last_name, first_name",player_id\r\n502,"O""Lin, Éa",1\r\n600,,2\r\n10,,2\r\n'
    datasets = {"api_responses": [response("expected_batter", csv_body)]}
    leaderboard_df = run(
        leaderboards.ingest_batter_leaderboard, datasets, min_plate_appearances=502
    )
    assert to_sorted_tuples(leaderboard_df, "player_id", "player_name", "xba") == [
        (1, 'O"Lin, Éa', None)
    ]


def test_custom_leaderboard_keeps_latest_non_null_metric(run):
    responses = [
        response("custom_batter", "player_id,xba,xslg\n1,.250,.400"),
        response("custom_batter", "xslg,xba,player_id\n--,.280,1", response_id=2),
    ]
    job = leaderboards.ingest_custom_leaderboard
    leaderboard_df = run(job, {"api_responses": responses}, metrics=["xba", "xslg"])
    assert to_sorted_tuples(leaderboard_df) == [(1, 2024, 0.28, 0.4, 2)]


def test_player_weeks_use_point_in_time_position(run):
    datasets = {
        "nfl_weekly_stats": [
            make_player_week(week, rushing_yards=10) for week in (1, 2, 8, 9)
        ],
        "nfl_rosters": [make_player_week(2, pos=" rb"), make_player_week(9, pos="")],
    }
    weeks_df = run(nfl_marts.build_player_weeks, datasets)
    assert to_sorted_tuples(
        weeks_df, "week", "position", "scrimmage_yards_to_date"
    ) == [
        (1, None, 10),
        (2, "RB", 20),
        (8, "RB", 30),
        (9, None, 40),
    ]


def test_return_to_former_team_creates_new_history_record(run):
    rosters = [
        make_player_week(week, team=team)
        for week, team in enumerate(["A", None, "A", "B", "A"])
    ]
    history_df = run(nfl_reports.player_team_history, {"nfl_rosters": rosters})
    assert to_sorted_tuples(
        history_df, "spell", "team", "from_week", "to_week", "snapshots", "is_current"
    ) == [
        (1, "A", 0, 3, 2, False),
        (2, "B", 3, 4, 1, False),
        (3, "A", 4, None, 1, True),
    ]


def test_form_features_exclude_current_week(run):
    games = [
        game(game_id=game_id, week=week, home_score=points, away_score=0)
        for game_id, (week, points) in enumerate([(1, 10), (2, 20), (2, 30), (3, None)])
    ]
    features_df = run(nfl_features.build_game_features, {"nfl_schedules": games})
    assert to_sorted_tuples(features_df, "game_id", "home_form_margin") == [
        (0, None),
        (1, 10),
        (2, 10),
        (3, 20),
    ]


def test_nba_player_stats_map_columns_by_response_headers(run):
    payload = {
        "headers": ["AGE", "PLAYER_ID"],
        "rowSet": [[20, 1], [21, 1], [22, "n/a"]],
    }
    datasets = {"api_responses": [response("nba_player_stats", json.dumps(payload))]}
    assert to_sorted_tuples(run(nba_staging.stage_player_stats, datasets)) == [
        (1, 2024, None, None, 21, None)
    ]


def test_corrected_box_score_replaces_all_player_rows(run):
    def make_box_score(game_id, fetched_at, *goal_counts):
        players = [{"player_id": 1, "goals": goals} for goals in goal_counts]
        return {
            "game_id": game_id,
            "season": 2024,
            "players": players,
            "fetched_at": fetched_at,
        }

    box_scores = [
        make_box_score(1, MAY, 1),
        make_box_score(1, JUNE),
        make_box_score(2, MAY, 3, 2),
    ]
    stats_df = run(nhl_staging.stage_game_stats, {"nhl_game_stats": box_scores})
    assert to_sorted_tuples(stats_df, "game_id", "goals") == [(2, 2)]


def test_standings_share_rank_for_equal_records_and_count_ties_separately(run):
    # These three teams are in the same division.
    scores = {"AAA": [(5, 1), (2, 0), (0, 1)], "AAG": [(1, 0), (1, 0), (0, 3), (2, 2)]}
    scores["ABC"] = [(0, 4)]
    schedule_rows = [
        listing(
            team=team, home_team=team, game_number=game_number, r=scored, ra=allowed
        )
        for team, games in scores.items()
        for game_number, (scored, allowed) in enumerate([*games, (None, None)])
    ]
    standings_df = run(season_reports.standings, {"mlb_schedules": schedule_rows})
    columns = (
        "team",
        "wins",
        "losses",
        "ties",
        "run_diff",
        "division_rank",
        "games_back",
    )
    assert to_sorted_tuples(standings_df, *columns) == [
        ("AAA", 2, 1, 0, 5, 1, 0.0),
        ("AAG", 2, 1, 1, -1, 1, 0.0),
        ("ABC", 0, 1, 0, -4, 3, 1.0),
    ]


def test_run_expectancy_counts_runs_from_first_pitch_to_end_of_half_inning(run):
    def make_pitch_with_state(at_bat, inning, outs, pre_score, post_score, **overrides):
        state = {"inning": inning, "inning_topbot": "Top", "outs_when_up": outs}
        return make_pitch(
            at_bat_number=at_bat,
            bat_score=pre_score,
            post_bat_score=post_score,
            **state,
            **overrides,
        )

    pitches = [
        make_pitch_with_state(1, 1, 0, 0, 0),
        make_pitch_with_state(2, 1, 0, 0, 0, on_1b=7),
        make_pitch_with_state(2, 1, 0, 0, 2, on_2b=7, pitch_number=2),
        make_pitch_with_state(3, 1, 0, 2, 2),
        make_pitch_with_state(4, 1, 1, 2, 3),
        make_pitch_with_state(5, 2, 0, 3, 3),
        make_pitch_with_state(6, 9, 0, 3, 9),
    ]
    assert to_sorted_tuples(
        run(pitch_reports.run_expectancy, {"mlb_statcast": pitches})
    ) == [
        (0, "---", 3, pytest.approx((3 + 1 + 0) / 3), pytest.approx(2 / 3)),
        (0, "1--", 1, 3.0, 1.0),
        (1, "---", 1, 1.0, 1.0),
    ]


def test_workload_windows_use_calendar_days_and_rest_days_reset_each_year(run):
    outings = [("2023-12-31", 90.0), ("2024-01-06", 96.0), ("2024-01-07", 0.0)]
    pitches = [
        make_pitch(
            game_pk=game_pk, game_date=game_date, pitch_type="FF", release_speed=speed
        )
        for game_pk, (game_date, speed) in enumerate([*outings, ("2024-01-28", 100.0)])
    ]
    workload_df = run(pitch_reports.pitcher_workload, {"mlb_statcast": pitches})
    columns = (
        "game_date",
        "rest_days",
        "pitches_7d",
        "pitches_28d",
        "fastball_speed_28d",
    )
    assert to_sorted_tuples(workload_df, *columns) == [
        (date(2023, 12, 31), None, 1, 1, 90.0),
        (date(2024, 1, 6), None, 2, 2, 93.0),
        (date(2024, 1, 7), 0, 2, 3, 93.0),
        (date(2024, 1, 28), 20, 1, 3, 98.0),
    ]


def test_drive_summary_counts_only_passes_and_runs_and_uses_last_play_as_result(run):
    def make_play(play_id, drive, play_type, yards, **overrides):
        timestamps = {
            "played_at": MAY + timedelta(seconds=10.5 * play_id),
            "fetched_at": MAY,
        }
        play_fields = {"drive": drive, "play_type": play_type, "yards_gained": yards}
        return {"game_id": 1, "play_id": play_id} | play_fields | timestamps | overrides

    plays = [
        make_play(1, 1, "no_play", 5.0),
        make_play(2, 1, " Pass", 12.0, posteam="A", yardline_100=75),
        make_play(3, 1, "run", float("nan"), posteam="A", yardline_100=63),
        make_play(4, 1, "punt", 40.0),
        make_play(5, 2, "run", -3.0, posteam="B", turnover=True, touchdown=True),
        make_play(6, None, "run", 9.0),
    ]
    assert to_sorted_tuples(
        run(nfl_reports.drive_summary, {"nfl_play_by_play": plays})
    ) == [
        (1, 1, "A", 75, 2, 12.0, "punt", 31),
        (1, 2, "B", None, 1, -3.0, "touchdown", 0),
    ]


def test_hard_hit_percentile_ranks_only_qualified_batters(run):
    speeds_by_batter = {1: [95.0, 80.0], 2: [98.0, 94.9], 3: [70.0, 60.0], 4: [110.0]}
    contact_fields = {"description": "hit_into_play", "launch_angle": 26.0}
    pitches = [
        make_pitch(
            game_pk=batter,
            at_bat_number=at_bat,
            batter=batter,
            launch_speed=speed,
            **contact_fields,
        )
        for batter, speeds in speeds_by_batter.items()
        for at_bat, speed in enumerate(speeds)
    ]
    profiles_df = run(
        pitch_reports.batted_ball_profile, {"mlb_statcast": pitches}, min_batted_balls=2
    )
    assert to_sorted_tuples(
        profiles_df, "batter", "hard_hit_rate", "barrel_rate", "hard_hit_percentile"
    ) == [
        (1, 0.5, 0.0, 1.0),
        (2, 0.5, 0.5, 1.0),
        (3, 0.0, 0.0, pytest.approx(1 / 3)),
        (4, 1.0, 1.0, None),
    ]


def test_compare_sources_reports_differences_per_stat(run, lake):
    stints = [stint(hr=1), stint(hr=4, fetched_at=JUNE), stint(stint=2, hr=6)]
    stints += [stint(player_id=2, hr=7), stint(player_id=3, hr=0), stint(player_id=4)]
    official_home_runs = {1: 10, 2: 4, 3: "n/a", 4: 2}
    splits = [
        {"player": {"id": id_}, "stat": {"homeRuns": hr}}
        for id_, hr in official_home_runs.items()
    ]
    api_response = response(
        "counts_hitting", json.dumps({"stats": [{"splits": splits}]})
    )
    datasets = {
        "mlb_batting": stints,
        "mlb_pitching": [],
        "api_responses": [api_response],
    }
    assert to_sorted_tuples(run(compare_sources, datasets)) == [
        ("hitting", 2024, "hr", 1, 1, 1, 1, 1.5)
    ]
    differences_df = lake.warehouse.read("ops.mlb_source_differences")
    assert to_sorted_tuples(differences_df, "player_id", "scraped", "official") == [
        (2, 7, 4),
        (3, 0, None),
        (4, None, 2),
    ]


def test_expected_points_added_uses_points_scored_or_next_situation_in_half(run):
    def make_play(play_id, posteam, qtr, yards_to_goal, home_points):
        situation = {
            "qtr": qtr,
            "down": 1,
            "ydstogo": 10 + qtr,
            "yardline_100": yards_to_goal,
        }
        score = {"home_points": home_points, "away_points": 0}
        base_fields = {
            "game_id": 1,
            "play_id": play_id,
            "season": 2024,
            "fetched_at": MAY,
        }
        return base_fields | situation | score | {"posteam": posteam}

    plays = [
        make_play(1, "B", 1, 75, 0),
        make_play(2, "C", 1, 75, 3),
        make_play(100_000, "A", 2, 25, 6),
        make_play(200_000, "B", 2, 79, 6),
        make_play(300_000, "A", 3, 20, 6),
    ]
    epa_df = run(
        expected_points_added, {"nfl_play_by_play": plays, "nfl_schedules": [game()]}
    )
    assert to_sorted_tuples(
        epa_df, "play_id", "next_score", "expected_points", "points_added"
    ) == [
        (1, -6, -3.0, 0.0),
        (100_000, 6, 3.0, 3.0),
        (200_000, 0, -3.0, 3.0),
        (300_000, 0, 3.0, -3.0),
    ]
