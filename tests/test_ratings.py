"""Test distributed ratings against single-machine reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from scorelake.nfl import duckdb_sql
from scorelake.nfl.elo import compute_elo_ratings, compute_rating_history
from scorelake.nfl.ratings import compute_margin_ratings, compute_team_ratings
from tests.events import recorded
from tests.support import assert_same_rows, query_duckdb, create_df, to_sorted_tuples

GAMES_SCHEMA = "season INT, week INT, home_team STRING, away_team STRING, home_score INT, away_score INT"
HISTORY_SCHEMA = "team STRING, season INT, week INT, games INT, rating_before DOUBLE, rating_after DOUBLE"


def load_rated_games(zone):
    sql = f"""
        SELECT season, week, home_team, away_team, home_score, away_score
        FROM ({duckdb_sql.STAGED_GAMES_SQL}) WHERE result IS NOT NULL AND home_team != away_team"""
    return to_sorted_tuples(query_duckdb(sql, zone))


def reference_elo_history(games):
    ratings, history = defaultdict(lambda: 1500.0), []
    for week in sorted({game[:2] for game in games}):
        deltas_by_team = defaultdict(list)
        for home, away, home_score, away_score in (
            game[2:] for game in games if game[:2] == week
        ):
            expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            delta = 20 * (
                (home_score > away_score) + (home_score == away_score) / 2 - expected
            )
            deltas_by_team[home].append(delta)
            deltas_by_team[away].append(-delta)
        for team, deltas in deltas_by_team.items():
            history.append(
                (team, *week, len(deltas), ratings[team], ratings[team] + sum(deltas))
            )
            ratings[team] += sum(deltas)
    return history


def reference_matrix_ratings(games):
    teams = sorted({(team, game[0]) for game in games for team in game[2:4]})
    matrix = 2 * np.eye(len(teams))
    margins = np.zeros(len(teams))
    for season, _, home, away, home_score, away_score in games:
        incidence = np.zeros(len(teams))
        incidence[[teams.index((home, season)), teams.index((away, season))]] = 1, -1
        matrix += np.outer(incidence, incidence)
        margins += incidence * (home_score - away_score)
    team_stats = zip(
        matrix.diagonal() - 2, margins, 100 + np.linalg.solve(matrix, margins)
    )
    return [(*team, *stats) for team, stats in zip(teams, team_stats)]


def test_elo_matches_sequential_reference(spark, zone, settings):
    expected_df = create_df(
        spark, HISTORY_SCHEMA, *reference_elo_history(load_rated_games(zone))
    )
    assert_same_rows(compute_elo_ratings(spark, zone, settings=settings), expected_df)


def test_elo_carries_forward_idle_team_ratings_and_sums_weekly_deltas(spark):
    large_component = [
        (2023, 10, "A", "B", 7, 3),
        (2023, 10, "C", "A", 0, 0),
        (2023, 2, "B", "C", 9, 3),
    ]
    small_component = [(2023, 2, "X", "Y", 1, 2), (2024, 1, "X", "Y", 3, 2)]
    games = [*large_component, (2024, 1, "D", "A", 5, 1), *small_component]
    history_df = compute_rating_history(
        create_df(spark, GAMES_SCHEMA, *games), k_factor=20
    )
    assert_same_rows(
        history_df, create_df(spark, HISTORY_SCHEMA, *reference_elo_history(games))
    )


def test_margin_ratings_match_linear_system_solution(spark, zone, settings):
    actual = to_sorted_tuples(compute_team_ratings(spark, zone, settings=settings))
    expected = reference_matrix_ratings(load_rated_games(zone))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=0.0005
    )


def test_margin_ratings_avoid_broadcast_joins(spark):
    with recorded(spark) as events:
        ratings_df = compute_margin_ratings(
            create_df(spark, GAMES_SCHEMA, (2024, 1, "A", "B", 7, 3)), tolerance=0.0005
        )
    assert dict(to_sorted_tuples(ratings_df, "team", "rating")) == pytest.approx(
        {"A": 101, "B": 99}
    )
    assert events.operators("SortMergeJoin") and not events.operators(
        "BroadcastExchange"
    )
