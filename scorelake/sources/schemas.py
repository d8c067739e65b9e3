"""Schemas of the landed datasets, covering the columns that models and reports depend on."""

_BOX_SCORE_TEAM_STRUCT = "STRUCT<abbrev STRING, score INT, sog INT>"

LANDED_SCHEMAS = {
    "mlb_statcast": """
        game_pk BIGINT, at_bat_number INT, pitch_number INT, game_date STRING, game_type STRING,
        home_team STRING, away_team STRING, inning INT, inning_topbot STRING, outs_when_up INT,
        balls INT, strikes INT, on_1b BIGINT, on_2b BIGINT, on_3b BIGINT, batter BIGINT,
        pitcher BIGINT, p_throws STRING, pitch_type STRING, release_speed DOUBLE,
        release_spin_rate DOUBLE, pfx_x DOUBLE, pfx_z DOUBLE, plate_x DOUBLE, plate_z DOUBLE,
        description STRING, pa_event STRING, launch_speed DOUBLE, launch_angle DOUBLE,
        bat_score INT, post_bat_score INT, des STRING, fetched_at TIMESTAMP""",
    "mlb_batting": """
        player_id BIGINT, season INT, stint INT, name STRING, age INT, team STRING, g BIGINT,
        pa BIGINT, ab BIGINT, r BIGINT, h BIGINT, doubles BIGINT, triples BIGINT, hr BIGINT,
        rbi BIGINT, bb BIGINT, so BIGINT, hbp BIGINT, sf BIGINT, sb BIGINT,
        fetched_at TIMESTAMP""",
    "mlb_pitching": """
        player_id BIGINT, season INT, stint INT, name STRING, age INT, team STRING, g BIGINT,
        gs BIGINT, w BIGINT, l BIGINT, sv BIGINT, bf BIGINT, h BIGINT, er BIGINT, hr BIGINT,
        bb BIGINT, so BIGINT, ip STRING, era DOUBLE, fetched_at TIMESTAMP""",
    "mlb_schedules": """
        circuit_id BIGINT, season INT, team STRING, game_date STRING, home_team STRING,
        away_team STRING, game_number INT, r INT, ra INT, attendance STRING,
        fetched_at TIMESTAMP""",
    "mlb_teams": "abbrev STRING, name STRING, league STRING, division STRING",
    "nfl_schedules": """
        game_id BIGINT, season INT, week INT, gameday STRING, home_team STRING, away_team STRING,
        home_score INT, away_score INT, overtime BOOLEAN, spread_line DOUBLE,
        fetched_at TIMESTAMP""",
    "nfl_play_by_play": """
        game_id BIGINT, play_id INT, season INT, drive INT, qtr INT, posteam STRING, down INT,
        ydstogo INT, yardline_100 INT, play_type STRING, yards_gained DOUBLE, touchdown BOOLEAN,
        turnover BOOLEAN, player_id BIGINT, home_points INT, away_points INT, play_text STRING,
        played_at TIMESTAMP, fetched_at TIMESTAMP""",
    "nfl_weekly_stats": """
        player_id BIGINT, season INT, week INT, team STRING, attempts INT, completions INT,
        passing_yards INT, passing_tds INT, interceptions INT, carries INT, rushing_yards INT,
        rushing_tds INT, receptions INT, receiving_yards INT, receiving_tds INT,
        fetched_at TIMESTAMP""",
    "nfl_rosters": """
        player_id BIGINT, season INT, week INT, team STRING, full_name STRING, pos STRING,
        jersey STRING, birth_date DATE, weight FLOAT, roster_status STRING,
        fetched_at TIMESTAMP""",
    "nba_game_logs": """
        player_id BIGINT, game_id BIGINT, season INT, game_date STRING, player_name STRING,
        team STRING, matchup STRING, minutes STRING, fgm INT, fga INT, fg3m INT, ftm INT, fta INT,
        reb INT, ast INT, pts INT, fetched_at TIMESTAMP""",
    "nhl_game_stats": f"""
        game_id BIGINT, season INT, game_date STRING,
        home {_BOX_SCORE_TEAM_STRUCT}, away {_BOX_SCORE_TEAM_STRUCT},
        players ARRAY<STRUCT<player_id BIGINT, player_name STRING, team STRING, goals INT,
                             assists INT, shots INT, pim INT, toi STRING>>,
        fetched_at TIMESTAMP""",
    "api_responses": """
        response_id BIGINT, endpoint STRING, season INT, http_status INT, body STRING,
        fetched_at TIMESTAMP""",
}
# Endpoints whose responses land in api_responses.
ENDPOINTS = (
    "expected_batter",
    "expected_pitcher",
    "custom_batter",
    "counts_hitting",
    "counts_pitching",
    "nba_player_stats",
    "nba_schedules",
    "nhl_player_stats",
    "nhl_schedules",
)
