"""DuckDB reference queries that define the expected output of the MLB jobs in tests."""

from scorelake.plans.duckdb_sql import load_report_sql, transform_report_sql
from scorelake.sources.duckdb_sql import (
    GAME_RESULT,
    RUN_TIME,
    latest_records,
    day,
    entries,
    parse_decimal,
    last_record_per_key,
    extract_json_value,
    nan_to_null,
    finite_or_null,
    sums,
    trim_to_null,
    union,
    whole,
)

# Bronze and serving

_MEASUREMENT_COLUMNS = "release_speed release_spin_rate pfx_x pfx_z plate_x plate_z launch_speed launch_angle"
BRONZE_PITCHES = f"""(
    SELECT * REPLACE ({', '.join(f'{nan_to_null(name)} AS {name}' for name in _MEASUREMENT_COLUMNS.split())}),
           year({day('game_date')})::INT AS season
    FROM mlb_statcast)"""

STATCAST_INGEST_SQL = f"""
    SELECT * EXCLUDE (season), {RUN_TIME} AS ingested_at, 'pybaseball.statcast' AS source, season
    FROM {BRONZE_PITCHES}
    WHERE {day('game_date')} BETWEEN DATE '2024-03-28' AND DATE '2024-09-29'"""

BATTING_INGEST_SQL = f"""
    SELECT *, {RUN_TIME} AS ingested_at, 'pybaseball.batting_stats_bref' AS source
    FROM mlb_batting WHERE season = 2024"""

PITCHING_INGEST_SQL = f"""
    SELECT * REPLACE (nullif(era, 'NaN') AS era),
           {RUN_TIME} AS ingested_at, 'pybaseball.pitching_stats_bref' AS source
    FROM mlb_pitching WHERE season = 2024"""

SCHEDULES_INGEST_SQL = f"""
    SELECT *, {RUN_TIME} AS ingested_at, 'pybaseball.schedule_and_record' AS source
    FROM mlb_schedules WHERE season = 2024 AND team IN (SELECT abbrev FROM mlb_teams)"""

INGESTED_COUNTS = f"""(
    SELECT 'statcast' AS table_name, count(*) AS row_count FROM ({STATCAST_INGEST_SQL})
    UNION ALL SELECT 'batting', count(*) FROM ({BATTING_INGEST_SQL})
    UNION ALL SELECT 'pitching', count(*) FROM ({PITCHING_INGEST_SQL})
    UNION ALL SELECT 'schedules', count(*) FROM ({SCHEDULES_INGEST_SQL}))"""

WEEKLY_REFRESH_SQL = f"""
    SELECT unnest(['ingest', 'load']) AS stage, table_name,
           if(row_count > 0, 'written', 'skipped') AS status, row_count
    FROM {INGESTED_COUNTS}"""

LOAD_REPORT_SQL = load_report_sql(
    {
        "statcast": (BRONZE_PITCHES, "game_pk"),
        "batting": ("mlb_batting", "player_id"),
        "pitching": ("mlb_pitching", "player_id"),
        "schedules": ("mlb_schedules", "circuit_id"),
    }
)

# Leaderboards and official counting stats

_CSV_PAGES = r"""(
    SELECT * EXCLUDE (lines), lines[1] AS header,
           list_filter(lines[2:], lambda fields: fields IS NOT NULL) AS lines
    FROM (
        SELECT *, list_transform(
            string_split(replace(ltrim(body, chr(65279)), E'\r\n', E'\n'), E'\n'),
            lambda line: list_transform(
                regexp_extract_all(nullif(line, '') || ',', '((?:"[^"]*")+|[^,]*),', 1),
                lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))
        ) AS lines
        FROM api_responses))"""


def _csv_records_sql(endpoint: str, metrics: str) -> str:
    def field_sql(name: str) -> str:
        return f"fields[list_position(header, '{name}')]"

    return f"""(
        SELECT {whole(field_sql('player_id'), 'BIGINT')} AS player_id, season,
               nullif({field_sql('last_name, first_name')}, '') AS player_name,
               {whole(field_sql('pa'), 'INT')} AS pa,
               {', '.join(f'{parse_decimal(field_sql(name))} AS {name}' for name in metrics.split())},
               fetched_at, response_id, place
        FROM (SELECT *, unnest(lines) AS fields, generate_subscripts(lines, 1) AS place
              FROM {_CSV_PAGES} WHERE endpoint = '{endpoint}' AND http_status = 200)
        WHERE len(fields) = len(header) AND player_id IS NOT NULL)"""


def _leaderboard_sql(role: str, metrics: str) -> str:
    return f"""
        SELECT *, {RUN_TIME} AS ingested_at, 'baseball_savant.leaderboard.{role}' AS source
        FROM {last_record_per_key(_csv_records_sql(f'expected_{role}', metrics), 'player_id, season')}"""


def _splits_sql(
    group: str, int_fields: dict[str, str], rate_fields: dict[str, str]
) -> str:
    def stat_sql(field: str, sql_type: str) -> str:
        return extract_json_value("entry", f"'$.stat.{field}'", sql_type)

    select_exprs = [
        f"{stat_sql(field, 'INT')} AS {name}" for name, field in int_fields.items()
    ]
    select_exprs += [
        f"{parse_decimal(stat_sql(field, 'VARCHAR'))} AS {name}"
        for name, field in rate_fields.items()
    ]
    return f"""(
        SELECT '{group}' AS stat_group, {extract_json_value('entry', "'$.player.id'", 'BIGINT')} AS player_id,
               season, {extract_json_value('entry', "'$.player.fullName'", 'VARCHAR')} AS player_name,
               {', '.join(select_exprs)}, fetched_at, response_id, place
        FROM {entries(f'counts_{group}', '$.stats[*].splits[*]')})"""


def _latest_counts_sql(splits: str) -> str:
    return f"SELECT * FROM {last_record_per_key(splits, 'player_id, season')} WHERE player_id IS NOT NULL"


_CONTACT_METRICS = "xba xslg xwoba barrel_pct hard_hit_pct"
BATTER_LEADERBOARD_SQL = _leaderboard_sql("batter", f"{_CONTACT_METRICS} sprint_speed")
PITCHER_LEADERBOARD_SQL = _leaderboard_sql("pitcher", _CONTACT_METRICS)

_CUSTOM_METRICS = "xba xwoba barrel_pct sprint_speed"
_LAST_NON_NULL_TEMPLATE = (
    "last({0} ORDER BY fetched_at, response_id, place) FILTER ({0} IS NOT NULL) AS {0}"
)
CUSTOM_LEADERBOARD_SQL = f"""
    SELECT player_id, season, {', '.join(map(_LAST_NON_NULL_TEMPLATE.format, _CUSTOM_METRICS.split()))},
           count(*) AS line_count
    FROM {_csv_records_sql('custom_batter', _CUSTOM_METRICS)} GROUP BY player_id, season"""

_HITTING_SPLITS = _splits_sql(
    "hitting",
    {"at_bats": "atBats", "hits": "hits", "home_runs": "homeRuns", "rbi": "rbi"},
    {"batting_avg": "avg", "obp": "obp", "slg": "slg"},
)
_PITCHING_SPLITS = _splits_sql(
    "pitching",
    {"wins": "wins", "losses": "losses", "strikeouts": "strikeOuts"},
    {"era": "era"},
)
_HITTING = _latest_counts_sql(_HITTING_SPLITS)
_PITCHING = _latest_counts_sql(_PITCHING_SPLITS)
OFFICIAL_COUNTS_SQL = f"({_HITTING}) UNION ALL BY NAME ({_PITCHING})"
RECORDS_BY_ENDPOINT = {
    "expected_batter": _csv_records_sql(
        "expected_batter", f"{_CONTACT_METRICS} sprint_speed"
    ),
    "expected_pitcher": _csv_records_sql("expected_pitcher", _CONTACT_METRICS),
    "custom_batter": _csv_records_sql(
        "custom_batter", f"{_CONTACT_METRICS} sprint_speed"
    ),
    "counts_hitting": f"(SELECT * EXCLUDE (stat_group) FROM {_HITTING_SPLITS})",
    "counts_pitching": f"(SELECT * EXCLUDE (stat_group) FROM {_PITCHING_SPLITS})",
}

LEADERBOARDS_WITH_COUNTS_SQL = f"""
    SELECT 'batter' AS role, player_id, season, xba, xwoba, stat_group IS NOT NULL AS has_counts,
           home_runs, batting_avg, NULL::INT AS strikeouts, NULL::DOUBLE AS era
    FROM ({BATTER_LEADERBOARD_SQL}) LEFT JOIN ({_HITTING}) USING (player_id, season)
    UNION ALL
    SELECT 'pitcher', player_id, season, xba, xwoba, stat_group IS NOT NULL,
           NULL, NULL, strikeouts, era
    FROM ({PITCHER_LEADERBOARD_SQL}) LEFT JOIN ({_PITCHING}) USING (player_id, season)"""

RESPONSE_AUDIT_SQL = f"""
    WITH pages AS (
        SELECT response_id, endpoint, season, http_status,
               coalesce(list_contains(header, 'player_id'), false) AS readable,
               len(list_filter(lines, lambda fields: len(fields) = len(header))) AS good,
               len(lines) - good AS bad,
               list_has_all(header, ['pa', 'xba', 'xslg', 'xwoba', 'barrel_pct', 'hard_hit_pct'])
                   AS complete
        FROM {_CSV_PAGES} WHERE endpoint IN ('expected_batter', 'expected_pitcher')
        UNION ALL
        SELECT response_id, endpoint, season, http_status,
               coalesce(json_type(page, '$.stats') = 'ARRAY', false),
               len(json_extract(page, '$.stats[*].splits[*]')), 0, true
        FROM (SELECT *, if(json_valid(body), body, NULL) AS page FROM api_responses)
        WHERE endpoint IN ('counts_hitting', 'counts_pitching'))
    SELECT response_id, endpoint, season,
           CASE WHEN http_status != 200 THEN 'http_error' WHEN NOT readable THEN 'unparsable'
                WHEN good = 0 THEN 'empty' WHEN NOT complete THEN 'missing_columns'
                ELSE 'ok' END AS verdict,
           if(http_status = 200 AND readable, good, 0)::INT AS records,
           if(http_status = 200 AND readable, bad, 0)::INT AS bad_lines
    FROM pages"""

# Staging and marts

_PITCH_TYPE = f"nullif(upper({trim_to_null('pitch_type')}), 'UN')"

STAGED_PITCHES_SQL = f"""
    SELECT game_pk AS game_id, at_bat_number, pitch_number, {day('game_date')} AS game_date,
           year({day('game_date')})::INT AS season, inning,
           CASE WHEN inning_topbot = 'Top' THEN away_team
                WHEN inning_topbot = 'Bot' THEN home_team END AS batting_team,
           batter AS batter_id, pitcher AS pitcher_id, balls, strikes,
           list_count([on_1b, on_2b, on_3b])::INT AS runners, {_PITCH_TYPE} AS pitch_type,
           {finite_or_null('release_speed')} AS speed_mph, {finite_or_null('release_spin_rate')} AS spin_rpm,
           {finite_or_null('launch_speed')} AS exit_speed_mph, {finite_or_null('launch_angle')} AS launch_angle,
           description AS pitch_result, pa_event
    FROM {latest_records('mlb_statcast')}"""

STAGED_BATTING_SQL = f"""
    SELECT player_id, season, stint, {trim_to_null('name')} AS player_name,
           upper({trim_to_null('team')}) AS team, age, g AS games, pa AS plate_appearances, ab AS at_bats,
           r AS runs, h AS hits, doubles, triples, hr AS home_runs, rbi, bb AS walks,
           so AS strikeouts, hbp AS hit_by_pitch, sf AS sacrifice_flies, sb AS stolen_bases
    FROM {latest_records('mlb_batting')} WHERE player_id IS NOT NULL"""

STAGED_PITCHING_SQL = f"""
    SELECT player_id, season, stint, {trim_to_null('name')} AS player_name,
           upper({trim_to_null('team')}) AS team, age,
           CASE WHEN regexp_full_match(ip, '[0-9]{{1,4}}[.][012]')
                THEN try_cast(ip[:-3] AS INT) * 3 + try_cast(ip[-1] AS INT) END AS outs,
           {finite_or_null('era')} AS reported_era, g AS games, gs AS starts, w AS wins, l AS losses,
           sv AS saves, bf AS batters_faced, h AS hits, er AS earned_runs, hr AS home_runs,
           bb AS walks, so AS strikeouts
    FROM {latest_records('mlb_pitching')} WHERE player_id IS NOT NULL"""

STAGED_LISTINGS_SQL = f"""
    SELECT circuit_id, team, game_date AS date_text, home_team, away_team, game_number, season,
           {day('game_date')} AS game_date,
           if(team IN (home_team, away_team), team = home_team, NULL) AS is_home,
           r AS runs_for, ra AS runs_against, ['L', 'T', 'W'][sign(r::BIGINT - ra) + 2] AS outcome,
           try_cast(regexp_extract(replace(attendance, ',', ''), '^[0-9]{{1,9}}$') AS INT)
               AS attendance
    FROM {latest_records('mlb_schedules')}"""

PLAYERS_SQL = f"""
    WITH stints AS (
        SELECT player_id, season, stint, 1 AS feed, player_name, team FROM ({STAGED_BATTING_SQL})
        UNION ALL
        SELECT player_id, season, stint, 2, player_name, team FROM ({STAGED_PITCHING_SQL})),
    careers AS (
        SELECT player_id,
               last(player_name ORDER BY season, stint, feed) FILTER (player_name IS NOT NULL)
                   AS player_name,
               last(team ORDER BY season, stint, feed) FILTER (team IS NOT NULL) AS team,
               min(season) AS first_season, max(season) AS last_season,
               count(DISTINCT season)::INT AS seasons,
               min(feed) = 1 AS is_batter, max(feed) = 2 AS is_pitcher
        FROM stints GROUP BY player_id)
    SELECT player_id, player_name, team, name AS team_name, league, division, first_season,
           last_season, seasons, is_batter, is_pitcher
    FROM careers LEFT JOIN mlb_teams ON abbrev = team"""


def _sum_columns_sql(columns: str) -> str:
    return sums(**{column: column for column in columns.split()})


BATTING_SEASONS_SQL = f"""
    SELECT * EXCLUDE (doubles, triples, hit_by_pitch, sacrifice_flies),
           hits / nullif(at_bats, 0) AS batting_avg,
           (hits + walks + hit_by_pitch)
               / nullif(at_bats + walks + hit_by_pitch + sacrifice_flies, 0) AS obp,
           (hits + doubles + 2 * triples + 3 * home_runs) / nullif(at_bats, 0) AS slg,
           obp + slg AS ops
    FROM (SELECT player_id, season, count(*)::INT AS stints, last(team ORDER BY stint) AS team,
                 {_sum_columns_sql('games plate_appearances at_bats runs hits home_runs rbi walks')},
                 {_sum_columns_sql('strikeouts stolen_bases doubles triples hit_by_pitch sacrifice_flies')}
          FROM ({STAGED_BATTING_SQL}) GROUP BY player_id, season)"""

_OUTS = "if(bool_and(outs IS NOT NULL), sum(outs), NULL)::BIGINT AS outs"
PITCHING_SEASONS_SQL = f"""
    SELECT * EXCLUDE (hits), 27 * earned_runs / nullif(outs, 0) AS era,
           3 * (hits + walks) / nullif(outs, 0) AS whip,
           27 * strikeouts / nullif(outs, 0) AS so_per_9
    FROM (SELECT player_id, season, count(*)::INT AS stints, last(team ORDER BY stint) AS team,
                 {_sum_columns_sql('games starts wins losses saves batters_faced earned_runs walks')},
                 {_sum_columns_sql('strikeouts hits')}, {_OUTS}
          FROM ({STAGED_PITCHING_SQL}) GROUP BY player_id, season)"""

GAMES_SQL = f"""
    WITH decided AS (
        SELECT circuit_id, {day('game_date')} AS game_date, home_team, away_team, game_number,
               season, if(team = home_team, r, ra) AS home_score,
               if(team = home_team, ra, r) AS away_score, {GAME_RESULT} AS result,
               (count(DISTINCT team) OVER game)::INT AS listings
        FROM mlb_schedules
        WHERE team IN (home_team, away_team) AND {day('game_date')} IS NOT NULL
        WINDOW game AS (PARTITION BY circuit_id, game_date, home_team, away_team, game_number)
        QUALIFY row_number() OVER (game ORDER BY fetched_at DESC, team != home_team) = 1)
    SELECT decided.*, home.name AS home_name, away.name AS away_name
    FROM decided
    LEFT JOIN mlb_teams home ON home.abbrev = home_team
    LEFT JOIN mlb_teams away ON away.abbrev = away_team"""

TRANSFORM_REPORT_SQL = transform_report_sql(
    [
        ("seed", "mlb_teams", "SELECT * FROM mlb_teams", None),
        ("staging", "stg_mlb_statcast", STAGED_PITCHES_SQL, None),
        ("staging", "stg_mlb_batting", STAGED_BATTING_SQL, "home_runs"),
        ("staging", "stg_mlb_pitching", STAGED_PITCHING_SQL, "strikeouts"),
        ("staging", "stg_mlb_schedules", STAGED_LISTINGS_SQL, None),
        ("marts", "dim_mlb_players", PLAYERS_SQL, None),
        ("marts", "fct_mlb_batting_season", BATTING_SEASONS_SQL, "home_runs"),
        ("marts", "fct_mlb_pitching_season", PITCHING_SEASONS_SQL, "strikeouts"),
    ]
)

LISTING_PROBLEMS_SQL = f"""
    SELECT circuit_id, game_date, home_team, away_team, game_number,
           CASE WHEN home.team IS NULL THEN 'home_missing'
                WHEN away.team IS NULL THEN 'away_missing'
                ELSE 'score_mismatch' END AS problem,
           home.r AS home_r, home.ra AS home_ra, away.r AS away_r, away.ra AS away_ra
    FROM (FROM {latest_records('mlb_schedules')} WHERE team = home_team) home
    FULL JOIN (FROM {latest_records('mlb_schedules')} WHERE team = away_team) away
        USING (circuit_id, game_date, home_team, away_team, game_number)
    WHERE home.team IS NULL OR away.team IS NULL
       OR home.r IS DISTINCT FROM away.ra OR home.ra IS DISTINCT FROM away.r"""

# Season reports

BATTING_LEADERS_SQL = f"""
    WITH seasons AS (
        SELECT season, player_id, last(player_name ORDER BY stint) AS player_name,
               {_sum_columns_sql('plate_appearances at_bats hits home_runs rbi')}
        FROM ({STAGED_BATTING_SQL}) GROUP BY season, player_id),
    stats AS (
        SELECT *, 'home_runs' AS category, home_runs::DOUBLE AS stat_value FROM seasons
        UNION ALL SELECT *, 'hits', hits FROM seasons
        UNION ALL SELECT *, 'rbi', rbi FROM seasons
        UNION ALL SELECT *, 'batting_avg', hits / at_bats FROM seasons
                  WHERE plate_appearances >= 502 AND at_bats > 0)
    SELECT season, category,
           (row_number() OVER (PARTITION BY season, category ORDER BY stat_value DESC, player_id)
           )::INT AS place,
           player_id, player_name, stat_value
    FROM stats QUALIFY place <= 10"""

PITCHING_LEADERS_SQL = f"""
    WITH periods AS (
        SELECT season, player_id, {_sum_columns_sql('strikeouts wins earned_runs')}, {_OUTS}
        FROM ({STAGED_PITCHING_SQL}) GROUP BY player_id, ROLLUP (season)),
    stats AS (
        SELECT *, 'strikeouts' AS category, strikeouts::DOUBLE AS stat_value FROM periods
        UNION ALL SELECT *, 'wins', wins FROM periods
        UNION ALL SELECT *, 'era', 27 * earned_runs / outs FROM periods WHERE outs >= 486)
    SELECT season, category,
           (row_number() OVER (PARTITION BY season, category
                               ORDER BY if(category = 'era', stat_value, -stat_value), player_id)
           )::INT AS place,
           player_id, stat_value
    FROM stats QUALIFY place <= 10"""

DIVISION_BATTING_SQL = f"""
    SELECT *, hits / nullif(at_bats, 0) AS batting_avg
    FROM (
        SELECT CASE grouping(league, division, team) WHEN 0 THEN 'team' WHEN 1 THEN 'division'
                    WHEN 3 THEN 'league' ELSE 'season' END AS level,
               season, league, division, team, count(DISTINCT player_id) AS players,
               {_sum_columns_sql('at_bats hits home_runs')}
        FROM (SELECT season, player_id, at_bats, hits, home_runs,
                     coalesce(league, 'unknown') AS league,
                     coalesce(division, 'unknown') AS division, coalesce(abbrev, 'unknown') AS team
              FROM ({STAGED_BATTING_SQL}) LEFT JOIN mlb_teams ON abbrev = team)
        GROUP BY season, ROLLUP (league, division, team))"""

STANDINGS_SQL = f"""
    WITH records AS (
        SELECT circuit_id, season, team, league, division, count(*) FILTER (r > ra) AS wins,
               count(*) FILTER (r < ra) AS losses, count(*) FILTER (r = ra) AS ties,
               sum(r::BIGINT - ra)::BIGINT AS run_diff, wins / greatest(wins + losses, 1) AS win_pct
        FROM {latest_records('mlb_schedules')} JOIN mlb_teams ON abbrev = team
        WHERE r IS NOT NULL AND ra IS NOT NULL
        GROUP BY circuit_id, season, team, league, division)
    SELECT *, (rank() OVER (rivals ORDER BY win_pct DESC))::INT AS division_rank,
           (max(wins - losses) OVER rivals - (wins - losses)) / 2 AS games_back
    FROM records WINDOW rivals AS (PARTITION BY circuit_id, season, league, division)"""

# Pitch reports

_VALID_SPEED_FILTER = "FILTER (speed_mph BETWEEN 30 AND 110)"
ARSENAL_SQL = f"""
    SELECT pitcher_id AS pitcher, season, coalesce(pitch_type, 'UN') AS pitch_type,
           count(*) AS pitches,
           count(*) / sum(count(*)) OVER (PARTITION BY pitcher_id, season) AS usage_share,
           avg(speed_mph) {_VALID_SPEED_FILTER} AS avg_speed, median(speed_mph) {_VALID_SPEED_FILTER} AS median_speed,
           max(speed_mph) {_VALID_SPEED_FILTER} AS max_speed, avg(spin_rpm) AS avg_spin,
           count(*) FILTER (pitch_result IN ('swinging_strike', 'foul', 'hit_into_play')) AS swings,
           count(*) FILTER (pitch_result = 'swinging_strike') / nullif(swings, 0) AS whiff_rate
    FROM ({STAGED_PITCHES_SQL}) WHERE pitcher_id IS NOT NULL AND season IS NOT NULL
    GROUP BY pitcher_id, season, pitch_type"""

BATTED_BALLS_SQL = f"""
    SELECT * FROM ({STAGED_PITCHES_SQL})
    WHERE pitch_result = 'hit_into_play' AND season IS NOT NULL AND batter_id IS NOT NULL
      AND exit_speed_mph IS NOT NULL AND launch_angle IS NOT NULL"""

BATTED_BALL_PROFILE_SQL = f"""
    SELECT *, CASE WHEN batted_balls >= 25 THEN cume_dist() OVER (
                  PARTITION BY season, batted_balls >= 25 ORDER BY hard_hit_rate)
              END AS hard_hit_percentile
    FROM (SELECT batter_id AS batter, season, count(*) AS batted_balls,
                 avg(exit_speed_mph) AS avg_exit_speed, max(exit_speed_mph) AS max_exit_speed,
                 count(*) FILTER (exit_speed_mph >= 95) / count(*) AS hard_hit_rate,
                 count(*) FILTER (exit_speed_mph >= 98 AND launch_angle BETWEEN 26 AND 30)
                     / count(*) AS barrel_rate
          FROM ({BATTED_BALLS_SQL}) GROUP BY batter_id, season)"""

PLATE_APPEARANCES_SQL = f"""
    SELECT game_pk, at_bat_number,
           last(batter ORDER BY pitch_number) FILTER (batter IS NOT NULL) AS batter,
           last(pitcher ORDER BY pitch_number) FILTER (pitcher IS NOT NULL) AS pitcher,
           count(*)::INT AS pitches,
           string_agg(coalesce({_PITCH_TYPE}, '?'), '-' ORDER BY pitch_number) AS pitch_sequence,
           last(pa_event ORDER BY pitch_number) FILTER (pa_event IS NOT NULL) AS pa_event,
           try_cast(last(post_bat_score ORDER BY pitch_number)::BIGINT
                    - first(bat_score ORDER BY pitch_number) AS INT) AS runs,
           list(pitch_number ORDER BY pitch_number) = range(1, count(*) + 1)
               AND last(pa_event ORDER BY pitch_number) IS NOT NULL AS is_complete
    FROM {latest_records('mlb_statcast')} GROUP BY game_pk, at_bat_number"""

WORKLOAD_SQL = f"""
    WITH thrown AS (
        FROM ({STAGED_PITCHES_SQL}) WHERE pitcher_id IS NOT NULL AND game_date IS NOT NULL),
    days AS (
        SELECT pitcher_id AS pitcher, game_date, count(*) AS pitches,
               count(DISTINCT game_id) AS games,
               (game_date - lag(game_date) OVER (PARTITION BY pitcher_id, year(game_date)
                                                 ORDER BY game_date) - 1)::INT AS rest_days
        FROM thrown GROUP BY pitcher_id, game_date)
    SELECT days.*, count(*) FILTER (days.game_date - thrown.game_date < 7) AS pitches_7d,
           count(*) AS pitches_28d,
           avg(if(pitch_type IN ('FF', 'SI'), speed_mph, NULL)) {_VALID_SPEED_FILTER} AS fastball_speed_28d
    FROM days
    JOIN thrown ON pitcher_id = pitcher AND days.game_date - thrown.game_date BETWEEN 0 AND 27
    GROUP BY ALL"""

RUN_EXPECTANCY_SQL = f"""
    WITH observed AS (
        SELECT *, (max(post_bat_score) OVER (PARTITION BY game_pk, inning, inning_topbot))::BIGINT
                  - bat_score AS runs
        FROM {latest_records('mlb_statcast')} WHERE inning BETWEEN 1 AND 8 AND inning_topbot IS NOT NULL
        QUALIFY pitch_number = min(pitch_number) OVER (
            PARTITION BY game_pk, inning, inning_topbot, at_bat_number))
    SELECT outs_when_up AS outs,
           if(on_1b IS NULL, '-', '1') || if(on_2b IS NULL, '-', '2') || if(on_3b IS NULL, '-', '3')
               AS bases,
           count(*) AS at_bats, avg(runs) AS expected_runs, avg((runs > 0)::INT) AS scoring_share
    FROM observed WHERE outs_when_up IN (0, 1, 2) AND runs IS NOT NULL GROUP BY ALL"""

# Features and baseline model

LAG_FEATURES_SQL = f"""
    WITH seasons AS ({PITCHING_SEASONS_SQL}),
    careers AS (
        SELECT this.player_id, this.season, max(earlier.season) AS last_season,
               arg_max(earlier.strikeouts, earlier.season) AS last_strikeouts,
               count(earlier.season)::INT AS prior_seasons,
               {sums(prior_strikeouts='earlier.strikeouts')}
        FROM seasons this
        LEFT JOIN seasons earlier
            ON earlier.player_id = this.player_id AND earlier.season < this.season
        GROUP BY ALL)
    SELECT this.player_id, this.season, this.strikeouts, prev.strikeouts AS prev_strikeouts,
           prev.batters_faced AS prev_batters_faced, prev.walks AS prev_walks,
           prev.games AS prev_games, prev.starts AS prev_starts,
           prev.strikeouts / nullif(prev.batters_faced, 0) AS prev_so_rate,
           last_season, last_strikeouts, prior_seasons, prior_strikeouts
    FROM seasons this
    JOIN careers USING (player_id, season)
    LEFT JOIN seasons prev ON prev.player_id = this.player_id AND prev.season = this.season - 1"""

STRIKEOUT_BASELINE_SQL = f"""
    SELECT season, count(*) AS examples, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           1 - sum(error * error) / nullif(sum(deviation * deviation), 0) AS r2,
           if(r2 >= 0.5, 'pass', 'fail') AS quality
    FROM (SELECT season, (strikeouts - prev_strikeouts)::DOUBLE AS error,
                 strikeouts - avg(strikeouts) OVER (PARTITION BY season) AS deviation
          FROM ({LAG_FEATURES_SQL}) WHERE prev_strikeouts IS NOT NULL)
    GROUP BY season"""

_COMPARED_COLUMNS = {
    ("hitting", "mlb_batting"): {
        "ab": "at_bats",
        "h": "hits",
        "hr": "home_runs",
        "rbi": "rbi",
    },
    ("pitching", "mlb_pitching"): {"w": "wins", "l": "losses", "so": "strikeouts"},
}
_STAT_PAIRS_SQL = union(
    [
        f"""SELECT '{group}' AS stat_group, season, '{stat}' AS stat, scraped, official
            FROM (SELECT player_id, season, sum({stat}) AS scraped FROM {latest_records(dataset)}
                  WHERE player_id IS NOT NULL GROUP BY ALL)
            FULL JOIN (SELECT player_id, season, {column} AS official FROM official_counts
                       WHERE stat_group = '{group}') USING (player_id, season)"""
        for (group, dataset), stats in _COMPARED_COLUMNS.items()
        for stat, column in stats.items()
    ]
)
SOURCE_COMPARISON_SQL = f"""
    WITH official_counts AS MATERIALIZED ({OFFICIAL_COUNTS_SQL})
    SELECT stat_group, season, stat,
           count(*) - count(official) AS only_scraped, count(*) - count(scraped) AS only_official,
           count(*) FILTER (scraped = official) AS agreeing,
           count(*) FILTER (scraped != official) AS differing,
           avg(abs(scraped - official)) AS mean_abs_diff
    FROM ({_STAT_PAIRS_SQL}) WHERE coalesce(scraped, official) IS NOT NULL GROUP BY ALL"""
