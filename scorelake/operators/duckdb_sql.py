"""DuckDB SQL for the marts that basketball and hockey share."""


def player_dimension_sql(game_lines_sql: str, season_stats_sql: str) -> str:
    """Return SQL that builds the player dimension from two staging view queries."""
    latest_first = "ORDER BY season DESC, game_date DESC NULLS LAST, game_id DESC"
    return f"""
        WITH seen AS (
            SELECT *, true AS played FROM ({game_lines_sql})
            UNION ALL BY NAME
            SELECT *, false AS played FROM ({season_stats_sql}))
        SELECT player_id,
               coalesce(first(player_name {latest_first}) FILTER (played AND player_name IS NOT NULL),
                        first(player_name {latest_first}) FILTER (NOT played)) AS player_name,
               first(team {latest_first}) FILTER (team IS NOT NULL) AS team,
               first("position" {latest_first}) FILTER (NOT played) AS "position",
               min(season) AS first_season, max(season) AS last_season
        FROM seen GROUP BY player_id"""


def team_records_sql(games_sql: str) -> str:
    """Return SQL that computes each team's season record from a games staging view query."""
    return f"""
        SELECT team, season, count(*) AS games, count(*) FILTER (scored > allowed) AS wins,
               count(*) FILTER (scored < allowed) AS losses, games - wins - losses AS ties,
               sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
               (games + wins - losses) / (2 * games) AS win_pct
        FROM (SELECT season, unnest([home_team, away_team]) AS team,
                     unnest([home_score, away_score]) AS scored,
                     unnest([away_score, home_score]) AS allowed
              FROM ({games_sql}) WHERE result IS NOT NULL AND home_team || away_team IS NOT NULL)
        GROUP BY team, season"""
