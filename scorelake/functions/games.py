"""SQL expressions for game logic shared by all sports."""


def game_result(home_score: str = "home_score", away_score: str = "away_score") -> str:
    """Return ``home_win``, ``away_win`` or ``tie``; null if either score is null."""
    return (
        f"CASE WHEN {home_score} > {away_score} THEN 'home_win' "
        f"WHEN {home_score} < {away_score} THEN 'away_win' "
        f"WHEN {home_score} = {away_score} THEN 'tie' END"
    )


def is_home(team: str, home: str = "home_team", away: str = "away_team") -> str:
    """Return whether ``team`` is the home team; null if it matches neither team."""
    return f"CASE {team} WHEN {home} THEN true WHEN {away} THEN false END"


def opponent(team: str, home: str = "home_team", away: str = "away_team") -> str:
    """Return the opponent of ``team``; null if it matches neither team."""
    return f"CASE {team} WHEN {home} THEN {away} WHEN {away} THEN {home} END"
